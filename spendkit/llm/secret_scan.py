"""Find secrets in documents: by their form, and by how random they look.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Other strings are judged by tests of randomness.  A
string's encoding (hexadecimal, base 32, digits with letters of one case, or
base 64) is inferred from its characters; then three tests ask whether its symbols
could be random: chi squared for an even use of the alphabet, runs, and
correlation between neighbours.  Runs are those of capitals, small letters and
digits, or above and below the middle of an alphabet of one case.  Their combined p-value is evenly spread for random strings and low for names, paths
and words.

Short strings carry little evidence, so the limit is set for each encoding and
range of lengths from all documents together: p-values in the upper half tell
how many strings are random, and whatever exceeds that number further down is
not.  The limit rises until no more than ``FALSE_SHARE`` of the finds are surely
false, beyond what chance explains, but never above ``HIGHEST_P``: whatever else
a corpus holds, all but that share of its random strings are found.

Strings under 20 characters are left to the patterns.

Defined cases: a null text is empty and has no secrets; strings that overlap a
pattern's match are not reported again; rows are scanned one by one, so
repeated rows get equal results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.workspace import materialize

KINDS = ("assign", "access", "hex", "random")

#: Pattern, flags, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 0, 24),
}
_COMPILED = [(kind, re.compile(p, flags), group, least) for kind, (p, flags, group, least) in PATTERNS.items()]

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

#: Alphabets in the order they are tried, each with the classes of characters that a random string of 20 would hold.
ENCODINGS = {
    "hex": ("0123456789abcdef", ("[0-9]", "[a-f]")),
    "HEX": ("0123456789ABCDEF", ("[0-9]", "[A-F]")),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", ("[2-7]", "[A-Z]")),
    "base32lower": ("abcdefghijklmnopqrstuvwxyz234567", ("[2-7]", "[a-z]")),
    "base36": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", ("[0-9]", "[A-Z]")),
    "base36lower": ("0123456789abcdefghijklmnopqrstuvwxyz", ("[0-9]", "[a-z]")),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", ("[0-9]", "[A-Z]", "[a-z]")),
    "base64url": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", ("[0-9]", "[A-Z]", "[a-z]")),
}
_TABLES = {name: ({c: i for i, c in enumerate(a)}, [re.compile(x) for x in needs]) for name, (a, needs) in ENCODINGS.items()}

P_BINS = 100
HIGHEST_P = 0.05
FALSE_SHARE = 0.05
#: Standard deviations that chance may explain.
CHANCE = 3
MASK = "[secret]"


def inferred_encoding(token: str) -> str | None:
    """The smallest alphabet that holds all of ``token`` and whose classes it uses."""
    used = set(token)
    for name, (order, needs) in _TABLES.items():
        if used <= order.keys() and all(x.search(token) for x in needs):
            return name
    return None


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _p_of_runs(kinds: list[int]) -> float:
    """Whether symbols of up to three kinds alternate as often as in a random order of them."""
    n, counts = len(kinds), [kinds.count(k) for k in range(3)]
    if max(counts) == n:
        return 0.0
    squares, cubes = sum(c * c for c in counts), sum(c**3 for c in counts)
    expected = (n * (n + 1) - squares) / n
    spread = math.sqrt(max((squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (n * n * (n - 1)), 1e-9))
    return _two_sided((1 + sum(a != b for a, b in zip(kinds, kinds[1:])) - expected) / spread)


def randomness(token: str, encoding: str) -> float:
    """Combined p-value of the three tests; low if the symbols are not random."""
    order = _TABLES[encoding][0]
    x = np.array([order[c] for c in token], dtype=float)
    n, size = len(x), len(order)
    counts = np.bincount(x.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    uneven = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (1 - 1 / n))
    p_even = 0.5 * math.erfc(uneven / math.sqrt(2))
    centred = x - x.mean()
    spread = float((centred**2).sum())
    p_serial = _two_sided((float((centred[1:] * centred[:-1]).sum()) / spread + 1 / n) * math.sqrt(n)) if spread else 0.0
    kinds = [0 if c.isupper() else 1 if c.islower() else 2 for c in token] if size == 64 else (x >= size / 2).astype(int).tolist()
    half = -sum(math.log(max(p, 1e-12)) for p in (p_even, _p_of_runs(kinds), p_serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def _scan(text: str) -> tuple[list[dict], list[dict]]:
    """Matches of the patterns, and candidates beside them."""
    found = [
        {"begin": m.start(), "kind": k, "end": m.end()}
        for k, (_, pattern, group, least) in enumerate(_COMPILED)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    found.sort(key=lambda s: (s["begin"], s["kind"]))
    others, passed, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(found) and found[passed]["begin"] < m.end():
            reach = max(reach, found[passed]["end"])
            passed += 1
        if m.start() < reach:
            continue
        if encoding := inferred_encoding(m[0]):
            cls = f"{encoding}:{min(int(math.log2(len(m[0]))), 8)}"
            others.append({"begin": m.start(), "end": m.end(), "cls": cls, "p": randomness(m[0], encoding)})
    return found, others


_SPANS = pa.list_(pa.struct([("begin", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_OTHERS = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cls", pa.string()), ("p", pa.float64())]))


def _scanned(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_scan(text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array([r[k] for r in results], kind) for k, kind in ((0, _SPANS), (1, _OTHERS))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], names=["doc_id", "text_key", "base", "others"])

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, base array<struct<begin:int,kind:int,end:int>>, "
        "others array<struct<begin:int,end:int,cls:string,p:double>>"
    )
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(scan, schema)


def limits(histogram: dict[str, list[int]], false_share: float = FALSE_SHARE) -> dict[str, float]:
    """The least accepted p-value of each class, from its counts of candidates in ``P_BINS`` ranges of p-values.

    It is at most ``HIGHEST_P``, and 0 only where the candidates are surely random.
    """
    out = {}
    for cls, counts in histogram.items():
        out[cls] = HIGHEST_P
        upper = sum(counts[P_BINS // 2 :])
        for b in range(round(HIGHEST_P * P_BINS)):
            taken = sum(counts[b:])
            below = 1 - 2 * b / P_BINS  # random strings between the limit and 0.5, for each one above 0.5
            false = taken - upper * (1 + below)
            chance = CHANCE * math.sqrt(taken - upper + below**2 * upper)
            if false + (-chance if b else chance) <= false_share * taken:
                out[cls] = b / P_BINS
                break
    return out


def secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key (a hash of its text) and ``spans``.

    A span has ``begin`` and ``end`` in characters and a ``kind``, a position in
    ``KINDS``; spans are ordered by begin, then kind.
    """
    scanned = materialize(_scanned(docs))
    each = scanned.select(F.explode("others").alias("o")).select("o.cls", F.least(F.floor(F.col("o.p") * P_BINS), F.lit(P_BINS - 1)).alias("bin"))
    histogram: dict[str, list[int]] = {}
    for r in each.groupBy("cls", "bin").count().collect():  # at most encodings x lengths x bins
        histogram.setdefault(r["cls"], [0] * P_BINS)[r["bin"]] = r["count"]
    cuts = limits(histogram)
    spans = F.col("base")
    if cuts:
        least = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
        random = F.filter("others", lambda o: o["p"] >= least[o["cls"]])
        kind = F.lit(KINDS.index("random"))
        spans = F.array_sort(F.concat(spans, F.transform(random, lambda o: F.struct(o["begin"].alias("begin"), kind.alias("kind"), o["end"].alias("end")))))
    return scanned.select("doc_id", "text_key", spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or group of overlapping ones, replaced by ``MASK``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        clean = F.concat(state["text"], F.substring(text, state["at"] + 1, s["begin"] - state["at"]), F.lit(MASK))
        return F.struct(
            F.when(s["begin"] >= state["at"], clean).otherwise(state["text"]).alias("text"), F.greatest(state["at"], s["end"]).alias("at")
        )

    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def secrets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of secrets of each form in every document, and where all secrets lie."""
    found = secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    name = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name[s["kind"]], s["begin"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select("doc_id", *map(count, range(3)), F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"))
