"""Remove passages of 200 bytes or more that occur more than once in a corpus.

Every byte covered by a 200-byte string that also starts somewhere else is
removed.  A sorted index of all suffixes would answer that, but is many times
the size of the corpus; the search is cut down in exact steps instead:

1.  Each 200-byte window has an anchor, the 24 bytes in it with the least hash.
    Equal windows have equal anchors at the same place.  Neighbouring windows
    mostly share theirs, and are kept together as one stretch of text.
2.  Stretches whose anchor occurs once hold nothing repeated.  Stretches that
    are equal as a whole are repeated as a whole.
3.  What is left are different stretches around equal anchors, as at the ends
    of a shared passage.  They are aligned at their anchors and sorted column by
    column from the right: each round inserts one symbol of every stretch,
    which updates their order (a positional Burrows-Wheeler transform) and the
    length of what neighbours in that order have in common.  Where that reaches
    200, the window is repeated.

Stretches travel between steps as Parquet files and shuffles, read in sequence;
a task holds only the stretches of its own anchors.  An anchor with more than
``MAX_STRETCHES`` different stretches is not sorted in one task: the windows of
its stretches are counted one by one by their hash.

Defined cases: null or short texts have nothing to remove; a repeated row is an
occurrence of its own, so both are emptied of what is 200 bytes or longer; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.workspace import materialize

WINDOW = 200
ANCHOR = 24
MAX_STRETCHES = 20_000
#: Stretches sorted together in a task.
SORTED_TOGETHER = 8_000
#: Bytes hashed at a time.
SEGMENT = 1 << 20

_MULTIPLIER = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + WINDOW + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RunningHash:
    """Hashes of any substrings of ``data``, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER)[: len(data)], out=self._sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self._sums[end] - self._sums[begin]) * _powers(pow(_MULTIPLIER, -1, 2**64))[begin]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Begin, number of windows, place of the anchor, anchor hash and content hash of a text's stretches."""
    for base in range(0, max(0, len(text) - WINDOW + 1), SEGMENT):
        data = np.frombuffer(text, dtype=np.uint8, offset=base, count=min(SEGMENT + WINDOW - 1, len(text) - base))
        hashes = RunningHash(data)
        at = np.arange(len(data) - ANCHOR + 1)
        grams = hashes.of(at, at + ANCHOR)
        place_bits = np.uint64((1 << 21) - 1)  # the leftmost of equal anchors counts
        ranked = (grams & ~place_bits) | at.astype(np.uint64)
        anchor = (_least_in_windows(ranked, WINDOW - ANCHOR + 1) & place_bits).astype(np.int64)
        begin = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        n = np.diff(np.concatenate((begin, [len(anchor)])))
        content = hashes.of(begin, begin + n + WINDOW - 1)
        yield begin + base, n, anchor[begin] - begin, grams[anchor[begin]].view(np.int64), content.view(np.int64)


def _all_stretches(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("row_key"), batch.column("text")):
                for begin, n, place, anchor, content in stretches(text.as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(begin), key.as_py())),
                            pa.array(begin, pa.int64()),
                            pa.array(n, pa.int32()),
                            pa.array(place, pa.int32()),
                            pa.array(anchor),
                            pa.array(content),
                        ],
                        names=["row_key", "begin", "n", "place", "anchor", "content"],
                    )

    long = docs.where(F.octet_length("text") >= WINDOW).select("row_key", F.col("text").cast("binary").alias("text"))
    return long.mapInArrow(cut, "row_key long, begin long, n int, place int, anchor long, content long")


def repeated_windows(group: np.ndarray, texts: list[bytes], place: np.ndarray) -> np.ndarray:
    """Which windows of some stretches also occur in another stretch of their group.

    ``place`` is where the anchor lies in each text.  Returns a matrix with a
    row per text and a column per window begin, aligned at the anchors; column
    ``WINDOW - place`` is a text's first window.
    """
    left = WINDOW
    columns = np.zeros((len(texts), 2 * left), dtype=np.int64)  # 0: no symbol
    for i, (text, p) in enumerate(zip(texts, place)):
        columns[i, left - p : left - p + len(text)] = np.frombuffer(text, dtype=np.uint8)
        columns[i, left - p : left - p + len(text)] += 1
    columns = np.ascontiguousarray(columns.T)
    repeated = np.zeros((left + 1, len(texts)), dtype=bool)
    order = np.argsort(group, kind="stable")
    common = np.zeros(len(texts) + 1, dtype=np.int64)  # with the one before in the order; the last is a sentinel
    for c in range(2 * left - 1, -1, -1):
        symbol = columns[c][order]
        key = group[order] * 257 + symbol
        moved = np.argsort(key, kind="stable")
        key, symbol = key[moved], symbol[moved]
        pair = np.flatnonzero((key[1:] == key[:-1]) & (symbol[1:] > 0))
        fresh = np.zeros_like(common)
        if len(pair):
            between = np.column_stack((moved[pair] + 1, moved[pair + 1] + 1)).ravel()
            fresh[pair + 1] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], fresh
        if c <= left:
            repeated[c, order] = np.maximum(common[:-1], common[1:]) >= WINDOW
    return repeated.T


def _runs(flags: np.ndarray) -> list[dict]:
    """Byte spans covered by the windows that are flagged."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return [{"begin": int(a), "end": int(b) - 1 + WINDOW} for a, b in zip(edges[::2], edges[1::2])]


_SPANS = "array<struct<begin:int,end:int>>"


def _sorted_spans(different: DataFrame) -> DataFrame:
    """(anchor, content, spans) of the repeated parts of stretches, by sorting those around equal anchors."""
    groups = max(1, different.count() // SORTED_TOGETHER)

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        group = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
        found = repeated_windows(group, rows["bytes"].tolist(), rows["place"].to_numpy())
        spans = [_runs(f[WINDOW - p : WINDOW - p + n]) for f, p, n in zip(found, rows["place"], rows["n"])]
        return pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "spans": spans})

    dealt = different.withColumn("_task", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    return dealt.groupBy("_task").applyInPandas(sort, f"anchor long, content long, spans {_SPANS}")


def _counted_spans(different: DataFrame) -> DataFrame:
    """The same for anchors with very many stretches, by counting windows; neighbours may stay separate spans."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for text, n in zip(batch.column("bytes"), batch.column("n")):
                begin = np.arange(n.as_py())
                hashes.append(RunningHash(np.frombuffer(text.as_py(), dtype=np.uint8)).of(begin, begin + WINDOW).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor"), batch.column("content"), pa.array(hashes, pa.list_(pa.int64()))], names=["anchor", "content", "windows"]
            )

    each = different.select("anchor", "content", "bytes", "n").mapInArrow(windows, "anchor long, content long, windows array<long>")
    each = materialize(each.select("anchor", "content", F.posexplode("windows").alias("begin", "window")))
    twice = each.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    span = F.struct(F.col("begin"), (F.col("begin") + WINDOW).alias("end"))
    return each.join(twice, "window").groupBy("anchor", "content").agg(F.collect_list(span).alias("spans"))


def remove_repeats(docs: DataFrame, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, removed (spans of bytes), kept (the remaining bytes, or null) and kept_sha256.

    ``kept`` is null where nothing is removed.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    everywhere = _all_stretches(keyed)
    met = everywhere.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    found = materialize(everywhere.join(met, "anchor", "left_semi"))

    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("row_key", "begin")).alias("first"))
    contents = materialize(contents)
    variety = contents.groupBy("anchor").agg(F.count("*").alias("stretches")).where("stretches > 1")
    once = contents.where("times = 1").select("anchor", "content").withColumn("single", F.lit(True))
    compared = contents.join(variety, "anchor").select(F.col("first.row_key").alias("row_key"), F.col("first.begin").alias("begin"), "stretches")
    wanted = (
        found.join(compared, ["row_key", "begin"])
        .dropDuplicates(["anchor", "content"])
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("begin", "n", "place", "anchor", "content", "stretches")).alias("wanted"))
    )
    touched = found.select("row_key").distinct().join(wanted, "row_key", "left").withColumn("touched", F.lit(True))
    texts = materialize(
        keyed.join(touched, "row_key", "left").select(
            "doc_id",
            "row_key",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.when(F.col("touched").isNull(), F.sha2(F.coalesce("text", F.lit("")), 256)).alias("sha256"),
            F.when(F.col("touched"), F.col("text").cast("binary")).alias("text"),
            "wanted",
        )
    )

    cut = texts.where("wanted is not null").dropDuplicates(["row_key"]).select("text", F.explode("wanted").alias("w"))
    different = materialize(
        cut.select(
            "w.anchor", "w.content", "w.n", "w.place", "w.stretches",
            F.substring("text", F.col("w.begin").cast("int") + 1, F.col("w.n") + WINDOW - 1).alias("bytes"),
        )
    )
    partly = _sorted_spans(different.where(F.col("stretches") <= max_stretches)).union(
        _counted_spans(different.where(F.col("stretches") > max_stretches))
    )
    partly = partly.where(F.size("spans") > 0).join(once, ["anchor", "content"], "left_semi")
    whole = contents.where("times > 1").select("anchor", "content", F.lit(None).cast(_SPANS).alias("spans"))
    full = F.array(F.struct(F.lit(0).alias("begin"), (F.col("n") + WINDOW - 1).alias("end")))
    placed = F.transform(F.coalesce("spans", full), lambda s: F.struct((s["begin"] + F.col("begin")).alias("begin"), (s["end"] + F.col("begin")).alias("end")))
    spans = (
        found.join(materialize(partly.union(whole)), ["anchor", "content"])
        .select("row_key", placed.alias("spans"))
        .groupBy("row_key")
        .agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))
    )
    return _cut_out(texts.drop("wanted").join(spans, "row_key", "left"))


def _cut_out(texts: DataFrame) -> DataFrame:
    """Merge the spans of each text and remove them."""
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, digests = [], [], []
            for text, spans, digest in zip(batch.column("text"), batch.column("spans"), batch.column("sha256")):
                merged: list[dict] = []
                for s in spans.as_py() or []:
                    if merged and s["begin"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(s)
                removed.append(merged)
                if (text := text.as_py()) is None:
                    kept.append(None)
                    digests.append(digest.as_py())
                    continue
                begins = [0, *[s["end"] for s in merged]]
                rest = b"".join(text[a:b] for a, b in zip(begins, [*[s["begin"] for s in merged], len(text)]))
                kept.append(rest if merged else None)
                digests.append(hashlib.sha256(rest).hexdigest())
            columns = [pa.array(removed, span), pa.array(kept, pa.binary()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), *columns], names=["doc_id", "n_bytes", "removed", "kept", "kept_sha256"]
            )

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary, kept_sha256 string"
    return texts.select("doc_id", "n_bytes", "text", "spans", "sha256").mapInArrow(cut, schema)


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    result = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return result.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
