"""Remove passages of 20 words or more that a corpus holds earlier already.

The first occurrence of a passage stays: the one in the document with the
smallest id, and there the first.  Repeats are found from fixed blocks:

1.  Every document is cut into reference blocks of ten words that do not
    overlap.  Wherever a passage of 20 words lies, it covers a whole block.
2.  The blocks are probed with every ten-word window of every document.  A hit
    is a window that equals a block found elsewhere; both places are marked.
3.  Hits are extended: of the 20-word windows that cover a marked place, each is
    looked up among those of all other hits, and all but its first occurrence
    go.  Neighbouring ones join to the longest exact repeats.

Windows travel as hashes, packed by range of hash into a few large rows a task.
A task sends each different window once and settles repeats among its own
documents itself, so a passage that a third of the corpus shares reaches the
task of its range once per sending task.

Defined cases: null texts have no words; texts of fewer than 20 words keep all;
rows that share an id are taken in the order of a hash of their texts, and
fully equal rows count as one and get the same result; rows without an id come
last; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.llm.shingles import shingle_hashes
from spendkit.workspace import materialize

BLOCK = 10
WINDOW = 2 * BLOCK
#: Words whose windows are hashed, and packed, at a time.
HASHED_WORDS = 400_000
PACKED_WORDS = 1_000_000
#: Bytes of a hash that find candidates; chance hits among them do no harm.
PROBE_BYTES = 4

_MIX = np.uint64(0x9FB21C651E98DF25)
_LAST_ID = (1 << 63) - 1


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of whole numbers, all first bytes before all second ones, which compresses well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def _words(text: str | bytes | None) -> list[bytes]:
    """Words of a text, or of one that ``_squeezed`` has compressed."""
    if isinstance(text, bytes):
        return zstandard.ZstdDecompressor().decompress(text).split()
    return text.encode("utf-8", "surrogatepass").split() if text else []


def _squeezed(docs: DataFrame) -> DataFrame:
    """id, text_key and the compressed text of each document, for shuffles."""

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeezer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [squeezer.compress(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(texts, pa.binary())], names=["id", "text_key", "text"])

    long = docs.where(F.octet_length("text") >= 2 * WINDOW - 1).select("id", "text_key", F.col("text").cast("binary").alias("text"))
    return long.mapInArrow(squeeze, "id long, text_key long, text binary")


_PLACES = "range int, ids binary, texts binary, counts binary, steps binary"


def _places(ids: np.ndarray, texts: np.ndarray, document: np.ndarray, place: np.ndarray) -> dict[str, bytes]:
    """Places in documents, ordered by both: ids and text keys of the documents, how many places in each and the steps between them."""
    first = np.flatnonzero(np.diff(document, prepend=-1))
    steps = np.diff(place, prepend=0)
    steps[first] = place[first]
    counts = np.diff(first, append=len(document))
    return {"ids": packed(ids[document[first]], 8), "texts": packed(texts[document[first]], 8), "counts": packed(counts, 4), "steps": packed(steps, 4)}


def _unplaced(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place in a row: its document's id and text key, and the place."""
    counts, total = unpacked(row.counts, 4), np.cumsum(unpacked(row.steps, 4))
    before = np.concatenate(([0], total[np.cumsum(counts)[:-1] - 1]))
    return np.repeat(unpacked(row.ids, 8), counts), np.repeat(unpacked(row.texts, 8), counts), total - np.repeat(before, counts)


def _returned(ids: np.ndarray, texts: np.ndarray, place: np.ndarray, ranges: int) -> pd.DataFrame:
    """Different places, packed by range of text key."""
    order = np.lexsort((place, texts, ids))
    ids, texts, place = ids[order], texts[order], place[order]
    moved = np.concatenate(([True], (np.diff(ids) != 0) | (np.diff(texts) != 0)))[: len(ids)]
    new = moved | (np.diff(place, prepend=-1) != 0)
    ids, texts, place, document = ids[new], texts[new], place[new], np.cumsum(moved)[new] - 1
    heads = np.flatnonzero(np.diff(document, prepend=-1))
    rows = [{"range": number, **_places(ids[heads], texts[heads], document[at], place[at])} for number, at in _by_range(texts % ranges)]
    return pd.DataFrame(rows, columns=["range", "ids", "texts", "counts", "steps"])


def _by_document(returned: DataFrame, name: str) -> DataFrame:
    """(id, text_key, places in a column ``name``), a row per document."""

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids, texts, place = (np.concatenate(x) for x in zip(*map(_unplaced, rows.itertuples())))
        order = np.lexsort((texts, ids))
        ids, texts, place = ids[order], texts[order], place[order]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(ids) != 0) | (np.diff(texts) != 0))))
        return pd.DataFrame({"id": ids[first], "text_key": texts[first], name: pd.Series(np.split(place, first[1:]), dtype=object)})

    return returned.groupBy("range").applyInPandas(gather, f"id long, text_key long, {name} array<int>")


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.binary()) for c in columns.split(", ")])


def _gram_hashes(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Hashes of the ten-word windows of each text."""
    out, block, held = [], [], 0
    for i, words in enumerate(texts):
        block.append(words)
        held += len(words)
        if held >= HASHED_WORDS or i + 1 == len(texts):
            hashes, starts = shingle_hashes(block, BLOCK)
            out += np.split(hashes, starts[1:])
            block, held = [], 0
    return out


def _blocks_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], list[list[bytes]]]]:
    """Rows with at least a window of words, and their words, some million words at a time."""
    rows, texts, held = [], [], 0
    for batch in batches:
        others = batch.select([c for c in batch.schema.names if c != "text"]).to_pylist()
        for row, text in zip(others, batch.column("text")):
            words = _words(text.as_py())
            if len(words) >= WINDOW:
                rows.append(row)
                texts.append(words)
                held += len(words)
            if held >= PACKED_WORDS:
                yield rows, texts
                rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def _by_range(ranges: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each range that occurs and the positions of its members, in order."""
    order = np.argsort(ranges, kind="stable")
    first = np.flatnonzero(np.diff(ranges[order], prepend=-1))
    for members in np.split(order, first[1:]) if len(order) else []:
        yield int(ranges[members[0]]), members


def _probes(docs: DataFrame, ranges: int) -> DataFrame:
    """Every ten-word window by range of hash; the lowest bit of a hash is 0 where the window is a reference block.

    Rows without hashes hold places that are hits already.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _blocks_of_rows(batches):
            times = Counter(r["text_key"] for r in rows)
            once = {r["text_key"]: i for i, r in enumerate(rows)}
            keys, grams = np.array(list(once)), _gram_hashes([texts[i] for i in once.values()])
            n = np.array([len(g) for g in grams])
            document = np.repeat(np.arange(len(n)), n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hashes = (np.concatenate(grams) | np.uint64(1)) - (place % BLOCK == 0).astype(np.uint64)
            order = np.argsort(hashes)
            new = np.diff(hashes[order] >> np.uint64(1), prepend=~hashes[order[:1]] >> np.uint64(1)) != 0
            sent = np.sort(order[new])
            alone = new & np.append(new[1:], True)
            repeated = np.array([times[k] > 1 for k in keys.tolist()])[document]
            repeated[order[~alone]] = True
            settled = np.flatnonzero(repeated)
            out, none = [], np.zeros(len(keys), np.int64)
            of_range = ((hashes[sent] >> np.uint64(8 * PROBE_BYTES)) % np.uint64(ranges)).astype(np.int64)
            for number, members in _by_range(of_range):
                at = sent[members]
                out.append({"range": number, "hashes": packed(hashes[at].view(np.int64), PROBE_BYTES), **_places(none, keys, document[at], place[at])})
            for number, members in _by_range(keys[document[settled]] % ranges):
                at = settled[members]
                out.append({"range": number, **_places(none, keys, document[at], place[at])})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = _arrow_schema(f"{_PLACES}, hashes binary")
    return docs.select("text_key", "text").mapInArrow(probe, f"{_PLACES}, hashes binary")


def _hits(probes: DataFrame, ranges: int) -> DataFrame:
    """(text_key, hits): places of windows that equal a reference block elsewhere, or are such a block."""

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        ids, texts, places = (np.concatenate(x) for x in zip(*map(_unplaced, rows.itertuples())))
        sizes = [int(unpacked(c, 4).sum()) for c in rows["counts"]]
        hit = np.repeat([h is None for h in rows["hashes"]], sizes)
        hashes = np.concatenate([np.zeros(n, np.int64) if h is None else unpacked(h, PROBE_BYTES) for h, n in zip(rows["hashes"], sizes)])
        open_ = np.flatnonzero(~hit)
        order = open_[np.argsort(hashes[open_])]
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate(([True], ranked[1:] >> 1 != ranked[:-1] >> 1))) if len(order) else order
        times = np.diff(first, append=len(order))
        hit[order] = np.repeat((times > 1) & (ranked[first] & 1 == 0), times)
        return _returned(ids[hit], texts[hit], places[hit], ranges)

    return _by_document(probes.groupBy("range").applyInPandas(meet, _PLACES), "hits").drop("id")


def _extended(marked: DataFrame, ranges: int) -> DataFrame:
    """The 20-word windows that cover a hit, by range of hash; rows without hashes hold later occurrences."""
    schema = _arrow_schema(f"{_PLACES}, low binary, high binary")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _blocks_of_rows(batches):
            once = {(r["id"], r["text_key"]): i for i, r in enumerate(rows)}
            in_order = [once[k] for k in sorted(once)]
            rows, texts = [rows[i] for i in in_order], [texts[i] for i in in_order]
            low, high, document, place = [], [], [], []
            for i, (row, grams) in enumerate(zip(rows, _gram_hashes(texts))):
                n = len(grams) - BLOCK
                edges = np.zeros(n + 1, dtype=np.int64)
                hits = np.array(row["hits"])
                hits = hits[hits < len(grams)]
                np.add.at(edges, np.clip(hits - BLOCK, 0, n), 1)
                np.add.at(edges, np.clip(hits + 1, 0, n), -1)
                at = np.flatnonzero(np.cumsum(edges)[:n])
                a, b = grams[at], grams[at + BLOCK]
                low.append(a * _MIX + b)
                high.append((a ^ (b * _MIX)) >> np.uint64(32))
                document.append(np.full(len(at), i))
                place.append(at)
            low, high, document, place = (np.concatenate(x) for x in (low, high, document, place))
            if not len(low):
                continue
            order = np.lexsort((high, low))
            new = np.concatenate(([True], (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)))
            sent, later = np.sort(order[new]), np.sort(order[~new])
            ids, keys = np.array([r["id"] for r in rows]), np.array([r["text_key"] for r in rows])
            out = []
            for number, members in _by_range((low[sent] % np.uint64(ranges)).astype(np.int64)):
                at = sent[members]
                hashes = {"low": packed(low[at].view(np.int64), 8), "high": packed(high[at].view(np.int64), 4)}
                out.append({"range": number, **hashes, **_places(ids, keys, document[at], place[at])})
            if len(later):
                out.append({"range": int(keys[0] % ranges), **_places(ids, keys, document[later], place[later])})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return marked.mapInArrow(extend, f"{_PLACES}, low binary, high binary")


def _later_occurrences(windows: DataFrame, ranges: int) -> DataFrame:
    """(id, text_key, windows): begins of windows that occur earlier as well."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, texts, place = (np.concatenate(x) for x in zip(*map(_unplaced, rows.itertuples())))
        sizes = [int(unpacked(c, 4).sum()) for c in rows["counts"]]
        later = np.repeat([h is None for h in rows["low"]], sizes)
        low = np.concatenate([np.zeros(n, np.int64) if h is None else unpacked(h, 8) for h, n in zip(rows["low"], sizes)])
        high = np.concatenate([np.zeros(n, np.int64) if h is None else unpacked(h, 4) for h, n in zip(rows["high"], sizes)])
        open_ = np.flatnonzero(~later)
        order = open_[np.lexsort((place[open_], texts[open_], ids[open_], high[open_], low[open_]))]
        if len(order):
            first = np.flatnonzero(np.concatenate(([True], (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0))))
            kept = np.repeat(order[first], np.diff(first, append=len(order)))
            later[order] = (ids[order] != ids[kept]) | (texts[order] != texts[kept]) | (place[order] != place[kept])
        return _returned(ids[later], texts[later], place[later], ranges)

    return _by_document(windows.groupBy("range").applyInPandas(compare, _PLACES), "windows")


def _kept(texts: DataFrame) -> DataFrame:
    """Cut the windows of each text out: id, text_key, n_words, removed, kept, kept_sha256, a row per row."""
    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept, digests = [], [], [], []
            for text, windows in zip(batch.column("text"), batch.column("windows")):
                words = _words(text.as_py())
                begin = np.sort(np.array(windows.as_py() or [], dtype=np.int64))
                breaks = np.flatnonzero(np.diff(begin) > WINDOW) + 1
                runs = [(int(x[0]), int(x[-1]) + WINDOW) for x in np.split(begin, breaks)] if len(begin) else []
                edges = [0, *[e for run in runs for e in run], len(words)]
                rest = b" ".join([w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]])
                counts.append(len(words))
                removed.append([{"begin": a, "end": b} for a, b in runs])
                kept.append(rest.decode("utf-8", "replace") if runs else None)
                digests.append(hashlib.sha256(rest).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), *columns], names=["id", "text_key", "n_words", "removed", "kept", "kept_sha256"]
            )

    schema = "id long, text_key long, n_words long, removed array<struct<begin:long,end:long>>, kept string, kept_sha256 string"
    return texts.select("id", "text_key", "text", "windows").mapInArrow(cut, schema)


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id (a whole number), n_words, removed (spans of words), kept and kept_sha256.

    ``kept`` holds the remaining words, joined by single spaces; it is null where nothing is removed.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    hits = _hits(_probes(keyed.where("text is not null"), ranges), ranges)
    marked = materialize(_squeezed(keyed).join(hits, "text_key"))
    later = materialize(_later_occurrences(_extended(marked, ranges), ranges))
    cut = _kept(marked.join(later, ["id", "text_key"]))
    whole = _kept(keyed.withColumn("windows", F.lit(None).cast("array<int>"))).join(later, ["id", "text_key"], "left_anti")
    doc_id = F.when(F.col("id") != _LAST_ID, F.col("id")).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return cut.union(whole).select(doc_id, "n_words", "removed", "kept", "kept_sha256")


def copied_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is copied from earlier text, and a digest of what remains."""
    result = remove_copied_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return result.select("doc_id", "n_words", n_removed.alias("n_removed"), "kept_sha256")
