"""Count the tokens of every document in flat token files.

A token file is nothing but token ids, one after the other, with an
end-of-document id after each document and no index.  Documents are found by
looking for that id:

1.  Spark reads a file of any size in parts, as text whose lines end with the
    id's last byte; no line is longer than a document.  Each part is put together
    again in blocks of bytes, and numpy searches a block for the id.
2.  A block's place in its file is known only once the blocks before it are
    counted.  A block is therefore searched for every way that tokens may lie in
    it, and a running sum of bytes tells which one is right.  An id that is cut by
    a block's start is put together from the bytes on both sides.
3.  Documents do not end with blocks.  A running maximum over the earlier
    blocks of a file tells where the document at a block's start began, and a
    running sum tells its number.

The running figures need one small row per block; places of separators are
joined to them afterwards.

Defined cases: tokens after the last separator are an unfinished document,
reported with ``complete`` false; neighbouring separators enclose a document of
no tokens; an empty file has no documents; spare bytes after the last whole
token are an error.  Tokens of one byte work too, but a file of just the three
that make a byte-order mark (EF BB BF) counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendkit.workspace import materialize

BLOCK_TOKENS = 1 << 20
#: Spark's text reader leaves these bytes out where a file begins with them.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_FOUND = "file string, size long, part long, piece long, n_bytes long, head binary, tail binary, ends array<array<long>>"


def _searched(lines: DataFrame, end_id: int, token_bytes: int, block_tokens: int) -> DataFrame:
    """One row per block: its length, outer bytes, and the places of ``end_id`` for each number of bytes before the first whole token."""
    kind = np.dtype(f"<u{token_bytes}")
    line_end = end_id.to_bytes(token_bytes, "little")[-1:]
    outer = token_bytes - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count()
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("file", "size", "part", "line")))
            for (file, size, part), group in groupby(rows, key=lambda row: row[:3]):
                content = b"".join(piece for row in group for piece in (row[3], line_end))
                found = []
                for begin in range(0, len(content), block_tokens * token_bytes):
                    block = content[begin : begin + block_tokens * token_bytes]
                    ends = [
                        np.flatnonzero(np.frombuffer(block[skip : len(block) - (len(block) - skip) % token_bytes], dtype=kind) == end_id)
                        if len(block) >= skip + token_bytes
                        else []
                        for skip in range(token_bytes)
                    ]
                    found.append((file, size, part, next(numbers), len(block), block[:outer], block[len(block) - min(outer, len(block)) :], ends))
                kinds = [pa.string(), *[pa.int64()] * 4, pa.binary(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
                names = [column.split()[0] for column in _FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(list(v), k) for v, k in zip(zip(*found), kinds)], names=names)

    return lines.mapInArrow(search, _FOUND)


def separator_blocks(spark: SparkSession, path: str, end_id: int, token_bytes: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, block, n_tokens, ends) for every block of the files in folder ``path``.

    ``n_tokens`` counts the tokens that end in the block; ``ends`` are the places
    of the separators among them, in tokens from the file's start.
    """
    end = end_id.to_bytes(token_bytes, "little")
    reader = spark.read.option("recursiveFileLookup", "true").option("encoding", "ISO-8859-1").option("lineSep", end[-1:].decode("latin-1"))
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").cast("binary").alias("line"),
    )
    found = materialize(_searched(lines, end_id, token_bytes, block_tokens))

    in_order = Window.partitionBy("file").orderBy("part", "piece")
    read = F.sum("n_bytes").over(Window.partitionBy("file"))
    # The last line may lack its end in the file, so at most one byte too many was read.
    mark = F.when(read < F.col("size"), F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(b""))
    earlier = F.coalesce(F.sum("n_bytes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tails = [F.coalesce(F.lag("tail", k).over(in_order), F.lit(b"")) for k in range(token_bytes - 1, 0, -1)]
    placed = found.drop("ends").select(
        "file",
        "size",
        "part",
        "piece",
        "n_bytes",
        "head",
        (F.row_number().over(in_order) - 1).cast("long").alias("block"),
        (earlier + F.octet_length(mark)).alias("start"),
        F.concat(mark, *tails).alias("before"),
    )
    whole = lambda at: F.floor(at / token_bytes)
    cut = (F.col("start") % token_bytes).cast("int")
    across = F.concat(F.substring("before", -cut, cut), F.substring("head", F.lit(1), token_bytes - cut))
    stop = F.least(F.col("start") + F.col("n_bytes"), F.col("size"))
    spare = F.raise_error(F.concat("file", F.lit(f" does not hold whole tokens of {token_bytes} bytes"))).cast("long")
    placed = placed.select(
        "file",
        "part",
        "piece",
        "block",
        F.when(F.col("size") % token_bytes != 0, spare).otherwise(whole(stop) - F.when(F.col("block") > 0, whole(F.col("start"))).otherwise(0)).alias("n_tokens"),
        ((token_bytes - cut) % token_bytes).alias("skip"),
        whole(F.col("start") + token_bytes - 1).alias("first"),
        whole(stop).alias("stop"),
        F.when((cut > 0) & (across == F.lit(end)), F.array(whole(F.col("start")))).otherwise(F.array().cast("array<long>")).alias("cut_end"),
    )
    inside = F.filter(F.transform(F.get("ends", F.col("skip")), lambda k: k + F.col("first")), lambda k: k < F.col("stop"))
    joined = found.select("file", "part", "piece", "ends").join(placed, ["file", "part", "piece"])
    return materialize(joined.select("file", "block", "n_tokens", F.concat("cut_end", inside).alias("ends")))


def token_counts(blocks: DataFrame) -> DataFrame:
    """(file, doc_no, start, n_tokens, complete) for every document, from ``separator_blocks``.

    ``doc_no`` counts from 0 in each file; ``n_tokens`` leaves out the separator.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("block"))) == 1
    before = lambda figure: F.coalesce(figure.over(earlier), F.lit(0))
    figures = blocks.select("file", "block", "n_tokens", F.size("ends").alias("n_ends"), F.get("ends", F.size("ends") - 1).alias("last_end"))
    running = figures.select(
        "file",
        "block",
        F.coalesce(F.max("last_end").over(earlier) + 1, F.lit(0)).alias("begun"),
        before(F.sum("n_ends")).alias("docs_before"),
        F.when(last, before(F.sum("n_tokens")) + F.col("n_tokens")).alias("file_end"),
    )
    stitched = blocks.select("file", "block", "ends").join(running, ["file", "block"])
    after = F.coalesce(F.get("ends", F.size("ends") - 1) + 1, F.col("begun"))
    rest = F.when(F.col("file_end") > after, F.array(F.col("file_end"))).otherwise(F.array().cast("array<long>"))
    cut = F.concat("ends", rest)
    docs = F.transform(
        cut,
        lambda end, k: F.struct(
            (F.col("docs_before") + k).alias("doc_no"),
            F.when(k == 0, F.col("begun")).otherwise(F.get(cut, k - 1) + 1).alias("start"),
            end.alias("end"),
            (k < F.size("ends")).alias("complete"),
        ),
    )
    return stitched.select("file", F.explode(docs).alias("d")).select(
        "file", "d.doc_no", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), "d.complete"
    )
