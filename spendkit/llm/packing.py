"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut into pieces that fit a sequence.  Pieces are
dealt at random into groups of bounded size, and each group is packed on its
own: best fit in order of length first, then a local search that moves single
pieces, swaps one for one or two for one between underfull sequences.  Every
step raises the sum of squared fills, so the emptiest sequences drain into the
others until they are gone.  A group wastes at most a sequence or so beyond
its optimum, whatever the size of the corpus.

Defined cases: a null text is an empty document; every document ends with the
end token, so an empty one is a piece of one token; repeated rows are packed
as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.llm.tokens import default_tokenizer_path, encoder
from spendkit.workspace import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 20_000
#: Pieces of the sequence to be emptied that are tried in pairs.
PAIRED_PIECES = 12


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the packed ids.

    A document of more than ``capacity`` tokens is cut so that only its first
    piece may be shorter.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                if sys.byteorder == "big":
                    ids.byteswap()
                packed, n = ids.tobytes(), len(ids)
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = packed[4 * a : 4 * b]
                    source.append(i)
                    rows.append((k, a, b - a, zlib.crc32(part), *[part] * with_ids))
            columns = list(zip(*rows)) or [[]] * (4 + with_ids)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence, each put where it leaves the least room, longest first."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left = room - lengths[i]
        if left:
            with_room[left].append(b)
            rooms |= 1 << left
    return bins


def drain(lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty underfull sequences by moves and swaps that raise the sum of squared fills.

    Works from the emptiest sequence up.  From it, one or two pieces go to a
    sequence that they fill further, in exchange for nothing or for one smaller
    piece.  Such a step only ever takes tokens from the emptier sequence.
    """
    size = np.asarray(lengths, dtype=np.int64)
    home = np.empty(len(lengths), dtype=np.int64)
    for b, members in enumerate(bins):
        home[members] = b
    fill = np.asarray([size[members].sum() for members in bins], dtype=np.int64)
    fewest = -(-int(size.sum()) // capacity)
    used = int((fill > 0).sum())
    stuck = fill >= capacity
    here = np.flatnonzero(~stuck[home])  # pieces of underfull sequences
    while used > fewest:
        open_bins = np.flatnonzero(~stuck & (fill > 0))
        if len(open_bins) < 2:
            break
        a = int(open_bins[np.argmin(fill[open_bins])])
        mine = here[home[here] == a]
        others = here[(home[here] != a) & (fill[home[here]] < capacity)]
        targets = np.flatnonzero((fill >= fill[a]) & (fill < capacity))
        targets = targets[targets != a]
        best = None  # (tokens gained by the fuller sequence, pieces given, sequence, piece taken)
        longest = mine[np.argsort(-size[mine], kind="stable")]
        gives = [(i,) for i in longest] + list(combinations(longest[:PAIRED_PIECES], 2))
        for give in gives:
            total = int(size[list(give)].sum())
            fits = targets[capacity - fill[targets] >= total]
            if len(fits):
                best = (total, give, int(fits[np.argmax(fill[fits])]), None)
                break
            gain = total - size[others]
            good = (gain > 0) & (gain <= capacity - fill[home[others]]) & (fill[home[others]] >= fill[a])
            if good.any():
                k = int(np.argmax(np.where(good, gain, 0)))
                if best is None or gain[k] > best[0]:
                    best = (int(gain[k]), give, int(home[others[k]]), int(others[k]))
        if best is None:
            stuck[a] = True
            continue
        gain, give, b, taken = best
        home[list(give)] = b
        if taken is not None:
            home[taken] = a
        fill[b] += gain
        fill[a] -= gain
        used -= fill[a] == 0
    packed: dict[int, list[int]] = {}
    for i, b in enumerate(home.tolist()):
        packed.setdefault(b, []).append(i)
    return list(packed.values())


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (a written table) of 1 to ``capacity`` tokens.

    All columns are kept.  Groups hold about ``group_pieces`` pieces each, dealt
    by row number, so copies and repeated ids spread evenly.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        sequence, offset = np.empty(len(group), dtype=np.int64), np.empty(len(group), dtype=np.int64)
        for number, members in enumerate(drain(lengths, best_fit(lengths, capacity), capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = (int(key[0]) << 32) + number, at
                at += lengths[i]
        return group.drop(columns="_group").assign(sequence_id=sequence, offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize ``docs`` once and place every piece in a sequence."""
    return pack(materialize(token_pieces(docs, tokenizer_path or default_tokenizer_path())))


def packing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
