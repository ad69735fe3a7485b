"""Find near-duplicate documents by the overlap of their word shingles.

Two documents are linked when the sets of their distinct five-word shingles
have a Jaccard similarity of 0.75 or more; linked documents form components.

How the links are found:

1.  Documents with the same words are one numbered class, which one of its texts
    stands for; everything below works on classes.
2.  Each class has a MinHash signature of 32 coordinates.  A class is posted
    under each of its coordinate values.  Linked classes agree on 24 of 32 on
    average and on fewer than 11 in one case in a million, so 11 agreements
    make a candidate.
3.  Values that nobody shares cannot agree.  Of the others, a class skips its
    ten most common ones: a pair that agrees 11 times still meets in a rarer
    value.  Lists of very common passages are so never merged, and classes
    with fewer than 11 shared values drop out at once.
4.  Shingles that a class has for itself can match nothing.  A class with more
    than a quarter of them drops out, and a pair whose shared shingles could not
    reach the similarity is no candidate.
5.  Every list first proposes a few leaders, to which its members are compared.
    Members of one component need no further comparison, so a group of
    thousands of near copies costs a few comparisons each.  When leaders find
    little more, all pairs left between different components are compared, but
    for those whose parity sketches show too many differing shingles.
6.  Every candidate is confirmed on the full sets of shingles.

Defined cases: text without words, or null, is linked with nothing; rows that
share a doc_id are linked each by its own text, and count as one document in a
component; rows without a doc_id are
linked with nothing and kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.llm.shingles import SHINGLE_WORDS, lower_words, shingle_hashes
from spendkit.workspace import materialize

COORDINATES = 32
AGREEING = 11
MIN_SIMILARITY = 75  # per cent
LEADERS = 4
#: Leaders are drawn anew while at least this share of the comparisons finds a link.
WORTHWHILE = 0.05
MEMBER = ("id", "n_shingles", "n_shared", "component")
SKETCH_BITS = 1024
#: Words hashed at a time.
BLOCK_WORDS = 400_000

_MULTIPLIERS = np.random.default_rng(20240229).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(texts: list[str | None]) -> tuple[list[int], list[bytes | None], list[bytes | None]]:
    """For each text: its number of distinct shingles, a key of its words and its packed signature."""
    import xxhash

    sizes, keys, signed = [0] * len(texts), [None] * len(texts), [None] * len(texts)
    block: list[tuple[int, list[bytes]]] = []

    def flush() -> None:
        hashes, starts = shingle_hashes([words for _, words in block])
        lows = np.empty((COORDINATES, len(block)), dtype=np.uint32)
        for c, m in enumerate(_MULTIPLIERS):
            lows[c] = np.minimum.reduceat((hashes * m) >> np.uint64(32), starts)
        for k, (i, _) in enumerate(block):
            part = hashes[starts[k] : starts[k + 1] if k + 1 < len(starts) else None]
            sizes[i] = len(np.unique(part))
            signed[i] = lows[:, k].tobytes()
        block.clear()

    held = 0
    for i, text in enumerate(texts):
        if words := lower_words(text):
            keys[i] = xxhash.xxh3_128_digest(b" ".join(words))
            block.append((i, words))
            held += len(words)
        if held >= BLOCK_WORDS:
            flush()
            held = 0
    if block:
        flush()
    return sizes, keys, signed


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_shingles, words_key and the signature as an array of coordinate values."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signed = _signatures(batch.column("text").to_pylist())
            values = [None if x is None else np.frombuffer(x, np.uint32).astype(np.int64) for x in signed]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(values, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "n_shingles", "words_key", "signature"],
            )

    schema = f"doc_id {id_type}, text_key long, n_shingles long, words_key binary, signature array<long>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, schema)


def postings(classes: DataFrame) -> DataFrame:
    """(value, id, n_shingles) for the shared coordinate values that a class is compared by.

    ``value`` holds the coordinate in its upper half.  Classes with fewer than
    ``AGREEING`` shared values have none; of the others' values, the most common
    ``AGREEING - 1`` are skipped.
    """
    posted = classes.select("id", "n_shingles", F.posexplode("signature").alias("c", "v")).select(
        "id", "n_shingles", (F.shiftleft(F.col("c").cast("long"), 32) + F.col("v")).alias("value")
    )
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    by_class = (
        posted.join(shared, "value")
        .groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
        .where(F.size("values") >= AGREEING)
        .withColumn("weight", F.aggregate("values", F.lit(0).cast("long"), lambda s, x: s + x["n"]))
    )
    kept = F.slice("values", 1, F.size("values") - (AGREEING - 1))
    return by_class.select("id", "n_shingles", "weight", F.explode(kept["value"]).alias("value"))


def _can_link(x: str, y: str) -> Column:
    """Whether two classes could be similar enough, were all shingles that either shares with anyone common to both."""
    size = lambda c: F.col(f"{c}n_shingles")
    common = F.least(F.col(f"{x}n_shared"), F.col(f"{y}n_shared"))
    return 100 * common >= MIN_SIMILARITY * (size(x) + size(y) - common)


def with_shared(posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``n_shared``, how many of a class's shingles occur in another class, and drop classes that share too few.

    Edited copies keep shingles of their own, which no partner can match.  This
    bound spares the comparison of all heavily edited copies with each other.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("id"), batch.column("text")):
                found = np.unique(shingle_hashes([lower_words(text.as_py())])[0]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(found), batch.schema.field("id").type), pa.array(found)], names=["id", "shingle"])

    each = texts.mapInArrow(hashes, f"id {texts.schema['id'].dataType.simpleString()}, shingle long")
    own = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("n_own"))
    shared = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    return posts.join(own, "id", "left").withColumn("n_shared", shared).drop("n_own").where(100 * F.col("n_shared") >= MIN_SIMILARITY * F.col("n_shingles"))


def parity_sketches(texts: DataFrame) -> DataFrame:
    """(id, sketch): for each of ``SKETCH_BITS`` ranges of hashes, whether an odd number of a text's shingles falls in it.

    Each shingle that only one of two texts has changes one bit, so the bits in
    which their sketches differ never outnumber the shingles in which they differ.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                hashes = np.unique(shingle_hashes([lower_words(text.as_py())])[0])
                odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
                rows.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.int64()))], names=["id", "sketch"])

    return texts.select("id", "text").mapInArrow(sketch, f"id {texts.schema['id'].dataType.simpleString()}, sketch array<long>")


def _few_differences(x: str, y: str) -> Column:
    """Whether two classes' sketches differ in so few bits that their sets could be similar enough."""
    bits = [F.bit_count(F.col(f"{x}sketch")[k].bitwiseXOR(F.col(f"{y}sketch")[k])) for k in range(SKETCH_BITS // 64)]
    return (100 + MIN_SIMILARITY) * reduce(Column.__add__, bits) <= (100 - MIN_SIMILARITY) * (F.col(f"{x}n_shingles") + F.col(f"{y}n_shingles"))


def _leader_pairs(posts: DataFrame, round_no: int) -> DataFrame:
    """Pairs of a class with the leaders of its lists.

    A class is compared with the ``LEADERS`` that it meets in most lists.  The
    first leader of a list is the member whose values are the most shared,
    which is the one closest to what a group of near copies has in common; the
    others are drawn by hash, anew in each round.
    """
    orders = [F.struct(-F.col("weight") if not round_no else F.xxhash64("id", F.lit(-round_no)), *MEMBER)]
    orders += [F.struct(F.xxhash64("id", F.lit(round_no * LEADERS + k)), *MEMBER) for k in range(1, LEADERS)]
    leaders = posts.groupBy("value").agg(*[F.min(x).alias(f"leader{k}") for k, x in enumerate(orders)])
    each = F.explode(F.array(*[F.struct(*[F.col(f"leader{k}")[c].alias(c) for c in MEMBER]) for k in range(LEADERS)]))
    to = leaders.select("value", each.alias("leader"))
    met = (
        posts.join(to, "value")
        .where((F.col("component") != F.col("leader.component")) & _can_link("", "leader."))
        .groupBy("id", F.col("leader.id").alias("leader"))
        .agg(F.count("*").alias("n"))
    )
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("n", "leader")), asc=False), 1, LEADERS)
    chosen = met.groupBy("id").agg(nearest.alias("leaders")).select("id", F.explode("leaders.leader").alias("leader"))
    return chosen.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _other_pairs(posts: DataFrame, lists: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of classes that share a list but not a component, and whose sketches allow a link.

    Members outside a list's largest component are compared with all members,
    so the largest component is never joined with itself.  A pair comes out of
    the first list that both are in, and of no other.
    """
    held = posts.groupBy("id").agg(F.collect_list("value").alias("values"))
    main = posts.join(lists.select("value", "main"), "value").join(sketches.join(held, "id"), "id")
    x = main.where("component != main").select("value", *[F.col(c).alias(f"x_{c}") for c in (*MEMBER, "sketch", "values")])
    first = F.array_min(F.array_intersect("x_values", "values")) == F.col("value")
    once = (F.col("component") == F.col("main")) | (F.col("x_id") < F.col("id"))
    return (
        x.join(main, "value")
        .where((F.col("x_component") != F.col("component")) & once & _can_link("x_", "") & _few_differences("x_", "") & first)
        .select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that agree on enough coordinates and whose full shingle sets are similar enough."""

    def side(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.select(F.col("id").alias(name), F.col(column).alias(f"{column}_{name}"))

    agreeing = F.size(F.filter(F.arrays_zip("signature_a", "signature_b"), lambda p: p["signature_a"] == p["signature_b"]))
    likely = (
        pairs.join(side(signed, "a", "signature"), "a")
        .join(side(signed, "b", "signature"), "b")
        .where(agreeing >= AGREEING)
        .select("a", "b")
    )
    both = likely.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")

    def shingles(text: str) -> set:
        words = lower_words(text)
        return set(zip(*[words[k:] for k in range(SHINGLE_WORDS)])) or {tuple(words)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, set())
        for batch in batches:
            good = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                a, b = a.as_py(), b.as_py()
                if last[0] != b:
                    last = (b, shingles(b))
                ours = shingles(a)
                common = len(ours & last[1])
                good.append(100 * common >= MIN_SIMILARITY * (len(ours) + len(last[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.schema)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches over ``links`` (a, b).

    Repeats two steps until nothing changes: each id's larger neighbours, then
    its smaller ones, are tied to the smallest id next to it.
    """

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        seen = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges
        low = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        near = seen.join(low, "a")
        tied = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else near.select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")
        )
        return tied.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = state(edges)
    while before[0]:
        edges = materialize(tie(tie(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key (a hash of its text), n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that the document reaches over
    links, itself included; only the document with that id is kept.
    """
    signed = materialize(signatures(docs))
    known = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(
        known.groupBy("words_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .select(F.monotonically_increasing_id().alias("id"), "words_key", "first.*", "n_shingles", "signature")
    )
    posts = materialize(postings(classes))
    members = posts.select("id").distinct()
    signature_of = materialize(classes.join(members, "id", "left_semi").select("id", "signature", "words_key"))
    chosen = classes.join(members, "id", "left_semi").select("id", "doc_id", "text_key")
    texts = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").join(chosen, ["doc_id", "text_key"]).select("id", "text").dropDuplicates(["id"])
    )

    posts = materialize(with_shared(posts, texts))

    links: list[DataFrame] = []
    linked = members.limit(0).select("id", F.col("id").alias("component"))
    round_no, in_full = 0, False
    while not in_full:
        labelled = posts.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
        by_component = labelled.groupBy("value", "component").agg(F.count("*").alias("n"))
        lists = by_component.groupBy("value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
        lists = materialize(lists.where("components > 1").select("value", "main"))
        labelled = labelled.join(lists.select("value"), "value", "left_semi")
        pairs = materialize(_leader_pairs(labelled, round_no))
        confirmed = materialize(_confirmed(pairs, signature_of, texts))
        found = confirmed.count()
        in_full = found < WORTHWHILE * pairs.count() or not found
        links.append(confirmed)
        if in_full:
            links.append(materialize(_confirmed(_other_pairs(labelled, lists, parity_sketches(texts)), signature_of, texts)))
        linked = components(reduce(DataFrame.union, links))
        round_no += 1

    smallest = classes.join(linked, "id", "left").select("words_key", "doc_id", F.coalesce("component", "id").alias("component"))
    of_component = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = smallest.join(of_component, "component").select("words_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(of_class, "words_key", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")
