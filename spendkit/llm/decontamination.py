"""Find passages of benchmark items in documents.

A window is ten consecutive words of an item, or the whole of a shorter item.
A document contains a window when the window's words follow each other in it.
The search is a set join on short shingles of up to three words:

1.  One pass over the documents keeps the places of shingles that occur in a
    window.  Everything after works on these places, not on texts.
2.  Shingles are ordered by how often the documents hold them.  A contained
    window has all its shingles in the document, so looking up its rarest one
    finds every occurrence; common word pairs start no search.
3.  Where that shingle stands tells where the window would begin; windows that
    would begin before the document or end after it are dropped.
4.  The others are confirmed when every shingle of the window stands at its
    own place.

Only built-in column expressions and joins are used.  Spark broadcasts the
table of window shingles while it is below the session's threshold for that,
and shuffles the shingles of the documents when it is not.

Defined cases: null or empty texts have no words and contain nothing; items
without words are ignored; items with a null id mark words but are not listed;
rows that repeat an id and a text get equal results; with no items every
document is clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendkit.workspace import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

#: Everything that separates words: ASCII but for digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), lambda w: w != "")


def _shingles(words: Column, width: int) -> Column:
    """All shingles of ``width`` words, in order, as texts."""
    last = F.size(words) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(width)]))


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of the items: window (its text), n_words and width of its shingles."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words")).select(
        "item_id", F.concat_ws(" ", "words").alias("window"), "words", F.size("words").alias("n_words")
    )


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window, n_words, width, place, shingle) of every distinct window."""
    width = F.least("n_words", F.lit(SHINGLE_WORDS))
    parts = F.when(width == 1, _shingles(F.col("words"), 1)).when(width == 2, _shingles(F.col("words"), 2))
    parts = parts.otherwise(_shingles(F.col("words"), SHINGLE_WORDS))
    distinct = windows.dropDuplicates(["window"])
    return distinct.select("window", "n_words", width.alias("width"), F.posexplode(parts).alias("place", "shingle"))


def shingle_places(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, at, shingle) wherever a document holds one of ``shingles``.

    ``text_key`` tells apart the texts of rows that share an id.
    """
    widths = sorted(r.width for r in shingles.select("width").distinct().collect())  # at most SHINGLE_WORDS values
    wanted = materialize(shingles.select("shingle").distinct())  # bounded by the items; Spark broadcasts it by its written size
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    found = [
        words.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode(_shingles(F.col("words"), w)).alias("at", "shingle"))
        .join(wanted, "shingle")
        .withColumn("width", F.lit(w))
        for w in widths or [SHINGLE_WORDS]
    ]
    places = found[0]
    for more in found[1:]:
        places = places.union(more)
    return places


def window_occurrences(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """(doc_id, text_key, begin, window, n_words) for every confirmed occurrence of a window."""
    frequency = places.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        shingles.join(frequency, "shingle")
        .groupBy("window")
        .agg(F.min_by(F.struct("shingle", "place", F.col("n_words").alias("length")), F.struct("n", "shingle", "place")).alias("r"), F.count("*").alias("present"))
        .select("window", "present", F.col("r.shingle").alias("shingle"), F.col("r.place").alias("place"), F.col("r.length").alias("length"))
        .where(F.col("present") == F.col("length") - F.least("length", F.lit(SHINGLE_WORDS)) + 1)
    )
    # At most one row per window.  Written first, its size is known: Spark broadcasts it while it is
    # small, and otherwise can split the join where one shingle holds many of the places.
    rarest = materialize(rarest)
    key = ["doc_id", "text_key"]
    begins = (
        places.join(rarest, "shingle")
        .withColumn("begin", F.col("at") - F.col("place"))
        .where((F.col("begin") >= 0) & (F.col("begin") + F.col("length") <= F.col("n_words")))
        .select(*key, "begin", "window", "length")
        .distinct()
    )
    needed = begins.join(shingles.select("window", "place", "shingle"), "window").select(
        *[F.col(k).alias(f"_{k}") for k in key], "begin", "window", "length", "shingle", (F.col("begin") + F.col("place")).alias("at")
    )
    there = places.select(*key, "at", "shingle").distinct()
    matched = needed.join(
        there, (F.col("_doc_id").eqNullSafe(F.col("doc_id"))) & (F.col("_text_key") == F.col("text_key")) & (needed["at"] == there["at"]) & (needed["shingle"] == there["shingle"])
    )
    return (
        matched.groupBy(*key, "begin", "window", "length")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") == F.col("length") - F.least("length", F.lit(SHINGLE_WORDS)) + 1)
        .select(*key, "begin", "window", F.col("length").alias("n_words"))
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_words, n_hit, n_items, item_ids, contaminated.

    ``text_key`` is a hash of the text, ``n_hit`` counts the words inside any occurrence of a window, ``item_ids``
    lists the items whose windows occur, sorted as texts.
    """
    windows = materialize(item_windows(items))
    shingles = materialize(window_shingles(windows))
    places = materialize(shingle_places(docs, shingles))
    found = materialize(window_occurrences(places, shingles))

    key = ["doc_id", "text_key"]
    spans = found.groupBy(*key, "begin").agg(F.max(F.col("begin") + F.col("n_words")).alias("end"))
    before = Window.partitionBy(*key).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    of_window = windows.select("window", F.col("item_id").cast("string").alias("item")).distinct()
    listed = (
        found.select(*key, "window")
        .distinct()
        .join(of_window, "window")
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    )
    report = hits.join(listed, (hits["doc_id"].eqNullSafe(listed["doc_id"])) & (hits["text_key"] == listed["text_key"])).select(
        hits["doc_id"].alias("_doc_id"), hits["text_key"].alias("_text_key"), "n_hit", "item_ids"
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), n_words.cast("long").alias("n_words"))
    joined = counted.join(report, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), "left")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, with a digest of which items."""
    found = contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
