"""Keep or reject documents by a table of thresholds on simple text ratios.

Every threshold is a row of ``THRESHOLDS``: a ratio, the least and the most it
may be.  The table is compiled into one projection over the text, so a change
of the rules is a change of the table, and a scan computes each statistic once.

Only built-in column expressions are used.  Repeated windows are counted
inside each row: hashes of all eight-word windows are compared as a set, and
only where some repeat are they sorted to find which words they cover.

Defined cases: a null or empty text has no words and fails; empty lines are no
lines; rows are judged one by one, so repeated rows get equal verdicts; other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED = 30  # per cent of words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are with as be by this "
    "der die das und zu den von mit ist im für auf nicht ein eine sich "
    "le la les et de des un une en du que pour dans est par sur qui "
    "el los las y del que por con para una se no al"
).split()

#: Ratio, least and most value of an acceptable document.
THRESHOLDS = [
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", 0.0, 0.25),
    ("stop_word_share", 0.02, 1.0),
    ("repeated_line_share", 0.0, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _covered_by_repeats(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(windows: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(windows, k)["h"] == x["h"], F.lit(False))
        return F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1))

    begins = F.sort_array(F.transform(_let(by_hash, repeated), lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    grow = lambda s, i: F.struct(
        (s["covered"] + i + WINDOW_WORDS - F.greatest(i, s["end"])).alias("covered"), (i + WINDOW_WORDS).alias("end")
    )
    return F.aggregate(begins, start, grow, lambda s: s["covered"])


def _repeat_words(words: Column) -> Column:
    last = F.size(words) - WINDOW_WORDS
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])
    hashes = F.transform(F.sequence(F.lit(0), last), window)
    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_by_repeats(h)).otherwise(0))
    return F.when(last > 0, count).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules are made of."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    whole = lambda c: c.cast("long")
    of_words = _let(
        words,
        lambda w: F.struct(
            whole(F.size(w)).alias("n_words"),
            whole(F.length(F.array_join(w, ""))).alias("word_chars"),
            whole(_repeat_words(w)).alias("n_repeat_words"),
            whole(F.size(F.filter(w, lambda x: x.isin(STOP_WORDS)))).alias("n_stop_words"),
        ),
    )
    of_lines = _let(
        lines,
        lambda x: F.struct(whole(F.size(x)).alias("n_lines"), whole(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")),
    )
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), whole(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"))


def acceptable(thresholds: list[tuple[str, float, float]] = THRESHOLDS) -> Column:
    """The table of thresholds as one condition over the counts."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    ratios = {
        "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_share": per_word("n_stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    verdict = F.lit(True)
    for name, least, most in thresholds:
        verdict &= ratios[name].between(least, most)
    return verdict


def quality_verdicts(docs: DataFrame, thresholds: list[tuple[str, float, float]] = THRESHOLDS) -> DataFrame:
    """One row per row of ``docs``: the counts, base_failed and kept."""
    counts = docs.select("doc_id", text_counts(F.col("text")).alias("c")).select("doc_id", "c.words.*", "c.lines.*", "c.n_symbols")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counts.select(*columns, failed.alias("base_failed"), (~failed & acceptable(thresholds)).alias("kept"), "n_stop_words", "n_lines")


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
