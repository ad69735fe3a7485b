"""Score the quality of documents with a sparse ensemble of readable rules.

Training takes labelled documents, reduced to a few statistics of their texts:

1.  A small random forest is grown on the statistics.  Every path from a root
    to a node is a rule, a conjunction of a few comparisons.
2.  A logistic regression with an L1 penalty weighs the rules, and leaves out
    most of them.
3.  The rules that are left are compiled into one Spark column expression, so
    scoring is a projection without Python or model files.

At most ``TRAINING_ROWS`` labelled documents are used for training, chosen by a
hash of their id; all documents are scored on their whole text.

Defined cases: a null or empty text is scored by the same rules, with all
statistics zero; labels that are null or have no document are ignored, and if
ids repeat each row counts; with no labels, or of one kind only, every document
gets the share of good labels (0.5 if there are none); a null id is not held out.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.llm.quality_rules import text_counts
from spendkit.workspace import materialize

TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
L1_PENALTY = 0.002
GOOD_SCORE = 0.7
SEED = 11

STATISTICS = [
    "log_words",
    "chars_per_word",
    "symbols_per_word",
    "stop_word_share",
    "repeated_word_share",
    "repeated_line_share",
    "distinct_word_share",
    "upper_case_share",
]

#: (statistic, whether the value must be above the limit, limit)
Comparison = tuple[str, bool, float]
Rule = tuple[Comparison, ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over text statistics; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [holds(rule).cast("double") * w for rule, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def statistics(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, ``others`` and the statistics of each text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    letters, capitals = F.regexp_count(text, F.lit("[A-Za-z]")), F.regexp_count(text, F.lit("[A-Z]"))
    counted = docs.select(
        "doc_id",
        *others,
        text_counts(F.col("text")).alias("c"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        (capitals / F.greatest(letters, F.lit(1))).alias("upper_case_share"),
    ).select("doc_id", *others, "c.words.*", "c.lines.*", "c.n_symbols", "n_distinct", "upper_case_share")
    share = lambda part, whole: F.col(part) / F.greatest(whole, F.lit(1))
    return counted.select(
        "doc_id",
        *others,
        F.log1p("n_words").alias("log_words"),
        share("word_chars", "n_words").alias("chars_per_word"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_stop_words", "n_words").alias("stop_word_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_distinct", "n_words").alias("distinct_word_share"),
        "upper_case_share",
    )


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [F.col(s) > limit if above else F.col(s) <= limit for s, above, limit in rule])


def tree_rules(tree: str) -> set[Rule]:
    """The paths to all nodes of a tree, from Spark's printed form of it."""
    rules: set[Rule] = set()
    path: list[Comparison] = []
    branches = re.findall(r"(?m)^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.Ee]+)\)", tree)
    for indent, statistic, side, limit in branches:
        depth = len(indent) - len(branches[0][0])
        path = [*path[:depth], (STATISTICS[int(statistic)], side == ">", float(limit))]
        rules.add(tuple(sorted(path)))
    return rules


def train(labelled: DataFrame) -> RuleModel:
    """Learn rules from ``labelled``, statistics with a column ``quality`` of 0 or 1."""
    counts = {int(r["quality"]): r["count"] for r in labelled.groupBy("quality").count().collect()}
    n = sum(counts.values())
    prior = RuleModel(math.log((counts.get(1, 0) + 0.5) / (n - counts.get(1, 0) + 0.5)), {})
    if len(counts) < 2:
        return prior
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(labelCol="quality", numTrees=TREES, maxDepth=DEPTH, seed=SEED, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted(set().union(*[tree_rules(t.toDebugString) for t in forest.trees]))
    if not rules:
        return prior
    held = labelled.select("quality", *[holds(r).cast("double").alias(f"r{k}") for k, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="rules").transform(held)
    lasso = LogisticRegression(featuresCol="rules", labelCol="quality", elasticNetParam=1.0, regParam=L1_PENALTY, standardization=False, maxIter=40).fit(held)
    return RuleModel(float(lasso.intercept), {r: float(w) for r, w in zip(rules, lasso.coefficients) if w})


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def training_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics of at most about ``max_rows`` labelled documents that are not held out."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return materialize(statistics(docs.select("doc_id", "text").join(chosen, "doc_id"), "quality"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 is good)."""
    score = train(training_statistics(docs, labels)).score()
    return statistics(docs).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def quality_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
