"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, as
``(spark, docs, sf_dir)``, and returns those that it keeps, with the same
columns; the last returns the places of all documents in training sequences.
``run`` writes every stage's result to the shared work folder and reads it
again, so a lost executor never repeats an earlier stage.

Defined cases: a null text counts as an empty one; empty tables pass through all
stages; rows that share a doc_id are judged each by its own text, and fully equal
rows are near-duplicates of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.llm.decontamination import contamination
from spendkit.llm.near_duplicates import near_duplicates
from spendkit.llm.packing import pack_documents
from spendkit.llm.quality_model import GOOD_SCORE, statistics, train, training_statistics
from spendkit.llm.secret_scan import masked, secrets
from spendkit.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, rejects.

    Without labels of both kinds there is nothing to tell good from bad by, and all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train(training_statistics(docs, labels))
    if not model.weights:
        return docs
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))
    return statistics(whole, "_document").where(model.score() >= GOOD_SCORE).select("_document.*")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are not those of a row of ``found`` (doc_id, text_key)."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    return docs.join(found, same, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each repeated row."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept"))).dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark`` items."""
    return _without(docs, contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    found = secrets(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    clean = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(masked(docs["text"], F.col("_spans")))
    return docs.join(found, same, "left").withColumn("text", clean).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
