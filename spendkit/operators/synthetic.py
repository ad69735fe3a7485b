"""Synthetic transaction tables, generated as distributed jobs from a table of runs.

A run row (run_id, profile, as_of, n_rows, seed) expands into ``n_rows``
numbered rows.  Rows are first produced as chunks of at most ``CHUNK_ROWS``
numbers, the chunks are spread over the cluster, and only then expanded, so
a ten-million-row run is generated by many tasks, not one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendkit.functions.draws import uniform_int, uuid4
from spendkit.schema import AMOUNT_TYPE, PAYMENTS_COLUMNS

CHUNK_ROWS = 100_000
SECONDS_PER_DAY = 86_400


def numbered_rows(runs: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per (run, seq) for seq in [0, n_rows), generated in parallel chunks."""
    spark = runs.sparkSession
    chunks = runs.where(F.col("n_rows") > 0).withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_rows") - 1) / chunk_rows).cast("long"))),
    )
    # An explicit partition count: chunk rows are tiny, and adaptive execution would
    # otherwise merge them into one task before they expand.
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    spread = chunks.repartition(parts, "run_id", "_chunk")
    lo = F.col("_chunk") * chunk_rows
    hi = F.least(F.col("n_rows"), lo + chunk_rows) - 1
    return spread.withColumn("seq", F.explode(F.sequence(lo, hi))).drop("_chunk")


def _amount(key: list[Column], low_cents: int, high_cents: int) -> Column:
    return (uniform_int(key, "amount", low_cents, high_cents).cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE)


def bulk_rows(runs: DataFrame) -> DataFrame:
    """Bulk runs: users 1-1000, products 1-500, times in the year before ``as_of``, amounts 5.00-500.00."""
    r = numbered_rows(runs.where(F.col("profile") == "bulk"))
    key = [F.col("seed"), F.col("profile"), F.col("as_of"), F.col("seq")]
    back = uniform_int(key, "timestamp", 0, 365 * SECONDS_PER_DAY)
    return r.select(
        "run_id",
        "as_of",
        "seq",
        uuid4(key).alias("transaction_id"),
        uniform_int(key, "user_id", 1, 1000).cast("int").alias("user_id"),
        uniform_int(key, "product_id", 1, 500).cast("int").alias("product_id"),
        F.timestamp_add("SECOND", -back, F.col("as_of")).alias("timestamp"),
        _amount(key, 500, 50_000).alias("transaction_amount"),
    )


def daily_rows(runs: DataFrame) -> DataFrame:
    """Nightly runs: the same domains, every time inside the day before the run date.

    Rows depend on the run date, not the time of day, so running a night
    twice gives the same ids.
    """
    r = numbered_rows(runs.where(F.col("profile") == "daily"))
    run_date = F.to_date("as_of")
    key = [F.col("seed"), F.col("profile"), run_date, F.col("seq")]
    day_start = F.date_sub(run_date, 1).cast("timestamp_ntz")
    return r.select(
        "run_id",
        "as_of",
        "seq",
        uuid4(key).alias("transaction_id"),
        uniform_int(key, "user_id", 1, 1000).cast("int").alias("user_id"),
        uniform_int(key, "product_id", 1, 500).cast("int").alias("product_id"),
        F.timestamp_add("SECOND", uniform_int(key, "timestamp", 0, SECONDS_PER_DAY - 1), day_start).alias("timestamp"),
        _amount(key, 500, 50_000).alias("transaction_amount"),
    )


def regular_rows(runs: DataFrame) -> DataFrame:
    """Regular stress series: one row per minute from ``as_of``, users 1-999, products 1-499, 10.00-1000.00."""
    r = numbered_rows(runs.where(F.col("profile") == "regular"))
    key = [F.col("seed"), F.lit("regular"), F.col("seq")]
    return r.select(
        "run_id",
        "seq",
        uuid4(key).alias("transaction_id"),
        uniform_int(key, "user_id", 1, 999).cast("int").alias("user_id"),
        uniform_int(key, "product_id", 1, 499).cast("int").alias("product_id"),
        F.timestamp_add("MINUTE", F.col("seq"), F.col("as_of")).alias("timestamp"),
        _amount(key, 1_000, 100_000).alias("transaction_amount"),
    )


def mark_stored(generated: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Flag rows whose id is new to the stored ids and to every earlier run (by as_of, then run_id)."""
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("as_of", "run_id"))
    ranked = generated.withColumn("_first", first == 1)
    hits = stored_ids.select("transaction_id").join(
        generated.select("transaction_id").distinct(), "transaction_id", "left_semi"
    ).withColumn("_known", F.lit(True))
    out = ranked.join(hits, "transaction_id", "left")
    return out.select(
        "run_id",
        *PAYMENTS_COLUMNS,
        (F.col("_first") & F.col("_known").isNull()).alias("stored"),
    )
