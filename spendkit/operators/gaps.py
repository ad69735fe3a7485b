"""Time between a user's consecutive transactions, computed skew-safely.

A window partitioned by user alone sends all of one user's rows to one task;
an automated account with a large share of the table would stall the job.
Gaps are therefore found in two levels:

1. inside each hour of a user: a window ordered by time, so no group is larger
   than one user's activity in one hour;
2. across hours: per hour only the first and last instants are kept, and a
   window over that user's hours links each to the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendkit.schema import MICROS_PER_MINUTE

TS = "timestamp"


def micros_between(earlier: Column, later: Column) -> Column:
    """Exact wall-clock difference in microseconds (no zone, no daylight-saving shift)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def _bucketed(tx: DataFrame, *extra: str) -> DataFrame:
    """Dated rows of known users with their day and hour."""
    dated = tx.where(F.col("user_id").isNotNull() & F.col(TS).isNotNull())
    return dated.select("user_id", TS, *extra, F.to_date(TS).alias("_day"), F.hour(TS).alias("_hour"))


_BUCKET = ["user_id", "_day", "_hour"]


def _linked(buckets: DataFrame) -> DataFrame:
    """Add ``_prev_last``: the last instant of the user's previous non-empty bucket."""
    order = Window.partitionBy("user_id").orderBy("_day", "_hour")
    return buckets.withColumn("_prev_last", F.lag("_last").over(order))


def transaction_gaps(tx: DataFrame) -> DataFrame:
    """Every dated transaction of a known user with minutes since that user's previous one.

    ``gap_mins`` is exact to the microsecond and NULL for a user's first row.
    Among rows at the same instant one carries the gap from the earlier
    instant and the others get 0.
    """
    rows = _bucketed(tx, "transaction_id")
    in_bucket = rows.withColumn(
        "_prev", F.lag(TS).over(Window.partitionBy(*_BUCKET).orderBy(TS, "transaction_id"))
    )
    bounds = _linked(rows.groupBy(*_BUCKET).agg(F.max(TS).alias("_last"))).select(*_BUCKET, "_prev_last")
    joined = in_bucket.join(bounds, _BUCKET, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return joined.select(
        "transaction_id",
        "user_id",
        TS,
        (micros_between(prev, F.col(TS)) / F.lit(float(MICROS_PER_MINUTE))).alias("gap_mins"),
    )


def hour_summaries(tx: DataFrame) -> DataFrame:
    """Per user and active hour: first and last instant and the shortest gap between rows of that hour."""
    gap = micros_between(F.lag(TS).over(Window.partitionBy(*_BUCKET).orderBy(TS)), F.col(TS))
    return (
        _bucketed(tx)
        .withColumn("_gap", gap)
        .groupBy(*_BUCKET)
        .agg(F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts"), F.min("_gap").alias("min_gap_us"))
        .withColumnsRenamed({"_day": "day", "_hour": "hour"})
    )


def shortest_gaps_of_hours(hours: DataFrame, *keys: Column | str) -> DataFrame:
    """Per ``keys``: the smallest gap that ends in one of their hours, from ``hour_summaries`` of whole users."""
    previous = F.lag("last_ts").over(Window.partitionBy("user_id").orderBy("day", "hour"))
    linked = hours.withColumn("_cross", micros_between(previous, F.col("first_ts")))
    return linked.groupBy(*keys).agg(F.least(F.min("min_gap_us"), F.min("_cross")).alias("shortest_gap_us"))


def shortest_gaps(tx: DataFrame, monthly: bool = False) -> DataFrame:
    """Per user with dated rows: the smallest gap in microseconds (NULL with fewer than two).

    With ``monthly``, per user and ``month``: the smallest gap that ends in that month.
    """
    keys = ["user_id", F.trunc("day", "month").alias("month")] if monthly else ["user_id"]
    return shortest_gaps_of_hours(hour_summaries(tx), *keys)


def velocity(tx: DataFrame) -> DataFrame:
    """Per non-NULL user: the true shortest gap in minutes (0 for simultaneous rows) and largest amount."""
    stats = (
        tx.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("transaction_amount").cast("double").alias("max_amount"))
    )
    gaps = shortest_gaps(tx)
    return stats.join(gaps, "user_id", "left").select(
        "user_id",
        (F.col("shortest_gap_us") / F.lit(float(MICROS_PER_MINUTE))).alias("shortest_gap_mins"),
        "max_amount",
    )


def simultaneous_transactions(tx: DataFrame) -> DataFrame:
    """Groups of one user's rows at exactly the same instant (two or more rows).

    ``same_payload`` is true when all rows share product and amount, NULL
    equal to NULL (double submits).  Instants are counted first (a partial
    aggregate); only the repeated ones are joined back and their ids listed,
    so no list is built for the single rows that make up nearly all data.
    """
    dated = tx.where(F.col("user_id").isNotNull() & F.col(TS).isNotNull())
    repeated = dated.groupBy("user_id", TS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    g = (
        dated.join(repeated.select("user_id", TS), ["user_id", TS], "left_semi")
        .groupBy("user_id", TS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"),
            F.min(F.struct("product_id", "transaction_amount")).alias("_lo"),
            F.max(F.struct("product_id", "transaction_amount")).alias("_hi"),
        )
    )
    return g.select("user_id", TS, "n", "transaction_ids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload"))
