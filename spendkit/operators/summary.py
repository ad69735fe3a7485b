"""Date-range spending summaries: largest, smallest and mean amount per user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendkit.operators.aggregates import exact_mean

AMT = "transaction_amount"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def between_dates(tx: DataFrame, start_date, end_date) -> DataFrame:
    """Rows whose wall-clock date lies in [start_date, end_date], both days included whole.

    Written as a half-open timestamp range so the predicate reaches the
    Parquet scan; on month-partitioned storage the month column is pruned too.
    A start after the end is an error.
    """
    start, end = _as_date(start_date), _as_date(end_date)
    if start > end:
        raise ValueError(f"start_date {start} is after end_date {end}")
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    cond = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    if "txn_month" in tx.columns:
        cond = cond & F.col("txn_month").between(F.lit(start.replace(day=1)), F.lit(end))
    return tx.where(cond)


def user_summary(tx: DataFrame, start_date, end_date, user_id: int | None = None) -> DataFrame:
    """Per user with at least one non-NULL amount in the range: max, min and exact mean as doubles."""
    rows = between_dates(tx, start_date, end_date).where(F.col("user_id").isNotNull())
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    g = rows.groupBy("user_id").agg(
        F.max(AMT).alias("_max"), F.min(AMT).alias("_min"), F.sum(AMT).alias("_sum"), F.count(AMT).alias("_n")
    )
    return g.where(F.col("_n") > 0).select(
        "user_id",
        F.col("_max").cast("double").alias("max_transaction"),
        F.col("_min").cast("double").alias("min_transaction"),
        exact_mean(F.col("_sum"), F.col("_n")).alias("mean_transaction"),
    )
