"""How every user's risk profile developed from month to month.

Payments are reduced to one row per user and month first.  Running totals over
those rows give each user's state at the end of a month, so no payment is read
again for a later month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendkit.operators.gaps import shortest_gaps
from spendkit.operators.ranking import dense_rank_desc_nulls_first
from spendkit.operators.risk import AMT, profile_metrics
from spendkit.schema import TOTAL_TYPE
from spendkit.workspace import materialize


def risk_history(tx: DataFrame) -> DataFrame:
    """Per month with payments and user seen by its end: the risk profile from all payments up to then.

    Payments without a timestamp do not count.  A month without payments of a
    user repeats the user's last state, in which only the rank may change.
    """
    dated = tx.where(F.col("timestamp").isNotNull()).withColumn("month", F.trunc(F.to_date("timestamp"), "month"))
    monthly = materialize(
        dated.groupBy("user_id", "month").agg(
            F.count(AMT).alias("n"),
            F.sum(AMT).alias("total"),
            F.sum(F.col(AMT) * F.col(AMT)).alias("squares"),
            F.max(AMT).alias("largest"),
        )
    )
    # One row per calendar month, numbered in order.
    months = monthly.select("month").distinct().select(
        "month", F.row_number().over(Window.orderBy("month")).alias("k"), F.count("*").over(Window.partitionBy()).alias("last")
    )
    months = materialize(months)

    in_order = Window.partitionBy("user_id").orderBy("k")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        monthly.join(shortest_gaps(tx, monthly=True), ["user_id", "month"], "left")
        .join(months, "month")
        .select(
            "user_id",
            F.sum("n").over(so_far).alias("_n"),
            F.sum("total").over(so_far).cast(TOTAL_TYPE).alias("_total"),
            F.sum("squares").over(so_far).alias("_squares"),
            F.max("largest").over(so_far).alias("_max"),
            F.min("shortest_gap_us").over(so_far).alias("shortest_gap_us"),
            F.sequence("k", F.coalesce(F.lead("k").over(in_order) - 1, "last")).alias("_until_next"),
        )
    )
    n = F.col("_n").cast("decimal(20,0)")
    variation = (n * F.col("_squares") - F.col("_total") * F.col("_total")).cast("double")
    states = states.withColumn("_sd", F.when(F.col("_n") > 0, F.sqrt(variation) / F.col("_n"))).drop("_squares")
    at_month_ends = materialize(
        states.withColumn("k", F.explode("_until_next")).drop("_until_next").join(months.select("k", "month"), "k").drop("k")
    )
    ranked = dense_rank_desc_nulls_first(at_month_ends, "_total", "global_whale_rank", within="month")
    return ranked.where(F.col("user_id").isNotNull()).select("month", "user_id", "global_whale_rank", *profile_metrics())
