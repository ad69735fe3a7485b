"""Risk profiles for every user in one job, and the report shapes built on them.

One aggregation gives each user's total, spread and largest amount, the
global dense rank is computed over all user groups (the NULL user included,
as stored data allows), and the shortest gap comes from the skew-safe gap
computation.  Users are filtered only after ranking, so a rank never depends
on which users are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendkit.operators.aggregates import exact_mean, volatility_expr
from spendkit.operators.gaps import shortest_gaps
from spendkit.operators.ranking import dense_rank_desc_nulls_first
from spendkit.schema import RISK_ANALYSIS_NOTE, TOTAL_TYPE
from spendkit.workspace import materialize

AMT = "transaction_amount"

RISK_METRICS = [
    "global_whale_rank",
    "spending_volatility_index",
    "total_lifetime_spend",
    "max_single_transaction_spike",
    "shortest_time_between_transactions_mins",
]


def rounded_gap_minutes(gap_us: Column) -> Column:
    """Microseconds to minutes rounded half away from zero to 2 places; a 0.00 result is NULL.

    A zero shortest gap is reported as missing, the way the service reports
    simultaneous transactions; ``velocity`` keeps the true value.
    """
    hundredths = F.floor((gap_us + F.lit(300_000)) / F.lit(600_000))
    return F.when(hundredths != 0, hundredths / F.lit(100.0))


def profile_metrics() -> list[Column]:
    """The metrics of a profile but its rank, from a user's total, count, spread, largest amount and shortest gap."""
    return [
        volatility_expr(F.coalesce(F.col("_sd"), F.lit(0.0)), exact_mean(F.col("_total"), F.col("_n"))).alias(
            "spending_volatility_index"
        ),
        F.col("_total").cast("double").alias("total_lifetime_spend"),
        F.col("_max").cast("double").alias("max_single_transaction_spike"),
        rounded_gap_minutes(F.col("shortest_gap_us")).alias("shortest_time_between_transactions_mins"),
    ]


def risk_profile(tx: DataFrame, user_id: int | None = None) -> DataFrame:
    """Per non-NULL user: global spend rank, volatility, lifetime total, largest amount, shortest gap.

    With ``user_id``, only that user's row is returned; the rank stays global.
    """
    # One row per user, which the rank reads twice: write it once.
    stats = materialize(
        tx.groupBy("user_id").agg(
            F.sum(AMT).cast(TOTAL_TYPE).alias("_total"),
            F.count(AMT).alias("_n"),
            F.stddev_pop(AMT).alias("_sd"),
            F.max(AMT).alias("_max"),
        )
    )
    ranked = dense_rank_desc_nulls_first(stats, "_total", "global_whale_rank").where(
        F.col("user_id").isNotNull()
    )
    if user_id is not None:
        ranked = ranked.where(F.col("user_id") == F.lit(user_id))
        tx = tx.where(F.col("user_id") == F.lit(user_id))
    gaps = shortest_gaps(tx)
    return ranked.join(gaps, "user_id", "left").select("user_id", "global_whale_rank", *profile_metrics())


def risk_report(profile: DataFrame) -> DataFrame:
    """Nest the five metrics under ``risk_metrics`` beside the fixed analysis note."""
    return profile.select(
        "user_id",
        F.struct(*[F.col(c) for c in RISK_METRICS]).alias("risk_metrics"),
        F.lit(RISK_ANALYSIS_NOTE).alias("analysis"),
    )


def risk_report_json(report: DataFrame) -> DataFrame:
    """One compact JSON document per user: user_id, risk_metrics, analysis, NULLs kept as null."""
    body = F.to_json(
        F.struct("user_id", "risk_metrics", "analysis"), {"ignoreNullFields": "false"}
    )
    return report.select("user_id", body.alias("body"))


def risk_flags(tx: DataFrame, gap_threshold: float = 1.0, volatility_threshold: float = 1.0) -> DataFrame:
    """Users whose true shortest gap is under ``gap_threshold`` minutes (automated) or whose
    volatility is at least ``volatility_threshold`` (erratic).  A NULL metric never flags."""
    stats = (
        tx.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum(AMT).alias("_sum"),
            F.count(AMT).alias("_n"),
            F.stddev_pop(AMT).alias("_sd"),
        )
    )
    gaps = shortest_gaps(tx)
    v = stats.join(gaps, "user_id", "left").select(
        "user_id",
        (F.col("shortest_gap_us") / F.lit(60_000_000.0)).alias("shortest_gap_mins"),
        volatility_expr(F.coalesce(F.col("_sd"), F.lit(0.0)), exact_mean(F.col("_sum"), F.col("_n"))).alias(
            "volatility"
        ),
    )
    flagged = v.select(
        "user_id",
        F.coalesce(F.col("shortest_gap_mins") < gap_threshold, F.lit(False)).alias("automated"),
        F.coalesce(F.col("volatility") >= volatility_threshold, F.lit(False)).alias("erratic"),
        "shortest_gap_mins",
        "volatility",
    )
    return flagged.where(F.col("automated") | F.col("erratic"))
