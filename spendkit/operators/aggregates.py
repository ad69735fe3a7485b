"""Per-user spending aggregates: totals, means, spread, rank and volatility.

All aggregates group by ``user_id`` directly on the transactions, so Spark
computes partial aggregates before the shuffle: a user holding a large share
of all rows still sends only one partial row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendkit.operators.ranking import dense_rank_desc_nulls_first
from spendkit.schema import TOTAL_TYPE
from spendkit.workspace import materialize

AMT = "transaction_amount"


def exact_mean(total: Column, count: Column) -> Column:
    """Exact decimal sum divided by the count, as a double (no rounding of the mean)."""
    return F.when(count > 0, total.cast("double") / count)


def squared_cents(amount: Column) -> Column:
    """An amount's square in whole squared cents, so that sums of it are exact."""
    cents = (amount * 100).cast("decimal(12,0)")
    return cents * cents


def exact_stddev(total: Column, squares: Column, count: Column) -> Column:
    """Population standard deviation from an exact total, an exact sum of ``squared_cents`` and the count.

    Squares are first taken from a whole number of cents next to the mean, in
    exact decimals.  Large amounts that differ little keep all their digits
    that way, and the result does not depend on how the sums were gathered.
    """
    cents = (total * 100).cast("decimal(22,0)")
    near = F.round(cents.cast("double") / count).cast("decimal(11,0)")
    shifted = count * near
    deviations = (squares - near * (2 * cents - shifted)).cast("double")
    rest = (cents - shifted).cast("double")
    return F.when(count > 0, F.sqrt(F.greatest(deviations - rest * rest / count, F.lit(0.0)) / count) / 100)


def volatility_expr(stddev: Column, mean: Column) -> Column:
    """Population standard deviation over the mean, rounded half away from zero to 2 places.

    0 when the mean is 0; NULL when there is no amount.  The ratio is taken to
    ten decimal places before rounding so that halves round the same way as
    exact decimal arithmetic.
    """
    ratio = F.when(mean == 0, F.lit(0.0)).otherwise(stddev / mean)
    return F.round(ratio.cast("decimal(28,10)"), 2).cast("double")


def user_aggregates(tx: DataFrame) -> DataFrame:
    """Per user (NULL users forming one group): count, exact total, mean and population stddev."""
    g = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(AMT).cast(TOTAL_TYPE).alias("total_spend"),
        F.count(AMT).alias("_n_amt"),
        F.stddev_pop(AMT).alias("_sd"),
    )
    return g.select(
        "user_id",
        "n_transactions",
        "total_spend",
        exact_mean(F.col("total_spend"), F.col("_n_amt")).alias("avg_spend"),
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("spend_stddev"),
    )


def user_totals(tx: DataFrame) -> DataFrame:
    """Exact total of non-NULL amounts per user; NULL users form one group."""
    return tx.groupBy("user_id").agg(F.sum(AMT).cast(TOTAL_TYPE).alias("total_spend"))


def spend_rank(tx: DataFrame) -> DataFrame:
    """Dense rank of every user group by total spend, highest first, NULL totals first."""
    ranked = dense_rank_desc_nulls_first(materialize(user_totals(tx)), "total_spend", "whale_rank")
    return ranked.select("user_id", "total_spend", "whale_rank")


def volatility(tx: DataFrame) -> DataFrame:
    """Per non-NULL user: stddev_pop / mean of amounts, rounded to 2 places."""
    g = (
        tx.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum(AMT).alias("_sum"), F.count(AMT).alias("_n"), F.stddev_pop(AMT).alias("_sd"))
    )
    return g.select(
        "user_id",
        volatility_expr(F.coalesce(F.col("_sd"), F.lit(0.0)), exact_mean(F.col("_sum"), F.col("_n"))).alias(
            "volatility"
        ),
    )


def top_whales(tx: DataFrame, max_rank: int = 100) -> DataFrame:
    """Users whose global spend rank is ``max_rank`` or better; ties at the cut are all kept."""
    stats = tx.groupBy("user_id").agg(
        F.sum(AMT).cast(TOTAL_TYPE).alias("total_spend"), F.count(F.lit(1)).alias("n_transactions")
    )
    ranked = dense_rank_desc_nulls_first(materialize(stats), "total_spend", "whale_rank")
    return ranked.where(
        F.col("user_id").isNotNull() & F.col("total_spend").isNotNull() & (F.col("whale_rank") <= max_rank)
    ).select("user_id", "total_spend", "whale_rank", "n_transactions")
