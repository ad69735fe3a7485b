"""Answer logged analytics requests in bulk, as the service would answer each one.

Summary requests carry their own date ranges.  Joining each request to all of
its user's rows would multiply a popular user's history by the number of its
requests, so ranges are answered from dyadic day blocks instead: every range
of days splits into at most two maximal aligned blocks of each size 2^k, the
per-block max, min, sum and count are pre-aggregated once per user, and each
request joins only to its own few blocks.  Work per request is logarithmic in
the range length and independent of how many rows the user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendkit.operators.aggregates import exact_mean

AMT = "transaction_amount"
# Block sizes 2^0 .. 2^24 days cover any range of calendar dates.
TOP_LEVEL = 24


def distinct_requests(requests: DataFrame, routes: list[str]) -> DataFrame:
    """One row per request id of the given routes; a request logged twice is one request."""
    return requests.where(F.col("route").isin(routes)).dropDuplicates(["request_id"])


def _day_number(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def _floor_div_pow2(x: Column, k: Column) -> Column:
    """floor(x / 2^k) for an int ``x`` and a per-row level ``k`` (arithmetic shift)."""
    return F.call_function("shiftright", x, k)


def _pow2(k: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), k)


def _range_blocks(requests: DataFrame) -> DataFrame:
    """(request_id, user_id, level, block) for the maximal aligned blocks inside each range."""
    r = requests.select(
        "request_id", "user_id", _day_number(F.col("start_date")).alias("_s"), _day_number(F.col("end_date")).alias("_e")
    ).where(F.col("_s") <= F.col("_e"))
    lv = r.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
    left = -_floor_div_pow2(-F.col("_s"), F.col("_k"))
    right = _floor_div_pow2(F.col("_e") + 1, F.col("_k")) - 1
    cand = lv.withColumn("_j", F.explode(F.array_distinct(F.array(left, right))))

    def inside(j: Column, k: Column) -> Column:
        sz = _pow2(k)
        return (j * sz >= F.col("_s")) & ((j + 1) * sz - 1 <= F.col("_e"))

    keep = inside(F.col("_j"), F.col("_k")) & (
        (F.col("_k") == TOP_LEVEL) | ~inside(_floor_div_pow2(F.col("_j"), F.lit(1)), F.col("_k") + 1)
    )
    return cand.where(keep).select("request_id", "user_id", F.col("_k").alias("level"), F.col("_j").alias("block"))


def _asked_days(requests: DataFrame) -> DataFrame:
    """Per user with a request: first and last day of all its ranges, and the level of the largest block one can hold."""
    start, end = _day_number(F.col("start_date")), _day_number(F.col("end_date"))
    ranges = requests.where(F.col("user_id").isNotNull() & (start <= end)).select("user_id", start.alias("_s"), end.alias("_e"))
    longest = F.max(F.col("_e") - F.col("_s") + 1)
    # A number of n binary digits holds blocks of up to 2^(n-1) days.
    top = F.least(F.length(F.bin(longest)) - 1, F.lit(TOP_LEVEL))
    return ranges.groupBy("user_id").agg(F.min("_s").alias("_from"), F.max("_e").alias("_to"), top.alias("_top"))


def _day_blocks(tx: DataFrame, asked: DataFrame) -> DataFrame:
    """Per (user, level, block) that ``asked`` can need: max, min, exact sum and count of non-NULL amounts.

    Rows are reduced to one per user and day (partially, before any shuffle)
    before they are matched with the users, so no raw row is shuffled by user.
    Days outside a user's ranges and blocks longer than all of them are left
    out, as no range can hold them.
    """
    daily = (
        tx.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & F.col(AMT).isNotNull())
        .groupBy("user_id", _day_number(F.to_date("timestamp")).alias("_d"))
        .agg(F.max(AMT).alias("_max"), F.min(AMT).alias("_min"), F.sum(AMT).alias("_sum"), F.count(AMT).alias("_n"))
        .join(asked, "user_id")
        .where(F.col("_d").between(F.col("_from"), F.col("_to")))
    )
    lv = daily.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("_top"))))
    return lv.groupBy("user_id", "level", _floor_div_pow2(F.col("_d"), F.col("level")).alias("block")).agg(
        F.max("_max").alias("_max"), F.min("_min").alias("_min"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )


def summary_requests(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Every distinct summary request with status 400 (start after end), 404 (no data) or 200 and its values."""
    reqs = distinct_requests(requests, ["summary"]).select("request_id", "user_id", "start_date", "end_date")
    blocks = _day_blocks(tx, _asked_days(reqs))
    answers = (
        _range_blocks(reqs.where(F.col("user_id").isNotNull()))
        .join(blocks, ["user_id", "level", "block"])
        .groupBy("request_id")
        .agg(F.max("_max").alias("_max"), F.min("_min").alias("_min"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    )
    out = reqs.join(answers, "request_id", "left")
    found = F.col("_n") > 0
    status = (
        F.when(F.col("start_date") > F.col("end_date"), F.lit(400))
        .when(found, F.lit(200))
        .otherwise(F.lit(404))
    )
    ok = status == 200
    return out.select(
        "request_id",
        "user_id",
        "start_date",
        "end_date",
        status.cast("int").alias("status"),
        F.when(ok, F.col("_max").cast("double")).alias("max_transaction"),
        F.when(ok, F.col("_min").cast("double")).alias("min_transaction"),
        F.when(ok, exact_mean(F.col("_sum"), F.col("_n"))).alias("mean_transaction"),
    )


def risk_requests(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Every distinct risk-profile request answered from the all-user profile: 200 with metrics, else 404."""
    reqs = distinct_requests(requests, ["risk-profile"]).select("request_id", "user_id")
    p = profile.withColumn("_hit", F.lit(True))
    out = reqs.join(p, "user_id", "left")
    return out.select(
        "request_id",
        "user_id",
        F.when(F.col("_hit"), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
        "global_whale_rank",
        "spending_volatility_index",
        "total_lifetime_spend",
        "max_single_transaction_spike",
        "shortest_time_between_transactions_mins",
    )


def trend_requests(requests: DataFrame, trend: DataFrame) -> DataFrame:
    """Every distinct spend-trend or dashboard request with the user's series (200), or one 404 row."""
    reqs = distinct_requests(requests, ["spend-trend", "dashboard"]).select("request_id", "route", "user_id")
    out = reqs.join(trend, "user_id", "left")
    return out.select(
        "request_id",
        "route",
        "user_id",
        F.when(F.col("spend_date").isNotNull(), F.lit(200)).otherwise(F.lit(404)).cast("int").alias("status"),
        "spend_date",
        "daily_total",
        "rolling_7d_avg",
    )
