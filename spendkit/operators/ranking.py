"""Global dense ranking without a single-partition window.

``dense_rank().over(Window.orderBy(...))`` moves every row to one task.  Here
the distinct values are cut into value ranges on a fixed logarithmic scale
(each range about 0.1% wide), each range is numbered in parallel, and a
per-range offset turns local numbers into the global dense rank.  The scale
is fixed, so the number of ranges is bounded whatever the data (about 95,000
for any ``decimal(20,2)`` value), which makes the offsets table safe to
broadcast; and the number of distinct values inside one range is bounded by
its width in cents.  Rows are then matched back to their value's rank with
an equi-join, which adaptive query execution can split when one value is
shared by very many rows.  No data statistics are collected first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VALUE = "__rank_value"
_RANGE = "__rank_range"
_GROUP = "__rank_group"

# Ranges per factor e of value: each range spans a factor of about 1.001.
RANGES_PER_E = 1024
# Shift that keeps the range number of every positive cent amount above zero.
_SHIFT = 1 + int(-math.log(0.01) * RANGES_PER_E) + 1


def value_range(v: Column) -> Column:
    """Monotone non-decreasing range number of a value: 0 for zero, signed by the value's sign."""
    x = v.cast("double")
    mag = F.floor(F.log(F.abs(x)) * F.lit(float(RANGES_PER_E))).cast("long") + F.lit(_SHIFT)
    return F.when(x > 0, mag).when(x < 0, -mag).otherwise(F.lit(0).cast("long"))


def dense_rank_desc_nulls_first(df: DataFrame, value_col: str, rank_col: str, within: str | None = None) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col``, highest first, NULL before all numbers.

    With ``within``, rows are ranked among those with the same value there (never NULL).

    All NULL values share rank 1; a number gets 1 + the count of distinct
    higher numbers, + 1 when any NULL exists.  The result does not depend on
    row order or partitioning.  The plan reads ``df`` twice (distinct values,
    then the join back), so callers pass a materialized frame.
    """
    group = F.col(within) if within else F.lit(0)
    values = df.select(group.alias(_GROUP), F.col(value_col).alias(_VALUE)).distinct()
    # NULL sorts first: give it a range above every number.
    ranged = values.withColumn(
        _RANGE, F.when(F.col(_VALUE).isNull(), F.lit(2**62)).otherwise(value_range(F.col(_VALUE)))
    )
    local = ranged.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy(_GROUP, _RANGE).orderBy(F.col(_VALUE).desc_nulls_first())),
    )
    sizes = local.groupBy(_GROUP, _RANGE).agg(F.count(F.lit(1)).alias("__n"))
    # One row per non-empty range, bounded by the fixed scale: one ordered window per group is fine.
    higher = Window.partitionBy(_GROUP).orderBy(F.col(_RANGE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_GROUP, _RANGE, F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__offset"))
    ranked_values = local.join(offsets if within else F.broadcast(offsets), [_GROUP, _RANGE]).select(
        _GROUP, _VALUE, (F.col("__offset") + F.col("__local")).cast("long").alias(rank_col)
    )
    same = df[value_col].eqNullSafe(ranked_values[_VALUE])
    if within:
        same = same & (df[within] == ranked_values[_GROUP])
    return df.join(ranked_values, same).drop(_GROUP, _VALUE)
