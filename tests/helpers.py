"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spendkit.schema import PAYMENTS_SCHEMA

TX_IDS = "0123456789abcdef"


def tx_id(n: int) -> str:
    """A made-up canonical UUID for test row ``n``."""
    h = f"{n:032x}"
    return f"{h[:8]}-{h[8:12]}-4{h[13:16]}-8{h[17:20]}-{h[20:]}"


def payments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Payments from (user_id, product_id, timestamp text or None, amount text or None) tuples."""
    data = []
    for i, (user, product, ts, amount) in enumerate(rows):
        data.append(
            (
                tx_id(i + 1),
                user,
                product,
                dt.datetime.fromisoformat(ts) if ts else None,
                Decimal(amount) if amount is not None else None,
            )
        )
    return spark.createDataFrame(data, PAYMENTS_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def by_key(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
