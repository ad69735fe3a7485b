"""The risk history against the risk profile of the payments up to each month's end."""

from __future__ import annotations

import datetime as dt

from helpers import payments, rows_of
from pyspark.sql import functions as F

from spendkit.operators.history import risk_history
from spendkit.operators.risk import risk_profile


def test_each_month_equals_a_profile_of_all_before_its_end(spark):
    tx = payments(
        spark,
        [
            (1, 1, "2024-11-30 23:59:00", "10.00"),
            (1, 1, "2024-12-01 00:01:30", "30.00"),
            (1, 1, "2025-03-05 10:00:00", "0.50"),
            (1, 1, "2025-03-05 10:00:00", None),
            (2, 1, "2024-12-31 23:59:59.999999", "40.00"),
            (2, 1, "2025-01-01 00:00:00", "7.25"),
            (3, 1, "2025-01-10 00:00:00", None),
            (4, 1, None, "900.00"),
            (None, 1, "2024-12-05 12:00:00", "500.00"),
            (None, 1, "2025-03-31 12:00:00", "1.00"),
        ],
    )
    expected = []
    for year, month in ((2024, 11), (2024, 12), (2025, 1), (2025, 3)):
        end = dt.datetime(year + month // 12, month % 12 + 1, 1)
        profile = risk_profile(tx.where(F.col("timestamp") < F.lit(end)))
        expected += rows_of(profile.select(F.lit(dt.date(year, month, 1)).alias("month"), "*"))
    assert rows_of(risk_history(tx)) == sorted(expected, key=repr)
    assert risk_history(tx.limit(0)).count() == 0
