"""The calendar of each user's active span, against a walk over its days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendkit.plans.analytics import calendar_days_job
from spendkit.sources.tables import read_payments


def test_calendar_days(spark, odd):
    seen: dict = {}
    rows = read_payments(spark, odd).where("user_id is not null and timestamp is not null")
    for r in rows.select("user_id", F.to_date("timestamp").alias("day")).distinct().collect():
        seen.setdefault(r.user_id, set()).add(r.day)
    expected = []
    for user, days in seen.items():
        day = min(days)
        while day <= max(days):
            expected.append((user, day))
            day += dt.timedelta(days=1)
    got = calendar_days_job(spark, odd)
    assert got.columns[0] == "user_id"
    assert sorted(tuple(r)[:2] for r in got.collect()) == sorted(expected)
