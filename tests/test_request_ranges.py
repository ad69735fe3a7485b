"""Summary requests over random date ranges agree with a direct computation over the rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from helpers import payments

from spendkit.operators.requests import _asked_days, _day_blocks, summary_requests


def test_random_ranges_match_direct_filter(spark):
    rnd = random.Random(99)
    start = dt.datetime(1969, 12, 1)
    # Made-up payments of three users over about two years, with NULL amounts and times.
    rows = []
    for _ in range(400):
        when = start + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 800))
        rows.append(
            (
                rnd.choice([1, 2, 3]),
                1,
                None if rnd.random() < 0.05 else when.isoformat(sep=" "),
                None if rnd.random() < 0.05 else f"{rnd.randint(-500, 50000) / 100:.2f}",
            )
        )
    tx = payments(spark, rows)
    reqs = []
    for rid in range(300):
        a = dt.date(1969, 11, 1) + dt.timedelta(days=rnd.randint(0, 900))
        b = a + dt.timedelta(days=rnd.choice([0, 1, 6, 31, 200, -3, 40000]))
        reqs.append((rid, dt.datetime(2025, 6, 1), "summary", rnd.choice([1, 2, 3, 4]), a, b))
    requests = spark.createDataFrame(
        reqs, "request_id long, requested_at timestamp_ntz, route string, user_id int, start_date date, end_date date"
    )
    got = {r.request_id: (r.status, r.max_transaction, r.min_transaction, r.mean_transaction) for r in summary_requests(requests, tx).collect()}
    for rid, _, _, user, a, b in reqs:
        if a > b:
            assert got[rid] == (400, None, None, None)
            continue
        amts = [
            Decimal(amt)
            for u, _, ts, amt in rows
            if u == user and ts and amt is not None and a <= dt.datetime.fromisoformat(ts).date() <= b
        ]
        if not amts:
            assert got[rid] == (404, None, None, None)
        else:
            status, mx, mn, mean = got[rid]
            assert (status, mx, mn) == (200, float(max(amts)), float(min(amts)))
            assert abs(mean - float(sum(amts)) / len(amts)) < 1e-9


def test_blocks_are_built_for_requested_days_only(spark):
    day = dt.datetime(2025, 1, 1)
    tx = payments(spark, [(user, 1, (day + dt.timedelta(days=i)).isoformat(sep=" "), "1.00") for user in (1, 2) for i in range(200)])
    requests = spark.createDataFrame(
        [(1, dt.date(2025, 3, 1), dt.date(2025, 3, 4)), (2, dt.date(2025, 3, 2), dt.date(2025, 3, 1))],
        "user_id int, start_date date, end_date date",
    )
    blocks = _day_blocks(tx, _asked_days(requests)).collect()
    assert {b.user_id for b in blocks} == {1}
    assert max(b.level for b in blocks) == 2
    assert len(blocks) <= 4 + 3 + 2
