"""Spend trends of the sample tables against a plain walk over each user's days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from spendkit.plans import analytics
from spendkit.sources.tables import read_payments


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_trend_and_chart(spark, request, folder):
    tables = request.getfixturevalue(folder)
    spent: dict = defaultdict(lambda: defaultdict(int))
    for p in read_payments(spark, tables).collect():
        if p.user_id is not None and p.timestamp is not None:
            spent[p.user_id][p.timestamp.date()] += p.transaction_amount or 0
    want = {}
    for user, days in spent.items():
        day, recent = min(days), []
        while day <= max(days):
            recent = [*recent[-6:], days.get(day, 0)]
            want[user, day] = (float(recent[-1]), float(sum(recent)) / len(recent))
            day += dt.timedelta(days=1)
    got = {(r.user_id, r.spend_date): (float(r.daily_total), float(r.rolling_7d_avg)) for r in analytics.spend_trend_job(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=0.0051) for k in want)
    for chart in analytics.chart_series_job(spark, tables).collect():
        assert chart.dates == sorted(d for u, d in want if u == chart.user_id)
        assert str(chart.user_id) in chart.title
        assert list(map(float, chart.daily_totals)) == pytest.approx([want[chart.user_id, d][0] for d in chart.dates])
