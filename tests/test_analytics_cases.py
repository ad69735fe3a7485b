"""The service's own worked examples and edge cases, restated as DataFrame checks."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import by_key, payments

from spendkit.operators import aggregates, gaps, requests, risk, summary

# The seed table of the service's tests: user 123 pays twice, user 456 once.
SEED = [
    (123, 101, "2025-01-15 10:00:00", "100.50"),
    (123, 102, "2025-01-16 11:00:00", "200.75"),
    (456, 103, "2025-01-17 12:00:00", "50.00"),
]

# Edge cases: duplicates at one instant, refunds, NULLs, day boundaries.
EDGE = [
    (1, 1, "2025-01-01 10:00:00", "100"),
    (1, 1, "2025-01-01 10:00:00", "100"),
    (2, 1, "2025-01-01 00:00:00", "150"),
    (2, 1, "2025-01-01 00:00:01", "50"),
    (3, 1, "2025-01-01 12:00:00", "50"),
    (3, 1, "2025-01-02 12:00:00", "-50"),
    (4, 1, "2025-01-01 08:00:00", None),
    (5, 1, "2025-01-01 08:00:00", "-10"),
    (5, 1, "2025-01-01 08:30:00", "-30"),
    (6, 1, "2025-01-15 23:59:59.999999", "114.50"),
    (6, 1, "2025-01-16 00:00:00", "85.50"),
    (7, 1, None, "10"),
    (8, 1, "2025-01-01 09:00:00", "70"),
    (8, 1, "2025-01-08 09:00:00", "7"),
    (None, 1, "2025-01-01 09:00:00", "500"),
]


@pytest.fixture(scope="module")
def seed(spark):
    return payments(spark, SEED)


@pytest.fixture(scope="module")
def edge(spark):
    return payments(spark, EDGE)


def test_summary_of_seed(seed):
    r = by_key(summary.user_summary(seed, "2025-01-01", "2025-12-31"), "user_id")
    assert r[123]["max_transaction"] == 200.75
    assert r[123]["min_transaction"] == 100.50
    assert r[123]["mean_transaction"] == 150.625


def test_summary_end_date_is_whole_day(seed):
    r = by_key(summary.user_summary(seed, "2025-01-14", "2025-01-15"), "user_id")
    assert r[123]["max_transaction"] == 100.50


def test_summary_reversed_range_is_an_error(seed):
    with pytest.raises(ValueError):
        summary.user_summary(seed, "2025-02-01", "2025-01-01")


def test_summary_unknown_user_has_no_row(seed):
    assert summary.user_summary(seed, "2025-01-01", "2025-12-31", user_id=9999).count() == 0


def test_risk_profile_of_seed(seed):
    r = by_key(risk.risk_profile(seed), "user_id")
    a, b = r[123], r[456]
    assert (a["global_whale_rank"], a["spending_volatility_index"]) == (1, 0.33)
    assert (a["total_lifetime_spend"], a["max_single_transaction_spike"]) == (301.25, 200.75)
    assert a["shortest_time_between_transactions_mins"] == 1500.0
    assert (b["global_whale_rank"], b["spending_volatility_index"], b["total_lifetime_spend"]) == (2, 0.0, 50.0)
    assert b["shortest_time_between_transactions_mins"] is None


def test_risk_profile_edges(edge):
    r = by_key(risk.risk_profile(edge), "user_id")
    expected = {
        1: (3, 0.00, 200.0, 100.0, None),
        2: (3, 0.50, 200.0, 150.0, 0.02),
        3: (6, 0.00, 0.0, 50.0, 1440.0),
        4: (1, None, None, None, None),
        5: (7, -0.50, -40.0, -10.0, 30.0),
        6: (3, 0.15, 200.0, 114.5, None),
        7: (5, 0.00, 10.0, 10.0, None),
        8: (4, 0.82, 77.0, 70.0, 10080.0),
    }
    assert set(r) == set(expected)
    for user, want in expected.items():
        got = r[user]
        assert (
            got["global_whale_rank"],
            got["spending_volatility_index"],
            got["total_lifetime_spend"],
            got["max_single_transaction_spike"],
            got["shortest_time_between_transactions_mins"],
        ) == want, user


def test_spend_rank_puts_null_totals_first(edge):
    r = by_key(aggregates.spend_rank(edge), "user_id")
    assert r[4]["whale_rank"] == 1 and r[4]["total_spend"] is None
    assert r[None]["whale_rank"] == 2
    assert r[5]["whale_rank"] == 7


def test_dense_rank_matches_brute_force(spark):
    import random
    from decimal import Decimal

    from spendkit.operators.ranking import dense_rank_desc_nulls_first

    rnd = random.Random(7)
    # Made-up totals: ties, zero, refunds, tiny and huge values, and NULLs.
    vals = [Decimal(rnd.choice([0, 1, -1, 12345, 10**12])) * Decimal(rnd.randint(-10**6, 10**6)) / 100 for _ in range(400)]
    vals += [None, None, Decimal("0.01"), Decimal("-0.01"), Decimal("99999999999.99")] + vals[:50]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "user_id int, total decimal(20,2)")
    ranked = dense_rank_desc_nulls_first(df, "total", "whale_rank").repartition(5)
    got = {r.user_id: r.whale_rank for r in ranked.collect()}
    distinct = sorted({v for v in vals if v is not None}, reverse=True)
    bonus = 1 if None in vals else 0
    want = {i: (1 if v is None else 1 + bonus + distinct.index(v)) for i, v in enumerate(vals)}
    assert got == want


def test_velocity_keeps_true_zero_gap(edge):
    r = by_key(gaps.velocity(edge), "user_id")
    assert r[1]["shortest_gap_mins"] == 0.0
    assert r[6]["shortest_gap_mins"] == pytest.approx(1e-6 / 60)
    assert r[7]["shortest_gap_mins"] is None and r[7]["max_amount"] == 10.0


def test_transaction_gaps_span_days(edge):
    g = gaps.transaction_gaps(edge).where("user_id = 8").collect()
    assert sorted((x["gap_mins"] is None, x["gap_mins"]) for x in g) == [(False, 10080.0), (True, None)]


def test_summary_sees_last_microsecond_of_end_day(edge):
    r = by_key(summary.user_summary(edge, "2025-01-15", "2025-01-15"), "user_id")
    assert set(r) == {6} and r[6]["max_transaction"] == 114.5


def test_risk_report_shape(seed):
    rep = risk.risk_report(risk.risk_profile(seed))
    assert rep.schema["risk_metrics"].dataType.fieldNames() == risk.RISK_METRICS
    body = by_key(risk.risk_report_json(rep), "user_id")[456]["body"]
    import json

    parsed = json.loads(body)
    assert list(parsed) == ["user_id", "risk_metrics", "analysis"]
    assert parsed["risk_metrics"]["shortest_time_between_transactions_mins"] is None
    assert " " not in body.split('"analysis"')[0]


def test_simultaneous_transactions(edge):
    s = simultaneous = gaps.simultaneous_transactions(edge).collect()
    assert len(simultaneous) == 1 and s[0]["user_id"] == 1 and s[0]["n"] == 2 and s[0]["same_payload"] is True


def test_summary_requests_statuses(spark, seed):
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 6, 1), "summary", 123, dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
            (1, dt.datetime(2025, 6, 1), "summary", 123, dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
            (2, dt.datetime(2025, 6, 1), "summary", 123, dt.date(2025, 2, 1), dt.date(2025, 1, 1)),
            (3, dt.datetime(2025, 6, 1), "summary", 9999, dt.date(2025, 1, 1), dt.date(2025, 12, 31)),
            (4, dt.datetime(2025, 6, 1), "summary", 123, dt.date(2025, 1, 14), dt.date(2025, 1, 15)),
            (5, dt.datetime(2025, 6, 1), "summary", 123, dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
        ],
        "request_id long, requested_at timestamp_ntz, route string, user_id int, start_date date, end_date date",
    )
    r = by_key(requests.summary_requests(reqs, seed), "request_id")
    assert len(r) == 5
    assert (r[1]["status"], r[1]["mean_transaction"]) == (200, 150.625)
    assert r[2]["status"] == 400 and r[2]["max_transaction"] is None
    assert r[3]["status"] == 404
    assert (r[4]["status"], r[4]["max_transaction"]) == (200, 100.5)
    assert (r[5]["status"], r[5]["min_transaction"]) == (200, 100.5)


def test_required_columns_error():
    from spendkit.operators.uploads import require_columns

    with pytest.raises(ValueError, match="missing required columns"):
        require_columns(["transaction_id", "user_id", "product_id", "transaction_amount"])
    require_columns(["transaction_amount", "timestamp", "product_id", "user_id", "transaction_id"])


def test_gaps_across_hours_equal_a_walk_through_the_times(spark):
    times = [f"2025-01-0{d} {h:02d}:{m:02d}:{s:02d}" for d in (1, 2) for h in (0, 13, 23) for m in (0, 59) for s in (0, 30)]
    tx = payments(spark, [(9, 1, t, "1") for t in reversed(times)])
    walked = [dt.datetime.fromisoformat(t) for t in times]
    expected = {b: (b - a).total_seconds() / 60 for a, b in zip(walked, walked[1:])} | {walked[0]: None}
    assert {r.timestamp: r.gap_mins for r in gaps.transaction_gaps(tx).collect()} == expected
    assert [tuple(r) for r in gaps.shortest_gaps(tx).collect()] == [(9, 30_000_000)]
