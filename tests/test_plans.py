"""Physical plans: no Python in any job, no cross joins, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from spendkit.plans import analytics, ingest

PLANNED = {
    "user_summary": analytics.user_summary_job,
    "risk_profile": analytics.risk_profile_job,
    "spend_trend": analytics.spend_trend_job,
    "chart_series": analytics.chart_series_job,
    "transaction_gaps": analytics.transaction_gaps_job,
    "velocity": analytics.velocity_job,
    "spend_rank": analytics.spend_rank_job,
    "summary_requests": analytics.summary_requests_job,
    "trend_requests": analytics.trend_requests_job,
    "simultaneous_transactions": analytics.simultaneous_transactions_job,
    "validate_upload_files": ingest.validate_upload_files_job,
    "coerce_upload_rows": ingest.coerce_upload_rows_job,
    "first_wins": ingest.first_wins_job,
    "only_new_ids": ingest.only_new_ids_job,
    "duplicate_ids_across_files": ingest.duplicate_ids_across_files_job,
}


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        qe = df._jdf.queryExecution()
        return qe.optimizedPlan().toString() + "\n" + qe.executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_and_no_cross_join(spark, sf0001, name):
    text = plan_text(PLANNED[name](spark, sf0001))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "Join Cross"):
        assert bad not in text


def test_date_range_reaches_the_scan(spark, sf0001):
    text = plan_text(analytics.user_summary_job(spark, sf0001))
    assert "GreaterThanOrEqual(timestamp,2025-01-01T00:00)" in text
    assert "LessThan(timestamp,2025-07-01T00:00)" in text
    assert "ReadSchema: struct<user_id:int,timestamp:timestamp_ntz,transaction_amount:decimal(10,2)>" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(analytics.spend_rank_job(spark, sf0001))
    assert "product_id" not in text and "transaction_id" not in text
