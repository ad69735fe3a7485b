"""Each job with a stored SQL statement returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest
from helpers import rows_of

from spendkit.operators import sql_names, sql_text
from spendkit.plans import analytics, ingest

TABLES = ["payments", "upload_files", "upload_lines", "api_requests", "gen_runs"]

JOBS = {
    "user_summary": analytics.user_summary_job,
    "risk_profile": analytics.risk_profile_job,
    "user_aggregates": analytics.user_aggregates_job,
    "spend_rank": analytics.spend_rank_job,
    "volatility": analytics.volatility_job,
    "transaction_gaps": analytics.transaction_gaps_job,
    "velocity": analytics.velocity_job,
    "activity_span": analytics.activity_span_job,
    "daily_totals": analytics.daily_totals_job,
    "top_whales": analytics.top_whales_job,
    "risk_flags": analytics.risk_flags_job,
    "simultaneous_transactions": analytics.simultaneous_transactions_job,
    "summary_requests": analytics.summary_requests_job,
    "risk_requests": analytics.risk_requests_job,
    "upload_acceptance": ingest.upload_acceptance_job,
    "export_csv": ingest.export_csv_job,
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(sql_names()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    got = rows_of(JOBS[name](spark, tables_dir))
    want = sorted((tuple(_n(x) for x in r) for r in duck(tables_dir).sql(sql_text(name)).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want


def _n(v):
    from helpers import norm

    return norm(v)
