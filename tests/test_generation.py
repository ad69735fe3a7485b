"""Synthetic tables: exact row counts, domains, UUID form, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from spendkit.operators import synthetic
from spendkit.sources.tables import read_table

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

RUNS = "run_id long, profile string, as_of timestamp_ntz, n_rows long, seed long"


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(
        [
            (1, "bulk", dt.datetime(2025, 11, 3, 9, 15), 2500, 11),
            (2, "bulk", dt.datetime(2025, 11, 4, 9, 15), 0, 11),
            (3, "daily", dt.datetime(2025, 12, 1, 0, 1), 150, 7),
            (4, "daily", dt.datetime(2025, 12, 1, 0, 5), 150, 7),
            (5, "daily", dt.datetime(2025, 12, 2, 0, 1), 150, 7),
            (6, "regular", dt.datetime(2024, 1, 1), 250_001, 5),
        ],
        RUNS,
    )


def test_bulk_domains(runs):
    rows = synthetic.bulk_rows(runs)
    assert rows.where("run_id = 2").count() == 0
    s = rows.agg(
        F.count("*"), F.min("user_id"), F.max("user_id"), F.min("product_id"), F.max("product_id"),
        F.min("transaction_amount"), F.max("transaction_amount"), F.min("timestamp"), F.max("timestamp"),
        F.count_distinct("transaction_id"),
    ).first()
    assert s[0] == 2500 and s[9] == 2500
    assert 1 <= s[1] and s[2] <= 1000 and 1 <= s[3] and s[4] <= 500
    assert float(s[5]) >= 5.0 and float(s[6]) <= 500.0
    assert s[7] >= dt.datetime(2024, 11, 3, 9, 15) and s[8] <= dt.datetime(2025, 11, 3, 9, 15)
    assert all(UUID4.match(r[0]) for r in rows.select("transaction_id").collect())


def test_daily_runs_repeat_and_stay_in_previous_day(runs, spark):
    rows = synthetic.daily_rows(runs)
    a = {r.transaction_id for r in rows.where("run_id = 3").collect()}
    b = {r.transaction_id for r in rows.where("run_id = 4").collect()}
    c = {r.transaction_id for r in rows.where("run_id = 5").collect()}
    assert a == b and len(a) == 150 and not (a & c)
    days = {r[0] for r in rows.where("run_id = 3").select(F.to_date("timestamp")).collect()}
    assert days == {dt.date(2025, 11, 30)}
    stored = synthetic.mark_stored(rows, spark.createDataFrame([], "transaction_id string"))
    flags = {r.run_id: r.n for r in stored.where("stored").groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert flags == {3: 150, 5: 150}


def test_regular_series_is_partition_independent(runs, spark):
    one = synthetic.numbered_rows(runs.where("profile = 'regular'"), chunk_rows=1_000)
    many = synthetic.numbered_rows(runs.where("profile = 'regular'"), chunk_rows=100_000)
    assert one.count() == many.count() == 250_001
    a = synthetic.regular_rows(runs).where("seq % 997 = 0")
    b = synthetic.regular_rows(runs.repartition(7)).where("seq % 997 = 0")
    assert rows_of(a) == rows_of(b)
    first = synthetic.regular_rows(runs).where("seq = 61").first()
    assert first.timestamp == dt.datetime(2024, 1, 1, 1, 1)
    assert 1 <= first.user_id <= 999 and 1 <= first.product_id <= 499


def test_gen_runs_table_shape(spark, sf0001):
    runs = read_table(spark, sf0001, "gen_runs")
    bulk = synthetic.bulk_rows(runs)
    want = runs.where("profile = 'bulk'").agg(F.sum("n_rows")).first()[0]
    assert bulk.count() == want
