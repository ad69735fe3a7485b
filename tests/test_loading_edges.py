"""Loading and export where the input is unusual: long fields, padded values, odd file names, old files, time zones."""

from __future__ import annotations

import datetime as dt
import os

from helpers import payments, tx_id
from pyspark.sql import functions as F

from spendkit.functions import parsing
from spendkit.plans.ingest import export_lines, ingest_folder

HEADER = "transaction_id,user_id,product_id,timestamp,transaction_amount"


def line(n: int) -> str:
    return f"{tx_id(n)},7,1,2025-01-15 10:00:00,5.00"


def test_long_quoted_fields(spark):
    long = "x" * 200_000
    df = spark.createDataFrame([(f'1,"{long},",3',), ('"' + '""' * 50_000 + '",2',)], "line string")
    first, second = [r.f for r in df.select(parsing.csv_fields(F.col("line")).alias("f")).collect()]
    assert first == ["1", long + ",", "3"]
    assert second == ['"' * 50_000, "2"]


def test_line_ends_and_tabs_are_not_part_of_values(spark):
    values = [tx_id(1), "2025-01-15", "12", "1.50"]
    df = spark.createDataFrame([[v + pad for v in values] for pad in ("", "\r", "\t", "\n")], "i string, t string, n string, a string")
    rows = df.select(parsing.parse_uuid(F.col("i")), parsing.parse_timestamp(F.col("t")), parsing.parse_int(F.col("n")), parsing.parse_amount(F.col("a"))).collect()
    assert None not in rows[0]
    assert all(v is None for r in rows[1:] for v in r)


def test_files_load_whatever_their_name(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    names = ["my file.csv", "a%20b.csv", "größe+1.csv"]
    for n, name in enumerate(names):
        (landing / name).write_text(f"{HEADER}\n{line(n)}\n")
    rows = ingest_folder(spark, str(landing), payments(spark, []), str(tmp_path / "table"), str(tmp_path / "run"), "*.csv")
    assert {r.transaction_id for r in rows.collect()} == {tx_id(n) for n in range(3)}
    report = spark.read.parquet(str(tmp_path / "run" / "file_report"))
    assert {r.status for r in report.collect()} == {"ok"}


def test_export_keeps_wall_clock_times(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # a time that clocks in New York skip
        lines = export_lines(payments(spark, [(1, 1, "2025-03-09 02:30:00", "5.00"), (2, None, None, None)])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert lines[0].line.endswith("1,1,2025-03-09 02:30:00.000000,5.00")
    assert lines[1].line.endswith(",2,,,")
