"""Synthetic-data jobs driven by the ``gen_runs`` table: bulk loads, nightly batches, stress series.

Generated rows are appended straight to the payments table (no detour
through CSV), except for the stress workload, whose purpose is to push the
series through the validated CSV loader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.operators import synthetic
from spendkit.plans.ingest import ingest_files, ingest_folder, timestamp_text
from spendkit.schema import PAYMENTS_COLUMNS
from spendkit.sources.landing import landed_files, landed_lines
from spendkit.sources.store import append_batch, payments_with_store
from spendkit.sources.tables import read_payments, read_table
from spendkit.workspace import delete_own_path, new_run_dir


def load_generated(
    spark: SparkSession, generated: DataFrame, base: DataFrame, table_path: str, run_dir: str, export: str | None = None
) -> DataFrame:
    """Flag generated rows new to payments and earlier runs, append the new ones, return all flagged rows.

    With ``export``, each run's rows are also written as headered CSV files to a folder of their own in it.
    """
    stored = payments_with_store(base, spark, table_path)
    marked = synthetic.mark_stored(generated, stored)
    marked.write.mode("error").parquet(f"{run_dir}/generated")
    result = spark.read.parquet(f"{run_dir}/generated")
    if export:
        _write_run_files(result, export)
    new_rows = result.where(F.col("stored")).select(*PAYMENTS_COLUMNS)
    append_batch(spark, new_rows, table_path)
    return result


def _generation_job(spark: SparkSession, tables_dir: str, rows_fn, name: str, export: str | None = None) -> DataFrame:
    run_dir = new_run_dir(spark, name)
    runs = read_table(spark, tables_dir, "gen_runs")
    return load_generated(
        spark, rows_fn(runs), read_payments(spark, tables_dir), f"{run_dir}/payments", run_dir, export
    )


def load_bulk_job(spark: SparkSession, tables_dir: str, export: str | None = None) -> DataFrame:
    """Make and store each bulk run's rows; with ``export``, write them as CSV files there too."""
    return _generation_job(spark, tables_dir, synthetic.bulk_rows, "bulk", export)


def load_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _generation_job(spark, tables_dir, synthetic.daily_rows, "daily")


def generate_regular_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synthetic.regular_rows(read_table(spark, tables_dir, "gen_runs"))


def _write_run_files(rows: DataFrame, landing: str) -> None:
    """Write each run's rows as headered CSV files in a folder of its own."""
    (
        rows.select(
            F.lpad(F.col("run_id").cast("string"), 20, "0").alias("run"),
            "transaction_id",
            F.col("user_id").cast("string").alias("user_id"),
            F.col("product_id").cast("string").alias("product_id"),
            timestamp_text("timestamp").alias("timestamp"),
            F.col("transaction_amount").cast("string").alias("transaction_amount"),
        )
        .write.mode("error")
        .partitionBy("run")
        .option("header", True)
        .csv(landing)
    )


def _run_of_file() -> Column:
    return F.regexp_extract(F.col("file_path"), r"/run=(\d+)/", 1).cast("long")


def load_bulk_csv(spark: SparkSession, runs: DataFrame, base: DataFrame, run_dir: str) -> DataFrame:
    """Write each bulk run's rows as CSV files and load those; returns the stored rows with their run.

    All runs load together: a run's files count as having arrived at its
    ``as_of``, and those of equal times in the order of run ids, so an id is
    stored from the first run that has it.  The files are removed afterwards.
    """
    landing, table_path = f"{run_dir}/landing", f"{run_dir}/payments"
    _write_run_files(synthetic.bulk_rows(runs), landing)
    arrived = runs.select(F.col("run_id").alias("_run"), F.col("as_of").alias("modified_at"))
    files = landed_files(spark, landing, "*.csv").drop("modified_at").join(arrived, _run_of_file() == F.col("_run")).drop("_run")
    stored = payments_with_store(base, spark, table_path)
    lines, heads = landed_lines(spark, landing, "*.csv")
    rows = ingest_files(spark, files, lines, stored, table_path, run_dir, heads=heads)
    delete_own_path(spark, landing)
    return rows.select(_run_of_file().alias("run_id"), *PAYMENTS_COLUMNS)


def load_bulk_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "bulk-csv")
    return load_bulk_csv(spark, read_table(spark, tables_dir, "gen_runs"), read_payments(spark, tables_dir), run_dir)


def stress_ingest(spark: SparkSession, runs: DataFrame, base: DataFrame, run_dir: str) -> DataFrame:
    """Write each regular series as CSV, load it through the validated CSV ingest, report per run."""
    landing = f"{run_dir}/landing"
    _write_run_files(synthetic.regular_rows(runs), landing)
    table_path = f"{run_dir}/payments"
    ingest_folder(spark, landing, payments_with_store(base, spark, table_path), table_path, run_dir, "*.csv")
    report = spark.read.parquet(f"{run_dir}/file_report")
    per_run = report.groupBy(_run_of_file().alias("run_id")).agg(
        F.sum("rows_read").alias("rows_read"), F.sum("rows_inserted").alias("rows_inserted")
    )
    return runs.where(F.col("profile") == "regular").select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
    )


def stress_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stress_ingest(
        spark, read_table(spark, tables_dir, "gen_runs"), read_payments(spark, tables_dir), new_run_dir(spark, "stress")
    )
