"""CSV loading jobs over a tables folder holding ``upload_files``, ``upload_lines`` and ``payments``.

The read-only jobs report on landed files (acceptance, headers, parsing,
validation, duplicates).  ``ingest_files`` is the load itself: it computes
the rows to store, materialises them once (so the result cannot change when
the table grows), records each file's outcome, and appends the rows to the
payments table as one all-or-nothing batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.operators import uploads
from spendkit.operators.summary import user_summary
from spendkit.schema import PAYMENTS_COLUMNS
from spendkit.sources.id_index import index_ids, possibly_stored_ids
from spendkit.sources.landing import landed_files, landed_lines
from spendkit.sources.store import append_batch, payments_with_store, read_store
from spendkit.sources.tables import read_payments, read_table
from spendkit.workspace import materialize, new_run_dir


def _landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_lines")


def upload_acceptance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_acceptance(read_table(spark, tables_dir, "upload_files"))


def missing_columns_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.missing_columns_check(*_landing(spark, tables_dir))


def read_csv_by_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_csv_by_header(*_landing(spark, tables_dir))


def coerce_upload_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.coerce_upload_rows(*_landing(spark, tables_dir))


def parse_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.parse_timestamps(*_landing(spark, tables_dir))


def canonical_transaction_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.canonical_transaction_ids(*_landing(spark, tables_dir))


def validate_upload_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed file.  Lines are written before they are grouped, so a huge file's join can be split."""
    files, lines = _landing(spark, tables_dir)
    return uploads.validate_upload_files(files, lines, materialize(uploads.parse_lines(files, lines)))


def upload_error_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault that keeps a landed file from loading, for its uploader to mend."""
    return uploads.upload_error_report(*_landing(spark, tables_dir), materialize(validate_upload_files_job(spark, tables_dir)))


def _loadable(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows of loadable files and the file statuses, from lines parsed once."""
    files, lines = _landing(spark, tables_dir)
    parsed = materialize(uploads.parse_lines(files, lines))
    status = uploads.validate_upload_files(files, lines, parsed)
    return uploads.loadable_rows(files, lines, parsed, status), status


def first_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = uploads.first_wins(_loadable(spark, tables_dir)[0])
    return winners.select(*PAYMENTS_COLUMNS, "file_path", "line_no")


def only_new_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fresh = uploads.only_new(_loadable(spark, tables_dir)[0], read_payments(spark, tables_dir))
    return fresh.select("file_path", "line_no", *PAYMENTS_COLUMNS)


def duplicate_ids_across_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _loadable(spark, tables_dir)[0]
    return uploads.duplicate_ids(rows, read_payments(spark, tables_dir))


def ingest_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _landing(spark, tables_dir)
    rows, status = _loadable(spark, tables_dir)
    inserted = uploads.only_new(uploads.first_wins(rows), read_payments(spark, tables_dir))
    return uploads.ingest_file_report(files, lines, read_payments(spark, tables_dir), inserted=inserted, status=status)


def ingest_files(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    stored: DataFrame | None,
    table_path: str,
    run_dir: str,
    batch_key: str | None = None,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Load landed files into the payments table at ``table_path``; returns the stored rows.

    ``stored`` is every row already in payments (the base table and earlier
    batches), whose ids are all read.  With None, ids are looked up in the
    table's id index (``sources.id_index``), of which a small load reads a small
    part; rows from before the table had batches count once they are indexed.

    Lines are parsed once and written; file statuses, the
    stored rows and the per-file report all reuse them.  The stored rows and
    the report are written under ``run_dir`` before the append, so re-reading
    them never re-runs the duplicate check against the grown table.
    """
    if heads is None:
        heads = materialize(uploads.file_heads(lines))
    parsed = materialize(uploads.parse_lines(files, lines, heads))
    status = uploads.validate_upload_files(files, heads, parsed)
    rows = uploads.first_wins(uploads.loadable_rows(files, lines, parsed, status))
    if stored is None:
        rows = materialize(rows)
    known = possibly_stored_ids(spark, rows, table_path) if stored is None else stored
    rows = uploads.only_new(rows, known).select(*PAYMENTS_COLUMNS, "file_path", "line_no")
    rows.write.mode("error").parquet(f"{run_dir}/stored_rows")
    batch = spark.read.parquet(f"{run_dir}/stored_rows")
    report = uploads.ingest_file_report(files, lines, inserted=batch, status=status, heads=heads)
    report.write.mode("error").parquet(f"{run_dir}/file_report")
    key = append_batch(spark, batch.select(*PAYMENTS_COLUMNS), table_path, key=batch_key)
    if stored is None and key:
        index_ids(spark, batch, table_path, key)
    return batch


def ingest_folder(
    spark: SparkSession, landing: str, stored: DataFrame | None, table_path: str, run_dir: str, glob: str = "*"
) -> DataFrame:
    """Load the files of a landing folder by the rules of ``ingest_files``; returns the stored rows.

    Loaded and rejected files are both left in place; the per-file report
    under ``run_dir/file_report`` says which files were loaded, for whoever
    tidies the landing folder.
    """
    files = landed_files(spark, landing, glob)
    lines, heads = landed_lines(spark, landing, glob)
    return ingest_files(spark, files, lines, stored, table_path, run_dir, heads=heads)


def ingest_csv_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed file of a tables folder into a fresh appended-batch table over its payments."""
    run_dir = new_run_dir(spark, "ingest")
    files, lines = _landing(spark, tables_dir)
    table_path = f"{run_dir}/payments"
    base = read_payments(spark, tables_dir)
    stored = payments_with_store(base, spark, table_path)
    return ingest_files(spark, files, lines, stored, table_path, run_dir)


def append_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table after the CSV load's batch is appended, with its ``txn_month`` partition column."""
    run_dir = new_run_dir(spark, "append")
    files, lines = _landing(spark, tables_dir)
    table_path = f"{run_dir}/payments"
    base = read_payments(spark, tables_dir)
    ingest_files(spark, files, lines, payments_with_store(base, spark, table_path), table_path, run_dir)
    return payments_with_store(base, spark, table_path)


def user_summary_month_pruned_job(
    spark: SparkSession, tables_dir: str, start_date: str = "2025-01-15", end_date: str = "2025-04-10"
) -> DataFrame:
    """Spending summary of each user from the month-partitioned store, reading only the months of the date range.

    The store holds the payments table and what the CSV load adds to it.
    ``months_read`` lists the first days of the months that are read.
    """
    run_dir = new_run_dir(spark, "summary")
    table_path = f"{run_dir}/payments"
    append_batch(spark, read_payments(spark, tables_dir), table_path, key="payments")
    ingest_files(spark, *_landing(spark, tables_dir), read_store(spark, table_path), table_path, run_dir)
    first, last = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    months = F.sequence(F.trunc(first, "month"), last, F.expr("interval 1 month"))
    return user_summary(read_store(spark, table_path), start_date, end_date).withColumn("months_read", months)


def timestamp_text(column: str) -> Column:
    """A wall-clock time with six digits of a second, the same in every session time zone."""
    text = F.to_csv(F.struct(column), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.when(F.col(column).isNotNull(), text)


def export_lines(payments: DataFrame) -> DataFrame:
    """Each payment as one CSV line: fields in storage order, no quotes, NULL as an empty field."""
    fields = [
        F.col("transaction_id"),
        F.col("user_id").cast("string"),
        F.col("product_id").cast("string"),
        timestamp_text("timestamp"),
        F.col("transaction_amount").cast("string"),
    ]
    return payments.select("transaction_id", F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]).alias("line"))


def write_csv(payments: DataFrame, folder: str) -> None:
    """Write payments as a headered CSV folder in the export format, readable back by the loader."""
    payments.select(
        "transaction_id",
        F.col("user_id").cast("string").alias("user_id"),
        F.col("product_id").cast("string").alias("product_id"),
        timestamp_text("timestamp").alias("timestamp"),
        F.col("transaction_amount").cast("string").alias("transaction_amount"),
    ).write.mode("error").option("header", True).option("quoteAll", False).csv(folder)


def export_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export payments as a headered CSV folder; returns each payment's CSV line."""
    payments = read_payments(spark, tables_dir)
    write_csv(payments, f"{new_run_dir(spark, 'export')}/csv")
    return export_lines(payments)
