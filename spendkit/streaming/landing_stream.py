"""Load real CSV files into payments as they land in a folder.

Every trigger lists the folder by names and times only and takes the files that
no report names yet, in one listing however many they are and whatever their
names hold.  It then reads the text of these files, line by line and split over
tasks, whatever their size, and loads them by the rules of every other load.
Files are taken by modification time; those of the same time go by the number
that begins their name (``17_march.csv`` is number 17, called ``march.csv``),
then by path.

Text is UTF-8.  Lines end in LF, CRLF or CR, and a byte-order mark at the start
of a file belongs to no field.  A file with bytes that are not UTF-8 is rejected
whole.  All files stay where they are; ``file_outcomes`` says which ones have
been loaded, for whoever tidies the folder.  Spark's file sources pass over files
without a single byte, so those have no outcome.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendkit.schema import STATUS_NOT_UTF8
from spendkit.sources.landing import landed_files, numbered_lines
from spendkit.sources.store import batch_committed
from spendkit.streaming.ingest_stream import batch_key, load_arrivals, start_batches
from spendkit.workspace import materialize, path_exists

_OUTCOMES = "file_path string, status string, rows_read long, rows_inserted long, batch string"
_NUMBERED = r"^(\d{1,18})_(.*)$"


def landing_stream(spark: SparkSession, folder: str, files_per_load: int | None = None) -> DataFrame:
    """A look into ``folder`` at every trigger, as one row: folder, files_per_load.

    All files that are there load at once, or ``files_per_load`` at a time in order of arrival.
    """
    looks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return looks.select(F.lit(folder).alias("folder"), F.lit(files_per_load).cast("int").alias("files_per_load"))


def _files_to_load(spark: SparkSession, folder: str, out_dir: str, key: str, limit: int | None) -> DataFrame:
    """The files of load ``key``: those its report names if it was stopped after writing one, or else those without a report."""
    name = F.col("original_name")
    numbered = name.rlike(_NUMBERED)
    files = landed_files(spark, folder).select(
        "file_path",
        F.when(numbered, F.regexp_extract(name, _NUMBERED, 2)).otherwise(name).alias("original_name"),
        "modified_at",
        F.when(numbered, F.regexp_extract(name, _NUMBERED, 1)).cast("long").alias("file_id"),
    )
    if path_exists(spark, f"{out_dir}/file_log/batch={key}"):
        return materialize(files.join(spark.read.parquet(f"{out_dir}/file_log/batch={key}"), "file_path", "left_semi"))
    if path_exists(spark, f"{out_dir}/file_log"):
        files = files.join(file_outcomes(spark, out_dir), "file_path", "left_anti")
    return materialize(files.orderBy("modified_at", "file_id", "file_path").limit(limit) if limit else files)


def load_landed(spark: SparkSession, folder: str, table_path: str, out_dir: str, key: str, limit: int | None = None) -> bool:
    """Load the new files of ``folder``, ``limit`` at most; safe to call again with the same key.  False if there are none."""
    if batch_committed(spark, table_path, key):
        return True
    files = _files_to_load(spark, folder, out_dir, key, limit)
    paths = [r["file_path"] for r in files.select("file_path").collect()]
    if not paths:
        return False
    # The folder is read by a filter on paths, which Spark applies to its listing: as paths to read,
    # names with brackets or stars would be patterns, each looked up in the whole folder.
    text = spark.read.option("recursiveFileLookup", "true").text(folder).where(F.col("_metadata.file_path").isin(paths))
    lines, heads = numbered_lines(text)
    lines = materialize(lines)
    garbled = materialize(lines.where(~F.is_valid_utf8("line")).select("file_path").distinct())
    order = F.struct("modified_at", "file_id").alias("modified_at")
    readable = files.join(garbled, "file_path", "left_anti").select("file_path", "original_name", order)
    rejected = garbled.select("file_path", F.lit(STATUS_NOT_UTF8).alias("status"), *[F.lit(0).cast("long").alias(c) for c in ("rows_read", "rows_inserted")])
    lines, heads = (part.join(garbled, "file_path", "left_anti") for part in (lines, heads))
    load_arrivals(spark, readable, lines, table_path, out_dir, key, rejected, heads)
    return True


def start_landing_stream(
    spark: SparkSession, landed: DataFrame, base: DataFrame, table_path: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start loading ``landed`` (a ``landing_stream``); with ``available_now`` it stops once all present files are loaded.

    ``base`` holds the payments stored before the table at ``table_path`` existed.
    """

    def load(batch: DataFrame, stream: str, batch_id: int) -> None:
        look = batch.first()
        for part in count():
            key = f"{batch_key(stream, batch_id)}-{part:06d}"
            if not load_landed(spark, look["folder"], table_path, out_dir, key, look["files_per_load"]) or not look["files_per_load"]:
                break

    return start_batches(spark, landed, load, base, table_path, checkpoint, available_now)


def file_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every file so far: file_path, status, rows_read, rows_inserted."""
    return spark.read.schema(_OUTCOMES).parquet(f"{out_dir}/file_log").drop("batch")
