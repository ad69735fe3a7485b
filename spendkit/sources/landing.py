"""Landed CSV files as the loader sees them: a file listing and numbered text lines.

The loader's rules work on two frames: files (path, name, arrival time) and
lines (path, 0-based line number, text).  These readers build both from a
folder of real files, so files written by users, batch jobs or the export
job are loaded by exactly the same rules as the stored landing tables.

Line numbers are exact without any per-file window: each input split is
counted, split counts are summed per file in order of their byte offset (one
row per split), and a line's number is its split's offset plus its position
inside the split.  A very large file therefore stays spread over many tasks.

The pass that counts also notes each file's header and number of data lines, so
a load reads the text twice in all: once to count, once to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendkit.functions.parsing import is_blank
from spendkit.workspace import materialize


def landed_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under ``folder`` (recursively): path, name, and modification time as arrival time."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select("path", "modificationTime", F.col("_metadata.file_path").alias("file_path"))
    )
    # Written once: one row per file.  Spark then sizes joins against the listing by its
    # real size rather than by the files' contents.
    return materialize(listing.select(
        "file_path",  # spelled as for the lines below, whatever the name holds
        F.element_at(F.split(F.col("path"), "/"), -1).alias("original_name"),
        F.lit("upload").alias("source"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    ))


def landed_lines(spark: SparkSession, folder: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """Every line of the files under ``folder`` with its exact 0-based line number, and the files' heads."""
    return numbered_lines(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(folder))


def numbered_lines(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines and heads of text files as Spark's text source reads them.

    Lines are file_path, line_no (from 0) and line; heads are as those of ``operators.uploads.file_heads``.
    """
    raw = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = raw.groupBy("file_path", "_block").agg(
        F.min("_pos").alias("_first_pos"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~is_blank(F.col("line"))).alias("_filled"),
        F.min_by(F.when(F.col("_block") == 0, F.col("line")), "_pos").alias("_header"),
    )
    # One row per input split, written so that Spark knows its size when it plans the join.
    splits = materialize(splits)
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_path", "_block", "_first_pos", "_offset")
    numbered = raw.join(offsets, ["file_path", "_block"])
    lines = numbered.select(
        "file_path",
        (F.col("_offset") + F.col("_pos") - F.col("_first_pos")).cast("int").alias("line_no"),
        "line",
    )
    per_file = splits.groupBy("file_path").agg(F.max("_header").alias("line"), F.sum("_filled").alias("_filled"))
    heads = per_file.select(
        "file_path",
        F.lit(0).alias("line_no"),
        "line",
        (F.col("_filled") - F.when(is_blank(F.col("line")), 0).otherwise(1)).alias("data_lines"),
    )
    return lines, heads
