"""Readers for the stored tables.

Each table is Parquet.  Readers declare nothing beyond the path so that
Catalyst can push filters and column pruning into the scan; callers select
only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.schema import AMOUNT_TYPE, PAYMENTS_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored payments table of a tables folder."""
    return read_table(spark, tables_dir, "payments").select(*PAYMENTS_COLUMNS)
