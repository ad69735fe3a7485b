"""A load reads landed text twice, and of the stored ids only those near its own."""

from __future__ import annotations

import random

from helpers import rows_of, tx_id
from pyspark.sql import functions as F

from spendkit.operators import uploads
from spendkit.plans.ingest import ingest_folder
from spendkit.sources.landing import landed_lines

HEADER = "transaction_id,user_id,product_id,timestamp,transaction_amount"


def line(n: int) -> str:
    return f"{tx_id(n)},7,1,2025-01-15 10:00:00,5.00"


def bytes_read(spark) -> int:
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_landed_text_is_read_twice(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    words = random.Random(1).choices(["NA", "null", ""], k=40)
    padding = " " * 20_000  # packs well, so that what the load writes and reads again counts for little
    text = "\n".join([HEADER, *(f"{tx_id(n)},7{padding},{words[n % 40]},2025-01-15,5.00" for n in range(1_000))])
    (landing / "padded.csv").write_text(text)

    before = bytes_read(spark)
    spark.read.text(str(landing)).select(F.sum(F.length("value"))).collect()
    once = bytes_read(spark) - before
    assert once >= len(text)

    before = bytes_read(spark)
    rows = ingest_folder(spark, str(landing), None, str(tmp_path / "table"), str(tmp_path / "run"))
    assert bytes_read(spark) - before < 2.2 * once
    assert rows.count() == 1_000


def test_heads_of_files(spark, tmp_path):
    files = {"a.csv": f"{HEADER}\n\n{line(1)}\r\n \t\n{line(2)}", "b.csv": "\n1\n2\n", "c.csv": HEADER, "d.csv": "\r\r1"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")  # several parts a file
    try:
        lines, heads = landed_lines(spark, str(tmp_path))
        got = {r.file_path[-5:]: (r.line_no, r.line, r.data_lines) for r in heads.collect()}
        assert rows_of(heads) == rows_of(uploads.file_heads(lines))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert got == {"a.csv": (0, HEADER, 2), "b.csv": (0, "", 2), "c.csv": (0, HEADER, 0), "d.csv": (0, "", 1)}
