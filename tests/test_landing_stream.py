"""Real files landing in a folder, and the id index that loads look stored ids up in."""

from __future__ import annotations

import os

from helpers import payments, tx_id
from pyspark.sql import functions as F
from spendkit.streaming.landing_stream import file_outcomes, landing_stream, start_landing_stream

HEADER = "transaction_id,user_id,product_id,timestamp,transaction_amount"


def text(ids: list[int], amount: str = "5.00", end: str = "\n", header: str = HEADER) -> str:
    return end.join([header, *[f"{tx_id(i)},1,2,2025-01-01 10:00:00,{amount}" for i in ids]])


def land(folder, name: str, content: str | bytes, seconds: int) -> None:
    folder.mkdir(exist_ok=True)
    path = folder / name
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (seconds, seconds))


def run(spark, tmp_path, base) -> str:
    """Load what is there; returns the name of the job group."""
    stream = landing_stream(spark, f"file://{tmp_path}/landing")
    args = [f"file://{tmp_path}/{name}" for name in ("payments", "out", "checkpoint")]
    query = start_landing_stream(spark, stream, base, *args)
    query.awaitTermination()
    return str(query.runId)


def outcomes(spark, tmp_path) -> dict:
    rows = file_outcomes(spark, f"file://{tmp_path}/out").select(F.url_decode(F.element_at(F.split("file_path", "/"), -1)).alias("name"), "status", "rows_read", "rows_inserted")
    return {r.name: (r.status, r.rows_read, r.rows_inserted) for r in rows.collect()}


def test_a_few_files_at_a_time_load_in_order_of_arrival(spark, tmp_path):
    folder = tmp_path / "landing"
    for i in (3, 1, 5, 2, 4):
        land(folder, f"{i}_a.csv", text([9, 10 + i], f"{i}.00"), 1_000)  # same second, so numbers decide
    args = [f"file://{tmp_path}/{name}" for name in ("payments", "out", "checkpoint")]
    stream = landing_stream(spark, f"file://{folder}", files_per_load=2)
    start_landing_stream(spark, stream, payments(spark, [(1, 2, "2025-01-01", "1.00")]), *args).awaitTermination()
    assert outcomes(spark, tmp_path) == {f"{i}_a.csv": ("ok", 2, 2 if i == 1 else 1) for i in range(1, 6)}
    assert len([d for d in os.listdir(tmp_path / "out" / "file_log") if d.startswith("batch=")]) == 3
