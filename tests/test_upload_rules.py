"""The CSV load's rules checked against a plain-Python reading of the same landed files.

The Python side walks every file and line one by one with the standard
``csv`` and ``decimal`` modules; the Spark jobs must agree with it on the
landing tables of sf0.01 and of the odd copy (nulls, repeats, dirty text).
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from spendkit.operators import uploads
from spendkit.sources.tables import read_payments, read_table

REQUIRED = ["transaction_id", "user_id", "product_id", "timestamp", "transaction_amount"]
NA = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}
MONTHS = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), start=1)}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line else [""]


def py_uuid(text):
    t = text.strip(" ")
    if len(t) >= 2 and t.startswith("{") and t.endswith("}"):
        t = t[1:-1]
    if re.fullmatch(r"[0-9a-fA-F]{32}", t) or re.fullmatch(
        r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", t
    ):
        h = t.replace("-", "").lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    return None


def py_decimal(text):
    if not NUMBER.fullmatch(text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def py_int(text):
    d = py_decimal(text)
    if d is None or abs(d) >= 2**32:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -(2**31) <= v < 2**31 else None


def py_amount(text):
    d = py_decimal(text)
    if d is None or abs(d) >= 10**9:
        return None
    v = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(100_000_000) else None


def _mk(y, mo, d, h=0, mi=0, s=0, us=0):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(us))
    except ValueError:
        return None


def py_ts(t):
    m = re.fullmatch(
        r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?", t
    )
    if m:
        y, mo, d, h, mi, s, frac, off = m.groups()
        us = int((frac or "").ljust(6, "0")[:6] or 0)
        v = _mk(y, mo, d, h or 0, mi or 0, s or 0, us)
        if v is None or not off or off == "Z":
            return v
        if int(off[4:6]) > 59:
            return None
        sign = -1 if off[0] == "-" else 1
        return v - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?", t)
    if m:
        a, b, y, h, mi, s = m.groups()
        mo, d = (b, a) if int(a) > 12 else (a, b)
        return _mk(y, mo, d, h, mi, s or 0)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))? (AM|PM)", t)
    if m:
        mo, d, y, h, mi, s, ap = m.groups()
        if not 1 <= int(h) <= 12:
            return None
        return _mk(y, mo, d, int(h) % 12 + (12 if ap == "PM" else 0), mi, s or 0)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?", t)
    if m:
        y, mo, d, h, mi, s = m.groups()
        return _mk(y, mo, d, h, mi, s or 0)
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})", t)
    if m:
        return _mk(*m.groups())
    m = re.fullmatch(r"([A-Z][a-z]{2}) (\d{1,2}), (\d{4})", t)
    if m and m.group(1) in MONTHS:
        return _mk(m.group(3), MONTHS[m.group(1)], m.group(2))
    m = re.fullmatch(r"(\d{1,2}) ([A-Z][a-z]{2}) (\d{4})", t)
    if m and m.group(2) in MONTHS:
        return _mk(m.group(3), MONTHS[m.group(2)], m.group(1))
    return None


def brute_force(tables_dir: str):
    files = pd.read_parquet(f"{tables_dir}/upload_files.parquet")
    lines = pd.read_parquet(f"{tables_dir}/upload_lines.parquet")
    stored_ids = set(pd.read_parquet(f"{tables_dir}/payments.parquet", columns=["transaction_id"]).transaction_id)
    by_file = {p: g.sort_values("line_no") for p, g in lines.groupby("file_path")}
    status, coerced, read_count = {}, [], {}
    for f in files.itertuples():
        flines = by_file.get(f.file_path, lines.iloc[0:0])
        data = [(r.line_no, r.line) for r in flines.itertuples() if r.line_no >= 1 and r.line.strip(" \t") != ""]
        read_count[f.file_path] = len(data)
        if not f.original_name.endswith(".csv"):
            status[f.file_path] = ("not_csv", 0)
            continue
        hdr_rows = flines[flines.line_no == 0]
        hdr = split(hdr_rows.line.iloc[0]) if len(hdr_rows) else []
        if set(REQUIRED) - set(hdr):
            status[f.file_path] = ("missing_columns", 0)
            continue
        pos = {c: hdr.index(c) for c in REQUIRED}
        long_lines = bad_lines = 0
        any_long = any_bad = False
        for no, line in data:
            fields = split(line)
            raw = {c: (fields[pos[c]] if pos[c] < len(fields) else None) for c in REQUIRED}
            clean = {c: (None if v is None or v.strip(" ") in NA else v.strip(" ")) for c, v in raw.items()}
            tid = py_uuid(clean["transaction_id"]) if clean["transaction_id"] is not None else None
            vals = {
                "user_id": py_int(clean["user_id"]) if clean["user_id"] is not None else None,
                "product_id": py_int(clean["product_id"]) if clean["product_id"] is not None else None,
                "timestamp": py_ts(clean["timestamp"]) if clean["timestamp"] is not None else None,
                "transaction_amount": py_amount(clean["transaction_amount"]) if clean["transaction_amount"] is not None else None,
            }
            bad = int(tid is None) + sum(int(clean[c] is not None and vals[c] is None) for c in vals)
            is_long = len(fields) > len(hdr)
            any_long |= is_long
            any_bad |= bad > 0
            bad_lines += int(is_long or bad > 0)
            long_lines += int(is_long)
            coerced.append((f.file_path, no, tid, vals["user_id"], vals["product_id"], vals["timestamp"], vals["transaction_amount"], bad, f.modified_at))
        if set(hdr) - set(REQUIRED):
            status[f.file_path] = ("extra_columns", 0)
        elif any_long:
            status[f.file_path] = ("ragged", bad_lines)
        elif any_bad:
            status[f.file_path] = ("bad_values", bad_lines)
        else:
            status[f.file_path] = ("ok", bad_lines)
    ok_rows = sorted((r for r in coerced if status[r[0]][0] == "ok"), key=lambda r: (r[8], r[0], r[1]))
    winners = {}
    for r in ok_rows:
        winners.setdefault(r[2], r)
    inserted = {tid: r for tid, r in winners.items() if tid not in stored_ids}
    return status, coerced, read_count, winners, inserted, ok_rows, stored_ids


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    files = read_table(spark, tables_dir, "upload_files")
    lines = read_table(spark, tables_dir, "upload_lines")
    return spark, files, lines, read_payments(spark, tables_dir), brute_force(tables_dir)


def test_file_status(case):
    spark, files, lines, stored, (status, *_rest) = case
    got = {r.file_path: (r.status, r.bad_lines) for r in uploads.validate_upload_files(files, lines).collect()}
    assert got == status
    assert {s for s, _ in status.values()} >= {"ok", "not_csv"}


def test_coerced_rows(case):
    spark, files, lines, stored, (status, coerced, *_rest) = case
    got = {
        (r.file_path, r.line_no): (r.transaction_id, r.user_id, r.product_id, r.timestamp, r.transaction_amount, r.bad_values)
        for r in uploads.coerce_upload_rows(files, lines).collect()
    }
    want = {(c[0], c[1]): tuple(c[2:8]) for c in coerced}
    assert got == want


def test_first_wins_and_stored_rows(case):
    spark, files, lines, stored, (_s, _c, _r, winners, inserted, *_rest) = case
    got = {r.transaction_id: (r.file_path, r.line_no) for r in uploads.first_wins(uploads.loadable_rows(files, lines)).collect()}
    assert got == {tid: (r[0], r[1]) for tid, r in winners.items()}
    rows = uploads.stored_rows(files, lines, stored).collect()
    assert {r.transaction_id: (r.file_path, r.line_no) for r in rows} == {t: (r[0], r[1]) for t, r in inserted.items()}


def test_only_new_keeps_repeats(case):
    spark, files, lines, stored, (_s, _c, _r, _w, _i, ok_rows, stored_ids) = case
    got = sorted((r.file_path, r.line_no) for r in uploads.only_new(uploads.loadable_rows(files, lines), stored).collect())
    assert got == sorted((r[0], r[1]) for r in ok_rows if r[2] not in stored_ids)


def test_file_report(case):
    spark, files, lines, stored, (status, _c, read_count, _w, inserted, *_rest) = case
    rep = {r.file_path: (r.status, r.rows_read, r.rows_inserted) for r in uploads.ingest_file_report(files, lines, stored).collect()}
    per_file = {}
    for r in inserted.values():
        per_file[r[0]] = per_file.get(r[0], 0) + 1
    want = {
        p: (s, 0 if s == "not_csv" else read_count[p], per_file.get(p, 0) if s == "ok" else 0) for p, (s, _) in status.items()
    }
    assert rep == want
    assert sum(v[2] for v in rep.values()) == len(inserted)


def test_duplicate_ids(case):
    spark, files, lines, stored, (_s, _c, _r, _w, _i, ok_rows, stored_ids) = case
    groups = {}
    for r in ok_rows:
        groups.setdefault(r[2], []).append(r)
    want = {}
    for tid, rs in groups.items():
        if len(rs) >= 2 or tid in stored_ids:
            first = rs[0]
            want[tid] = (len(rs), len({r[0] for r in rs}), tid in stored_ids, None if tid in stored_ids else first[0])
    got = {
        r.transaction_id: (r.lines, r.files, r.stored, r.winner_file)
        for r in uploads.duplicate_ids_across_files(files, lines, stored).collect()
    }
    assert got == want


def test_timestamp_texts(case):
    spark, files, lines, *_rest = case
    for r in uploads.parse_timestamps(files, lines).collect():
        want = None if r.raw in NA else py_ts(r.raw)
        assert (r.ts, r.valid) == (want, r.raw in NA or want is not None), r.raw


def test_canonical_id_texts(case):
    spark, files, lines, stored, (status, coerced, *_rest) = case
    got = {r.raw: r.canonical for r in uploads.canonical_transaction_ids(files, lines).collect()}
    fl = {r.file_path: r for r in files.collect()}
    want = {}
    headers = {}
    for r in lines.where("line_no = 0").collect():
        headers[r.file_path] = split(r.line)
    for r in lines.where("line_no >= 1").collect():
        f = fl.get(r.file_path)
        hdr = headers.get(r.file_path, [])
        if f is None or not f.original_name.endswith(".csv") or set(REQUIRED) - set(hdr) or not r.line.strip(" \t"):
            continue
        fields = split(r.line)
        pos = hdr.index("transaction_id")
        if pos < len(fields):
            raw = fields[pos].strip(" ")
            want[raw] = py_uuid(raw) if raw not in NA else None
    assert got == want
