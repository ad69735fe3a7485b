"""Rules for loading landed CSV files into payments.

A landed file is a row of ``upload_files`` (path, name, arrival time) and its
text is in ``upload_lines`` (one row per line, line 0 the header).  The rules:

* only names ending in ``.csv`` are uploads;
* columns bind by header name, in any order; a header must name all five
  payment columns and nothing else to load;
* every data line is parsed to typed values; a line with more fields than the
  header, or a value that does not parse, rejects the whole file;
* among loadable files, in arrival order, the first line carrying an id wins;
  ids already stored are skipped.

Everything is expressed as joins and aggregations keyed by file or id, so a
file holding a large share of all lines is split by adaptive query execution
and aggregated partially, never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendkit.functions.parsing import (
    clean_field,
    csv_fields,
    is_blank,
    is_na_token,
    parse_amount,
    parse_int,
    parse_timestamp,
    parse_uuid,
)
from spendkit.schema import (
    PAYMENTS_COLUMNS,
    REQUIRED_COLUMNS,
    STATUS_BAD_VALUES,
    STATUS_EXTRA_COLUMNS,
    STATUS_MISSING_COLUMNS,
    STATUS_NOT_CSV,
    STATUS_OK,
    STATUS_RAGGED,
)
from spendkit.workspace import materialize

_ORDER = ["modified_at", "file_path", "line_no"]
_PAYLOAD = ["user_id", "product_id", "timestamp", "transaction_amount"]


def _required() -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])


def upload_acceptance(files: DataFrame) -> DataFrame:
    """Whether each landed file counts as a CSV upload: its name ends in ``.csv``, case and spaces kept."""
    return files.select("file_path", F.col("original_name").endswith(".csv").alias("accepted"))


def _headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted file: header names, header width, missing and extra names, arrival time."""
    accepted = files.where(F.col("original_name").endswith(".csv")).select("file_path", "modified_at")
    header_lines = lines.where(F.col("line_no") == 0).select("file_path", csv_fields(F.col("line")).alias("_hdr"))
    h = accepted.join(header_lines, "file_path", "left").withColumn(
        "_hdr", F.coalesce(F.col("_hdr"), F.array().cast("array<string>"))
    )
    return h.select(
        "file_path",
        "modified_at",
        "_hdr",
        F.size("_hdr").alias("_width"),
        F.sort_array(F.array_except(_required(), F.col("_hdr"))).alias("missing"),
        F.sort_array(F.array_except(F.col("_hdr"), _required())).alias("extra"),
    )


def require_columns(columns: list[str]) -> None:
    """Raise when a header lacks any of the five payment columns (names compared exactly)."""
    missing = sorted(set(REQUIRED_COLUMNS) - set(columns))
    if missing:
        raise ValueError(f"CSV missing required columns: {', '.join(missing)}")


def missing_columns_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per accepted file: required names its header lacks and names beyond them, sorted, each once."""
    return _headers(files, lines).select("file_path", "missing", "extra")


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") >= 1) & ~is_blank(F.col("line")))


def file_heads(lines: DataFrame) -> DataFrame:
    """One row per file: file_path, line_no (0), line (the header) and data_lines, the number of its data lines.

    Written once, heads take the place of ``lines`` wherever only headers are needed.
    """
    header = F.array_min(F.collect_set(F.when(F.col("line_no") == 0, F.col("line"))))
    data_lines = F.count_if((F.col("line_no") >= 1) & ~is_blank(F.col("line")))
    heads = lines.groupBy("file_path").agg(header.alias("line"), data_lines.alias("data_lines"))
    return heads.select("file_path", F.lit(0).alias("line_no"), "line", "data_lines")


def read_csv_by_header(
    files: DataFrame, lines: DataFrame, keep_order: bool = False, heads: DataFrame | None = None
) -> DataFrame:
    """Data lines of readable files as the five text fields, bound by header name.

    A file is readable when it is accepted and its header names all five
    columns; extra columns are ignored here.  Fields keep their text
    unchanged; a position beyond the end of the line gives NULL.
    """
    h = _headers(files, lines if heads is None else heads).where(F.size("missing") == 0)
    positions = [F.array_position(F.col("_hdr"), c).alias(f"_p_{c}") for c in REQUIRED_COLUMNS]
    h = h.select("file_path", "modified_at", "_width", F.size("extra").alias("_n_extra"), *positions)
    if heads is not None:
        # One row per file: written, it has a size that Spark knows, and a large file's lines need not meet in one task.
        h = materialize(h)
    data = _data_lines(lines).select("file_path", "line_no", csv_fields(F.col("line")).alias("_f"))
    joined = data.join(h, "file_path")
    n = F.size("_f")
    fields = [
        F.when(F.col(f"_p_{c}") <= n, F.element_at(F.col("_f"), F.col(f"_p_{c}").cast("int"))).alias(c)
        for c in REQUIRED_COLUMNS
    ]
    out = joined.select("file_path", "line_no", *fields, n.cast("int").alias("n_fields"), "_width", "_n_extra", "modified_at")
    if keep_order:
        return out
    return out.select("file_path", "line_no", *REQUIRED_COLUMNS, "n_fields")


def coerce_fields(read: DataFrame) -> DataFrame:
    """Typed payment values per read line and the number of fields that failed to parse.

    Fields are trimmed; missing-value tokens and absent fields are NULL
    without error.  A NULL transaction id always counts as a failure.  The
    cleaned texts are computed once in their own projection (Spark keeps a
    non-trivial expression used several times there), so every parser reads
    a plain column instead of re-trimming its input in each branch.
    """
    keep = [c for c in read.columns if c not in REQUIRED_COLUMNS]
    cleaned = read.select(*keep, *[clean_field(F.col(c)).alias(f"_c_{c}") for c in REQUIRED_COLUMNS])
    typed = cleaned.select(
        *keep,
        *[F.col(f"_c_{c}") for c in REQUIRED_COLUMNS],
        parse_uuid(F.col("_c_transaction_id")).alias("transaction_id"),
        parse_int(F.col("_c_user_id")).alias("user_id"),
        parse_int(F.col("_c_product_id")).alias("product_id"),
        parse_timestamp(F.col("_c_timestamp")).alias("timestamp"),
        parse_amount(F.col("_c_transaction_amount")).alias("transaction_amount"),
    )

    def failed(c: str) -> Column:
        return F.when(F.col(f"_c_{c}").isNotNull() & F.col(c).isNull(), 1).otherwise(0)

    bad = (
        F.when(F.col("transaction_id").isNull(), 1).otherwise(0)
        + failed("user_id")
        + failed("product_id")
        + failed("timestamp")
        + failed("transaction_amount")
    )
    return typed.select(*keep, *PAYMENTS_COLUMNS, bad.cast("int").alias("bad_values"))


def coerce_upload_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each read line as the five typed columns of payments plus its count of failed values."""
    typed = coerce_fields(read_csv_by_header(files, lines))
    return typed.select("file_path", "line_no", *PAYMENTS_COLUMNS, "bad_values")


def parse_timestamps(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct trimmed timestamp text of read lines, with its wall-clock value and validity."""
    raw = read_csv_by_header(files, lines).select(F.trim("timestamp").alias("raw")).where(F.col("raw").isNotNull())
    d = raw.distinct()
    ts = parse_timestamp(F.col("raw"))
    return d.select(
        "raw",
        F.when(~is_na_token(F.col("raw")), ts).alias("ts"),
        (is_na_token(F.col("raw")) | ts.isNotNull()).alias("valid"),
    )


def canonical_transaction_ids(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct trimmed transaction id text of read lines with its canonical UUID, or NULL."""
    raw = read_csv_by_header(files, lines).select(F.trim("transaction_id").alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", parse_uuid(F.col("raw")).alias("canonical"))


def parse_lines(files: DataFrame, lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every read line with its arrival order, typed values, failed-value count and too-long flag.

    The load's later steps (file status, loadable rows, reports) all start
    from this frame, so a job can compute it once and reuse it.
    """
    typed = coerce_fields(read_csv_by_header(files, lines, keep_order=True, heads=heads))
    return typed.select(
        *_ORDER,
        *PAYMENTS_COLUMNS,
        "bad_values",
        (F.col("n_fields") > F.col("_width")).alias("too_long"),
    )


def validate_upload_files(files: DataFrame, lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per landed file: status (not_csv, missing_columns, extra_columns, ragged, bad_values, ok) and bad_lines.

    A file's status depends only on its own name and lines.
    """
    if parsed is None:
        parsed = parse_lines(files, lines)
    flags = parsed.groupBy("file_path").agg(
        F.max(F.col("too_long").cast("int")).alias("_any_long"),
        F.max((F.col("bad_values") > 0).cast("int")).alias("_any_bad"),
        F.count_if(F.col("too_long") | (F.col("bad_values") > 0)).alias("_bad_lines"),
    )
    hdr = _headers(files, lines).select("file_path", F.size("missing").alias("_nm"), F.size("extra").alias("_ne"))
    j = files.select("file_path", "original_name").join(hdr, "file_path", "left").join(flags, "file_path", "left")
    status = (
        F.when(~F.col("original_name").endswith(".csv"), F.lit(STATUS_NOT_CSV))
        .when(F.col("_nm") > 0, F.lit(STATUS_MISSING_COLUMNS))
        .when(F.col("_ne") > 0, F.lit(STATUS_EXTRA_COLUMNS))
        .when(F.coalesce(F.col("_any_long"), F.lit(0)) > 0, F.lit(STATUS_RAGGED))
        .when(F.coalesce(F.col("_any_bad"), F.lit(0)) > 0, F.lit(STATUS_BAD_VALUES))
        .otherwise(F.lit(STATUS_OK))
    )
    early = status.isin(STATUS_NOT_CSV, STATUS_MISSING_COLUMNS, STATUS_EXTRA_COLUMNS)
    return j.select(
        "file_path",
        status.alias("status"),
        F.when(early, F.lit(0)).otherwise(F.coalesce(F.col("_bad_lines"), F.lit(0))).cast("long").alias("bad_lines"),
    )


def upload_error_report(files: DataFrame, lines: DataFrame, status: DataFrame) -> DataFrame:
    """Every fault that keeps an accepted file from loading: file_path, line_no, reason, field, value.

    Faults of a header are on line 0, and its data lines are then not judged.
    ``value`` is the whole text of a field that does not parse.
    """

    def fault(reason: str, field: Column, value: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), field.cast("string").alias("field"), value.cast("string").alias("value"))

    none = F.lit(None)
    bad_header = status.where(F.col("status").isin(STATUS_MISSING_COLUMNS, STATUS_EXTRA_COLUMNS))
    names = F.concat(
        F.transform("missing", lambda c: fault("missing_column", c, none)),
        F.transform("extra", lambda c: fault("extra_column", c, none)),
    )
    in_header = (
        missing_columns_check(files, lines)
        .join(bad_header, "file_path", "left_semi")
        .select("file_path", F.lit(0).alias("line_no"), F.explode(names).alias("_fault"))
    )

    bad_lines = status.where(F.col("status").isin(STATUS_RAGGED, STATUS_BAD_VALUES))
    read = read_csv_by_header(files, lines, keep_order=True).join(bad_lines, "file_path", "left_semi")
    typed = coerce_fields(read.select("*", *[F.col(c).alias(f"_text_{c}") for c in REQUIRED_COLUMNS]))
    found = [F.when(F.col("n_fields") > F.col("_width"), fault("too_many_fields", none, none))]
    for c in REQUIRED_COLUMNS:
        text = F.col(f"_text_{c}")
        unparsed = F.col(c).isNull() if c == "transaction_id" else F.col(c).isNull() & clean_field(text).isNotNull()
        found.append(F.when(unparsed, fault("bad_value", F.lit(c), text)))
    in_lines = typed.select("file_path", "line_no", F.explode(F.array_compact(F.array(*found))).alias("_fault"))
    return in_header.union(in_lines).select("file_path", "line_no", "_fault.*")


def loadable_rows(
    files: DataFrame, lines: DataFrame, parsed: DataFrame | None = None, status: DataFrame | None = None
) -> DataFrame:
    """Typed rows of files whose status is ok, with their arrival order columns."""
    if parsed is None:
        parsed = parse_lines(files, lines)
    if status is None:
        status = validate_upload_files(files, lines, parsed)
    ok = status.where(F.col("status") == STATUS_OK).select("file_path")
    return parsed.join(ok, "file_path", "left_semi").select(*_ORDER, *PAYMENTS_COLUMNS, "bad_values")


def first_wins(rows: DataFrame) -> DataFrame:
    """One row per id: the earliest line by file arrival, path and line number; payloads may differ.

    A ``min`` over a struct that leads with the order keys is an ordinary
    aggregate, so it is combined partially before the shuffle by id.
    """
    first = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min(F.struct(*_ORDER, *_PAYLOAD)).alias("_w")
    )
    return first.select(
        "transaction_id",
        *[F.col(f"_w.{c}").alias(c) for c in _PAYLOAD],
        F.col("_w.file_path").alias("file_path"),
        F.col("_w.line_no").alias("line_no"),
    )


def stored_ids_among(stored: DataFrame, incoming_ids: DataFrame) -> DataFrame:
    """Stored ids that also occur among ``incoming_ids``.

    The stored table is probed by the incoming ids (a semi-join), so Spark
    can build its hash side from the incoming batch and stream the stored ids
    past it instead of shuffling the whole table.
    """
    return stored.select("transaction_id").join(incoming_ids.select("transaction_id").distinct(), "transaction_id", "left_semi")


def only_new(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose transaction id is not already stored; repeats within ``rows`` are all kept."""
    return rows.join(stored_ids_among(stored, rows), "transaction_id", "left_anti")


def stored_rows(
    files: DataFrame, lines: DataFrame, stored: DataFrame, parsed: DataFrame | None = None, status: DataFrame | None = None
) -> DataFrame:
    """Rows the CSV load stores: first line per id among loadable files, minus ids already stored."""
    winners = first_wins(loadable_rows(files, lines, parsed, status))
    return only_new(winners, stored).select(*PAYMENTS_COLUMNS, "file_path", "line_no")


def ingest_file_report(
    files: DataFrame,
    lines: DataFrame,
    stored: DataFrame | None = None,
    inserted: DataFrame | None = None,
    status: DataFrame | None = None,
    heads: DataFrame | None = None,
) -> DataFrame:
    """Per landed file: status, non-blank data lines read, and rows the load stored from it.

    ``stored`` is only needed where ``inserted``, the rows that the load stored, is not given.
    With ``heads``, ``status`` and ``inserted`` the lines themselves are not read.
    """
    if status is None:
        parsed = parse_lines(files, lines)
        status = validate_upload_files(files, lines, parsed)
        if inserted is None:
            inserted = stored_rows(files, lines, stored, parsed, status)
    elif inserted is None:
        inserted = stored_rows(files, lines, stored, status=status)
    if heads is None:
        read = _data_lines(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("_read"))
    else:
        read = heads.select("file_path", F.col("data_lines").alias("_read"))
    ins = inserted.groupBy("file_path").agg(F.count(F.lit(1)).alias("_ins"))
    j = status.join(read, "file_path", "left").join(ins, "file_path", "left")
    return j.select(
        "file_path",
        "status",
        F.when(F.col("status") == STATUS_NOT_CSV, F.lit(0))
        .otherwise(F.coalesce(F.col("_read"), F.lit(0)))
        .cast("long")
        .alias("rows_read"),
        F.when(F.col("status") == STATUS_OK, F.coalesce(F.col("_ins"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "rows_inserted"
        ),
    )


def duplicate_ids_across_files(files: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids on two or more loadable lines, or on one such line and already stored, with the winning line.

    ``same_payload`` compares user, product, timestamp and amount across all
    those lines and the stored row, NULL equal to NULL.
    """
    return duplicate_ids(loadable_rows(files, lines), stored)


def duplicate_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``duplicate_ids_across_files`` from already typed rows of loadable files."""
    payload = F.struct(*_PAYLOAD)
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
        F.min(F.struct(*_ORDER)).alias("_first"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    hits = (
        stored.select("transaction_id", F.struct(*_PAYLOAD).alias("_stored"))
        .join(per_id.select("transaction_id"), "transaction_id", "left_semi")
    )
    j = per_id.join(hits, "transaction_id", "left")
    is_stored = F.col("_stored").isNotNull()
    same = F.col("_lo").eqNullSafe(F.col("_hi")) & (~is_stored | F.col("_stored").eqNullSafe(F.col("_lo")))
    return j.where((F.col("lines") >= 2) | is_stored).select(
        "transaction_id",
        "lines",
        "files",
        is_stored.alias("stored"),
        F.when(~is_stored, F.col("_first.file_path")).alias("winner_file"),
        F.when(~is_stored, F.col("_first.line_no")).alias("winner_line"),
        same.alias("same_payload"),
    )
