"""Table schemas and the fixed vocabularies the loader and reports rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The five columns of a stored transaction, in storage order.
PAYMENTS_COLUMNS = ["transaction_id", "user_id", "product_id", "timestamp", "transaction_amount"]

# A CSV header must name all of these, exactly, to be loadable.
REQUIRED_COLUMNS = ["transaction_id", "user_id", "product_id", "timestamp", "transaction_amount"]

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("transaction_amount", T.DecimalType(10, 2), True),
    ]
)

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Field texts that mean "no value" in uploaded CSV files (after trimming spaces).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"]

# The note that accompanies every risk report.
RISK_ANALYSIS_NOTE = (
    "High volatility implies erratic spending. "
    "Short transaction gaps may indicate automated or fraudulent activity."
)

# File validation outcomes, in the order they are checked.
STATUS_NOT_CSV = "not_csv"
STATUS_MISSING_COLUMNS = "missing_columns"
STATUS_EXTRA_COLUMNS = "extra_columns"
STATUS_RAGGED = "ragged"
STATUS_BAD_VALUES = "bad_values"
STATUS_OK = "ok"

# Outcome of a real file whose bytes are no text, found before any of these.
STATUS_NOT_UTF8 = "not_utf8"

MICROS_PER_MINUTE = 60_000_000
