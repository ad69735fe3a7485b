"""Column expressions that turn uploaded CSV text into typed payment values.

Everything here is a built-in Spark expression (regular expressions, casts,
``try_make_timestamp_ntz``), so parsing runs inside whole-stage code
generation on the executors, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendkit.schema import AMOUNT_TYPE, NA_TOKENS

# One CSV field and the comma after it (a comma is appended to the line, so every
# field has one): a double-quoted field with doubled quotes inside, or else any
# run of characters up to the next comma.  Each match consumes its comma, so an
# empty field never produces a zero-length match.  The quantifiers are possessive,
# so a field of any length is read without recursion.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MON = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"

# A canonical id: lower-case hex in the 8-4-4-4-12 form.
_UUID_CANONICAL = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# The common timestamp spelling, read directly by the cast.
_TS_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

# Accepted timestamp spellings.
_TS_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z"
_TS_SLASH_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"
_TS_SLASH_AMPM = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})? (AM|PM)\z"
_TS_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"
_TS_COMPACT = r"^(\d{4})(\d{2})(\d{2})\z"
_TS_MON_D_Y = r"^" + _MON + r" (\d{1,2}), (\d{4})\z"
_TS_D_MON_Y = r"^(\d{1,2}) " + _MON + r" (\d{4})\z"


# A decimal number, with an exponent or without; casts alone would also accept padding by tabs and line ends.
_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), t)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields, removing enclosing quotes.

    A quoted field may hold commas; a doubled quote inside it is one quote.
    An empty line has one empty field.  Lines without any quote (nearly all)
    take a plain split; only quoted lines go through the field pattern.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(unquoted)


def is_blank(line: Column) -> Column:
    """A line holding nothing but spaces and tabs."""
    return F.trim(F.regexp_replace(line, "\t", " ")) == ""


def clean_field(text: Column) -> Column:
    """Trim spaces; missing-value tokens become NULL."""
    t = F.trim(text)
    return F.when(t.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(t)


def is_na_token(text: Column) -> Column:
    """True for a present field that only says 'no value'."""
    return F.trim(text).isin(NA_TOKENS)


def parse_uuid(text: Column) -> Column:
    """Canonical lower-case hyphenated UUID, or NULL when the text is no UUID.

    One pair of enclosing braces is removed; 32 hex digits, plain or in the
    8-4-4-4-12 form and in any case, are accepted.  Checked with plain
    string functions: lengths, hyphen positions and a hex-digit filter.
    """
    t = F.trim(text)
    general = _parse_uuid_general(t)
    # Already canonical (nearly every id): one pattern check, no rebuilding.
    return F.when(t.rlike(_UUID_CANONICAL), t).otherwise(general)


def _parse_uuid_general(t: Column) -> Column:
    braced = t.startswith("{") & t.endswith("}")
    body = F.substring(t, F.when(braced, 2).otherwise(1), F.length(t) - F.when(braced, 2).otherwise(0))
    hexes = F.lower(F.translate(body, "-", ""))
    hyphens_at = F.concat(
        F.substring(body, 9, 1), F.substring(body, 14, 1), F.substring(body, 19, 1), F.substring(body, 24, 1)
    )
    shape_ok = (F.length(body) == 32) | ((F.length(body) == 36) & (hyphens_at == "----"))
    valid = shape_ok & (F.length(hexes) == 32) & (F.length(F.translate(hexes, "0123456789abcdef", "")) == 0)
    ok_hexes = F.when(valid, hexes)
    # Every part below is evaluated unconditionally, so Spark computes ``ok_hexes`` once.
    return F.concat(
        F.substring(ok_hexes, 1, 8),
        F.lit("-"),
        F.substring(ok_hexes, 9, 4),
        F.lit("-"),
        F.substring(ok_hexes, 13, 4),
        F.lit("-"),
        F.substring(ok_hexes, 17, 4),
        F.lit("-"),
        F.substring(ok_hexes, 21, 12),
    )


def parse_int(text: Column) -> Column:
    """A decimal number rounded half away from zero to a 32-bit int, else NULL."""
    return _number(text).try_cast("decimal(38,0)").try_cast("int")


def parse_amount(text: Column) -> Column:
    """An amount with two decimals, rounded half away from zero, else NULL.

    Signs and exponents are accepted (``1e2`` is 100.00); currency symbols,
    thousands separators and absolute values of 100,000,000 or more are not.
    """
    return _number(text).try_cast(AMOUNT_TYPE)


def _ts(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _date_ts(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse one timestamp text in any of the accepted spellings to ``timestamp_ntz``.

    Accepted: ``yyyy-M-d``; ``yyyy-M-d H:mm[:ss[.fraction]]`` with a space or ``T``,
    optionally ending in ``Z`` or ``+HH:MM``/``-HH:MM`` (converted to UTC, offset
    dropped); ``M/d/yyyy H:mm[:ss]``; ``M/d/yyyy h:mm[:ss] AM|PM``; ``d/M/yyyy H:mm[:ss]``
    when the first number exceeds 12; ``yyyy/M/d H:mm[:ss]``; ``yyyyMMdd``;
    ``MMM d, yyyy``; ``d MMM yyyy``.  Fractions keep six digits.  Anything else,
    impossible dates and time-only text give NULL.  Input is expected trimmed.

    A strict pattern picks the spelling; the text is then rewritten to ISO
    order with one replacement and parsed by Spark's own calendar-checking
    cast, so each value costs a few regular-expression matches at most.
    """
    t = text

    # ISO family: the cast reads the local time; an offset is then subtracted.
    local = _ts(F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})\z", ""))
    has_offset = t.rlike(r"[+-]\d{2}:\d{2}\z")
    sign = F.when(F.substring(t, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m = F.substring(t, -5, 2).cast("int"), F.substring(t, -2, 2).cast("int")
    iso = F.when(~has_offset, local).when(
        off_m <= 59, F.timestamp_add("MINUTE", -sign * (off_h * 60 + off_m), local)
    )

    # a/b/yyyy H:mm[:ss]: month first unless the first number exceeds 12.
    first_num = F.substring_index(t, "/", 1).cast("int")
    slash = _ts(
        F.when(first_num > 12, F.regexp_replace(t, r"^(\d{1,2})/(\d{1,2})/(\d{4}) ", "$3-$2-$1 ")).otherwise(
            F.regexp_replace(t, r"^(\d{1,2})/(\d{1,2})/(\d{4}) ", "$3-$1-$2 ")
        )
    )

    # M/d/yyyy h:mm[:ss] AM|PM: read the clock hour as given, then move it to 24 hours.
    clock = _ts(F.regexp_replace(t, _TS_SLASH_AMPM, "$3-$1-$2 $4:$5$6"))
    pm = t.endswith("PM")
    h = F.hour(clock)
    shift = F.when(pm & (h < 12), F.lit(12)).when(~pm & (h == 12), F.lit(-12)).otherwise(F.lit(0))
    ampm = F.when((h >= 1) & (h <= 12), F.timestamp_add("HOUR", shift, clock))

    return (
        F.when(t.rlike(_TS_PLAIN), _ts(t))
        .when(t.rlike(_TS_ISO), iso)
        .when(t.rlike(_TS_SLASH_DMY), slash)
        .when(t.rlike(_TS_SLASH_AMPM), ampm)
        .when(t.rlike(_TS_YMD_SLASH), _ts(F.regexp_replace(t, "/", "-")))
        .when(t.rlike(_TS_COMPACT), _date_ts(t, "yyyyMMdd"))
        .when(t.rlike(_TS_MON_D_Y), _date_ts(t, "MMM d, yyyy"))
        .when(t.rlike(_TS_D_MON_Y), _date_ts(t, "d MMM yyyy"))
    )
