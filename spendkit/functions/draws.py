"""Deterministic random draws for synthetic tables.

A value is a 64-bit hash of the run's key columns (seed, profile, date), the
row number and the field name, so a run gives identical rows on any
cluster, in any partitioning, and can be regenerated or checked at will.
``rand(seed)`` would change with the partition count.  Hashing the columns
directly (no text key) keeps generation inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(parts: list[Column], field: str) -> Column:
    """A 64-bit hash of the field name and the key columns.

    The name comes first, so two fields of a row do not share the state left by the key.
    """
    return F.xxhash64(F.lit(field), *parts)


def uniform_int(parts: list[Column], field: str, low: int, high: int) -> Column:
    """Integer uniform on [low, high]."""
    return (F.lit(low) + F.pmod(draw(parts, field), F.lit(high - low + 1))).cast("long")


def _hex16(h: Column) -> Column:
    return F.lpad(F.lower(F.hex(h)), 16, "0")


# Bit masks that make 128 hashed bits a version-4, RFC 4122 variant UUID.
_VERSION_CLEAR = ~0xF000
_VERSION_4 = 0x4000
_VARIANT_CLEAR = 0x3FFFFFFFFFFFFFFF
_VARIANT_RFC = -0x8000000000000000


def uuid4(parts: list[Column], field: str = "id") -> Column:
    """A version-4 UUID in canonical lower-case form from 128 hashed bits."""
    hi = draw(parts, f"{field}:hi").bitwiseAND(F.lit(_VERSION_CLEAR)).bitwiseOR(F.lit(_VERSION_4))
    lo = draw(parts, f"{field}:lo").bitwiseAND(F.lit(_VARIANT_CLEAR)).bitwiseOR(F.lit(_VARIANT_RFC))
    a, b = _hex16(hi), _hex16(lo)
    return F.concat(
        F.substring(a, 1, 8), F.lit("-"), F.substring(a, 9, 4), F.lit("-"), F.substring(a, 13, 4), F.lit("-"),
        F.substring(b, 1, 4), F.lit("-"), F.substring(b, 5, 12),
    )
