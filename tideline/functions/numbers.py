"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, with nothing around it.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_int(text: Column, type_: str = "int") -> Column:
    """Strict integer parse: digits only (optional sign), in range of ``type_``; else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_))


def parse_decimal(text: Column, type_: str = "decimal(18,2)") -> Column:
    """Strict decimal parse (no exponent, no spaces); else null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(type_))


def round_half_up(x: Column) -> Column:
    """Nearest integer, halves rounded up (towards positive infinity), as BIGINT."""
    return F.floor(x + F.lit(0.5)).cast("long")


def int_div_trunc(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero."""
    q = F.abs(a) / F.abs(b)
    return (F.signum(a) * F.signum(b) * F.floor(q)).cast("long")
