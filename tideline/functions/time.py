"""Time parsing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text ending in an explicit zone: Z or a +hh:mm / +hhmm / +hh offset.
ZONED_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def parse_zoned_iso(text: Column) -> Column:
    """ISO-8601 text with an explicit zone as a TIMESTAMP; null without a zone or if invalid."""
    return F.when(text.rlike(ZONED_ISO), F.try_to_timestamp(text))


# English month abbreviations, January to December.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
DAY_MONTH_YEAR = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"


def parse_day_month_year(text: Column) -> Column:
    """``dd-MMM-yyyy`` with the month name in any case (``30-Jan-2020``, ``01-JAN-2020``) as DATE.

    Null unless the text has that shape and names a real calendar day.
    """
    return F.when(text.rlike(DAY_MONTH_YEAR), day_month_year_unchecked(text))


def day_month_year_unchecked(text: Column) -> Column:
    """DATE of text already known to look like ``dd-MMM-yyyy``; null for an unknown
    month name or a day the month does not have.  Uses the plain date cast,
    which is far cheaper than a pattern-based parser."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(F.substring(text, 4, 3)))
    iso = F.concat(F.substring(text, 8, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.substring(text, 1, 2))
    return F.when(month > 0, iso.try_cast("date"))


def utc_epoch_seconds(date_text: Column, time_text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd`` and ``HH:mm:ss`` (24-hour) read as UTC; null if either fails."""
    stamp = F.concat(date_text, F.lit(" "), time_text, F.lit(" +0000"))
    return F.unix_seconds(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def utc_clock_text(ts: Column) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60))
    )


def utc_day(seconds: Column) -> Column:
    """UTC date of an epoch second."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a ``Z``, e.g. ``2024-03-01T00:25:57.061Z``."""
    ms = F.unix_millis(ts)
    secs = F.floor(ms / 1000)
    day = utc_day(secs)
    clock = utc_clock_text(F.timestamp_seconds(secs))
    return F.format_string("%sT%s.%03dZ", day.cast("string"), clock, F.pmod(ms, F.lit(1000)).cast("int"))


def format_epoch_millis(ms: Column, pattern: str) -> Column:
    """Epoch milliseconds as text in a datetime ``pattern`` (session time zone),
    the pattern passed through unchanged (``mm`` is minutes, ``MM`` months)."""
    return F.date_format(F.timestamp_millis(ms), pattern)
