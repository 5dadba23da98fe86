"""Daily derivatives report files, one row per line as read from disk.

Every file starts with the header ``INSTRUMENT,SYMBOL,EXPIRY_DT,STRIKE_PR,
OPTION_TYP,OPEN,HIGH,LOW,CLOSE,SETTLE_PR,CONTRACTS,VAL_INLAKH,OPEN_INT,
CHG_IN_OI,TIMESTAMP,``; data lines carry the same 15 fields and normally a
trailing comma.  Lines are split with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.numbers import parse_decimal, parse_int
from tideline.functions.time import day_month_year_unchecked, parse_day_month_year
from tideline.session import read_table, spread

# Report columns in file order.
REPORT_FIELDS = [
    "INSTRUMENT", "SYMBOL", "EXPIRY_DT", "STRIKE_PR", "OPTION_TYP", "OPEN", "HIGH", "LOW", "CLOSE",
    "SETTLE_PR", "CONTRACTS", "VAL_INLAKH", "OPEN_INT", "CHG_IN_OI", "TIMESTAMP",
]
HEADER_PREFIX = "INSTRUMENT,SYMBOL"
DECIMAL_FIELDS = ["STRIKE_PR", "OPEN", "HIGH", "LOW", "CLOSE", "SETTLE_PR", "VAL_INLAKH"]
INT_FIELDS = ["CONTRACTS", "OPEN_INT", "CHG_IN_OI"]
DATE_FIELDS = ["EXPIRY_DT", "TIMESTAMP"]
KEY = ["trdate", "symbol", "expirydt", "instrument", "optiontyp", "strikepr"]
LINE_ORDER = ["source_file", "line_no"]


def report_lines(spark: SparkSession, base: str) -> DataFrame:
    """Report lines, spread over the cluster before the per-line parsing."""
    return spread(read_table(spark, base, "trade_lines"))


def _field(i: int) -> Column:
    return F.get(F.col("__f"), i)


def _is_data_line() -> Column:
    return (F.trim(F.col("line")) != "") & ~F.col("line").startswith(HEADER_PREFIX)


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines; split the rest into ``__f`` (one trailing comma dropped)
    and add ``n_fields``.

    The split is produced by a generator, so each line is split exactly once:
    field tests applied later are evaluated on the array and cannot be
    pushed below it (where every test would split the line again).
    """
    body = lines.where(_is_data_line())
    fields = F.split(F.regexp_replace(F.col("line"), ",$", ""), ",", -1)
    split = body.select("*", F.explode(F.array(fields)).alias("__f"))
    return split.withColumn("n_fields", F.size("__f"))


def with_raw_fields(split: DataFrame) -> DataFrame:
    """Raw text of the 15 report fields as columns named like the header."""
    return split.withColumns({name: _field(i) for i, name in enumerate(REPORT_FIELDS)})


# Text patterns of the report fields, by kind.
FIELD_PATTERNS = {
    "text": "[^,]*",
    "date": "[0-9]{2}-[A-Za-z]{3}-[0-9]{4}",
    "decimal": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)",
    "integer": "[+-]?[0-9]+",
}
FIELD_KINDS = [
    "text", "text", "date", "decimal", "text", "decimal", "decimal", "decimal", "decimal",
    "decimal", "integer", "decimal", "integer", "integer", "date",
]
# A data line: the 15 fields in file order, then at most one trailing comma.
LINE_PATTERN = "^" + ",".join(f"({FIELD_PATTERNS[k]})" for k in FIELD_KINDS) + ",?$"
TYPED = {
    "trdate": ("TIMESTAMP", "date"), "expirydt": ("EXPIRY_DT", "date"),
    "strikepr": ("STRIKE_PR", "decimal"), "openpr": ("OPEN", "decimal"), "highpr": ("HIGH", "decimal"),
    "lowpr": ("LOW", "decimal"), "closepr": ("CLOSE", "decimal"), "settlepr": ("SETTLE_PR", "decimal"),
    "contracts": ("CONTRACTS", "integer"), "valinlakh": ("VAL_INLAKH", "decimal"),
    "openint": ("OPEN_INT", "integer"), "choi": ("CHG_IN_OI", "integer"),
}


def _typed(text: Column, kind: str) -> Column:
    """Strict parse of one field of unknown shape."""
    if kind == "date":
        return parse_day_month_year(text)
    if kind == "decimal":
        return parse_decimal(text)
    return parse_int(text)


def _typed_shaped(text: Column, kind: str) -> Column:
    """Parse of a field whose shape :data:`LINE_PATTERN` has already checked:
    only ranges and calendar days remain to be tested."""
    if kind == "date":
        return day_month_year_unchecked(text)
    if kind == "decimal":
        return text.try_cast("decimal(18,2)")
    return text.try_cast("int")


def _fields_valid() -> Column:
    """Range and calendar checks of the typed fields of a split line."""
    valid = F.lit(True)
    for raw, kind in TYPED.values():
        valid = valid & _typed_shaped(F.get(F.col("__f"), REPORT_FIELDS.index(raw)), kind).isNotNull()
    return valid


def _split_candidates(lines: DataFrame) -> DataFrame:
    """Data lines with the layout of a report line, split into fields."""
    return split_lines(lines.where(F.col("line").rlike(LINE_PATTERN)))


def _typed_columns(rows: DataFrame) -> DataFrame:
    rows = with_raw_fields(rows)
    typed = {name: _typed_shaped(F.col(raw), kind) for name, (raw, kind) in TYPED.items()}
    typed.update(
        {"symbol": F.col("SYMBOL"), "instrument": F.col("INSTRUMENT"), "optiontyp": F.col("OPTION_TYP")}
    )
    return rows.withColumns(typed)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation, with ``source_file``, ``line_no``, ``line`` and ``reason``."""
    split = split_lines(lines)
    bad = split.where(~(F.col("line").rlike(LINE_PATTERN) & _fields_valid()))
    rows = with_raw_fields(bad)
    reason = F.when(F.col("n_fields") != 15, F.concat(F.lit("expected 15 fields, found "), F.col("n_fields")))
    for raw, kind in TYPED.values():
        reason = reason.when(_typed(F.col(raw), kind).isNull(), F.lit(f"bad {raw}"))
    reason = reason.otherwise(F.lit("malformed field"))
    return rows.select("source_file", "line_no", "line", reason.alias("reason"))


def parse_trades(lines: DataFrame) -> DataFrame:
    """Every data line: typed columns for valid lines, ``reason`` for the others (null when valid)."""
    valid = valid_trades(lines).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(rejected_lines(lines), allowMissingColumns=True)


def valid_trades(lines: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines.

    The cheap tests (blank, header, layout pattern) run on the raw line at
    the scan; each remaining line is split once and its fields checked.
    """
    return _typed_columns(_split_candidates(lines).where(_fields_valid()))
