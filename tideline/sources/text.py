"""Text line sources: plain lines, keyed lines and delimited rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from tideline.session import read_table


def read_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """One unkeyed row (``value``) per line of the text files at ``path``; lines
    equal to ``header`` are skipped."""
    lines = spark.read.text(path)
    return lines.where(F.col("value") != header) if header is not None else lines


def keyed_lines(lines: DataFrame, separator: str) -> tuple[DataFrame, DataFrame]:
    """Split each line into ``key`` and ``value`` at the first ``separator``.

    Returns (records, rejects); lines without the separator are rejects.
    """
    parts = F.split(F.col("value"), re.escape(separator), 2)
    split = lines.select(F.col("value").alias("line"), parts.alias("__p"))
    good = split.where(F.size("__p") == 2).select(F.get("__p", 0).alias("key"), F.get("__p", 1).alias("value"))
    bad = split.where(F.size("__p") < 2).select("line", F.lit("no separator").alias("reason"))
    return good, bad


def split_quoted(line: Column, separator: str = ",") -> tuple[Column, Column]:
    """Fields of a delimited line, and whether the line is well formed.

    A field that starts with a double quote ends at its closing quote: separators inside
    belong to it, and a doubled quote stands for one.  Backslashes mean nothing.  A line is ill formed
    if a quote isn't closed or other text follows the closing one.  Empty fields are null.
    """
    s = re.escape(separator)
    pattern = rf'{s}(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{s}]*+)(?={s}|\z)'
    found = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), F.lit(0))

    def text(field: Column) -> Column:
        quoted = F.replace(F.substring(field, F.lit(3), F.char_length(field) - 3), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(F.startswith(field, F.lit(f'{separator}"')), quoted).otherwise(F.substring(field, 2, 1 << 30)), F.lit(""))

    whole = F.char_length(F.array_join(found, "")) == F.char_length(line) + 1  # no part of the line was skipped
    return F.transform(found, text), whole


def typed_fields(lines: DataFrame, schema: StructType | str, separator: str = ",", column: str = "value") -> DataFrame:
    """Add the typed fields of each delimited line and ``reason``, which is null unless the line is a reject.

    A reject has ill-formed quotes, another number of fields than ``schema``, or a number that
    isn't one: an optional sign and digits, for types with a fraction also a point and digits,
    within the type's range.  All its fields are null.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields, whole = split_quoted(F.col(column), separator)
    split = lines.withColumns({"__fields": fields, "__whole": whole})
    values, bad = {}, F.lit(False)
    for i, field in enumerate(struct.fields):
        raw = F.get("__fields", F.lit(i))
        if isinstance(field.dataType, NumericType):
            digits = r"^[+-]?[0-9]+\z" if isinstance(field.dataType, IntegralType) else r"^[+-]?[0-9]+(\.[0-9]+)?\z"
            value = F.when(raw.rlike(digits), raw.try_cast(field.dataType))
            bad = bad | (raw.isNotNull() & value.isNull())
        else:
            value = raw.try_cast(field.dataType)
        values[field.name] = value
    reason = (
        F.when(F.col(column).isNull(), F.lit("no line"))
        .when(~F.col("__whole"), F.lit("quote not closed at the end of its field"))
        .when(F.size("__fields") != len(struct.fields), F.lit("wrong number of fields"))
        .when(bad, F.lit("number does not parse"))
    )
    typed = split.withColumns({"reason": reason, **values})
    kept = [F.when(F.col("reason").isNull(), F.col(f"`{name}`")).alias(name) for name in values]
    return typed.select(*[f"`{c}`" for c in lines.columns if c not in values], *kept, "reason")


def parse_delimited(lines: DataFrame, schema: StructType | str, separator: str = ",") -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects (``line``, ``reason``) of delimited text lines in column ``value``."""
    rows = typed_fields(lines.select("value"), schema, separator)
    good = rows.where(F.col("reason").isNull()).drop("value", "reason")
    return good, rows.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")


def driver_lines(spark: SparkSession, base: str) -> DataFrame:
    """The topic of driver lines with typed fields and a rejection ``reason`` (null when accepted)."""
    return typed_fields(read_table(spark, base, "driver_lines"), "name STRING, citycode STRING, rating DOUBLE, trips INT")


def driver_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Typed driver profiles from the topic of delimited lines; lines that don't parse are marked ``rejected``."""
    return driver_lines(spark, base).select("partition", "offset", "name", "citycode", "rating", "trips", F.col("reason").isNotNull().alias("rejected"), "value")


_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'  # quoted, plain or empty
_LINE = f"^{_FIELD},{_FIELD},{_FIELD},{_FIELD}$"
_TEXTS = ", ".join(
    f"""nullif(CASE WHEN f.{c} LIKE '"%' THEN replace(f.{c}[2:-2], '""', '"') ELSE f.{c} END, '') AS {c}_text"""
    for c in ["name", "code", "rating", "trips"]
)
DRIVER_PROFILES_SQL = rf"""
WITH split AS (
  SELECT *, regexp_matches(value, '{_LINE}') AS whole, regexp_extract(value, '{_LINE}', ['name', 'code', 'rating', 'trips']) AS f
  FROM driver_lines
), texts AS (
  SELECT *, {_TEXTS} FROM split
), judged AS (
  SELECT *, NOT coalesce(whole, false) OR NOT coalesce(regexp_matches(rating_text, '^[+-]?[0-9]+(\.[0-9]+)?$'), true)
    OR (trips_text IS NOT NULL AND NOT (regexp_matches(trips_text, '^[+-]?[0-9]+$') AND TRY_CAST(trips_text AS INT) IS NOT NULL)) AS rejected
  FROM texts
)
SELECT "partition", "offset", CASE WHEN NOT rejected THEN name_text END AS name, CASE WHEN NOT rejected THEN code_text END AS citycode,
       CASE WHEN NOT rejected THEN rating_text::DOUBLE END AS rating, CASE WHEN NOT rejected THEN trips_text::INT END AS trips,
       rejected, value
FROM judged
"""
