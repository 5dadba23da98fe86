"""Derivatives report loading: keyed trade tables with first-wins and
last-wins rules, a document store with raw text fields, reconciliation
between the two, conflict reports, open-interest tiers, class totals and
file archives.

Input: ``trade_lines``, one row per line of daily report files.  Line order
is ``(source_file, line_no)``.  Some files were loaded twice, some contracts
are corrected later in a file and some lines are malformed; malformed lines
go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.numbers import parse_decimal
from tideline.functions.time import parse_day_month_year
from tideline.operators.changelog import first_per_key, last_per_key
from tideline.operators.routing import first_match, write_routes
from tideline.session import read_table, run_dir, table_parts
from tideline.sinks.files import export_json_lines, merge_files, write_rolling
from tideline.sinks.keyed import read_keyed, write_keyed, write_quarantine
from tideline.sources.trades import (
    KEY,
    LINE_ORDER,
    REPORT_FIELDS,
    rejected_lines,
    report_lines,
    split_lines,
    valid_trades,
    with_raw_fields,
)

LOAD_COLUMNS = [
    "trdate", "symbol", "expirydt", "instrument", "optiontyp", "strikepr",
    "closepr", "settlepr", "contracts", "valinlakh", "openint", "choi",
]
UPSERT_COLUMNS = [
    "trdate", "symbol", "expirydt", "instrument", "optiontyp", "strikepr",
    "openpr", "highpr", "lowpr", "closepr", "settlepr", "contracts", "valinlakh", "openint", "choi",
]
ARCHIVE_COLUMNS = [
    "source_file", "line_no", "trdate", "symbol", "expirydt", "instrument", "optiontyp",
    "strikepr", "closepr", "openint",
]

# Valid report lines in DuckDB terms, shared by the SQL oracles below.
_VALID_SQL = r"""
WITH b AS (
  SELECT source_file, line_no, line, string_split(regexp_replace(line, ',$', ''), ',') AS f
  FROM trade_lines WHERE trim(line) <> '' AND NOT starts_with(line, 'INSTRUMENT,SYMBOL')
), r AS (
  SELECT *, len(f) AS n FROM b
), d AS (
  SELECT source_file, line_no, line, n, f[1] AS instrument, f[2] AS symbol, f[5] AS optiontyp,
    CASE WHEN regexp_matches(f[3], '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(f[3], '%d-%b-%Y')::DATE END AS expirydt,
    CASE WHEN regexp_matches(f[15], '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(f[15], '%d-%b-%Y')::DATE END AS trdate,
    CASE WHEN regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[4] AS DECIMAL(18,2)) END AS strikepr,
    CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END AS openpr,
    CASE WHEN regexp_matches(f[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[7] AS DECIMAL(18,2)) END AS highpr,
    CASE WHEN regexp_matches(f[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[8] AS DECIMAL(18,2)) END AS lowpr,
    CASE WHEN regexp_matches(f[9], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[9] AS DECIMAL(18,2)) END AS closepr,
    CASE WHEN regexp_matches(f[10], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[10] AS DECIMAL(18,2)) END AS settlepr,
    CASE WHEN regexp_matches(f[11], '^[+-]?[0-9]+$') THEN TRY_CAST(f[11] AS INTEGER) END AS contracts,
    CASE WHEN regexp_matches(f[12], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[12] AS DECIMAL(18,2)) END AS valinlakh,
    CASE WHEN regexp_matches(f[13], '^[+-]?[0-9]+$') THEN TRY_CAST(f[13] AS INTEGER) END AS openint,
    CASE WHEN regexp_matches(f[14], '^[+-]?[0-9]+$') THEN TRY_CAST(f[14] AS INTEGER) END AS choi
  FROM r WHERE n = 15
), valid AS (
  SELECT * FROM d WHERE expirydt IS NOT NULL AND trdate IS NOT NULL AND strikepr IS NOT NULL
    AND openpr IS NOT NULL AND highpr IS NOT NULL AND lowpr IS NOT NULL AND closepr IS NOT NULL
    AND settlepr IS NOT NULL AND contracts IS NOT NULL AND valinlakh IS NOT NULL
    AND openint IS NOT NULL AND choi IS NOT NULL
)
"""


def _keyed_load(spark: SparkSession, base: str, out: str, keep: str) -> str:
    lines = report_lines(spark, base)
    write_quarantine(rejected_lines(lines), f"{out}/quarantine")
    # Only the stored columns are shuffled, to as many partitions as the table's size asks for.
    valid, parts = valid_trades(lines), table_parts(spark, base, "trade_lines")
    if keep == "first":
        rows = first_per_key(valid.select(*LOAD_COLUMNS, *LINE_ORDER).repartition(parts, *KEY), KEY, LINE_ORDER)
        write_keyed(rows.select(*LOAD_COLUMNS), f"{out}/trades", KEY, "ignore", buckets=parts)
    else:
        rows = last_per_key(valid.select(*UPSERT_COLUMNS, *LINE_ORDER).repartition(parts, *KEY), KEY, LINE_ORDER)
        write_keyed(rows.select(*UPSERT_COLUMNS), f"{out}/trades", KEY, "replace", buckets=parts)
    return f"{out}/trades"


def trade_report_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load report lines into a keyed trade table: the first valid line per
    contract wins (insert-if-absent, so reruns change nothing) and invalid
    lines go to a quarantine table with their reason."""
    out = out or run_dir(spark, "trade_report_load")
    return read_keyed(spark, _keyed_load(spark, base, out, "first")).select(*LOAD_COLUMNS)


TRADE_REPORT_LOAD_SQL = _VALID_SQL + """
SELECT trdate, symbol, expirydt, instrument, optiontyp, strikepr, closepr, settlepr, contracts, valinlakh, openint, choi
FROM (SELECT *, row_number() OVER (PARTITION BY trdate, symbol, expirydt, instrument, optiontyp, strikepr
                                   ORDER BY source_file, line_no) AS k FROM valid) WHERE k = 1
"""


def trade_report_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Upsert report lines into a keyed trade table: the last valid line per
    contract wins, so corrections replace earlier figures."""
    out = out or run_dir(spark, "trade_report_upsert")
    return read_keyed(spark, _keyed_load(spark, base, out, "last")).select(*UPSERT_COLUMNS)


TRADE_REPORT_UPSERT_SQL = _VALID_SQL + """
SELECT trdate, symbol, expirydt, instrument, optiontyp, strikepr, openpr, highpr, lowpr, closepr, settlepr,
       contracts, valinlakh, openint, choi
FROM (SELECT *, row_number() OVER (PARTITION BY trdate, symbol, expirydt, instrument, optiontyp, strikepr
                                   ORDER BY source_file DESC, line_no DESC) AS k FROM valid) WHERE k = 1
"""


def trade_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every 15-field line as a document of raw text fields with its composite ``_id``,
    plus ``reason`` for lines that do not have 15 fields."""
    docs = with_raw_fields(split_lines(report_lines(spark, base)))
    doc_id = F.concat(
        F.col("SYMBOL"), F.upper(F.col("EXPIRY_DT")), F.col("TIMESTAMP"),
        F.col("INSTRUMENT"), F.col("OPTION_TYP"), F.col("STRIKE_PR"),
    )
    return docs.withColumn("_id", doc_id).withColumn(
        "reason", F.when(F.col("n_fields") != 15, F.lit("line does not have 15 fields"))
    )


def trade_document_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store each report line as a document keyed by ``_id``; the first document
    per id lands, repeats are refused and counted, short or long lines rejected."""
    out = out or run_dir(spark, "trade_document_store")
    docs, parts = trade_documents(spark, base), table_parts(spark, base, "trade_lines")
    write_quarantine(
        docs.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason"),
        f"{out}/rejected",
    )
    # Lines travel unsplit, to as many partitions as the table's size asks for; the stored ones are split again.
    good = docs.where(F.col("reason").isNull()).select("_id", *LINE_ORDER, "line").repartition(parts, "_id")
    place = F.row_number().over(Window.partitionBy("_id").orderBy(*LINE_ORDER))
    placed = good.withColumn("place", place).persist()
    refused = placed.where("place > 1").select(*LINE_ORDER, "_id", F.lit("duplicate _id").alias("reason"))
    write_quarantine(refused, f"{out}/refused")
    first = with_raw_fields(split_lines(placed.where("place = 1")))
    write_keyed(first.select("_id", *REPORT_FIELDS), f"{out}/documents", ["_id"], "ignore", buckets=parts)
    placed.unpersist()
    return read_keyed(spark, f"{out}/documents").select("_id", *REPORT_FIELDS)


_DOCS_SQL = """
WITH b AS (
  SELECT source_file, line_no, string_split(regexp_replace(line, ',$', ''), ',') AS f
  FROM trade_lines WHERE trim(line) <> '' AND NOT starts_with(line, 'INSTRUMENT,SYMBOL')
), docs AS (
  SELECT source_file, line_no, f[2] || upper(f[3]) || f[15] || f[1] || f[5] || f[4] AS _id,
    f[1] AS INSTRUMENT, f[2] AS SYMBOL, f[3] AS EXPIRY_DT, f[4] AS STRIKE_PR, f[5] AS OPTION_TYP, f[6] AS OPEN,
    f[7] AS HIGH, f[8] AS LOW, f[9] AS CLOSE, f[10] AS SETTLE_PR, f[11] AS CONTRACTS, f[12] AS VAL_INLAKH,
    f[13] AS OPEN_INT, f[14] AS CHG_IN_OI, f[15] AS TIMESTAMP
  FROM b WHERE len(f) = 15
), store AS (
  SELECT * EXCLUDE (source_file, line_no, k) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY source_file, line_no) AS k FROM docs) WHERE k = 1
)
"""
TRADE_DOCUMENT_STORE_SQL = _DOCS_SQL + "SELECT * FROM store"


def trade_store_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Contract keys present in the document store but missing from the keyed trade table."""
    store = trade_document_store(spark, base)
    table = trade_report_load(spark, base)
    doc_keys = store.select(
        F.col("SYMBOL").alias("symbol"),
        parse_day_month_year(F.col("EXPIRY_DT")).alias("expiry_dt"),
        parse_day_month_year(F.col("TIMESTAMP")).alias("trade_dt"),
        F.col("INSTRUMENT").alias("instrument"),
        F.col("OPTION_TYP").alias("option_typ"),
        parse_decimal(F.col("STRIKE_PR")).alias("strike"),
    )
    # Both sides are dealt alike by their key, so neither the distinct keys nor the join shuffle them again.
    parts = table_parts(spark, base, "trade_lines")
    doc_keys = doc_keys.repartition(parts, *doc_keys.columns).distinct()
    stored_key = ["symbol", "expirydt", "trdate", "instrument", "optiontyp", "strikepr"]
    stored = table.select(*stored_key).repartition(parts, *stored_key)
    cond = (
        (doc_keys["symbol"] == stored["symbol"]) & (doc_keys["expiry_dt"] == stored["expirydt"])
        & (doc_keys["trade_dt"] == stored["trdate"]) & (doc_keys["instrument"] == stored["instrument"])
        & (doc_keys["option_typ"] == stored["optiontyp"]) & (doc_keys["strike"] == stored["strikepr"])
    )
    return doc_keys.join(stored, cond, "left_anti")


TRADE_STORE_RECONCILE_SQL = _VALID_SQL + r""",
loaded AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trdate, symbol, expirydt, instrument, optiontyp, strikepr
                                              ORDER BY source_file, line_no) AS k FROM valid) WHERE k = 1
), b2 AS (
  SELECT source_file, line_no, string_split(regexp_replace(line, ',$', ''), ',') AS f
  FROM trade_lines WHERE trim(line) <> '' AND NOT starts_with(line, 'INSTRUMENT,SYMBOL')
), dk AS (
  SELECT DISTINCT f[2] AS symbol,
    CASE WHEN regexp_matches(f[3], '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(f[3], '%d-%b-%Y')::DATE END AS expiry_dt,
    CASE WHEN regexp_matches(f[15], '^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(f[15], '%d-%b-%Y')::DATE END AS trade_dt,
    f[1] AS instrument, f[5] AS option_typ,
    CASE WHEN regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f[4] AS DECIMAL(18,2)) END AS strike
  FROM (SELECT *, f[2] || upper(f[3]) || f[15] || f[1] || f[5] || f[4] AS _id,
               row_number() OVER (PARTITION BY f[2] || upper(f[3]) || f[15] || f[1] || f[5] || f[4]
                                  ORDER BY source_file, line_no) AS k
        FROM b2 WHERE len(f) = 15) WHERE k = 1
)
SELECT * FROM dk WHERE NOT EXISTS (
  SELECT 1 FROM loaded l WHERE l.symbol = dk.symbol AND l.expirydt = dk.expiry_dt AND l.trdate = dk.trade_dt
    AND l.instrument = dk.instrument AND l.optiontyp = dk.option_typ AND l.strikepr = dk.strike)
"""


def trade_key_conflicts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Before an insert-only keyed load, report contract keys found on more than
    one line (with how many different line texts); only keys without
    conflicts are appended to the keyed table."""
    out = out or run_dir(spark, "trade_key_conflicts")
    # Parsed and dealt by key once, read by the report and by both outputs of the keyed load.
    parts = table_parts(spark, base, "trade_lines")
    valid = valid_trades(report_lines(spark, base)).select(*LOAD_COLUMNS, "line").repartition(parts, *KEY)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    # Two-phase distinct count: per (key, line text) first, then per key.
    per_line = valid.groupBy(*KEY, "line").agg(F.count(F.lit(1)).alias("n"))
    conflicts = (
        per_line.groupBy(*KEY)
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_lines"))
        .where(F.col("occurrences") > 1)
    )
    refused = write_keyed(valid.select(*LOAD_COLUMNS), f"{out}/trades", KEY, "error", buckets=parts)
    write_quarantine(refused, f"{out}/refused")
    conflicts.write.mode("errorifexists").parquet(f"{out}/conflicts")
    valid.unpersist()
    return spark.read.parquet(f"{out}/conflicts").select(
        "trdate", "symbol", "expirydt", "instrument", "optiontyp", "strikepr", "occurrences", "distinct_lines"
    )


TRADE_KEY_CONFLICTS_SQL = _VALID_SQL + """
SELECT trdate, symbol, expirydt, instrument, optiontyp, strikepr, count(*)::BIGINT AS occurrences,
       count(DISTINCT line)::BIGINT AS distinct_lines
FROM valid GROUP BY ALL HAVING count(*) > 1
"""



def oi_tiers() -> list:
    """Open-interest tiers in test order; exactly 100,000 and 1,000,000 fall to the lowest tier."""
    oi = F.col("openint")
    return [("gt1m", oi > 1_000_000), ("1lto1m", (oi > 100_000) & (oi < 1_000_000))]


def trade_oi_tiers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route every valid trade line to an open-interest tier (first matching test
    wins: above 1,000,000; above 100,000 and below 1,000,000; else the lowest)
    and write each tier to its own folder."""
    out = out or run_dir(spark, "trade_oi_tiers")
    valid = valid_trades(report_lines(spark, base))
    tiers = valid.select(
        "source_file", "line_no", "symbol", "instrument", F.col("optiontyp").alias("option_typ"), "openint",
        first_match(oi_tiers(), "lt1l").alias("tier"),
    )
    write_routes(tiers, "tier", f"{out}/tiers")
    return spark.read.parquet(f"{out}/tiers").select(
        "source_file", "line_no", "symbol", "instrument", "option_typ", "openint", "tier"
    )


TRADE_OI_TIERS_SQL = _VALID_SQL + """
SELECT source_file, line_no, symbol, instrument, optiontyp AS option_typ, openint,
  CASE WHEN openint > 1000000 THEN 'gt1m' WHEN openint > 100000 AND openint < 1000000 THEN '1lto1m' ELSE 'lt1l' END AS tier
FROM valid
"""


def class_totals(valid: DataFrame) -> DataFrame:
    return valid.groupBy(
        "symbol", "instrument", F.col("optiontyp").alias("option_typ")
    ).agg(
        F.sum(F.col("openint").cast("long")).alias("totoi"),
        F.sum("valinlakh").cast("decimal(38,2)").alias("totval"),
    )


def trade_class_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Total open interest and traded value per symbol, instrument and option
    type over every valid line, kept as a keyed table."""
    out = out or run_dir(spark, "trade_class_totals")
    valid = valid_trades(report_lines(spark, base))
    write_keyed(class_totals(valid), f"{out}/totals", ["symbol", "instrument", "option_typ"], "replace")
    return read_keyed(spark, f"{out}/totals").select("symbol", "instrument", "option_typ", "totoi", "totval")


TRADE_CLASS_TOTALS_SQL = _VALID_SQL + """
SELECT symbol, instrument, optiontyp AS option_typ, sum(openint)::BIGINT AS totoi,
       sum(valinlakh)::DECIMAL(38,2) AS totval
FROM valid GROUP BY ALL
"""


def trade_class_totals_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Class totals under one ``symbol$instrument$option_typ`` key, split back into its parts."""
    valid = valid_trades(report_lines(spark, base))
    compkey = F.concat(F.col("symbol"), F.lit("$"), F.col("instrument"), F.lit("$"), F.col("optiontyp"))
    totals = valid.groupBy(compkey.alias("compkey")).agg(
        F.sum(F.col("openint").cast("long")).alias("totoi"),
        F.sum("valinlakh").cast("decimal(38,2)").alias("totval"),
    )
    def part(i: int):
        return F.split_part(F.col("compkey"), F.lit("$"), F.lit(i))

    return totals.select(
        "compkey", part(1).alias("symbol"), part(2).alias("instrument"), part(3).alias("option_typ"),
        "totoi", "totval",
    )


TRADE_CLASS_TOTALS_KEYED_SQL = _VALID_SQL + """
SELECT compkey, split_part(compkey, '$', 1) AS symbol, split_part(compkey, '$', 2) AS instrument,
       split_part(compkey, '$', 3) AS option_typ, totoi, totval
FROM (SELECT symbol || '$' || instrument || '$' || optiontyp AS compkey, sum(openint)::BIGINT AS totoi,
             sum(valinlakh)::DECIMAL(38,2) AS totval FROM valid GROUP BY 1)
"""


def archive_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed valid lines in input order: the archive keeps the files' locality
    (a report file holds one trade date), so lines are not redistributed."""
    valid = valid_trades(read_table(spark, base, "trade_lines"))
    return valid.select(*ARCHIVE_COLUMNS)


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("trdate", F.col("trdate").cast("date")).select(*ARCHIVE_COLUMNS)


def trade_rolling_files(
    spark: SparkSession, base: str, out: str | None = None, max_records: int = 5000
) -> DataFrame:
    """Archive every valid trade line under one folder per trade date, at most
    ``max_records`` rows per file; returns the archive read back."""
    out = out or run_dir(spark, "trade_rolling_files")
    write_rolling(archive_rows(spark, base), f"{out}/archive", "trdate", max_records)
    return _read_archive(spark, f"{out}/archive")


TRADE_ROLLING_FILES_SQL = _VALID_SQL + """
SELECT source_file, line_no, trdate, symbol, expirydt, instrument, optiontyp, strikepr, closepr, openint FROM valid
"""


def merge_small_files(spark: SparkSession, base: str, out: str | None = None, files: int | None = None) -> DataFrame:
    """Rewrite the rolling archive into ``files`` files (by its size, if not given) at a new
    location, export it as JSON lines and check that row counts agree.
    Returns one row per trade date with its row count in the merged copy."""
    out = out or run_dir(spark, "merge_small_files")
    write_rolling(archive_rows(spark, base), f"{out}/archive", "trdate", 5000)
    merge_files(spark, f"{out}/archive", f"{out}/merged", files, sort_by="trdate")
    merged = _read_archive(spark, f"{out}/merged")
    export_json_lines(merged, f"{out}/json")
    return merged.groupBy("trdate").agg(F.count(F.lit(1)).alias("rows"))


MERGE_SMALL_FILES_SQL = _VALID_SQL + "SELECT trdate, count(*)::BIGINT AS rows FROM valid GROUP BY trdate"
