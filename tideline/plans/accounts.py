"""Bank transactions: balances, running changelog, moving averages, topic
positions (offsets for a time, scans, sampling, backlog, replay), routing of
records by key and publication of balances to a topic.

Input: ``account_txns``, a topic keyed by account holder whose values are
JSON ``{"name", "amount", "time"}``.  Producer retries repeat records at new
offsets; every accepted record counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.numbers import INTEGER_TEXT
from tideline.functions.time import iso_utc_millis, utc_day
from tideline.operators import topic as topic_ops
from tideline.operators.routing import route_by_initial as route_expr
from tideline.operators.running import moving_average
from tideline.operators.scan import Fold, offset_segment, prefix_fold
from tideline.session import read_table, run_dir
from tideline.sinks.keyed import read_keyed, write_keyed, write_quarantine
from tideline.sinks.topic import read_topic_folder, write_topic
from tideline.sources.accounts import transactions

EPOCH = "1970-01-01 00:00:00+00:00"
OFFSETS_TIME = "2024-03-15 00:00:00+00:00"
CONSUMED_BEFORE = "2024-03-20 00:00:00+00:00"

# Accepted transactions in DuckDB terms, shared by the SQL oracles below.
_ACCEPTED_SQL = r"""
WITH parsed AS (
  SELECT *, json_valid(value) AND json_type(value) = 'OBJECT' AS obj FROM account_txns
), fields AS (
  SELECT *, CASE WHEN obj THEN json_extract_string(value, '$.amount') END AS amount_text,
         CASE WHEN obj THEN json_extract_string(value, '$.time') END AS time_text FROM parsed
), accepted AS (
  SELECT "partition", "offset", record_ts, key, value,
         TRY_CAST(amount_text AS BIGINT) AS amount, TRY_CAST(time_text AS TIMESTAMPTZ) AS time
  FROM fields
  WHERE obj AND regexp_matches(amount_text, '^[+-]?[0-9]+$') AND TRY_CAST(amount_text AS BIGINT) IS NOT NULL
    AND regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
    AND TRY_CAST(time_text AS TIMESTAMPTZ) IS NOT NULL
)
"""


def accepted_transactions(spark: SparkSession, base: str) -> DataFrame:
    return transactions(spark, base).where(F.col("reason").isNull())


def balances(accepted: DataFrame) -> DataFrame:
    """Per account: accepted record count, balance and latest transaction time."""
    return accepted.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        F.greatest(F.max("time"), F.lit(EPOCH).cast("timestamp")).alias("time"),
    )


def bank_balance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per account: number of accepted transactions, balance and latest time,
    kept as a keyed table; rejected records go to a quarantine table."""
    out = out or run_dir(spark, "bank_balance")
    txns = transactions(spark, base).persist()
    write_quarantine(txns.where(F.col("reason").isNotNull()), f"{out}/rejected")
    write_keyed(balances(txns.where(F.col("reason").isNull())), f"{out}/balances", ["key"], "replace")
    txns.unpersist()
    return read_keyed(spark, f"{out}/balances")


BANK_BALANCE_SQL = _ACCEPTED_SQL + """
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM accepted WHERE key IS NOT NULL GROUP BY key
"""


def daily_statements(accepted: DataFrame) -> DataFrame:
    """Opening balance, transactions and closing balance of every account and day with a transaction.

    A transaction belongs to the UTC date of its own time, however late its record arrives.  Records with
    equal key and value are one transaction sent again.
    """
    sent_once = accepted.where(F.col("key").isNotNull()).groupBy("key", "value").agg(
        F.first("amount").alias("amount"), F.first("time").alias("time")
    )
    days = sent_once.groupBy("key", utc_day(F.unix_seconds("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")
    )
    # One row per account and day is left here, so an account's window holds its days, not its transactions.
    until = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum("amount").over(until)
    return days.withColumn("closing", closing).select(
        "key", "day", (F.col("closing") - F.col("amount")).alias("opening"), "transactions", "amount", "closing"
    )


def account_statements(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily statements per account; rejected records go to a quarantine table."""
    out = out or run_dir(spark, "account_statements")
    txns = transactions(spark, base)
    write_quarantine(txns.where(F.col("reason").isNotNull()), f"{out}/rejected")
    return daily_statements(txns.where(F.col("reason").isNull()))


ACCOUNT_STATEMENTS_SQL = _ACCEPTED_SQL + """
, days AS (
  SELECT key, (time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS transactions, sum(amount)::BIGINT AS amount
  FROM (SELECT DISTINCT key, value, amount, time FROM accepted WHERE key IS NOT NULL) GROUP BY ALL
)
SELECT key, day, coalesce(sum(amount) OVER (PARTITION BY key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS opening,
       transactions, amount, sum(amount) OVER (PARTITION BY key ORDER BY day)::BIGINT AS closing
FROM days
"""


def balance_changelog(accepted: DataFrame, segment_size: int = 1 << 20) -> DataFrame:
    """The account aggregate after every accepted record, ordered by (partition, offset)."""
    keyed = accepted.where(F.col("key").isNotNull())
    run = prefix_fold(
        keyed,
        ["key"],
        ["partition", "offset"],
        {
            "count": Fold("count", F.lit(1)),
            "balance": Fold("sum", F.col("amount")),
            "__t": Fold("max", F.col("time")),
        },
        [F.col("partition"), offset_segment("offset", segment_size)],
    )
    return run.select(
        "key", "partition", "offset", "count", "balance",
        F.greatest(F.col("__t"), F.lit(EPOCH).cast("timestamp")).alias("time"),
    )


def bank_balance_changelog(spark: SparkSession, base: str) -> DataFrame:
    """One row per accepted transaction with its account's running count, balance and latest time."""
    return balance_changelog(accepted_transactions(spark, base))


BANK_BALANCE_CHANGELOG_SQL = _ACCEPTED_SQL + """
SELECT key, "partition", "offset",
       count(*) OVER w AS count, sum(amount) OVER w AS balance,
       greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM accepted WHERE key IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING)
"""


def amount_moving_average(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per partition, the integer mean of the last ``n`` valid integer amounts after each record.

    The amount token is taken as text from the JSON value; a token is valid
    when it is an optionally signed run of digits that fits INT.  Invalid
    tokens repeat the previous mean; records before the first valid one
    give no row.
    """
    txns = transactions(spark, base).select("partition", "offset", "amount_text")
    value = F.when(F.col("amount_text").rlike(INTEGER_TEXT), F.col("amount_text").try_cast("int"))
    avg = moving_average(txns, ["partition"], "offset", value, n)
    return avg.where(F.col("avg").isNotNull()).select("partition", "offset", "avg")


AMOUNT_MOVING_AVERAGE_SQL = r"""
WITH t AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_extract_string(value, '$.amount') END AS tok
  FROM account_txns
), v AS (
  SELECT *, CASE WHEN regexp_matches(tok, '^[+-]?[0-9]+$') THEN TRY_CAST(tok AS INTEGER) END AS x FROM t
), a AS (
  SELECT "partition", "offset",
         list(x) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS l
  FROM v WHERE x IS NOT NULL
), m AS (
  SELECT v."partition", v."offset",
    CASE WHEN a.l IS NOT NULL THEN
      (sign(list_sum(a.l)) * floor(abs(list_sum(a.l)) / len(a.l)))::BIGINT END AS am
  FROM v LEFT JOIN a ON v."partition" = a."partition" AND v."offset" = a."offset"
), r AS (
  SELECT "partition", "offset",
         last_value(am IGNORE NULLS) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS avg
  FROM m
)
SELECT * FROM r WHERE avg IS NOT NULL
"""


def offsets_for_time(spark: SparkSession, base: str, t: str = OFFSETS_TIME) -> DataFrame:
    """For every partition, the first offset with a record time at or after ``t``."""
    return topic_ops.offsets_for_time(read_table(spark, base, "account_txns"), t)


OFFSETS_FOR_TIME_SQL = """
SELECT "partition", min(CASE WHEN record_ts >= TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN "offset" END) AS "offset"
FROM account_txns GROUP BY "partition"
"""


def offset_scan(spark: SparkSession, base: str, partition: int = 0, offset: int = 0) -> DataFrame:
    """All records of one partition from a given offset on, inclusive."""
    txns = read_table(spark, base, "account_txns")
    return topic_ops.offset_scan(txns, partition, offset).select(
        "partition", "offset", "record_ts", "key", "value"
    )


OFFSET_SCAN_SQL = """
SELECT "partition", "offset", record_ts, key, value FROM account_txns WHERE "partition" = 0 AND "offset" >= 0
"""


def sampled_scan(spark: SparkSession, base: str, every: int = 10, limit: int = 100) -> DataFrame:
    """Every ``every``-th record of each partition from the beginning, up to ``limit`` records."""
    txns = read_table(spark, base, "account_txns").select("partition", "offset", "record_ts", "key", "value")
    return topic_ops.sampled_scan(txns, every, limit)


SAMPLED_SCAN_SQL = """
SELECT "partition", "offset", record_ts, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS n FROM account_txns
) WHERE n % 10 = 0 ORDER BY record_ts, "partition", "offset" LIMIT 100
"""


def backlog_report(spark: SparkSession, base: str, consumed_before: str = CONSUMED_BEFORE) -> DataFrame:
    """Per partition, a consumer's position, the log end and the records not yet consumed."""
    txns = read_table(spark, base, "account_txns")
    return topic_ops.backlog(txns, topic_ops.consumer_positions(txns, consumed_before))


_POSITIONS_SQL = """
pos AS (
  SELECT "partition",
         coalesce(min(CASE WHEN record_ts >= TIMESTAMPTZ '2024-03-20 00:00:00+00' THEN "offset" END),
                  max("offset") + 1) AS position,
         max("offset") + 1 AS log_end
  FROM account_txns GROUP BY "partition"
)
"""
BACKLOG_REPORT_SQL = "WITH " + _POSITIONS_SQL + """
SELECT p."partition", p.position, p.log_end, count(t."offset")::BIGINT AS lag
FROM pos p LEFT JOIN account_txns t ON t."partition" = p."partition" AND t."offset" >= p.position
GROUP BY ALL
"""


def replay_from_offsets(
    spark: SparkSession, base: str, shift: int = 100, consumed_before: str = CONSUMED_BEFORE,
    out: str | None = None,
) -> DataFrame:
    """Reprocess the topic from the consumer's positions moved back by ``shift``
    records per partition; the replayed records are written to the job's output."""
    out = out or run_dir(spark, "replay_from_offsets")
    txns = read_table(spark, base, "account_txns").select("partition", "offset", "record_ts", "key", "value")
    replay = topic_ops.replay_from(txns, topic_ops.consumer_positions(txns, consumed_before), shift)
    replay.write.mode("errorifexists").parquet(f"{out}/replayed")
    return spark.read.parquet(f"{out}/replayed")


REPLAY_FROM_OFFSETS_SQL = "WITH " + _POSITIONS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS rn FROM account_txns),
s AS (SELECT p."partition", greatest(count(n."offset") - 100, 0) AS start
      FROM pos p LEFT JOIN n ON n."partition" = p."partition" AND n."offset" < p.position GROUP BY ALL)
SELECT n."partition", n."offset", n.record_ts, n.key, n.value FROM n JOIN s ON n."partition" = s."partition"
WHERE n.rn >= s.start
"""


def route_by_initial(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Assign each record to one of three partitions by the first letter of its key;
    records with a null or empty key are reported to a quarantine table."""
    out = out or run_dir(spark, "route_by_initial")
    txns = read_table(spark, base, "account_txns")
    bad = F.col("key").isNull() | (F.col("key") == "")
    write_quarantine(
        txns.where(bad).withColumn("reason", F.lit("null or empty key")), f"{out}/rejected_keys"
    )
    return txns.where(~bad).select("partition", "offset", "key", route_expr(F.col("key")).alias("route"))


ROUTE_BY_INITIAL_SQL = """
SELECT "partition", "offset", key,
       CASE WHEN upper(substr(key, 1, 1)) < 'I' THEN 0 WHEN upper(substr(key, 1, 1)) < 'S' THEN 1 ELSE 2 END AS route
FROM account_txns WHERE key IS NOT NULL AND key <> ''
"""


def balance_topic_sink(spark: SparkSession, base: str, out: str | None = None, partitions: int | None = None) -> DataFrame:
    """Publish every running account balance as a keyed JSON record; records of
    one account land in one partition in order.  Returns the records read back."""
    out = out or run_dir(spark, "balance_topic_sink")
    changes = balance_changelog(accepted_transactions(spark, base))
    records = changes.select(
        "key",
        F.to_json(
            F.struct("count", "balance", iso_utc_millis(F.col("time")).alias("time"))
        ).alias("value"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )
    write_topic(records, f"{out}/topic", ["src_partition", "src_offset"], partitions)
    return read_topic_folder(spark, f"{out}/topic").select("key", "value")


BALANCE_TOPIC_SINK_SQL = _ACCEPTED_SQL + """
, c AS (
  SELECT key, count(*) OVER w AS count, sum(amount) OVER w AS balance,
         greatest(max(time) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
  FROM accepted WHERE key IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT key, json_object('count', count, 'balance', balance::BIGINT,
                        'time', strftime(time, '%Y-%m-%dT%H:%M:%S.%gZ'))::VARCHAR AS value
FROM c
"""
