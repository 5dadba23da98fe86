"""Change feed of a document store holding trade rows.

Each event has ``op_type`` (insert, update, replace, delete), a unique
``seq`` giving the order of events, the document id and, except for
deletes, the full document.  A deleted document may come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.changelog import snapshot
from tideline.session import read_table, run_dir
from tideline.sinks.keyed import read_keyed, write_keyed
from tideline.sources.changes import subscribe_with_snapshot

DOC_FIELDS = ["SYMBOL", "INSTRUMENT", "EXPIRY_DT", "OPTION_TYP", "STRIKE_PR", "HIGH", "LOW", "CLOSE"]


def change_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trade_changes")


def trade_change_mid_price(
    spark: SparkSession, base: str, symbol: str = "CORE50", instrument: str = "OPTIDX"
) -> DataFrame:
    """Inserts, updates and replaces of one symbol and instrument, with the
    mid price ``(HIGH + LOW) / 2`` added."""
    ev = change_events(spark, base)
    kept = ev.where(
        F.col("op_type").isin("insert", "update", "replace")
        & (F.col("full_document.SYMBOL") == symbol)
        & (F.col("full_document.INSTRUMENT") == instrument)
    )
    return kept.select(
        "event_id", "seq", "op_type", "doc_id",
        F.col("full_document.SYMBOL").alias("SYMBOL"),
        F.col("full_document.INSTRUMENT").alias("INSTRUMENT"),
        F.col("full_document.HIGH").alias("HIGH"),
        F.col("full_document.LOW").alias("LOW"),
        ((F.col("full_document.HIGH") + F.col("full_document.LOW")) / 2).alias("mdprice"),
    )


TRADE_CHANGE_MID_PRICE_SQL = """
SELECT event_id, seq, op_type, doc_id, full_document.SYMBOL AS SYMBOL, full_document.INSTRUMENT AS INSTRUMENT,
       full_document.HIGH AS HIGH, full_document.LOW AS LOW,
       (full_document.HIGH + full_document.LOW) / 2 AS mdprice
FROM trade_changes
WHERE op_type IN ('insert', 'update', 'replace') AND full_document.SYMBOL = 'CORE50'
  AND full_document.INSTRUMENT = 'OPTIDX'
"""


def trade_change_current_docs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the change feed to a keyed document table: the latest event per id
    replaces the document and a delete removes it."""
    out = out or run_dir(spark, "trade_change_current_docs")
    ev = change_events(spark, base)
    latest = snapshot(ev, ["doc_id"], ["seq"])
    docs = latest.select(
        "doc_id", "seq", *[F.col(f"full_document.{f}").alias(f) for f in DOC_FIELDS], "op_type"
    )
    # Deletes are merged as tombstones, so documents stored by earlier runs disappear too.
    rows = docs.withColumn("gone", F.col("op_type") == "delete").drop("op_type")
    write_keyed(rows, f"{out}/documents", ["doc_id"], "replace", deleted="gone")
    return read_keyed(spark, f"{out}/documents").select("doc_id", "seq", *DOC_FIELDS)


TRADE_CHANGE_CURRENT_DOCS_SQL = """
SELECT doc_id, seq, full_document.SYMBOL AS SYMBOL, full_document.INSTRUMENT AS INSTRUMENT,
       full_document.EXPIRY_DT AS EXPIRY_DT, full_document.OPTION_TYP AS OPTION_TYP,
       full_document.STRIKE_PR AS STRIKE_PR, full_document.HIGH AS HIGH, full_document.LOW AS LOW,
       full_document.CLOSE AS CLOSE
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) AS k FROM trade_changes)
WHERE k = 1 AND op_type <> 'delete'
"""


def apply_actions(events: DataFrame) -> DataFrame:
    """Index-action semantics per document: after its last delete, the last
    update or replace wins; without one, the first insert (insert creates only
    if absent); with no events left the document is absent."""
    last_delete = events.groupBy("doc_id").agg(
        F.max(F.when(F.col("op_type") == "delete", F.col("seq"))).alias("__del")
    )
    live = events.join(last_delete, "doc_id").where(
        F.col("__del").isNull() | (F.col("seq") > F.col("__del"))
    )
    doc = F.struct("seq", "full_document")
    chosen = live.groupBy("doc_id").agg(
        F.max_by(doc, F.when(F.col("op_type").isin("update", "replace"), F.col("seq"))).alias("__upd"),
        F.min_by(doc, F.when(F.col("op_type") == "insert", F.col("seq"))).alias("__ins"),
    )
    pick = F.coalesce(F.col("__upd"), F.col("__ins"))
    return chosen.where(pick.isNotNull()).select("doc_id", pick.alias("__d")).select(
        "doc_id", F.col("__d.seq").alias("seq"), F.col("__d.full_document").alias("full_document")
    )


def trade_change_apply_actions(spark: SparkSession, base: str) -> DataFrame:
    """Documents left after applying change events as index actions."""
    applied = apply_actions(change_events(spark, base))
    return applied.select(
        "doc_id", "seq",
        *[F.col(f"full_document.{f}").alias(f) for f in ("SYMBOL", "HIGH", "LOW", "CLOSE")],
    )


TRADE_CHANGE_APPLY_ACTIONS_SQL = """
WITH d AS (SELECT doc_id, max(CASE WHEN op_type = 'delete' THEN seq END) AS del FROM trade_changes GROUP BY doc_id),
live AS (SELECT e.* FROM trade_changes e JOIN d USING (doc_id) WHERE d.del IS NULL OR e.seq > d.del),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) AS k
                     FROM live WHERE op_type IN ('update', 'replace')) WHERE k = 1),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq) AS k
                     FROM live WHERE op_type = 'insert') WHERE k = 1),
pick AS (SELECT coalesce(u.doc_id, i.doc_id) AS doc_id, CASE WHEN u.doc_id IS NOT NULL THEN u.seq ELSE i.seq END AS seq,
                CASE WHEN u.doc_id IS NOT NULL THEN u.full_document ELSE i.full_document END AS fd
         FROM u FULL OUTER JOIN i ON u.doc_id = i.doc_id)
SELECT doc_id, seq, fd.SYMBOL AS SYMBOL, fd.HIGH AS HIGH, fd.LOW AS LOW, fd.CLOSE AS CLOSE FROM pick
"""


def trade_feed_with_snapshot(spark: SparkSession, base: str, start: str = "2024-03-15 00:00:00+00:00", out: str | None = None) -> DataFrame:
    """Start a new subscriber on the trade documents: those that exist at ``start``, then every later change."""
    out = out or run_dir(spark, "trade_feed_with_snapshot")
    subscribe_with_snapshot(change_events(spark, base), start, f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


TRADE_FEED_WITH_SNAPSHOT_SQL = """
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC, event_id DESC) AS k
  FROM trade_changes WHERE cluster_ts < TIMESTAMPTZ '2024-03-15 00:00:00+00'
), feed AS (
  SELECT event_id, 'existing' AS phase, seq, doc_id, full_document AS d FROM last WHERE k = 1 AND op_type <> 'delete'
  UNION ALL
  SELECT event_id, 'change', seq, doc_id, full_document FROM trade_changes
  WHERE cluster_ts >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND op_type IN ('insert', 'update', 'replace')
)
SELECT event_id, phase, seq, doc_id, d.SYMBOL, d.INSTRUMENT, d.EXPIRY_DT, d.OPTION_TYP, d.STRIKE_PR, d.HIGH, d.LOW, d.CLOSE FROM feed WHERE d IS NOT NULL
"""
