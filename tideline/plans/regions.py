"""User regions and user activity: click attribution, temporal lookups,
changelog snapshots, ad impression pairing, sessions and hourly counts.

Inputs are two topics: ``user_updates`` (a changelog of each user's region,
a null region deletes the user) and ``user_actions`` (clicks, purchases,
impressions and ad clicks).  Across both topics records are ordered by
``(record_ts, updates before actions, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.changelog import compact, last_per_key, snapshot
from tideline.operators.interval import interval_join
from tideline.operators.scan import SEGMENT_ROWS, Fold, adaptive_time_segments, prefix_fold
from tideline.operators.windows import gap_sessions, windowed
from tideline.session import read_table, run_dir
from tideline.sinks.keyed import read_keyed, write_keyed, write_quarantine

UNKNOWN_REGION = "UNKNOWN"
TIE = ["partition", "offset"]
ORDER = ["record_ts", "partition", "offset"]


def region_updates(spark: SparkSession, base: str) -> DataFrame:
    """The region changelog without null keys."""
    return (
        read_table(spark, base, "user_updates")
        .where(F.col("user_key").isNotNull())
        .select("user_key", "record_ts", "partition", "offset", "region")
    )


def actions_of(spark: SparkSession, base: str, action: str) -> DataFrame:
    """Actions of one type with a user key."""
    return read_table(spark, base, "user_actions").where(
        (F.col("action") == action) & F.col("user_key").isNotNull()
    )


def region_at_event(events: DataFrame, updates: DataFrame, how: str = "left") -> DataFrame:
    """Attach the region each event's user had at the event's time."""
    return asof_join(
        events,
        updates,
        on=["user_key"],
        time_col="record_ts",
        tie_cols=TIE,
        value_cols=["region"],
        deleted=F.col("region").isNull(),
        how=how,
    )


# ---------------------------------------------------------------- clicks


def credited_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Every click with the region credited to it and a rejection reason (or null)."""
    return credit(actions_of(spark, base, "click"), region_updates(spark, base))


def credit(clicks: DataFrame, updates: DataFrame) -> DataFrame:
    """Clicks with the region that their user had, and the reason if they are rejected."""
    clicks = clicks.select("user_key", "record_ts", "partition", "offset", "clicks")
    credited = region_at_event(clicks, updates)
    credited = credited.withColumn("region", F.coalesce(F.col("region"), F.lit(UNKNOWN_REGION)))
    return credited.withColumn(
        "reason",
        F.when(F.col("region") == "", F.lit("empty region"))
        .when(F.col("clicks") < 0, F.lit("negative clicks")),
    )


def region_totals(credited: DataFrame) -> DataFrame:
    return (
        credited.where(F.col("reason").isNull())
        .groupBy("region")
        .agg(F.sum("clicks").cast("long").alias("clicks"))
    )


def clicks_per_region(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Credit each click to its user's region at that moment (else UNKNOWN)
    and keep the total clicks per region as a keyed table.

    Clicks with an empty region or a negative count go to a quarantine table.
    """
    out = out or run_dir(spark, "clicks_per_region")
    credited = credited_clicks(spark, base).persist()
    write_quarantine(credited.where(F.col("reason").isNotNull()), f"{out}/rejected_clicks")
    write_keyed(region_totals(credited), f"{out}/totals", ["region"], "replace", buckets=8)
    credited.unpersist()
    return read_keyed(spark, f"{out}/totals")


CLICKS_PER_REGION_SQL = """
WITH tl AS (
  SELECT user_key, record_ts, 0 AS side, "partition", "offset", true AS is_update,
         struct_pack(r := region) AS ver, NULL::BIGINT AS clicks
  FROM user_updates WHERE user_key IS NOT NULL
  UNION ALL
  SELECT user_key, record_ts, 1, "partition", "offset", false, NULL, clicks
  FROM user_actions WHERE action = 'click' AND user_key IS NOT NULL
), cur AS (
  SELECT *, last_value(ver IGNORE NULLS) OVER (
      PARTITION BY user_key ORDER BY record_ts, side, "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM tl
), credited AS (
  SELECT coalesce(v.r, 'UNKNOWN') AS region, clicks FROM cur WHERE NOT is_update
)
SELECT region, sum(clicks)::BIGINT AS clicks FROM credited
WHERE region <> '' AND (clicks IS NULL OR clicks >= 0)
GROUP BY region
"""

# ------------------------------------------------------------- purchases


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return actions_of(spark, base, "purchase").select("partition", "offset", "record_ts", "user_key", "item")


def purchase_region_asof(spark: SparkSession, base: str, how: str = "left") -> DataFrame:
    """Each purchase with the region its user had at purchase time."""
    joined = region_at_event(_purchases(spark, base), region_updates(spark, base), how=how)
    return joined.select("partition", "offset", "user_key", "item", "region")


def purchase_region_asof_left(spark: SparkSession, base: str) -> DataFrame:
    """Purchases with the region at purchase time, null when the user had none."""
    return purchase_region_asof(spark, base, "left")


def purchase_region_asof_inner(spark: SparkSession, base: str) -> DataFrame:
    """Purchases whose user had a region at purchase time."""
    return purchase_region_asof(spark, base, "inner")


_PURCHASE_ASOF_SQL = """
WITH tl AS (
  SELECT user_key, record_ts, 0 AS side, "partition", "offset", true AS is_update,
         struct_pack(r := region) AS ver, NULL AS item
  FROM user_updates WHERE user_key IS NOT NULL
  UNION ALL
  SELECT user_key, record_ts, 1, "partition", "offset", false, NULL, item
  FROM user_actions WHERE action = 'purchase' AND user_key IS NOT NULL
), cur AS (
  SELECT *, last_value(ver IGNORE NULLS) OVER (
      PARTITION BY user_key ORDER BY record_ts, side, "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM tl
)
SELECT "partition", "offset", user_key, item, v.r AS region FROM cur WHERE NOT is_update
"""
PURCHASE_REGION_ASOF_LEFT_SQL = _PURCHASE_ASOF_SQL
PURCHASE_REGION_ASOF_INNER_SQL = f"SELECT * FROM ({_PURCHASE_ASOF_SQL}) WHERE region IS NOT NULL"


# ------------------------------------------------------------- snapshots


def region_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The region changelog read as a table: latest region per user, deletes applied."""
    snap = snapshot(region_updates(spark, base), ["user_key"], ORDER, deleted=F.col("region").isNull())
    return snap.select("user_key", "region", "record_ts")


REGION_SNAPSHOT_SQL = """
SELECT user_key, region, record_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM user_updates WHERE user_key IS NOT NULL
) WHERE rn = 1 AND region IS NOT NULL
"""


def purchase_region_current(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase looked up in the current region snapshot."""
    snap = region_snapshot(spark, base).select("user_key", "region")
    return _purchases(spark, base).join(snap, "user_key", "left").select(
        "partition", "offset", "user_key", "item", "region"
    )


PURCHASE_REGION_CURRENT_SQL = f"""
SELECT p."partition", p."offset", p.user_key, p.item, s.region
FROM user_actions p LEFT JOIN ({REGION_SNAPSHOT_SQL}) s ON p.user_key = s.user_key
WHERE p.action = 'purchase' AND p.user_key IS NOT NULL
"""


def compact_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compact the region changelog (last record per partition and key,
    tombstones kept) and rewrite it to a new location."""
    out = out or run_dir(spark, "compact_log")
    log = read_table(spark, base, "user_updates").where(F.col("user_key").isNotNull())
    compacted = compact(log, ["partition", "user_key"], ["offset"]).select(
        "partition", "offset", "record_ts", "user_key", "region"
    )
    compacted.write.mode("errorifexists").partitionBy("partition").parquet(f"{out}/compacted")
    return spark.read.parquet(f"{out}/compacted").select(
        "partition", "offset", "record_ts", "user_key", "region"
    )


COMPACT_LOG_SQL = """
SELECT "partition", "offset", record_ts, user_key, region FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", user_key ORDER BY "offset" DESC) AS rn
  FROM user_updates WHERE user_key IS NOT NULL
) WHERE rn = 1
"""


def user_region_last_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Join of two changelog tables: current region and the latest click count per user."""
    clicks = actions_of(spark, base, "click").select("user_key", "record_ts", "partition", "offset", "clicks")
    last_clicks = last_per_key(clicks, ["user_key"], ORDER).select("user_key", "clicks")
    regions = region_snapshot(spark, base).select("user_key", "region")
    return regions.join(last_clicks, "user_key", "inner").select("user_key", "region", "clicks")


USER_REGION_LAST_CLICKS_SQL = f"""
SELECT s.user_key, s.region, c.clicks FROM ({REGION_SNAPSHOT_SQL}) s JOIN (
  SELECT user_key, clicks FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
    FROM user_actions WHERE action = 'click' AND user_key IS NOT NULL
  ) WHERE rn = 1
) c ON s.user_key = c.user_key
"""


# ------------------------------------------------------ impressions, sessions


def ad_impression_clicks(spark: SparkSession, base: str, seconds: int = 60) -> DataFrame:
    """Pair impressions and ad clicks of the same user and ad within ``seconds``;
    unmatched impressions and clicks are kept with a label saying so."""
    imps, clicks = impressions_and_clicks(read_table(spark, base, "user_actions"))
    joined = interval_join(
        imps, clicks, ["user_key", "ad_id"], "impression_ts", "click_ts", seconds,
        how="full", left_id=["i_partition", "i_offset"], right_id=["c_partition", "c_offset"],
    )
    return labelled(joined)


def impressions_and_clicks(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ad impressions and ad clicks with their user, ad, time and place in the topic."""
    acts = actions.where(F.col("user_key").isNotNull() & F.col("ad_id").isNotNull())
    imps = acts.where(F.col("action") == "impression").select(
        "user_key", "ad_id",
        F.col("record_ts").alias("impression_ts"),
        F.col("partition").alias("i_partition"), F.col("offset").alias("i_offset"),
    )
    clicks = acts.where(F.col("action") == "ad_click").select(
        "user_key", "ad_id",
        F.col("record_ts").alias("click_ts"),
        F.col("partition").alias("c_partition"), F.col("offset").alias("c_offset"),
    )
    return imps, clicks


def labelled(joined: DataFrame) -> DataFrame:
    """Pairs and unmatched rows with a label that says which they are."""
    label = (
        F.when(F.col("i_offset").isNull(), F.concat(F.lit("null/"), F.col("ad_id")))
        .when(F.col("c_offset").isNull(), F.concat(F.col("ad_id"), F.lit("/not-clicked-yet")))
        .otherwise(F.concat(F.col("ad_id"), F.lit("/"), F.col("ad_id")))
    )
    return joined.select("user_key", "ad_id", "impression_ts", "click_ts", label.alias("label"))


AD_IMPRESSION_CLICKS_SQL = """
WITH i AS (SELECT user_key, ad_id, record_ts AS its, "partition" AS ip, "offset" AS io FROM user_actions
           WHERE action = 'impression' AND user_key IS NOT NULL AND ad_id IS NOT NULL),
c AS (SELECT user_key, ad_id, record_ts AS cts, "partition" AS cp, "offset" AS co FROM user_actions
      WHERE action = 'ad_click' AND user_key IS NOT NULL AND ad_id IS NOT NULL),
p AS (SELECT i.*, c.cts, c.cp, c.co FROM i JOIN c ON i.user_key = c.user_key AND i.ad_id = c.ad_id
      AND abs(epoch_us(i.its) - epoch_us(c.cts)) <= 60000000)
SELECT user_key, ad_id, its AS impression_ts, cts AS click_ts, ad_id || '/' || ad_id AS label FROM p
UNION ALL
SELECT user_key, ad_id, its, NULL, ad_id || '/not-clicked-yet' FROM i
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.ip = i.ip AND p.io = i.io)
UNION ALL
SELECT user_key, ad_id, NULL, cts, 'null/' || ad_id FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.cp = c.cp AND p.co = c.co)
"""


def user_sessions(spark: SparkSession, base: str, gap_seconds: int = 60) -> DataFrame:
    """Bursts of activity per user separated by more than ``gap_seconds``."""
    acts = read_table(spark, base, "user_actions").where(F.col("user_key").isNotNull())
    rows = gap_sessions(acts.select("user_key", "record_ts", "partition", "offset"),
                        ["user_key"], "record_ts", gap_seconds, TIE)
    return rows.groupBy("user_key", "session_start").agg(
        F.max("record_ts").alias("session_end"), F.count(F.lit(1)).alias("actions")
    )


USER_SESSIONS_SQL = """
WITH a AS (
  SELECT user_key, record_ts, "partition", "offset", CASE WHEN lag(record_ts) OVER w IS NULL
      OR epoch_us(record_ts) - epoch_us(lag(record_ts) OVER w) > 60000000 THEN 1 ELSE 0 END AS s
  FROM user_actions WHERE user_key IS NOT NULL
  WINDOW w AS (PARTITION BY user_key ORDER BY record_ts, "partition", "offset")
), b AS (
  SELECT *, sum(s) OVER (PARTITION BY user_key ORDER BY record_ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM a
)
SELECT user_key, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*)::BIGINT AS actions
FROM b GROUP BY user_key, sid
"""


def hourly_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Actions per type in epoch-aligned one-hour windows."""
    acts = read_table(spark, base, "user_actions")
    return windowed(acts, ["action"], "record_ts", "1 hour").agg(F.count(F.lit(1)).alias("actions")).select(
        "action", "window_start", "window_end", "actions"
    )


HOURLY_ACTION_COUNTS_SQL = """
SELECT action, to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(record_ts) / 3600) * 3600 + 3600) AS window_end, count(*)::BIGINT AS actions
FROM user_actions GROUP BY ALL
"""


def user_region_clicks_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog of the join of two changelog tables on user: the region table
    and the table of each user's latest click count.  After every change of
    either side the joined row is updated (``upsert``, both present) or
    retracted (``delete``)."""
    from tideline.operators.tables import table_join_changelog

    clicks = actions_of(spark, base, "click").select("user_key", "record_ts", "partition", "offset", "clicks")
    return table_join_changelog(
        region_updates(spark, base), clicks, "user_key", "record_ts", ["partition", "offset"],
        "region", "clicks", left_deleted=F.col("region").isNull(),
    )


USER_REGION_CLICKS_CHANGELOG_SQL = """
WITH tl AS (
  SELECT user_key, record_ts, 0 AS side, "partition", "offset",
         struct_pack(p := region IS NOT NULL, v := region) AS l, NULL::STRUCT(p BOOLEAN, v BIGINT) AS r
  FROM user_updates WHERE user_key IS NOT NULL
  UNION ALL
  SELECT user_key, record_ts, 1, "partition", "offset", NULL::STRUCT(p BOOLEAN, v VARCHAR), struct_pack(p := true, v := clicks)
  FROM user_actions WHERE action = 'click' AND user_key IS NOT NULL
), c AS (
  SELECT *, last_value(l IGNORE NULLS) OVER w AS cl, last_value(r IGNORE NULLS) OVER w AS cr FROM tl
  WINDOW w AS (PARTITION BY user_key ORDER BY record_ts, side, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT user_key, record_ts, side, "partition", "offset",
       CASE WHEN cl.p THEN cl.v END AS region, CASE WHEN cr.p THEN cr.v END AS clicks,
       CASE WHEN coalesce(cl.p, false) AND coalesce(cr.p, false) THEN 'upsert' ELSE 'delete' END AS op
FROM c
"""


# ------------------------------------------------------------ region history


def region_periods(updates: DataFrame, segment_seconds: int = 86400, max_segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Periods in which each user had one region: ``valid_from`` inclusive, ``valid_to`` exclusive, null while it lasts.

    Of a user's updates at the same time the last one counts.  Repeating the region doesn't start a
    period; another region or a delete (null) ends it.  Users with very many updates are cut by time.
    """
    at_once = updates.groupBy("user_key", "record_ts").agg(F.max_by("region", F.struct("partition", "offset")).alias("region"))
    marked, segment, segments = adaptive_time_segments(at_once, ["user_key"], "record_ts", segment_seconds, max_segment_rows)
    before = Fold("last", F.struct("region"), inclusive=False)
    seen = prefix_fold(marked, ["user_key"], ["record_ts"], {"before": before}, segment, segments)
    changes = seen.where(~F.col("region").eqNullSafe(F.col("before.region")))
    # The next change is the last one before it when time runs backwards.
    backwards = [-part for part in segment]
    after = Fold("last", F.col("record_ts"), inclusive=False)
    ended = prefix_fold(changes, ["user_key"], [-F.unix_micros("record_ts")], {"valid_to": after}, backwards)
    return ended.where(F.col("region").isNotNull()).select(
        "user_key", "region", F.col("record_ts").alias("valid_from"), "valid_to"
    )


def regions_at(history: DataFrame, moment: str) -> DataFrame:
    """Users and their regions at a past moment, from the stored periods."""
    at = F.lit(moment).cast("timestamp")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(holds).select("user_key", "region")


def user_region_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Keep every user's regions over time as a table dealt by user, so one user's history is one bucket's read."""
    out = out or run_dir(spark, "user_region_history")
    periods = region_periods(region_updates(spark, base))
    write_keyed(periods, f"{out}/periods", ["user_key", "valid_from"], "replace", deal_by=["user_key"])
    return read_keyed(spark, f"{out}/periods").select("user_key", "region", "valid_from", "valid_to")


USER_REGION_HISTORY_SQL = """
WITH u AS (
  SELECT user_key, record_ts, region FROM user_updates WHERE user_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_key, record_ts ORDER BY "partition" DESC, "offset" DESC) = 1
), changes AS (
  SELECT * FROM u QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY user_key ORDER BY record_ts)
), periods AS (
  SELECT user_key, region, record_ts AS valid_from, lead(record_ts) OVER (PARTITION BY user_key ORDER BY record_ts) AS valid_to
  FROM changes
)
SELECT * FROM periods WHERE region IS NOT NULL
"""


# ------------------------------------------------------------------ ad funnel


def ad_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Impressions, clicks and earned purchases per ad.

    A purchase is credited to its buyer's latest ad click, however long ago.  Purchases without one are
    counted in a row whose ad is null.
    """
    actions = read_table(spark, base, "user_actions")
    shown = actions.where(F.col("action").isin("impression", "ad_click") & F.col("ad_id").isNotNull())
    clicks = actions_of(spark, base, "ad_click").where(F.col("ad_id").isNotNull())
    place = ["user_key", "record_ts", *TIE]
    credited = asof_join(
        actions_of(spark, base, "purchase").select(*place), clicks.select(*place, "ad_id"),
        on=["user_key"], time_col="record_ts", tie_cols=TIE, value_cols=["ad_id"],
    )
    unknown_buyer = actions.where((F.col("action") == "purchase") & F.col("user_key").isNull())
    steps = (
        shown.select("ad_id", "action")
        .unionByName(credited.select("ad_id", F.lit("purchase").alias("action")))
        .unionByName(unknown_buyer.select(F.lit(None).cast("string").alias("ad_id"), "action"))
    )
    return steps.groupBy("ad_id").agg(
        F.count_if(F.col("action") == "impression").alias("impressions"),
        F.count_if(F.col("action") == "ad_click").alias("clicks"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
    )


AD_FUNNEL_SQL = """
WITH steps AS (
  SELECT ad_id, action FROM user_actions WHERE action IN ('impression', 'ad_click') AND ad_id IS NOT NULL
  UNION ALL
  SELECT (SELECT arg_max(c.ad_id, (c.record_ts, c."partition", c."offset")) FROM user_actions c
          WHERE c.action = 'ad_click' AND c.ad_id IS NOT NULL AND c.user_key = p.user_key AND c.record_ts <= p.record_ts),
         'purchase'
  FROM user_actions p WHERE p.action = 'purchase'
)
SELECT ad_id, count(*) FILTER (action = 'impression') AS impressions, count(*) FILTER (action = 'ad_click') AS clicks,
       count(*) FILTER (action = 'purchase') AS purchases
FROM steps GROUP BY ad_id
"""
