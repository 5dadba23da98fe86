"""Jobs on user activity that read their topics as streams.

Clicks are credited to the region that their user had at the time, ad impressions
are paired with clicks, and actions are counted per hour.  All three can stop and go on
at any point and give what their batch forms give (see :mod:`tideline.plans.regions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.interval import interval_join
from tideline.plans.regions import credit, impressions_and_clicks, labelled, region_totals
from tideline.session import run_dir
from tideline.streaming.asof import both_topics, settled
from tideline.streaming.common import topic_stream
from tideline.streaming.steps import Tables, read_result, run_steps


def _credit_clicks(batch: DataFrame, tables: Tables) -> None:
    clicks, updates = settled(batch, tables, "user_key", ["user_key", "record_ts", "partition", "offset", "region"])
    credited = tables.write("credited", credit(clicks, updates), append=False)
    tables.write("rejected", credited.where(F.col("reason").isNotNull()))
    fresh = region_totals(credited)
    totals = fresh.unionByName(tables.read("totals", fresh.schema)).groupBy("region").agg(F.sum("clicks").alias("clicks"))
    tables.merge("totals", totals, ["region"], buckets=8)


def run_clicks_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None, end: bool = False) -> None:
    """Credit the clicks available under ``source``; ``end`` says that both topics are complete.

    Keeps the tables ``totals`` (clicks per region) and ``rejected`` (clicks with an empty region or a
    negative count) under ``out``.
    """
    updates = topic_stream(spark, source, "user_updates", files_per_trigger).where(F.col("user_key").isNotNull())
    clicks = topic_stream(spark, source, "user_actions", files_per_trigger).where((F.col("action") == "click") & F.col("user_key").isNotNull())
    run_steps(both_topics(clicks.select("partition", "offset", "record_ts", "user_key", "clicks"), updates), out, _credit_clicks, end)


def clicks_per_region_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clicks per region maintained from both topics read as streams (checkpointed)."""
    out = out or run_dir(spark, "clicks_per_region_stream")
    run_clicks_stream(spark, base, out, end=True)
    return read_result(spark, out, "totals").select("region", "clicks")


def _pair_ads(seconds: int):
    """Match new rows with each other and with earlier ones, and let go of rows that no later one can match."""
    impression, click = ["i_partition", "i_offset"], ["c_partition", "c_offset"]

    def step(batch: DataFrame, tables: Tables) -> None:
        tables.advance(batch, "topic", "record_ts")
        fresh = impressions_and_clicks(batch)
        sides = []
        for name, rows, other in (("impressions", fresh[0], "clicks"), ("clicks", fresh[1], "impressions")):
            rows = rows.withColumns({"new": F.lit(True), "matched": F.lit(False)})
            sides.append((name, rows.unionByName(tables.read(name, rows.schema)), other))
        left, right = (rows.withColumnsRenamed({"new": f"new_{name}", "matched": f"matched_{name}"}) for name, rows, _ in sides)
        pairs = interval_join(left, right, ["user_key", "ad_id"], "impression_ts", "click_ts", seconds)
        pairs = tables.write("pairs", pairs.where("new_impressions or new_clicks"), append=False)
        tables.write("result", labelled(pairs))
        for (name, rows, other), id_, time in zip(sides, (impression, click), ("impression_ts", "click_ts")):
            hits = pairs.select(*id_).distinct().withColumn("hit", F.lit(True))
            rows = rows.join(hits, id_, "left").withColumns({"new": F.lit(False), "matched": F.col("matched") | F.col("hit").isNotNull()}).drop("hit")
            over = F.unix_micros(time) + seconds * 1_000_000 < tables.complete_to([other])
            alone = rows.where(over & ~F.col("matched"))
            for column in {*left.columns, *right.columns} - {*rows.columns}:
                alone = alone.withColumn(column, F.lit(None).cast(pairs.schema[column].dataType))
            tables.write("result", labelled(alone))
            tables.write(name, rows.where(~over), append=False)

    return step


def run_ad_stream(spark: SparkSession, source: str, out: str, seconds: int = 60, files_per_trigger: int | None = None, end: bool = False) -> None:
    """Pair the impressions and clicks available under ``source`` and add them to the table ``result`` under ``out``.

    An unmatched row is added once the other side has been read so far that no match can
    come, so no row is ever withdrawn.
    """
    actions = [
        topic_stream(spark, source, "user_actions", files_per_trigger).where(F.col("action") == action).withColumn("topic", F.lit(topic))
        for action, topic in (("impression", "impressions"), ("ad_click", "clicks"))
    ]
    run_steps(actions[0].unionByName(actions[1]), out, _pair_ads(seconds), end)


def ad_impression_clicks_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ad impressions paired with clicks as both arrive as streams, unmatched ones included."""
    out = out or run_dir(spark, "ad_impression_clicks_stream")
    run_ad_stream(spark, base, out, end=True)
    return read_result(spark, out, "result")


def _count_hours(batch: DataFrame, tables: Tables) -> None:
    tables.advance(batch.withColumn("topic", F.lit("actions")), "topic", "record_ts")
    hours = batch.groupBy("action", F.window("record_ts", "1 hour").alias("w")).agg(F.count("*").alias("actions"))
    hours = hours.select("action", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "actions")
    known = hours.unionByName(tables.read("open", hours.schema)).groupBy("action", "window_start", "window_end").agg(F.sum("actions").alias("actions"))
    over = F.unix_micros("window_end") <= tables.complete_to(["actions"])
    tables.write("result", known.where(over))
    tables.write("open", known.where(~over), append=False)


def run_hourly_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None, end: bool = False) -> None:
    """Count the actions available under ``source``; each hour joins the table ``result`` once, after it is over."""
    run_steps(topic_stream(spark, source, "user_actions", files_per_trigger).select("action", "record_ts"), out, _count_hours, end)


def hourly_action_counts_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Actions per type and hour from the topic read as a stream, each hour written once."""
    out = out or run_dir(spark, "hourly_action_counts_stream")
    run_hourly_stream(spark, base, out, end=True)
    return read_result(spark, out, "result")
