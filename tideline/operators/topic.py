"""Positions in a topic: offsets for a time, offset scans, sampling, backlog and replay.

A topic table carries ``partition``, ``offset`` (unique and increasing within a
partition) and ``record_ts``.  Per-partition results are grouped aggregates;
positions within a partition ("the n-th record") come from a segmented
running count, so a partition is never read by a single task.  The tables of
positions have one row per topic partition, a number fixed by the topic's
configuration rather than by its data volume, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import Fold, offset_segment, prefix_fold

SEGMENT = 1 << 20


def offsets_for_time(topic: DataFrame, t) -> DataFrame:
    """Per partition the first offset whose ``record_ts`` is at or after ``t`` (null if none)."""
    ts = F.lit(t).cast("timestamp")
    return topic.groupBy("partition").agg(
        F.min(F.when(F.col("record_ts") >= ts, F.col("offset"))).alias("offset")
    )


def offset_scan(topic: DataFrame, partition: int, offset: int) -> DataFrame:
    """Records of one partition from ``offset`` on, inclusive (pushed down to the scan)."""
    return topic.where((F.col("partition") == partition) & (F.col("offset") >= offset))


def record_numbers(topic: DataFrame, name: str = "record_no", segment_size: int = SEGMENT) -> DataFrame:
    """Number each record from 0 within its partition in offset order."""
    return prefix_fold(
        topic,
        ["partition"],
        ["offset"],
        {name: Fold("count", F.lit(1), inclusive=False)},
        [offset_segment("offset", segment_size)],
    )


def sampled_scan(topic: DataFrame, every: int, limit: int) -> DataFrame:
    """Every ``every``-th record of each partition (numbering from 0), then the
    first ``limit`` of those by ``(record_ts, partition, offset)``."""
    numbered = record_numbers(topic)
    picked = numbered.where(F.pmod(F.col("record_no"), F.lit(every)) == 0).drop("record_no")
    return picked.orderBy("record_ts", "partition", "offset").limit(limit)


def consumer_positions(topic: DataFrame, consumed_before) -> DataFrame:
    """A consumer that has read every record before ``consumed_before``: per
    partition its position (first offset at or after the time, else the log
    end), the log end and the record count."""
    ts = F.lit(consumed_before).cast("timestamp")
    return topic.groupBy("partition").agg(
        F.coalesce(
            F.min(F.when(F.col("record_ts") >= ts, F.col("offset"))), F.max("offset") + 1
        ).alias("position"),
        (F.max("offset") + 1).alias("log_end"),
    )


def backlog(topic: DataFrame, positions: DataFrame) -> DataFrame:
    """Per partition: position, log end and lag (records at or after the position)."""
    pos = F.broadcast(positions.select("partition", "position", "log_end"))
    counted = (
        topic.select("partition", "offset")
        .join(pos, "partition")
        .groupBy("partition")
        .agg(F.count(F.when(F.col("offset") >= F.col("position"), 1)).alias("lag"))
    )
    return positions.select("partition", "position", "log_end").join(counted, "partition").select(
        "partition", "position", "log_end", "lag"
    )


def replay_from(topic: DataFrame, positions: DataFrame, shift: int) -> DataFrame:
    """Records at or after each partition's position moved back by ``shift``
    records (never before the first record)."""
    numbered = record_numbers(topic)
    pos = F.broadcast(positions.select("partition", "position"))
    before = (
        topic.select("partition", "offset")
        .join(pos, "partition")
        .groupBy("partition")
        .agg(F.count(F.when(F.col("offset") < F.col("position"), 1)).alias("__start"))
    )
    start = F.broadcast(before.withColumn("__start", F.greatest(F.col("__start") - shift, F.lit(0))))
    return numbered.join(start, "partition").where(F.col("record_no") >= F.col("__start")).drop(
        "record_no", "__start"
    )
