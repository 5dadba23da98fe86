"""Heart rates per minute and alerts from the patient-monitoring topics read as streams.

A minute is over for a topic partition when the partition's pulses have passed its end
plus the grace period: later ones for that minute are dropped as late.  A minute's
count is written once, when it is over for all partitions of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.vitals import PULSE_MINUTE_COUNTS_SQL, VITAL_ALERTS_SQL, classify_pulses, fast_minutes, fevers, match_alerts, minute_counts
from tideline.session import run_dir
from tideline.sources.vitals import PULSE_TOPIC, parse_payload, vital_records, with_event_time
from tideline.streaming.common import topic_stream
from tideline.streaming.steps import Tables, read_result, run_steps

GRACE_SECONDS = 5
BEFORE = -1  # offset of the row that stands for all that a partition held before a batch


def _with_past(batch: DataFrame, tables: Tables) -> DataFrame:
    """The batch and, for each partition read before, one row with its latest time so far."""
    time = F.date_format(F.timestamp_micros("micros"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    past = [(*name.rsplit("/", 1), micros) for name, micros in tables.seen.items()]
    rows = tables.spark.createDataFrame(past, "topic string, partition string, micros long").select(
        "topic", F.col("partition").cast(batch.schema["partition"].dataType).alias("partition"), F.lit(BEFORE).cast("long").alias("offset"),
        F.lit(None).cast("string").alias("patient_id"), F.to_json(F.struct(time.alias("timestamp"))).alias("value"),
    )
    return batch.unionByName(rows)


def _count_minutes(partitions: int | None, grace: int, alerts: bool):
    def step(batch: DataFrame, tables: Tables) -> None:
        batch = batch.select("topic", "partition", "offset", "patient_id", "value")
        records = _with_past(batch, tables)
        kept = classify_pulses(records, grace).where(F.col("offset") != BEFORE)
        minutes = minute_counts(kept)
        known = minutes.unionByName(tables.read("open", minutes.schema)).groupBy("patient_id", "window_start", "window_end").agg(
            F.sum("pulses").alias("pulses"), F.max("last_ts").alias("last_ts")
        )
        known = tables.write("known", known, append=False)
        hot = fevers(with_event_time(records)) if alerts else None
        hot = tables.write("new fevers", hot, append=False) if alerts else None
        tables.advance(parse_payload(batch).withColumn("name", F.concat_ws("/", "topic", "partition")), "name", "payload_ts")
        started = [name for name in tables.seen if name.startswith(f"{PULSE_TOPIC}/")]
        # A partition that hasn't been read yet may still hold pulses of any minute.
        complete = tables.complete_to(started) if tables.ended or started and len(started) == partitions else 0
        over = F.unix_micros("window_end") + grace * 1_000_000 <= complete
        closed = tables.write("minutes", known.where(over))
        tables.write("open", known.where(~over), append=False)
        if alerts:
            fast = fast_minutes(closed)
            earlier = tables.read("fast", fast.schema), tables.read("fevers", hot.schema)
            tables.write("alerts", match_alerts(fast, earlier[1].unionByName(hot)).unionByName(match_alerts(earlier[0], hot)))
            tables.write("fast", fast)
            tables.write("fevers", hot)

    return step


def run_vitals_stream(
    spark: SparkSession, source: str, out: str, partitions: int | None = None, grace: int = GRACE_SECONDS,
    alerts: bool = False, files_per_trigger: int | None = None, end: bool = False,
) -> None:
    """Process the vital records available under ``source``, in any cut that keeps each partition's order.

    Adds each closed minute to the table ``minutes`` under ``out``, and with ``alerts`` each pair of a fast
    minute and a fever to ``alerts``.  ``partitions`` is the number of partitions of the pulse topic;
    unless it is given, all minutes stay open until the ``end`` of the input.
    """
    records = topic_stream(spark, source, "vital_records", files_per_trigger)
    run_steps(records, out, _count_minutes(partitions, grace, alerts), end)


def _pulse_partitions(spark: SparkSession, base: str) -> int:
    return vital_records(spark, base).where(F.col("topic") == PULSE_TOPIC).select("partition").distinct().count()


def pulse_minute_counts_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Heart rate per patient and minute from the pulse topic read as a stream, each minute written once."""
    out = out or run_dir(spark, "pulse_minute_counts_stream")
    run_vitals_stream(spark, base, out, _pulse_partitions(spark, base), end=True)
    return read_result(spark, out, "minutes")


def vital_alerts_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Alerts for a fast minute and a fever of the same patient within 60 seconds, from both topics read as streams."""
    out = out or run_dir(spark, "vital_alerts_stream")
    run_vitals_stream(spark, base, out, _pulse_partitions(spark, base), alerts=True, end=True)
    return read_result(spark, out, "alerts")


# The batch jobs close a minute ten seconds after its end.
_SOONER = "INTERVAL 70 SECOND", f"INTERVAL {60 + GRACE_SECONDS} SECOND"
PULSE_MINUTE_COUNTS_STREAM_SQL = PULSE_MINUTE_COUNTS_SQL.replace(*_SOONER)
VITAL_ALERTS_STREAM_SQL = VITAL_ALERTS_SQL.replace(*_SOONER)
