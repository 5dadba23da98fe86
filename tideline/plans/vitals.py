"""Patient monitoring: event times, per-minute heart rates with late-data
rules, fever readings, alerts joining the two, window lookups and a
restartable mirror of the pulse topic.

Heart rate is the number of pulses of a patient in an epoch-aligned minute.
A pulse is late, and dropped, when within its topic partition (in offset
order) an earlier pulse already carried an event time at least its
window's end plus the grace period: the window had closed.  A minute with
at least 100 pulses is a heart-rate event at the time of its latest pulse,
and each such event with a fever reading of the same patient within 60
seconds is an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.interval import interval_join
from tideline.operators.scan import Fold, offset_segment, prefix_fold
from tideline.session import run_dir, stream_table
from tideline.sinks.keyed import lookup_keyed, read_keyed, write_keyed
from tideline.sources.vitals import PULSE_TOPIC, is_fever, vital_records, with_event_time

WINDOW = "1 minute"
GRACE_SECONDS = 10
MIN_PULSES = 100
ALERT_SECONDS = 60
FEVER_F = 100.4


def vital_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time of every vital record, from its payload or else from its
    partition's latest payload time so far."""
    return with_event_time(vital_records(spark, base)).select(
        "topic", "partition", "offset", "patient_id", "event_ts", "from_payload"
    )


# Event times in DuckDB terms, shared by the SQL oracles below.
_EVENT_TIME_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM vital_records
), t AS (
  SELECT *, CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
    THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS pts FROM p
), ev AS (
  SELECT *, coalesce(pts, max(pts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_ts,
         pts IS NOT NULL AS from_payload
  FROM t
)
"""
VITAL_EVENT_TIME_SQL = _EVENT_TIME_SQL + 'SELECT topic, "partition", "offset", patient_id, event_ts, from_payload FROM ev'


def classify_pulses(records: DataFrame, grace_seconds: int = GRACE_SECONDS, segment_size: int = 1 << 20) -> DataFrame:
    """Pulses with event times, their minute window and a ``late`` flag."""
    pulses = with_event_time(records).where(
        (F.col("topic") == PULSE_TOPIC) & F.col("event_ts").isNotNull()
    )
    pulses = pulses.withColumn("window", F.window("event_ts", WINDOW))
    seen = prefix_fold(
        pulses,
        ["topic", "partition"],
        ["offset"],
        {"__seen": Fold("max", F.col("event_ts"), inclusive=False)},
        [offset_segment("offset", segment_size)],
    )
    closes = F.col("window.end") + F.expr(f"INTERVAL {grace_seconds} SECONDS")
    return seen.withColumn("late", F.coalesce(F.col("__seen") >= closes, F.lit(False))).drop("__seen")


def minute_counts(pulses: DataFrame) -> DataFrame:
    return (
        pulses.where(~F.col("late"))
        .groupBy("patient_id", "window")
        .agg(F.count(F.lit(1)).alias("pulses"), F.max("event_ts").alias("last_ts"))
        .select("patient_id", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "pulses", "last_ts")
    )


def pulse_minute_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Heart rate per patient and closed minute with the time of its latest
    pulse, kept as a table keyed by patient and window start."""
    out = out or run_dir(spark, "pulse_minute_counts")
    counts = minute_counts(classify_pulses(vital_records(spark, base)))
    write_keyed(counts, f"{out}/windows", ["patient_id", "window_start"], "replace", deal_by=["patient_id"])
    return read_keyed(spark, f"{out}/windows").select("patient_id", "window_start", "window_end", "pulses", "last_ts")


_PULSES_SQL = _EVENT_TIME_SQL + """
, pulses AS (
  SELECT *, to_timestamp(floor(epoch(event_ts) / 60) * 60) AS window_start,
         max(event_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM ev WHERE topic = 'pulse-events' AND event_ts IS NOT NULL
), classified AS (
  SELECT *, coalesce(seen >= window_start + INTERVAL 70 SECOND, false) AS late FROM pulses
), counts AS (
  SELECT patient_id, window_start, window_start + INTERVAL 60 SECOND AS window_end,
         count(*)::BIGINT AS pulses, max(event_ts) AS last_ts
  FROM classified WHERE NOT late GROUP BY patient_id, window_start
)
"""
PULSE_MINUTE_COUNTS_SQL = _PULSES_SQL + "SELECT * FROM counts"


def pulse_late_drops(spark: SparkSession, base: str) -> DataFrame:
    """Pulses discarded because they arrived after their window closed plus grace."""
    pulses = classify_pulses(vital_records(spark, base))
    return pulses.where(F.col("late")).select(
        "partition", "offset", "patient_id", "event_ts", F.col("window.start").alias("window_start")
    )


PULSE_LATE_DROPS_SQL = _PULSES_SQL + 'SELECT "partition", "offset", patient_id, event_ts, window_start FROM classified WHERE late'


def pulse_windows_for_patient(
    spark: SparkSession, base: str, patient: str = "PT00000000",
    start: str = "2024-03-01 00:00:00+00:00", end: str = "2024-03-29 00:00:00+00:00",
) -> DataFrame:
    """One patient's minute windows whose start lies in ``[start, end]``."""
    out = run_dir(spark, "pulse_minute_counts")
    pulse_minute_counts(spark, base, out)
    return lookup_keyed(spark, f"{out}/windows", patient_id=patient).where(
        F.col("window_start").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    ).select("patient_id", "window_start", "window_end", "pulses")


PULSE_WINDOWS_FOR_PATIENT_SQL = _PULSES_SQL + """
SELECT patient_id, window_start, window_end, pulses FROM counts WHERE patient_id = 'PT00000000'
  AND window_start BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-29 00:00:00+00'
"""


def pulse_windows_in_range(
    spark: SparkSession, base: str,
    start: str = "2024-03-10 00:00:00+00:00", end: str = "2024-03-10 23:59:00+00:00",
) -> DataFrame:
    """All patients' minute windows whose start lies in ``[start, end]``."""
    windows = pulse_minute_counts(spark, base)
    return windows.where(
        F.col("window_start").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    ).select("patient_id", "window_start", "window_end", "pulses")


PULSE_WINDOWS_IN_RANGE_SQL = _PULSES_SQL + """
SELECT patient_id, window_start, window_end, pulses FROM counts
WHERE window_start BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-10 23:59:00+00'
"""


def fever_readings(spark: SparkSession, base: str, threshold: float = FEVER_F) -> DataFrame:
    """Temperature readings above ``threshold`` F with their parsed payload time."""
    from tideline.sources.vitals import parse_payload

    temps = parse_payload(vital_records(spark, base)).where(is_fever(threshold))
    return temps.select(
        "partition", "offset", "patient_id", F.col("payload_ts").alias("event_ts"),
        F.col("payload.temperature").alias("temperature"),
    )


FEVER_READINGS_SQL = _EVENT_TIME_SQL + """
SELECT "partition", "offset", patient_id, pts AS event_ts, json_extract(j, '$.temperature')::DOUBLE AS temperature
FROM t WHERE topic = 'body-temp-events' AND j IS NOT NULL
  AND TRY_CAST(json_extract(j, '$.temperature') AS DOUBLE) > 100.4
  AND upper(json_extract_string(j, '$.unit')) = 'F'
"""


def vital_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Alerts: a minute with at least 100 pulses and a fever reading of the same
    patient within 60 seconds of its latest pulse; one alert per pair, written
    to their own output."""
    out = out or run_dir(spark, "vital_alerts")
    records = vital_records(spark, base)
    alerts = match_alerts(fast_minutes(minute_counts(classify_pulses(records))), fevers(with_event_time(records)))
    alerts.write.mode("errorifexists").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def fast_minutes(counts: DataFrame) -> DataFrame:
    """Heart-rate events: minutes with at least ``MIN_PULSES`` pulses, at the time of the latest one."""
    return counts.where(F.col("pulses") >= MIN_PULSES).select(
        "patient_id", "window_start", F.col("pulses").cast("int").alias("heart_rate"), F.col("last_ts").alias("hr_ts")
    )


def fevers(timed: DataFrame) -> DataFrame:
    """Fever readings among records with event times."""
    return timed.where(is_fever(FEVER_F) & F.col("event_ts").isNotNull()).select(
        "patient_id", F.col("event_ts").alias("temp_ts"),
        F.struct(
            F.col("payload.timestamp").alias("timestamp"),
            F.col("payload.temperature").alias("temperature"),
            F.col("payload.unit").alias("unit"),
        ).alias("body_temp"),
    )


def match_alerts(beats: DataFrame, temps: DataFrame) -> DataFrame:
    """One alert per heart-rate event and fever of a patient that are close in time."""
    return interval_join(beats, temps, ["patient_id"], "hr_ts", "temp_ts", ALERT_SECONDS).select(
        "patient_id", "window_start", "heart_rate", "body_temp"
    )


VITAL_ALERTS_SQL = _PULSES_SQL + """
, temps AS (
  SELECT patient_id, event_ts AS temp_ts,
         struct_pack(timestamp := json_extract_string(j, '$.timestamp'),
                     temperature := json_extract(j, '$.temperature')::DOUBLE,
                     unit := json_extract_string(j, '$.unit')) AS body_temp
  FROM ev WHERE topic = 'body-temp-events' AND j IS NOT NULL AND event_ts IS NOT NULL
    AND TRY_CAST(json_extract(j, '$.temperature') AS DOUBLE) > 100.4
    AND upper(json_extract_string(j, '$.unit')) = 'F'
)
SELECT c.patient_id, c.window_start, c.pulses::INTEGER AS heart_rate, t.body_temp
FROM counts c JOIN temps t ON c.patient_id = t.patient_id
  AND abs(epoch_us(c.last_ts) - epoch_us(t.temp_ts)) <= 60000000
WHERE c.pulses >= 100
"""


def mirror_topics(spark: SparkSession, base: str, pattern: str, target: str, checkpoint: str) -> None:
    """Copy every record of the topics whose name matches ``pattern`` to ``target``
    as a checkpointed stream, keeping topic, partition and offset; a restart
    resumes where the last committed batch ended."""
    source = stream_table(spark, base, "vital_records")
    query = (
        source.where(F.col("topic").rlike(pattern))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("topic")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def pulse_topic_mirror(spark: SparkSession, base: str, out: str | None = None, pattern: str = "^pulse-.*") -> DataFrame:
    """Mirror the topics matching ``pattern`` (case-sensitive) to a new location."""
    out = out or run_dir(spark, "pulse_topic_mirror")
    mirror_topics(spark, base, pattern, f"{out}/mirror", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/mirror").select(
        "topic", "partition", "offset", "record_ts", "patient_id", "value"
    )


PULSE_TOPIC_MIRROR_SQL = """
SELECT topic, "partition", "offset", record_ts, patient_id, value FROM vital_records
WHERE regexp_matches(topic, '^pulse-.*')
"""
