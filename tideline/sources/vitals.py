"""Patient-monitoring topics read together: heart beats and body temperatures.

``vital_records`` carries ``topic`` (``pulse-events`` or ``body-temp-events``),
the envelope, ``patient_id`` (record key) and a JSON ``value``:
``{"timestamp"}`` for pulses, ``{"timestamp", "temperature", "unit"}`` for
temperatures in Fahrenheit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json import is_json_object
from tideline.functions.time import parse_zoned_iso
from tideline.operators.scan import Fold, offset_segment, prefix_fold
from tideline.session import read_table

PULSE_TOPIC = "pulse-events"
TEMPERATURE_TOPIC = "body-temp-events"
PAYLOAD_SCHEMA = "timestamp STRING, temperature DOUBLE, unit STRING"


def vital_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vital_records")


def parse_payload(records: DataFrame) -> DataFrame:
    """Adds ``payload`` (null unless the value is a JSON object) and ``payload_ts``."""
    payload = F.when(is_json_object(F.col("value")), F.from_json(F.col("value"), PAYLOAD_SCHEMA))
    return records.withColumn("payload", payload).withColumn(
        "payload_ts", parse_zoned_iso(F.col("payload.timestamp"))
    )


def with_event_time(records: DataFrame, segment_size: int = 1 << 20) -> DataFrame:
    """Event time of every record: its payload time, or else the greatest payload
    time among earlier offsets of the same topic partition (null if none).

    Adds ``payload``, ``event_ts`` and ``from_payload``.
    """
    parsed = parse_payload(records)
    scanned = prefix_fold(
        parsed,
        ["topic", "partition"],
        ["offset"],
        {"__latest": Fold("max", F.col("payload_ts"), inclusive=False)},
        [offset_segment("offset", segment_size)],
    )
    return scanned.withColumns(
        {
            "event_ts": F.coalesce(F.col("payload_ts"), F.col("__latest")),
            "from_payload": F.col("payload_ts").isNotNull(),
        }
    ).drop("__latest", "payload_ts")


def is_fever(threshold: float = 100.4):
    """Temperature reading above ``threshold`` in Fahrenheit (unit in any case)."""
    return (
        (F.col("topic") == TEMPERATURE_TOPIC)
        & F.col("payload.temperature").isNotNull()
        & (F.col("payload.temperature") > threshold)
        & (F.upper(F.col("payload.unit")) == "F")
    )
