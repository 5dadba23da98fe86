"""Topics read from a Kafka broker as the envelope the jobs use.

Every job reads a topic as rows of ``partition``, ``offset``, ``record_ts``,
``key`` and ``value``.  On a cluster with Spark's Kafka connector these
functions read them from the broker (batch or stream); the rest of the
package is the same as for Parquet folders of envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ["topic", "partition", "offset", "record_ts", "key", "value"]


def _envelope(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A bounded read of ``topics`` (comma-separated) between two offset specs."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .options(**(options or {}))
        .load()
    )
    return _envelope(raw)


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: str | None = None,
    pattern: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream ``topics`` (or every topic matching ``pattern``) from the broker."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return _envelope(reader.options(**(options or {})).load())
