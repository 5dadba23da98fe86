"""Publishing keyed records to a topic, or to a folder laid out like one.

Records of one key go to one partition (a hash of the key) and keep their
order: the data is repartitioned by target partition and sorted by the
given order before it is written.  With a Kafka connector on the classpath
``fmt="kafka"`` sends ``key``/``value`` to the broker; otherwise the records
are written as Parquet envelopes (``partition``, ``offset``, ``key``,
``value``) partitioned by ``partition``, with offsets increasing in order
within each partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_of(key: str, partitions: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")


def write_topic(
    records: DataFrame,
    target: str,
    order: Sequence[str],
    partitions: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write ``key``/``value`` records to ``target`` (a folder, or a topic name for Kafka).

    ``partitions`` is the topic's partition count (default: the session's
    shuffle partition count).
    """
    partitions = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = records.withColumn("partition", partition_of("key", partitions))
    ordered = placed.repartition(partitions, "partition").sortWithinPartitions("partition", *order)
    if fmt == "kafka":
        (
            ordered.select("key", "value")
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", target)
            .save()
        )
        return
    enveloped = ordered.withColumn("offset", F.monotonically_increasing_id()).select(
        "partition", "offset", "key", "value"
    )
    enveloped.write.mode("errorifexists").partitionBy("partition").parquet(target)


def read_topic_folder(spark, target: str) -> DataFrame:
    """Read an envelope folder back in topic order."""
    return spark.read.parquet(target).select("partition", "offset", "key", "value")
