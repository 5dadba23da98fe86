"""Shared pieces of the streaming jobs: sources, runs and idempotent batch merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.session import stream_table
from tideline.sinks.keyed import write_keyed


def topic_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``<folder>/<name>.parquet``, one file or a folder of part files, with the schema of its files."""
    return stream_table(spark, folder, name, **({"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}))


def run_available(writer) -> None:
    """Start a stream over everything available now and wait until it has been processed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_batches(path: str, keys: list[str], buckets: int | None = None):
    """``foreachBatch`` function that merges each batch of updated rows into a
    keyed table, the new row replacing the stored one.

    The rows are absolute values (not increments), so replaying a batch after
    a failure writes the same table again: each batch is applied once.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_keyed(batch, path, keys, "replace", buckets=buckets)

    return merge
