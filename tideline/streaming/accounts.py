"""Account balances maintained from the transaction topic as a stream.

The aggregate (count, balance, latest time per account) lives in Spark's
checkpointed state store; each micro-batch's updated accounts are merged
into a keyed table.  Rejected records are written by a second query to a
quarantine folder through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.accounts import EPOCH
from tideline.session import run_dir
from tideline.sinks.keyed import read_keyed
from tideline.sources.accounts import parse_transactions
from tideline.streaming.common import run_available, topic_stream, upsert_batches


def run_balance_stream(
    spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None
) -> str:
    """Process all available transaction files under ``source``; call again after
    new files arrive (or after a stop) to continue from the checkpoint.

    Returns the path of the keyed balances table.
    """
    parsed = parse_transactions(topic_stream(spark, source, "account_txns", files_per_trigger))
    run_available(
        parsed.where(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/rejected")
        .option("path", f"{out}/rejected")
    )
    totals = (
        parsed.where(F.col("reason").isNull() & F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("amount").alias("balance"),
            F.greatest(F.max("time"), F.lit(EPOCH).cast("timestamp")).alias("time"),
        )
    )
    run_available(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoints/balances")
        .foreachBatch(upsert_batches(f"{out}/balances", ["key"]))
    )
    return f"{out}/balances"


def bank_balance_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Account balances maintained from the transaction topic read as a stream (checkpointed)."""
    out = out or run_dir(spark, "bank_balance_stream")
    return read_keyed(spark, run_balance_stream(spark, base, out)).select("key", "count", "balance", "time")
