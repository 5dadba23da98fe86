"""All-time word counts maintained from the post topic as a stream.

Posts are parsed and split into words without state; the counts per word
live in Spark's checkpointed state store, and every micro-batch merges the
words it changed into a keyed table (absolute counts, so a replayed batch
writes the same values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import space_words
from tideline.session import run_dir
from tideline.sinks.keyed import read_keyed
from tideline.sources.posts import parse_posts
from tideline.streaming.common import run_available, topic_stream, upsert_batches


def run_word_count_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> str:
    """Process all available post files under ``source``; returns the keyed counts table path."""
    posts = parse_posts(topic_stream(spark, source, "post_lines", files_per_trigger))
    words = posts.where(F.col("reason").isNull() & F.col("Text").isNotNull()).select(
        F.explode(space_words(F.col("Text"))).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    run_available(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoints/words")
        .foreachBatch(upsert_batches(f"{out}/counts", ["word"]))
    )
    return f"{out}/counts"


def word_count_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All-time word counts from the post topic read as a stream (checkpointed)."""
    out = out or run_dir(spark, "word_count_stream")
    return read_keyed(spark, run_word_count_stream(spark, base, out)).select("word", "count")
