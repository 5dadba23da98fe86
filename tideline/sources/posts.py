"""Captured social posts, one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json import is_json_object
from tideline.functions.time import utc_epoch_seconds
from tideline.session import read_table

# Declared schema of a raw post; integer and boolean fields are typed strictly.
RAW_POST_SCHEMA = (
    "id BIGINT, date STRING, time STRING, language STRING, retweet BOOLEAN, tweet STRING, "
    "user_id BIGINT, link STRING, likes_count BIGINT"
)
POST_COLUMNS = ["source_file", "line_no", "CreatedAt", "Id", "Lang", "Retweet", "Text"]


def post_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_lines")


def parse_raw(lines: DataFrame) -> DataFrame:
    """Adds ``post`` (the parsed struct, null unless the line is a JSON object)."""
    return lines.withColumn(
        "post", F.when(is_json_object(F.col("raw")), F.from_json(F.col("raw"), RAW_POST_SCHEMA))
    )


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed posts with a rejection ``reason`` (null when accepted).

    Lines that are not a JSON object, or lack an integer ``id``, are rejected.
    ``CreatedAt`` is the epoch second of ``date`` and ``time`` read as UTC
    (null if either fails) and ``Text`` the lower-cased post text.
    """
    parsed = parse_raw(lines)
    reason = (
        F.when(F.col("post").isNull(), F.lit("not a JSON object"))
        .when(F.col("post.id").isNull(), F.lit("no integer id"))
    )
    return parsed.select(
        "source_file", "line_no", "raw",
        utc_epoch_seconds(F.col("post.date"), F.col("post.time")).alias("CreatedAt"),
        F.col("post.id").alias("Id"),
        F.col("post.language").alias("Lang"),
        F.col("post.retweet").alias("Retweet"),
        F.lower(F.col("post.tweet")).alias("Text"),
        reason.alias("reason"),
    )


def accepted_posts(spark: SparkSession, base: str) -> DataFrame:
    return parse_posts(post_lines(spark, base)).where(F.col("reason").isNull()).select(*POST_COLUMNS)
