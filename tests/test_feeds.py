"""Stored look-ups, subscriptions, file feeds and merged archives."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import posts, trade_changes
from tideline.sinks.files import merge_files, write_rolling
from tideline.streaming import vitals
from tideline.streaming.lines import follow_folder

CASES = [
    (posts.word_store_lookups, posts.WORD_STORE_LOOKUPS_SQL),
    (trade_changes.trade_feed_with_snapshot, trade_changes.TRADE_FEED_WITH_SNAPSHOT_SQL),
    (vitals.pulse_minute_counts_stream, vitals.PULSE_MINUTE_COUNTS_STREAM_SQL),
    (vitals.vital_alerts_stream, vitals.VITAL_ALERTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck_sf, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_stored_words_are_looked_up_in_one_bucket(spark, sf_dir, tmp_path):
    posts.store_words(spark, sf_dir, str(tmp_path))
    assert len(posts.word_total(spark, str(tmp_path), "orbium").inputFiles()) == 1
    assert len(posts.word_minutes(spark, str(tmp_path), "orbium", "2024-03-01", "2024-03-31").inputFiles()) == 1
    assert posts.word_total(spark, str(tmp_path), "no such word").count() == 0


def test_subscriber_who_starts_before_all_events(spark, sf_dir):
    feed = trade_changes.trade_feed_with_snapshot(spark, sf_dir, start="2000-01-01")
    assert {r.phase for r in feed.select("phase").distinct().collect()} == {"change"}


def test_lines_are_published_once(spark, tmp_path):
    """Files arrive in two subfolders and between runs; blank lines, white space and carriage returns stay."""
    texts = [("b/2.txt", "head,x\n tail \n\n"), ("a/1.txt", "head,y\nsame\nsame\r\n"), ("b/3.txt", "head\nlast")]
    for name, text in texts:
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        for _ in range(2):
            follow_folder(spark, str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "checkpoint"), header="head,")
    got = Counter(r.value for r in spark.read.parquet(str(tmp_path / "topic")).collect())
    assert got == Counter([" tail ", "", "same", "same\r", "head", "last"])


def test_merged_archive_has_fewer_files_and_shares_a_busy_date(spark, tmp_path):
    day = F.lit(dt.date(2024, 1, 1)) + F.when(F.col("id") < 9000, 0).otherwise(F.col("id") % 50).cast("int")
    write_rolling(spark.range(10_000).withColumn("day", day), str(tmp_path / "small"), "day", 500)
    source = spark.read.parquet(str(tmp_path / "small"))
    assert merge_files(spark, str(tmp_path / "small"), str(tmp_path / "four"), 4, sort_by="day") == (10_000, 10_000)
    merged = spark.read.parquet(str(tmp_path / "four"))
    assert len(merged.inputFiles()) == 4 < len(source.inputFiles())
    assert max(r["count"] for r in merged.groupBy(F.input_file_name()).count().collect()) < 5000
    assert merged.select("id", "day").exceptAll(source.select("id", "day")).count() == 0
    merge_files(spark, str(tmp_path / "small"), str(tmp_path / "sized"))
    assert len(spark.read.parquet(str(tmp_path / "sized")).inputFiles()) == 1


def test_merged_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    write_rolling(spark.range(10_000).withColumn("day", F.lit(dt.date(2024, 1, 1))), str(tmp_path / "small"), "day", 500)
    assert merge_files(spark, str(tmp_path / "small"), str(tmp_path / "merged"), sort_by="day", file_rows=2500) == (10_000, 10_000)
    assert len(spark.read.parquet(str(tmp_path / "merged")).inputFiles()) == 4
