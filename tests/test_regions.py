import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.operators.changelog import snapshot
from tideline.plans import regions

ORACLES = [
    ("clicks_per_region", regions.clicks_per_region, regions.CLICKS_PER_REGION_SQL),
    ("purchase_region_asof_left", regions.purchase_region_asof_left, regions.PURCHASE_REGION_ASOF_LEFT_SQL),
    ("purchase_region_asof_inner", regions.purchase_region_asof_inner, regions.PURCHASE_REGION_ASOF_INNER_SQL),
    ("purchase_region_current", regions.purchase_region_current, regions.PURCHASE_REGION_CURRENT_SQL),
    ("region_snapshot", regions.region_snapshot, regions.REGION_SNAPSHOT_SQL),
    ("compact_log", regions.compact_log, regions.COMPACT_LOG_SQL),
    ("user_region_last_clicks", regions.user_region_last_clicks, regions.USER_REGION_LAST_CLICKS_SQL),
    ("ad_impression_clicks", regions.ad_impression_clicks, regions.AD_IMPRESSION_CLICKS_SQL),
    ("user_sessions", regions.user_sessions, regions.USER_SESSIONS_SQL),
    ("hourly_action_counts", regions.hourly_action_counts, regions.HOURLY_ACTION_COUNTS_SQL),
    ("user_region_history", regions.user_region_history, regions.USER_REGION_HISTORY_SQL),
    ("ad_funnel", regions.ad_funnel, regions.AD_FUNNEL_SQL),
    ("user_region_clicks_changelog", regions.user_region_clicks_changelog, regions.USER_REGION_CLICKS_CHANGELOG_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_region_periods_of_a_busy_user_cut_into_many_segments(spark):
    start = dt.datetime(2024, 3, 1)
    # Each letter is a region, "-" a delete; updates come a minute apart, the last two at the same time.
    steps = "-aab-bbcaaaa--a"
    rows = [("ann", start + dt.timedelta(minutes=min(i, len(steps) - 2)), 0, i, None if r == "-" else r) for i, r in enumerate(steps)]
    updates = spark.createDataFrame(rows, "user_key string, record_ts timestamp, partition int, offset long, region string")
    periods = regions.region_periods(updates, segment_seconds=120, max_segment_rows=1)
    got = sorted((r.region, int((r.valid_from - start).seconds / 60), r.valid_to and int((r.valid_to - start).seconds / 60)) for r in periods.collect())
    assert got == [("a", 1, 3), ("a", 8, 12), ("a", 13, None), ("b", 3, 4), ("b", 5, 7), ("c", 7, 8)]


def test_history_gives_the_regions_of_a_past_moment(spark, sf_dir):
    history = regions.user_region_history(spark, sf_dir).persist()
    updates = regions.region_updates(spark, sf_dir)
    for moment in ["2024-02-28 12:00:00", "2024-03-10 00:00:00", "2024-04-30 00:00:00"]:
        known = snapshot(updates.where(f"record_ts <= '{moment}'"), ["user_key"], regions.ORDER, F.col("region").isNull())
        assert_same_rows(rows_of_spark(regions.regions_at(history, moment)), rows_of_spark(known.select("user_key", "region")))


def test_purchases_without_an_ad_click_get_their_own_row(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    actions = [
        ("ann", "ad_click", "shoes", 1), ("ann", "purchase", None, 2), ("ann", "ad_click", "hats", 3), ("ann", "ad_click", None, 4),
        ("ann", "purchase", None, 5), ("ann", "purchase", None, 6), ("bob", "purchase", None, 6), ("bob", "ad_click", "hats", 7),
        (None, "purchase", None, 8), (None, "impression", "hats", 8), (None, "ad_click", "hats", 8), ("bob", "impression", None, 9),
    ]
    rows = [(0, i, start + dt.timedelta(seconds=t), user, action, ad) for i, (user, action, ad, t) in enumerate(actions)]
    schema = "partition int, offset long, record_ts timestamp, user_key string, action string, ad_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/user_actions.parquet")
    got = {tuple(r) for r in regions.ad_funnel(spark, str(tmp_path)).collect()}
    assert got == {("shoes", 0, 1, 1), ("hats", 1, 3, 2), (None, 0, 0, 2)}
