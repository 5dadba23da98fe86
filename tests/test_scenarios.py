"""Small end-to-end scenarios with known answers, on rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F
from tideline.operators.routing import route_by_initial
from tideline.operators.windows import gap_sessions, windowed

T0 = dt.datetime(2024, 3, 1)


def test_routing_by_first_letter(spark):
    df = spark.createDataFrame([("alpha",), ("india",), ("sierra",), ("Hotel",), ("Romeo",), ("zulu",)], "key string")
    got = [r.route for r in df.select(route_by_initial(F.col("key")).alias("route")).collect()]
    assert got == [0, 1, 2, 0, 1, 2]


def test_hopping_window_membership(spark):
    df = spark.createDataFrame([("x", T0 + dt.timedelta(seconds=10)), ("y", T0 + dt.timedelta(seconds=11))], "k string, ts timestamp")
    rows = windowed(df, ["k"], "ts", "5 seconds", "2 seconds").agg(F.count(F.lit(1)).alias("n")).collect()
    starts = {}
    for r in rows:
        starts.setdefault(r.k, []).append(int((r.window_start - T0).total_seconds()))
    assert sorted(starts["x"]) == [6, 8, 10] and sorted(starts["y"]) == [8, 10]


def test_sessions_split_only_beyond_the_gap(spark):
    df = spark.createDataFrame([("u", T0 + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 60, 121])],
                               "k string, ts timestamp, o long")
    sessions = gap_sessions(df, ["k"], "ts", 60, ["o"]).groupBy("session_start").count().collect()
    assert sorted(r["count"] for r in sessions) == [1, 2]


def test_time_text_does_not_depend_on_the_session_zone(spark):
    from tideline.functions.time import iso_utc_millis, parse_zoned_iso, utc_clock_text, utc_epoch_seconds

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2024-03-01T23:59:58.250Z", "2024-03-01", "23:59:58")], "iso string, d string, t string")
        row = df.select(
            iso_utc_millis(parse_zoned_iso(F.col("iso"))).alias("iso2"),
            utc_clock_text(parse_zoned_iso(F.col("iso"))).alias("clock"),
            utc_epoch_seconds(F.col("d"), F.col("t")).alias("epoch"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.iso2 == "2024-03-01T23:59:58.250Z"
    assert row.clock == "23:59:58"
    assert row.epoch == 1709337598


def test_spread_only_touches_under_split_inputs(spark):
    from tideline.session import spread

    target = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(0, 1000, 1, target * 2)
    assert spread(few).rdd.getNumPartitions() == target
    assert spread(many) is many
