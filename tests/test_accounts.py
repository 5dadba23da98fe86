import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import accounts

ORACLES = [
    ("bank_balance", accounts.bank_balance, accounts.BANK_BALANCE_SQL),
    ("account_statements", accounts.account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    ("bank_balance_changelog", accounts.bank_balance_changelog, accounts.BANK_BALANCE_CHANGELOG_SQL),
    ("amount_moving_average", accounts.amount_moving_average, accounts.AMOUNT_MOVING_AVERAGE_SQL),
    ("offsets_for_time", accounts.offsets_for_time, accounts.OFFSETS_FOR_TIME_SQL),
    ("offset_scan", accounts.offset_scan, accounts.OFFSET_SCAN_SQL),
    ("sampled_scan", accounts.sampled_scan, accounts.SAMPLED_SCAN_SQL),
    ("backlog_report", accounts.backlog_report, accounts.BACKLOG_REPORT_SQL),
    ("replay_from_offsets", accounts.replay_from_offsets, accounts.REPLAY_FROM_OFFSETS_SQL),
    ("route_by_initial", accounts.route_by_initial, accounts.ROUTE_BY_INITIAL_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_balance_topic_sink_round_trip(spark, sf_dir):
    import json

    changes = accounts.bank_balance_changelog(spark, sf_dir).collect()
    published = accounts.balance_topic_sink(spark, sf_dir, partitions=4)
    got = sorted((r.key, r.value) for r in published.collect())
    expect = []
    for r in changes:
        ms = r.time.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.time.microsecond // 1000:03d}Z"
        expect.append((r.key, json.dumps({"count": r["count"], "balance": r.balance, "time": ms}, separators=(",", ":"))))
    assert got == sorted(expect)


def test_balance_topic_sink_keeps_key_order(spark, sf_dir, tmp_path):
    import json

    from pyspark.sql import functions as F

    accounts.balance_topic_sink(spark, sf_dir, out=str(tmp_path), partitions=3)
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert topic.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    rows = topic.collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        by_key.setdefault(r.key, []).append(json.loads(r.value)["count"])
    for counts in by_key.values():
        assert counts == sorted(counts)
