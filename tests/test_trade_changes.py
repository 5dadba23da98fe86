import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import trade_changes

ORACLES = [
    ("trade_change_mid_price", trade_changes.trade_change_mid_price, trade_changes.TRADE_CHANGE_MID_PRICE_SQL),
    ("trade_change_current_docs", trade_changes.trade_change_current_docs, trade_changes.TRADE_CHANGE_CURRENT_DOCS_SQL),
    ("trade_change_apply_actions", trade_changes.trade_change_apply_actions, trade_changes.TRADE_CHANGE_APPLY_ACTIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_current_docs_merge_removes_deleted_documents(spark, tmp_path):
    import os

    from tideline.sinks.keyed import read_keyed, write_keyed

    path = str(tmp_path / "t")
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    write_keyed(first, path, ["k"], "replace", buckets=2)
    second = spark.createDataFrame([("a", 10, False), ("b", None, True)], "k string, v int, gone boolean")
    write_keyed(second, path, ["k"], "replace", buckets=2, deleted="gone")
    assert sorted(tuple(r) for r in read_keyed(spark, path).collect()) == [("a", 10), ("c", 3)]
    assert os.path.isdir(path)


def test_keyed_table_keeps_its_bucket_count(spark, tmp_path):
    from tideline.sinks.keyed import read_keyed, write_keyed

    path = str(tmp_path / "t")
    write_keyed(spark.createDataFrame([(i, i) for i in range(5)], "k int, v int"), path, ["k"], "replace", buckets=64)
    # A later merge asks for another count; the table's own count must win.
    write_keyed(spark.createDataFrame([(i, -i) for i in range(5)], "k int, v int"), path, ["k"], "replace", buckets=3)
    assert sorted(tuple(r) for r in read_keyed(spark, path).collect()) == [(i, -i) for i in range(5)]
