"""Keyed tables: atomic versions, broken merges, look-ups by bucket and empty tables."""

import pytest

from tideline.sinks import keyed
from tideline.sinks.keyed import lookup_keyed, read_keyed, write_keyed


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(i, "old") for i in range(200)], "k int, v string")
    second = spark.createDataFrame([(i, "new") for i in range(100, 300)], "k int, v string")
    write_keyed(first, path, ["k"], buckets=4)

    def breaks(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(keyed, "commit_version", breaks)
        write_keyed(second, path, ["k"])
    assert rows(read_keyed(spark, path)) == [(i, "old") for i in range(200)]
    write_keyed(second, path, ["k"])
    write_keyed(second, path, ["k"])
    assert rows(read_keyed(spark, path)) == [(i, "old" if i < 100 else "new") for i in range(300)]


def test_reader_keeps_its_version_during_a_merge(spark, tmp_path):
    path = str(tmp_path / "t")
    write_keyed(spark.createDataFrame([(1, "a")], "k int, v string"), path, ["k"], buckets=1)
    before = read_keyed(spark, path)
    write_keyed(spark.createDataFrame([(1, "b")], "k int, v string"), path, ["k"])
    assert rows(before) == [(1, "a")] and rows(read_keyed(spark, path)) == [(1, "b")]


def test_lookup_reads_one_bucket(spark, tmp_path):
    path = str(tmp_path / "t")
    write_keyed(spark.createDataFrame([(f"w{i}", i) for i in range(500)], "word string, n long"), path, ["word"], buckets=16)
    found = lookup_keyed(spark, path, word="w77")
    assert rows(found) == [("w77", 77)]
    assert len(found.inputFiles()) == 1 and len(read_keyed(spark, path).inputFiles()) == 16
    assert rows(lookup_keyed(spark, path, word="absent")) == []


def test_table_without_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    none = spark.createDataFrame([], "k int, v string")
    write_keyed(none, path, ["k"], buckets=4)
    assert rows(read_keyed(spark, path)) == [] and rows(lookup_keyed(spark, path, k=1)) == []
    refused = write_keyed(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, v string"), path, ["k"], "error")
    assert rows(refused.select("k", "reason")) == [(2, "key repeated in batch")] * 2
    write_keyed(spark.createDataFrame([(1, "z"), (3, "c")], "k int, v string"), path, ["k"], "ignore")
    assert rows(read_keyed(spark, path)) == [(1, "a"), (3, "c")]
    write_keyed(spark.createDataFrame([(1, None, True), (3, None, False)], "k int, v string, gone boolean"), path, ["k"], deleted="gone")
    assert rows(read_keyed(spark, path)) == [(3, None)]


def test_each_of_many_buckets_is_written_by_its_own_task(spark, tmp_path):
    path = str(tmp_path / "t")
    write_keyed(spark.range(4000).withColumnRenamed("id", "k"), path, ["k"], buckets=40)
    tasks = {f.split("/part-")[1].split("-")[0] for f in read_keyed(spark, path).inputFiles()}
    assert len(tasks) == 40 and read_keyed(spark, path).distinct().count() == 4000
