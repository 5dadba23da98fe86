"""The filter audit against SQL, and copies in tries against a plain dictionary."""

import random
from itertools import permutations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.llm import filters


def test_audit_matches_sql(spark, sf_dir, duck_sf):
    assert_same_rows(rows_of_spark(filters.document_filter_audit(spark, sf_dir)), rows_of_duck(duck_sf, filters.FILTER_INTERACTIONS_SQL))


def test_trie_holds_lowest_id_of_each_text():
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(2000)]
    trie, lowest = filters.Node(b""), {}
    for id_, text in zip(rng.sample(range(9000), 2000), texts):
        lowest[text] = min(id_, lowest.get(text, id_))
        assert filters.insert(trie, text, id_) == lowest[text]


def test_ranges_are_even_and_split_common_prefixes():
    rng = random.Random(6)
    sample = [(b"the same long opening", 100)] * 500 + [(bytes(rng.choices(b"abcxyz", k=12)), 100) for _ in range(500)]
    ranges = filters.even_ranges(sample, 10)
    assert ranges.bounds == sorted(set(ranges.bounds)) and ranges.bounds[0] == b""
    assert max(map(len, ranges.bounds)) < 8
    texts = [prefix + str(i).encode() for i, (prefix, _) in enumerate(sample)]
    filled = [ranges.of(t) for t in texts]
    assert max(map(filled.count, filled)) < 250


ROWS = [
    (4, "a b", "x"), (2, "a b", "y"), (2, "a b", "y"), (9, "a b", None), (None, "a b", "x"), (7, None, "x"), (8, "", ""), (3, "A b", "x"),
    (5, "w " * 250, "x"), (6, " ".join(map(str, range(250))), "x"), (1, " ".join(map(str, range(250))) + " |", "y"), (11, "Über   " * 300, "y"),
]


@pytest.mark.parametrize("range_bytes", [32 << 20, 50])
def test_failures_of_odd_rows(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(filters, "RANGE_BYTES", range_bytes)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(3)
    got = {(r.id, r.part): (r.failing, r.n) for r in filters.failed_filters(docs).groupBy("id", "part", "failing").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()}
    assert got == {
        (4, "x"): ("AE", 1), (2, "y"): ("A", 2), (9, ""): ("AE", 1), (None, "x"): ("A", 1), (7, "x"): ("A", 1), (8, ""): ("AE", 1), (3, "x"): ("AC", 1),
        (5, "x"): ("B", 1), (6, "x"): ("", 1), (1, "y"): ("D", 1), (11, "y"): ("B", 1),
    }


def test_counts_of_every_order(spark):
    failed = [("x", "ACE", 3, 1), ("x", "", 5, 2), ("x", "C", 2, 3), ("x", "BD", 1, 4)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (3, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(i, p, f, n) for p, f, n, i in failed], filters.ROWS)
    got = {(r.filter_order, r.step): tuple(r)[3:] for r in filters.filter_interactions(rows, labels).collect()}
    assert len(got) == 600
    removed = {}
    for order in map("".join, permutations("ABCDE")):
        left = failed
        for step, letter in enumerate(order, 1):
            gone, left = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
            n = sum(r[2] for r in gone)
            removed[letter] = removed.get(letter, 0) + n
            late = sum(r[2] for r in failed if letter in r[1]) - n
            alone = sum(r[2] for r in failed if r[1] == letter)
            good, toxic = (sum(r[2] for r in gone if r[3] == i) for i in (1, 3))
            assert got[order, step][:-1] == (sum(r[2] for r in left), n, late, alone, good, toxic)
    assert all(row[-1] == removed[order[step - 1]] for (order, step), row in got.items())


def test_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filters.filter_interactions(filters.failed_filters(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
