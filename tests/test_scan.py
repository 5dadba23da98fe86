"""Segmented scans against plain Python folds on small random inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tideline.operators.running import moving_average
from tideline.operators.scan import Fold, offset_segment, prefix_fold


def _rows(seed, n=60):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", None])
        val = rnd.choice([None, rnd.randint(-5, 9)])
        out.append((key, i * 3 + rnd.randint(0, 2), val))
    return out


@pytest.mark.parametrize("seg", [1, 2, 5, 1000])
def test_prefix_fold_matches_python(spark, seg):
    rows = _rows(seg)
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = prefix_fold(
        df, ["k"], ["o"],
        {
            "s": Fold("sum", F.col("v")),
            "c": Fold("count", F.col("v"), inclusive=False),
            "m": Fold("max", F.col("v")),
            "l": Fold("last", F.col("v"), inclusive=False),
        },
        [offset_segment("o", seg)],
    ).collect()
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((o, v))
    expect = {}
    for k, seq in by_key.items():
        for i, (o, v) in enumerate(seq):
            upto = [x for _, x in seq[: i + 1] if x is not None]
            before = [x for _, x in seq[:i] if x is not None]
            expect[(k, o)] = (
                sum(upto) if upto else None,
                len(before),
                max(upto) if upto else None,
                before[-1] if before else None,
            )
    assert {(r.k, r.o): (r.s, r.c, r.m, r.l) for r in got} == expect


def _moving_python(values, n):
    buf, out, last = [], [], None
    for v in values:
        if v is not None:
            buf = (buf + [v])[-n:]
            total = sum(buf)
            last = int(total / len(buf))
        out.append(last)
    return out


@pytest.mark.parametrize("seg", [1, 2, 3, 7, 1 << 20])
def test_moving_average_matches_python(spark, seg):
    rnd = random.Random(seg)
    rows = [(p, i, rnd.choice([None, rnd.randint(-30, 30)])) for p in (0, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = {(r.p, r.o): r.avg for r in moving_average(df, ["p"], "o", F.col("v"), 3, seg).collect()}
    for p in (0, 1):
        seq = [r for r in rows if r[0] == p]
        exp = _moving_python([r[2] for r in seq], 3)
        assert [got[(p, r[1])] for r in seq] == exp


def test_moving_average_boundary_case(spark):
    # x, 1, 2, x, 6, -20 with N = 3 gives no output, 1, 1, 1, 3, -4.
    rows = [(0, i, v) for i, v in enumerate([None, 1, 2, None, 6, -20])]
    df = spark.createDataFrame(rows, "p int, o long, v int")
    got = sorted((r.o, r.avg) for r in moving_average(df, ["p"], "o", F.col("v"), 3, 2).collect())
    assert [a for _, a in got] == [None, 1, 1, 1, 3, -4]


def test_gap_sessions_with_hot_key_slices(spark):
    from tideline.operators.windows import gap_sessions

    rnd = random.Random(5)
    t0 = dt.datetime(2024, 3, 1)
    rows = [(rnd.choice(["a", "a", "a", "b"]), t0 + dt.timedelta(seconds=rnd.randint(0, 3 * 3600)), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, o long")
    a = gap_sessions(df, ["k"], "ts", 60, ["o"], 86400).select("k", "o", "session_start")
    b = gap_sessions(df, ["k"], "ts", 60, ["o"], 3600, max_segment_rows=5).select("k", "o", "session_start")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
