"""Sources, table joins and small helpers on rows built by the tests."""

import datetime as dt
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tideline.functions.keys import hoist_key, value_to_key
from tideline.functions.text import window_label
from tideline.functions.time import format_epoch_millis
from tideline.operators.rows import insert_values, limit_rows, tap
from tideline.operators.tables import joined_table, table_join_changelog
from tideline.sources.avro import read_avro, write_avro
from tideline.sources.text import driver_profiles, keyed_lines, parse_delimited, read_lines

T0 = dt.datetime(2024, 3, 1)


def _changelog(spark, rows, value):
    return spark.createDataFrame(
        [(k, T0 + dt.timedelta(seconds=t), 0, t, v) for t, k, v in rows],
        f"k string, ts timestamp, partition int, offset long, {value} string",
    )


def test_table_join_final_values(spark):
    # Each key gets as many colours and weights as its number says; only the last ones count.
    colours = _changelog(spark, [(10 * k + v, f"key{k}", f"colour{v}") for k in range(1, 5) for v in range(k)], "colour")
    weights = _changelog(spark, [(100 + 10 * k + v, f"key{k}", f"{v} kg") for k in range(2, 7) for v in range(7 - k)], "weight")
    changes = table_join_changelog(colours, weights, "k", "ts", ["partition", "offset"], "colour", "weight")
    final = joined_table(changes, "k", ["ts", "side", "partition", "offset"])
    assert {r.k: (r.colour, r.weight) for r in final.collect()} == {f"key{k}": (f"colour{k - 1}", f"{6 - k} kg") for k in (2, 3, 4)}


def test_table_join_changelog_matches_python(spark):
    rnd = random.Random(7)
    left, right = [], []
    for t in range(80):
        k = rnd.choice("abc")
        v = rnd.choice([None, "x", "y", "z"])
        (left if rnd.random() < 0.5 else right).append((t, k, v))
    ldf, rdf = _changelog(spark, left, "lv"), _changelog(spark, right, "rv")
    changes = table_join_changelog(
        ldf, rdf, "k", "ts", ["partition", "offset"], "lv", "rv",
        F.col("lv").isNull(), F.col("rv").isNull(), segment_seconds=7,
    ).collect()
    state = {}
    expect = {}
    for t, side, k, v in sorted([(t, 0, k, v) for t, k, v in left] + [(t, 1, k, v) for t, k, v in right]):
        cur = state.setdefault(k, [None, None])
        cur[side] = v
        op = "upsert" if cur[0] is not None and cur[1] is not None else "delete"
        expect[(k, t)] = (cur[0], cur[1], op)
    assert {(r.k, r.offset): (r.lv, r.rv, r.op) for r in changes} == expect


def test_text_sources(spark, tmp_path):
    # Made-up lines for the test: a header, keyed lines and one without a separator.
    (tmp_path / "a.txt").write_text("key,text\nk7:seven of nine\nk2:\nk5:a:b\nbroken\n")
    lines = read_lines(spark, str(tmp_path / "a.txt"), header="key,text")
    assert lines.count() == 4
    good, bad = keyed_lines(lines, ":")
    assert sorted(tuple(r) for r in good.collect()) == [("k2", ""), ("k5", "a:b"), ("k7", "seven of nine")]
    assert [r.line for r in bad.collect()] == ["broken"]


def plain_fields(line):
    """Fields of a delimited line, read letter by letter; None if its quotes are ill formed."""
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            field, i = "", 1
            while i < len(rest) and (rest[i] != '"' or rest[i + 1 : i + 2] == '"'):
                field, i = field + rest[i], i + (2 if rest[i] == '"' else 1)
            if i >= len(rest) or rest[i + 1 : i + 2] not in ("", ","):
                return None
            rest = rest[i + 1 :]
        else:
            field, comma, after = rest.partition(",")
            rest = comma + after
        fields.append(field or None)
        if not rest:
            return fields
        rest = rest[1:]


def plain_profile(line):
    fields = plain_fields(line)
    if fields is None or len(fields) != 4:
        return None
    name, code, rating, trips = fields
    if rating and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", rating) or trips and not re.fullmatch(r"[+-]?[0-9]+", trips):
        return None
    if trips and not -(2**31) <= int(trips) < 2**31:
        return None
    return name, code, rating and float(rating), trips and int(trips)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_driver_profiles_equal_a_plain_splitter(spark, data_root, folder):
    rows = driver_profiles(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/{folder}/driver_lines.parquet").count()
    assert 0 < sum(r.rejected for r in rows) < len(rows) / 2
    for r in rows:
        want = plain_profile(r.value)
        assert (r.rejected, (r.name, r.citycode, r.rating, r.trips)) == (want is None, want or (None,) * 4), r.value


def test_quotes_in_random_lines(spark):
    rng = random.Random(4)
    values = ["".join(rng.choices('",a1 \\', weights=(5, 5, 2, 1, 1, 1), k=rng.randrange(14))) for _ in range(4000)]
    good, bad = parse_delimited(spark.createDataFrame([(v,) for v in values], "value string"), "a string, b string, c string")
    want = Counter(tuple(f) if (f := plain_fields(v)) is not None and len(f) == 3 else None for v in values)
    assert bad.count() == want.pop(None)
    assert Counter(map(tuple, good.collect())) == want
    assert bad.select("reason").distinct().count() == 2


def test_avro_reader_schema_fills_defaults(spark, tmp_path):
    def schema(*fields):
        return {"type": "record", "name": "Reading", "fields": [{"name": "station", "type": "long"}, *fields]}

    plain = schema({"name": "note", "type": "string", "default": "none"})
    dated = schema({"name": "day", "type": "int", "default": -1}, {"name": "level", "type": "double", "default": 0.5})
    write_avro(spark.range(3).selectExpr("id AS station", "concat('n', id) AS note"), str(tmp_path / "plain"), plain)
    write_avro(spark.range(5, 7).selectExpr("id AS station", "int(id * 2) AS day", "id / 4 AS level"), str(tmp_path / "dated"), dated)
    both = read_avro(spark, str(tmp_path / "plain"), dated).unionByName(read_avro(spark, str(tmp_path / "dated"), dated))
    assert sorted(map(tuple, both.select("station", "day", "level").collect())) == [(0, -1, 0.5), (1, -1, 0.5), (2, -1, 0.5), (5, 10, 1.25), (6, 12, 1.5)]
    assert {r.note for r in read_avro(spark, str(tmp_path / "dated"), json.dumps(plain)).collect()} == {"none"}


def test_small_helpers(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 1709251200000)], "k string, v int, ms long")
    row = df.select(
        value_to_key("k", "v").alias("key"), hoist_key(F.col("k"), "_id").alias("hoisted"),
        format_epoch_millis(F.col("ms"), "dd-MM-yyyy HH:mm:ss").alias("text"),
        window_label(F.col("k"), F.lit("s"), F.lit("e")).alias("label"),
    ).first()
    assert row.key.k == "a" and row.hoisted["_id"] == "a" and row.label == "a s->e"
    assert row.text == "01-03-2024 00:00:00"
    assert [r.v for r in limit_rows(spark.range(10).withColumnRenamed("id", "v"), [F.col("v").desc()], 3).collect()] == [9, 8, 7]
    observed, obs = tap(df, "t", F.count(F.lit(1)).alias("rows"))
    observed.collect()
    assert obs.get["rows"] == 1
    path = str(tmp_path / "inserted")
    for n in (3, 1, 2):
        insert_values(spark, [(i, n) for i in range(n)], "item int, batch int", path)
    assert {r.batch: r["count"] for r in spark.read.parquet(path).groupBy("batch").count().collect()} == {1: 1, 2: 2, 3: 3}


def test_change_feed_with_snapshot(spark):
    doc = "SYMBOL string, HIGH double"
    events = spark.createDataFrame(
        [("update", ("A", 2.0)), ("delete", None), ("replace", ("B", 3.0))],
        "op_type string, full_document struct<SYMBOL:string,HIGH:double>",
    )
    snapshot = spark.createDataFrame([("C", 1.0)], doc)
    from tideline.sources.changes import change_feed

    feed = change_feed(events, snapshot)
    assert sorted(r.op_type for r in feed.collect()) == ["insert", "replace", "update"]
    docs = change_feed(events, snapshot, documents_only=True)
    assert sorted(r.SYMBOL for r in docs.collect()) == ["A", "B", "C"]


def test_custom_aggregate_equals_builtin(spark, sf_dir):
    import pandas as pd

    from tideline.operators.aggregates import custom_aggregate
    from tideline.operators.scan import offset_segment
    from tideline.plans import accounts

    accepted = accounts.accepted_transactions(spark, sf_dir).where("key IS NOT NULL")

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(rows)], "total": [rows["amount"].sum()], "latest": [rows["time"].max()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"count": [parts["n"].sum()], "balance": [parts["total"].sum()], "time": [parts["latest"].max()]})

    got = custom_aggregate(
        accepted, ["key"], ["partition", "offset"], offset_segment("offset", 64), fold, merge,
        "n long, total long, latest timestamp", "count long, balance long, time timestamp",
    )
    expect = accounts.balances(accepted)
    from tests.compare import assert_same_rows, rows_of_spark

    assert_same_rows(rows_of_spark(got.select("key", "count", "balance", "time")), rows_of_spark(expect))


def test_command_line_runs_a_job(spark, sf_dir, tmp_path):
    from tideline.__main__ import main

    out = str(tmp_path / "max")
    main(["scores.max_score_per_game", sf_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_json_field_text(spark):
    from tideline.functions.json import is_json_object, json_field_text

    df = spark.createDataFrame([('{"id": 12, "x": "a"}',), ('[1]',), ('{"id": "7"}',), ("{broken",)], "v string")
    got = [(r.o, r.i) for r in df.select(is_json_object(F.col("v")).alias("o"), json_field_text(F.col("v"), "id").alias("i")).collect()]
    assert got == [(True, "12"), (False, None), (True, "7"), (False, None)]
