import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import trades

ORACLES = [
    ("trade_report_load", trades.trade_report_load, trades.TRADE_REPORT_LOAD_SQL),
    ("trade_report_upsert", trades.trade_report_upsert, trades.TRADE_REPORT_UPSERT_SQL),
    ("trade_document_store", trades.trade_document_store, trades.TRADE_DOCUMENT_STORE_SQL),
    ("trade_store_reconcile", trades.trade_store_reconcile, trades.TRADE_STORE_RECONCILE_SQL),
    ("trade_key_conflicts", trades.trade_key_conflicts, trades.TRADE_KEY_CONFLICTS_SQL),
    ("trade_oi_tiers", trades.trade_oi_tiers, trades.TRADE_OI_TIERS_SQL),
    ("trade_class_totals", trades.trade_class_totals, trades.TRADE_CLASS_TOTALS_SQL),
    ("trade_class_totals_keyed", trades.trade_class_totals_keyed, trades.TRADE_CLASS_TOTALS_KEYED_SQL),
    ("trade_rolling_files", trades.trade_rolling_files, trades.TRADE_ROLLING_FILES_SQL),
    ("merge_small_files", trades.merge_small_files, trades.MERGE_SMALL_FILES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_tier_boundaries(spark):
    from tideline.operators.routing import first_match

    df = spark.createDataFrame([(v,) for v in (100000, 100001, 999999, 1000000, 1000001)], "openint int")
    got = [r.t for r in df.select(first_match(trades.oi_tiers(), "lt1l").alias("t")).collect()]
    assert got == ["lt1l", "1lto1m", "1lto1m", "lt1l", "gt1m"]


def test_report_load_rerun_is_a_no_op(spark, sf_dir, tmp_path):
    first = rows_of_spark(trades.trade_report_load(spark, sf_dir, out=str(tmp_path)))
    again = rows_of_spark(trades.trade_report_load(spark, sf_dir, out=str(tmp_path)))
    assert_same_rows(again, first)


def test_report_upsert_rerun_is_a_no_op(spark, sf_dir, tmp_path):
    first = rows_of_spark(trades.trade_report_upsert(spark, sf_dir, out=str(tmp_path)))
    again = rows_of_spark(trades.trade_report_upsert(spark, sf_dir, out=str(tmp_path)))
    assert_same_rows(again, first)


def test_rolling_files_respect_the_limit(spark, sf_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    trades.trade_rolling_files(spark, sf_dir, out=str(tmp_path), max_records=300)
    files = glob.glob(str(tmp_path / "archive" / "trdate=*" / "*.parquet"))
    assert files
    assert max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 300


def test_bad_lines_are_quarantined(spark, tmp_path):
    from tideline.sources.trades import parse_trades

    # Made-up report lines for the test: one good, then text in a number,
    # a comma inside a number, a missing field and no trailing comma.
    lines = [
        ("f.csv", 1, "INSTRUMENT,SYMBOL,EXPIRY_DT,STRIKE_PR,OPTION_TYP,OPEN,HIGH,LOW,CLOSE,SETTLE_PR,CONTRACTS,VAL_INLAKH,OPEN_INT,CHG_IN_OI,TIMESTAMP,"),
        ("f.csv", 2, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
        ("f.csv", 3, "FUTIDX,AB,25-JAN-2024,0,XX,NA,2,0.5,1.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
        ("f.csv", 4, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1,5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
        ("f.csv", 5, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
        ("f.csv", 6, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1.5,1.5,10,2.25,100000,-5,03-JAN-2024"),
        ("f.csv", 7, ""),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    parsed = {r.line_no: r for r in parse_trades(df).collect()}
    assert sorted(parsed) == [2, 3, 4, 5, 6]
    assert parsed[2].reason is None and parsed[6].reason is None
    assert str(parsed[2].valinlakh) == "2.25" and parsed[2].openint == 100000
    assert parsed[3].reason == "bad OPEN"
    assert parsed[4].reason.startswith("expected 15 fields") and parsed[5].reason.startswith("expected 15 fields")


def test_loading_again_adds_no_rejects_and_every_repeat_is_refused(spark, sf_dir, tmp_path):
    rejects = []
    for _ in range(2):
        trades.trade_report_load(spark, sf_dir, f"{tmp_path}/load")
        rejects.append(spark.read.parquet(f"{tmp_path}/load/quarantine").count())
    assert rejects[0] == rejects[1] > 0
    documents = trades.trade_documents(spark, sf_dir).where("reason is null").count()
    for _ in range(2):
        stored = trades.trade_document_store(spark, sf_dir, f"{tmp_path}/documents").count()
        assert spark.read.parquet(f"{tmp_path}/documents/refused").count() == documents - stored > 0


# Made-up report lines for the tests below: one contract comes twice with different figures, one line has no valid price.
REPORT = [
    ("f.csv", 1, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
    ("f.csv", 2, "FUTIDX,AB,25-JAN-2024,0,XX,1,2,0.5,1.7,1.7,10,2.25,100000,-5,02-Jan-2024,"),
    ("f.csv", 3, "FUTIDX,CD,25-JAN-2024,0,XX,1,2,0.5,1.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
    ("f.csv", 4, "FUTIDX,EF,25-JAN-2024,0,XX,NA,2,0.5,1.5,1.5,10,2.25,100000,-5,02-Jan-2024,"),
]


@pytest.fixture
def large_report(spark, tmp_path, monkeypatch):
    """A table of report lines whose files seem to take 320 MB."""
    from tideline import session

    spark.createDataFrame(REPORT, "source_file string, line_no long, line string").write.parquet(f"{tmp_path}/in/trade_lines.parquet")
    monkeypatch.setattr(session, "folder_bytes", lambda *_: 320 << 20)
    return f"{tmp_path}/in"


def _buckets(spark, path):
    from tideline.sinks.versions import latest_version

    return latest_version(spark, path)["buckets"]


def test_report_load_is_dealt_by_the_size_of_its_input(spark, large_report, tmp_path):
    loaded = trades.trade_report_load(spark, large_report, f"{tmp_path}/load")
    assert sorted((r.symbol, str(r.closepr)) for r in loaded.collect()) == [("AB", "1.50"), ("CD", "1.50")]
    assert _buckets(spark, f"{tmp_path}/load/trades") == 20


def test_report_upsert_is_dealt_by_the_size_of_its_input(spark, large_report, tmp_path):
    loaded = trades.trade_report_upsert(spark, large_report, f"{tmp_path}/upsert")
    assert sorted((r.symbol, str(r.closepr)) for r in loaded.collect()) == [("AB", "1.70"), ("CD", "1.50")]
    assert _buckets(spark, f"{tmp_path}/upsert/trades") == 20


def test_document_store_is_dealt_by_the_size_of_its_input(spark, large_report, tmp_path):
    stored = trades.trade_document_store(spark, large_report, f"{tmp_path}/documents")
    assert sorted((r.SYMBOL, r.CLOSE) for r in stored.collect()) == [("AB", "1.5"), ("CD", "1.5"), ("EF", "1.5")]
    assert [r.line_no for r in spark.read.parquet(f"{tmp_path}/documents/refused").collect()] == [2]
    assert _buckets(spark, f"{tmp_path}/documents/documents") == 20


def test_reconciled_keys_are_dealt_by_the_size_of_the_input(spark, large_report):
    missing = trades.trade_store_reconcile(spark, large_report)
    assert [r.symbol for r in missing.collect()] == ["EF"]
    assert missing.rdd.getNumPartitions() == 20


def test_key_conflicts_are_dealt_by_the_size_of_the_input(spark, large_report, tmp_path):
    conflicts = trades.trade_key_conflicts(spark, large_report, f"{tmp_path}/conflicts")
    assert [(r.symbol, r.occurrences, r.distinct_lines) for r in conflicts.collect()] == [("AB", 2, 2)]
    assert [r.symbol for r in spark.read.parquet(f"{tmp_path}/conflicts/refused").collect()] == ["AB", "AB"]
    assert _buckets(spark, f"{tmp_path}/conflicts/trades") == 20
