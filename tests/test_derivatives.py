import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import derivatives

ORACLES = [
    ("front_month_futures", derivatives.front_month_futures, derivatives.FRONT_MONTH_FUTURES_SQL),
    ("option_max_pain", derivatives.option_max_pain, derivatives.OPTION_MAX_PAIN_SQL),
]
DAY = dt.date(2024, 3, 4)


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_level_does_not_jump_when_the_contract_changes(spark):
    near, far = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=30)
    prices = [(0, near, 100), (0, far, 200), (1, near, 110), (1, far, 220), (2, far, 231), (3, far, 0), (4, far, 250), (5, far, 275)]
    rows = [("OAK", "FUTSTK", DAY + dt.timedelta(days=d), expiry, Decimal(p)) for d, expiry, p in prices]
    futures = spark.createDataFrame(rows, "symbol string, instrument string, trdate date, expirydt date, closepr decimal(18,2)")
    got = derivatives.continuous_series(futures).orderBy("trdate").collect()
    assert [r.rolled for r in got] == [False, False, True, False, False, False]
    assert [r.change and round(r.change, 9) for r in got] == [None, 0.1, 0.05, None, None, 0.1]
    assert [round(r.level, 6) for r in got] == [100, 110, 115.5, 115.5, 115.5, 127.05]


def test_least_payout_against_all_strikes(spark):
    chains = {
        "one": [("CE", 50, 7)],
        "tie": [("CE", 10, 5), ("PE", 20, 5)],
        "both": [("CE", 90, 3), ("PE", 90, 8), ("CE", 100, 10), ("PE", 110, 4), ("PE", 130, 6), ("CE", 125, 1)],
        "huge": [("CE", 1, 2**31 - 1), ("PE", 9_999_999, 2**31 - 1), ("PE", 5, 1)],
    }
    rows = [(DAY, name, "OPTSTK", DAY, kind, Decimal(strike), oi) for name, chain in chains.items() for kind, strike, oi in chain]
    schema = "trdate date, symbol string, instrument string, expirydt date, optiontyp string, strikepr decimal(18,2), openint int"
    got = {r.symbol: (r.max_pain, r.payout, r.call_oi, r.put_oi, r.strikes) for r in derivatives.least_payouts(spark.createDataFrame(rows, schema)).collect()}
    for name, chain in chains.items():
        strikes = {strike for _, strike, _ in chain}
        payout, pain = min((sum(oi * max(0, s - k if kind == "CE" else k - s) for kind, k, oi in chain), s) for s in strikes)
        calls = sum(oi for kind, _, oi in chain if kind == "CE")
        puts = sum(oi for kind, _, oi in chain if kind == "PE")
        assert got[name] == (pain, payout, calls, puts, len(strikes))
