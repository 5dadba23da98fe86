"""Prices and open interest over whole chains of contracts: a continuous price
series from the nearest futures, and the settlement price at which option holders would be paid least.

Input: ``trade_lines``, the lines of daily report files.  The last valid line per contract and trade date counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators.changelog import last_per_key
from tideline.plans.trades import TRADE_REPORT_UPSERT_SQL
from tideline.sources.trades import KEY, LINE_ORDER, report_lines, valid_trades

SERIES = ["symbol", "instrument"]
CHAIN = ["trdate", "symbol", "instrument", "expirydt"]


def continuous_series(futures: DataFrame) -> DataFrame:
    """One price series per symbol and instrument from the future that expires next.

    When the nearest future changes, the change of price is still that of one contract, so ``level`` (100 at
    the start) doesn't jump.  A change that can't be computed leaves the level as it was.
    """
    open_yet = futures.where(F.col("expirydt") >= F.col("trdate"))
    # A symbol has a handful of futures on a day, so they fit a map from expiry to price.
    days = open_yet.groupBy(*SERIES, "trdate").agg(
        F.min("expirydt").alias("expirydt"),
        F.map_from_entries(F.collect_list(F.struct("expirydt", "closepr"))).alias("prices"),
    )
    in_order = Window.partitionBy(*SERIES).orderBy("trdate")
    close = F.col("prices")[F.col("expirydt")]
    stepped = days.select(
        *SERIES, "trdate", "expirydt", close.alias("closepr"),
        F.coalesce(F.col("expirydt") != F.lag("expirydt").over(in_order), F.lit(False)).alias("rolled"),
        F.try_element_at(F.lag("prices").over(in_order), F.col("expirydt")).alias("before"),
    )
    ratio = F.when(
        (F.col("closepr") > 0) & (F.col("before") > 0), F.col("closepr").cast("double") / F.col("before").cast("double")
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = 100 * F.coalesce(F.product("ratio").over(so_far), F.lit(1.0))
    return stepped.withColumn("ratio", ratio).select(
        *SERIES, "trdate", "expirydt", "closepr", "rolled", (F.col("ratio") - 1).alias("change"), level.alias("level")
    )


def front_month_futures(spark: SparkSession, base: str) -> DataFrame:
    """Continuous price series per symbol from its nearest future."""
    is_future = F.col("instrument").isin("FUTIDX", "FUTSTK") & (F.col("optiontyp") == "XX") & (F.col("strikepr") == 0)
    # All three columns belong to the contract, so other contracts go before the last line of each is chosen.
    lines = valid_trades(report_lines(spark, base)).where(is_future).select(*KEY, *LINE_ORDER, "closepr")
    return continuous_series(last_per_key(lines, KEY, LINE_ORDER))


FRONT_MONTH_FUTURES_SQL = f"""
WITH futures AS (
  SELECT symbol, instrument, trdate, expirydt, closepr FROM ({TRADE_REPORT_UPSERT_SQL})
  WHERE instrument IN ('FUTIDX', 'FUTSTK') AND optiontyp = 'XX' AND strikepr = 0
), front AS (
  SELECT * FROM futures WHERE expirydt >= trdate
  QUALIFY row_number() OVER (PARTITION BY symbol, instrument, trdate ORDER BY expirydt) = 1
), stepped AS (
  SELECT *, lag(trdate) OVER w AS day_before, coalesce(expirydt <> lag(expirydt) OVER w, false) AS rolled FROM front
  WINDOW w AS (PARTITION BY symbol, instrument ORDER BY trdate)
), changed AS (
  SELECT s.*, CASE WHEN s.closepr > 0 AND f.closepr > 0 THEN s.closepr::DOUBLE / f.closepr::DOUBLE - 1 END AS change
  FROM stepped s LEFT JOIN futures f
    ON f.symbol = s.symbol AND f.instrument = s.instrument AND f.expirydt = s.expirydt AND f.trdate = s.day_before
)
SELECT symbol, instrument, trdate, expirydt, closepr, rolled, change,
       100 * coalesce(product(1 + change) OVER (PARTITION BY symbol, instrument ORDER BY trdate), 1) AS level
FROM changed
"""


def least_payouts(options: DataFrame) -> DataFrame:
    """Per option chain, the strike at which the holders of all its options would be paid least in total.

    ``options`` has one row per option.  Payouts at all strikes come from running sums over the sorted strikes of a
    chain, so the work grows with the number of strikes, not with their pairs.
    """
    is_call = F.col("optiontyp") == "CE"
    strikes = options.groupBy(*CHAIN, "strikepr").agg(
        F.sum(F.when(is_call, F.col("openint")).otherwise(0)).alias("calls"),
        F.sum(F.when(is_call, 0).otherwise(F.col("openint"))).alias("puts"),
    )
    by_strike = Window.partitionBy(*CHAIN).orderBy("strikepr")
    below = by_strike.rowsBetween(Window.unboundedPreceding, -1)
    above = by_strike.rowsBetween(1, Window.unboundedFollowing)
    strike = F.col("strikepr")

    def total(value, rows):
        return F.coalesce(F.sum(value).over(rows), F.lit(0))

    payout = (
        strike * total(F.col("calls"), below) - total(strike * F.col("calls"), below)
        + total(strike * F.col("puts"), above) - strike * total(F.col("puts"), above)
    )
    paid = strikes.withColumn("payout", payout.cast("decimal(38,2)"))
    return paid.groupBy(*CHAIN).agg(
        F.min(F.struct("payout", "strikepr")).alias("least"),
        F.sum("calls").alias("call_oi"), F.sum("puts").alias("put_oi"), F.count(F.lit(1)).alias("strikes"),
    ).select(*CHAIN, F.col("least.strikepr").alias("max_pain"), "least.payout", "call_oi", "put_oi", "strikes")


def option_max_pain(spark: SparkSession, base: str) -> DataFrame:
    """Per option chain and day, the settlement price that pays option holders least, and the open interest."""
    is_option = F.col("optiontyp").isin("CE", "PE")
    lines = valid_trades(report_lines(spark, base)).where(is_option).select(*KEY, *LINE_ORDER, "openint")
    # Open interest may be corrected to or from zero, so it is tested on the last line only.
    return least_payouts(last_per_key(lines, KEY, LINE_ORDER).where(F.col("openint") > 0))


OPTION_MAX_PAIN_SQL = f"""
WITH options AS (
  SELECT trdate, symbol, instrument, expirydt, strikepr, optiontyp, openint FROM ({TRADE_REPORT_UPSERT_SQL})
  WHERE optiontyp IN ('CE', 'PE') AND openint > 0
), strikes AS (
  SELECT DISTINCT trdate, symbol, instrument, expirydt, strikepr AS s FROM options
), payouts AS (
  SELECT trdate, symbol, instrument, expirydt, s,
         sum(CASE WHEN optiontyp = 'CE' AND strikepr < s THEN openint * (s - strikepr)
                  WHEN optiontyp = 'PE' AND strikepr > s THEN openint * (strikepr - s) ELSE 0 END)::DECIMAL(38,2) AS payout,
         coalesce(sum(openint) FILTER (optiontyp = 'CE'), 0)::BIGINT AS call_oi,
         coalesce(sum(openint) FILTER (optiontyp = 'PE'), 0)::BIGINT AS put_oi
  FROM strikes JOIN options USING (trdate, symbol, instrument, expirydt) GROUP BY ALL
)
SELECT trdate, symbol, instrument, expirydt, s AS max_pain, payout, call_oi, put_oi,
       count(*) OVER (PARTITION BY trdate, symbol, instrument, expirydt) AS strikes
FROM payouts QUALIFY row_number() OVER (PARTITION BY trdate, symbol, instrument, expirydt ORDER BY payout, s) = 1
"""
