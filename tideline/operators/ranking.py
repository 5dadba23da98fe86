"""Top-k operators.

Each first reduces to one row per (group, value) with a grouped aggregate,
so a hot group is combined map-side before its rows are ranked; ranking
``row_number() <= k`` lets Spark apply its per-group limit on both sides of
the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.changelog import first_per_key


def top_distinct_holders(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    order: Sequence[Column | str],
    k: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows holding the ``k`` highest distinct values of ``value`` per group.

    Among rows with an equal value the first in ``order`` holds it, so later
    equal values never displace it and one entity may hold several ranks.
    """
    holders = first_per_key(df, [*groups, value], order)
    ranked = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return holders.withColumn(rank_col, F.row_number().over(ranked)).where(F.col(rank_col) <= k)


def top_values(df: DataFrame, groups: Sequence[str], value: str, k: int = 3, out: str = "top") -> DataFrame:
    """Per group the ``k`` largest values in descending order, repeats kept."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    ranked = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    best = counted.withColumn("__r", F.row_number().over(ranked)).where(F.col("__r") <= k)
    pieces = F.struct(F.col("__r"), F.array_repeat(F.col(value), F.least(F.col("__n"), F.lit(k)).cast("int")).alias("vals"))
    listed = best.groupBy(*groups).agg(F.array_sort(F.collect_list(pieces)).alias("__p"))
    flat = F.flatten(F.transform(F.col("__p"), lambda p: p["vals"]))
    return listed.select(*groups, F.slice(flat, 1, k).alias(out))
