"""Routing rows to branches or partitions with column expressions.

Each router is a single ``CASE WHEN`` chain, so the first matching test wins
and one pass over the data serves every branch; a writer can then split the
output with ``partitionBy`` on the route column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_initial(key: Column) -> Column:
    """Partition 0, 1 or 2 from the upper-cased first character of ``key``:
    below ``I`` is 0, below ``S`` is 1, anything else 2 (code point order)."""
    first = F.upper(F.substring(key, 1, 1))
    return F.when(first < F.lit("I"), 0).when(first < F.lit("S"), 1).otherwise(2).cast("int")


def first_match(branches: Sequence[tuple[str, Column]], default: str) -> Column:
    """Name of the first branch whose test holds, else ``default``."""
    expr = None
    for name, test in branches:
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def write_routes(df: DataFrame, route: str, path: str) -> None:
    """Write each branch to its own folder (``<path>/<route>=<name>``)."""
    df.write.mode("errorifexists").partitionBy(route).parquet(path)
