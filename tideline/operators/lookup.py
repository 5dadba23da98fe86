"""Joins against lookup tables, broadcast only when their size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    df: DataFrame, table: DataFrame, on: list[str] | Column, how: str = "inner", max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join ``df`` to a lookup ``table``; the table is broadcast only if it has at
    most ``max_rows`` rows, otherwise Spark shuffles both sides (and adaptive
    execution may still broadcast it at run time)."""
    side = F.broadcast(table) if is_small(table, max_rows) else table
    return df.join(side, on, how)
