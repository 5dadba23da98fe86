"""Changelog tables: snapshots, compaction and first/last-row-per-key rules.

A changelog is a DataFrame of keyed rows with an order (for a topic,
``(record_ts, partition, offset)`` or just ``offset`` within a partition) and
an optional tombstone condition.  Every function here is a grouped
aggregate with ``max_by``/``min_by`` over a struct, so Spark combines rows
map-side and a hot key never has to be sorted in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], latest: bool) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    chooser = F.max_by if latest else F.min_by
    return df.groupBy(*keys).agg(chooser(row, ordering).alias("__row")).select("__row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` for every key, all columns kept."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` for every key, all columns kept."""
    return _pick(df, keys, order, latest=False)


def snapshot(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    deleted: Column | None = None,
) -> DataFrame:
    """Read a changelog as a table: the latest row per key, tombstones applied.

    The latest row is chosen first and only then is the tombstone test
    applied, so a delete removes the key even when older rows had values.
    """
    latest = last_per_key(df, keys, order)
    if deleted is not None:
        latest = latest.where(~F.coalesce(deleted, F.lit(False)))
    return latest


def compact(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Log compaction: keep the last record per key, tombstones included."""
    return last_per_key(df, keys, order)
