"""Joins of two changelog tables.

Both tables change over time.  Their changelogs are merged into one
timeline per key; after every change the joined row is either updated
(both sides present) or retracted (a side is missing or deleted).  The
latest version of each side is carried with a segmented prefix scan, so a
busy key is not handled by a single task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.changelog import last_per_key
from tideline.operators.scan import Fold, adaptive_time_segments, prefix_fold


def table_join_changelog(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tie_cols: Sequence[str],
    left_value: str,
    right_value: str,
    left_deleted: Column | None = None,
    right_deleted: Column | None = None,
    segment_seconds: int = 3600,
) -> DataFrame:
    """Changelog of the inner join of two keyed changelog tables.

    One output row per input change: ``key``, the change's time and tie
    columns, ``side`` (0 left, 1 right), the current ``left_value`` and
    ``right_value``, and ``op``: ``upsert`` when both sides are present,
    ``delete`` otherwise.  On equal times left changes come first.
    """
    tie_cols = list(tie_cols)

    def version(value: str, deleted: Column | None) -> Column:
        gone = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
        return F.struct((~gone).alias("present"), F.col(value).alias("value"))

    lver, rver = version(left_value, left_deleted), version(right_value, right_deleted)
    ltype = left.select(lver.alias("v")).schema["v"].dataType
    rtype = right.select(rver.alias("v")).schema["v"].dataType

    def rows(df: DataFrame, side: int, lcol: Column, rcol: Column) -> DataFrame:
        return df.select(
            F.col(key), F.col(time_col), F.lit(side).alias("side"), *[F.col(c) for c in tie_cols],
            lcol.alias("__l"), rcol.alias("__r"),
        )

    lt = rows(left, 0, lver, F.lit(None).cast(rtype))
    rt = rows(right, 1, F.lit(None).cast(ltype), rver)
    timeline, segment, segments = adaptive_time_segments(lt.unionByName(rt), [key], time_col, segment_seconds)
    scanned = prefix_fold(
        timeline,
        [key],
        [time_col, "side", *tie_cols],
        {"__cl": Fold("last", F.col("__l")), "__cr": Fold("last", F.col("__r"))},
        segment,
        segments=segments,
    )
    both = F.coalesce(F.col("__cl.present"), F.lit(False)) & F.coalesce(F.col("__cr.present"), F.lit(False))
    return scanned.select(
        key, time_col, "side", *tie_cols,
        F.when(F.col("__cl.present"), F.col("__cl.value")).alias(left_value),
        F.when(F.col("__cr.present"), F.col("__cr.value")).alias(right_value),
        F.when(both, F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
    )


def joined_table(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The joined table after all changes: the last change per key, if it is an upsert."""
    return last_per_key(changes, [key], list(order)).where(F.col("op") == "upsert")
