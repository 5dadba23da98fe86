"""Time windows: tumbling and hopping counts, gap sessions, ordered lists.

Tumbling and hopping windows use Spark's ``window`` grouping, which is a
plain aggregate (partial aggregation before the shuffle).  Gap sessions are
computed with segmented prefix scans instead of ``session_window`` so that a
very active key is split across tasks by time bucket.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import SEGMENT_ROWS, Fold, adaptive_time_segments, prefix_fold


def windowed(
    df: DataFrame,
    keys: Sequence[Column | str],
    ts: Column | str,
    size: str,
    slide: str | None = None,
) -> "GroupedWindow":
    """Group ``df`` by ``keys`` and epoch-aligned windows of ``size`` (hopping by ``slide``)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return GroupedWindow(df.groupBy(*keys, w.alias("window")))


class GroupedWindow:
    """Grouped data whose results expose ``window_start`` and ``window_end``."""

    def __init__(self, grouped) -> None:
        self._grouped = grouped

    def agg(self, *aggs: Column) -> DataFrame:
        out = self._grouped.agg(*aggs)
        return out.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        ).drop("window")


def ordered_list(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Aggregate: the values of a group sorted by ``order``, repeats and nulls kept."""
    val = F.col(value) if isinstance(value, str) else value
    ords = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [o.alias(f"o{i}") for i, o in enumerate(ords)] + [val.alias("v")]
    return F.transform(F.array_sort(F.collect_list(F.struct(*fields))), lambda x: x["v"])


def gap_sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_seconds: int,
    tie_cols: Sequence[str] = (),
    segment_seconds: int = 3600,
    max_segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add ``session_start``: rows of a key belong to one session while each
    follows the previous one by at most ``gap_seconds`` (exactly the gap
    stays in the session).  Rows with a null time are dropped."""
    keys = list(keys)
    rows = df.where(F.col(ts).isNotNull())
    order = [F.col(ts), *[F.col(c) for c in tie_cols]]
    rows, seg, segments = adaptive_time_segments(rows, keys, ts, segment_seconds, max_segment_rows)
    with_prev = prefix_fold(
        rows, keys, order, {"__prev": Fold("max", F.col(ts), inclusive=False)}, seg
    )
    starts = with_prev.withColumn(
        "__starts",
        F.col("__prev").isNull()
        | ((F.unix_micros(F.col(ts)) - F.unix_micros(F.col("__prev"))) > gap_seconds * 1_000_000),
    )
    sessions = prefix_fold(
        starts,
        keys,
        order,
        {"session_start": Fold("last", F.when(F.col("__starts"), F.col(ts)))},
        seg,
        segments=segments,
    )
    return sessions.drop("__prev", "__starts", "__tb", "__ts_slice")
