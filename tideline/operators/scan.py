"""Segmented prefix scans: running aggregates per key without one task per key.

A running value over a key's ordered rows (a running balance, the last
version of a changelog, the highest time seen so far in a topic partition)
is naturally a window ``partitionBy(key).orderBy(order)``.  Spark evaluates
such a window for one key inside one task, so a hot key, or a topic with few
partitions, puts a large share of the data into a single sort.

:func:`prefix_fold` splits each key's timeline into *segments* (time buckets
or offset ranges) that are non-decreasing along the order:

1. every segment is summarised with an ordinary aggregate (partial
   aggregation, so the shuffle carries one row per key and segment); a
   "last value" fold summarises only the rows that carry a value, because
   ``max_by`` over structs is a sort-based aggregate;
2. a window over the small summary table carries each fold across earlier
   segments (one row per key and segment, never the raw rows);
3. the raw rows are joined to their segment's carry-in and the fold is
   finished by a window partitioned by key *and* segment.

The result equals the plain per-key window for associative folds while no
task ever sees more than one segment of one key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Fold:
    """One running aggregate.

    ``kind`` is ``sum``, ``count`` (non-null values), ``max``, ``min`` or
    ``last`` (the latest non-null value in the order).  ``inclusive`` says
    whether a row's own value takes part in its result.
    """

    kind: str
    value: Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown fold kind {self.kind!r}")


def time_segment(ts: Column | str, seconds: int) -> Column:
    """Segment number of a timestamp: epoch-aligned buckets of ``seconds``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def offset_segment(offset: Column | str, size: int) -> Column:
    """Segment number of a topic offset: consecutive ranges of ``size`` offsets."""
    col = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(col / F.lit(size)).cast("long")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left join on ``cols`` where null equals null, keeping the left's columns once."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "left").drop(*[f"__r_{c}" for c in cols])


def prefix_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: dict[str, Fold],
    segment: Sequence[Column],
    segments: DataFrame | None = None,
) -> DataFrame:
    """Add one column per fold holding its running value over each key's rows.

    ``order`` must be a total order within a key and ``segment`` must be
    non-decreasing along it.  Rows whose key contains nulls form their own
    group, as in ``groupBy``.  ``segments`` may list every (key, segment)
    present (columns: the keys, then ``__seg0``, ``__seg1``...), sparing a
    pass over the rows when all folds are "last value" folds.
    """
    keys = list(keys)
    order_cols = [_as_col(c) for c in order]
    segs = [f"__seg{i}" for i in range(len(segment))]
    vals = {name: f"__v_{name}" for name in folds}
    base = df.withColumns(dict(zip(segs, segment)))
    base = base.withColumns({vals[n]: f.value for n, f in folds.items()})
    if any(f.kind == "last" for f in folds.values()):
        base = base.withColumn("__ord", F.struct(*order_cols))

    seg_cols = keys + segs
    numeric = {n: f for n, f in folds.items() if f.kind != "last"}
    if numeric:
        aggs = []
        for name, fold in numeric.items():
            v = F.col(vals[name])
            agg = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[fold.kind](v)
            aggs.append(agg.alias(f"__s_{name}"))
        summary = base.groupBy(*seg_cols).agg(*aggs)
    elif segments is not None:
        summary = segments.select(*seg_cols)
    else:
        summary = base.select(*seg_cols).distinct()
    for name, fold in folds.items():
        if fold.kind != "last":
            continue
        # Only rows carrying a value are summarised; max_by over structs is a
        # sort-based aggregate, so the (usually much larger) rest never gets sorted for it.
        v = F.col(vals[name])
        latest = (
            base.where(v.isNotNull())
            .groupBy(*seg_cols)
            .agg(F.max_by(v, F.col("__ord")).alias(f"__s_{name}"))
        )
        summary = _join_null_safe(summary, latest, seg_cols)

    before = Window.partitionBy(*keys).orderBy(*segs).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, fold in folds.items():
        s = F.col(f"__s_{name}")
        if fold.kind in ("sum", "count"):
            c = F.sum(s).over(before)
        elif fold.kind == "max":
            c = F.max(s).over(before)
        elif fold.kind == "min":
            c = F.min(s).over(before)
        else:
            c = F.last(s, ignorenulls=True).over(before)
        carry_cols.append(c.alias(f"__c_{name}"))
    carry = summary.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[F.col(s).alias(f"__k_{s}") for s in segs],
        *carry_cols,
    )
    cond = [base[k].eqNullSafe(carry[f"__k_{k}"]) for k in keys + segs]
    joined = base.join(carry, cond, "inner").drop(*[f"__k_{k}" for k in keys + segs])

    within = Window.partitionBy(*keys, *segs).orderBy(*order_cols)
    out = {}
    for name, fold in folds.items():
        frame = within.rowsBetween(Window.unboundedPreceding, 0 if fold.inclusive else -1)
        v = F.col(vals[name])
        c = F.col(f"__c_{name}")
        if fold.kind == "sum":
            p = F.sum(v).over(frame)
            out[name] = F.when(c.isNull() & p.isNull(), F.lit(None)).otherwise(
                F.coalesce(c, F.lit(0)) + F.coalesce(p, F.lit(0))
            )
        elif fold.kind == "count":
            out[name] = F.coalesce(c, F.lit(0)) + F.count(v).over(frame)
        elif fold.kind == "max":
            out[name] = F.greatest(c, F.max(v).over(frame))
        elif fold.kind == "min":
            out[name] = F.least(c, F.min(v).over(frame))
        else:
            out[name] = F.coalesce(F.last(v, ignorenulls=True).over(frame), c)
    result = joined.withColumns(out)
    helper = segs + list(vals.values()) + [f"__c_{n}" for n in folds]
    if "__ord" in result.columns:
        helper.append("__ord")
    return result.drop(*helper)


SEGMENT_ROWS = 4_000_000


def adaptive_time_segments(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    seconds: int,
    max_rows: int = SEGMENT_ROWS,
) -> tuple[DataFrame, list[Column], DataFrame]:
    """Time segments that stay small even for a very hot key.

    Rows fall into epoch-aligned buckets of ``seconds``.  A (key, bucket) with
    more than ``max_rows`` rows is cut further into ``ceil(rows / max_rows)``
    equal time slices.  Returns ``df`` with the helper columns, the two
    segment columns (bucket, slice) for :func:`prefix_fold`, both
    non-decreasing in time within a key, and the table of all (key, bucket,
    slice) segments in the form :func:`prefix_fold` accepts.

    Counting rows per (key, bucket) is one hash aggregation, which also yields
    the segment table.  Each hot pair holds more than ``max_rows`` rows, so
    there are at most ``rows / max_rows`` of them (250,000 for a trillion rows
    at the default): a bounded list, broadcast.
    """
    keys = list(keys)
    width = seconds * 1_000_000
    bucketed = df.withColumn("__tb", time_segment(ts, seconds))
    counts = bucketed.groupBy(*keys, "__tb").agg(F.count(F.lit(1)).alias("__n"))
    slices = F.ceil(F.col("__n") / F.lit(max_rows)).cast("long")
    hot = counts.where(F.col("__n") > max_rows).select(*keys, "__tb", slices.alias("__slices"))
    marked = bucketed.join(F.broadcast(hot), [*keys, "__tb"], "left")
    into = F.unix_micros(F.col(ts)) - F.col("__tb") * F.lit(width)
    slice_no = F.when(F.col("__slices").isNull(), F.lit(0).cast("long")).otherwise(
        F.floor(into * F.col("__slices") / F.lit(width)).cast("long")
    )
    marked = marked.withColumn("__ts_slice", slice_no).drop("__slices")
    every = counts.select(
        *keys,
        F.col("__tb").alias("__seg0"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(slices, F.lit(1).cast("long")) - 1)).alias("__seg1"),
    )
    return marked, [F.col("__tb"), F.col("__ts_slice")], every
