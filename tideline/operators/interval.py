"""Interval joins: same-key pairs of two streams whose times are close.

Two rows match when their keys are equal and their times differ by at most
``seconds`` either way, bounds inclusive.  Besides the key, the equi-join
also uses a time bucket of width ``seconds``: the left side is repeated into
its own and the two neighbouring buckets, the right side keeps its own.
Every matching pair then meets in exactly one bucket, and a busy key is
spread over as many join partitions as it has active buckets instead of
landing in one task.  Unmatched rows of either side are found with anti
joins on row identities, which gives full-outer semantics without a
full-outer sort-merge join (whose skew Spark cannot split).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import shared_dir


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    seconds: int,
    how: str = "inner",
    left_id: Sequence[str] = (),
    right_id: Sequence[str] = (),
) -> DataFrame:
    """Join rows of equal ``on`` keys with ``|left_ts - right_ts| <= seconds``.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``.  For the outer
    forms ``left_id``/``right_id`` name columns that identify a row of that
    side.  Left and right columns other than ``on`` must have distinct names.
    """
    on = list(on)
    lb = left.where(F.col(left_ts).isNotNull()).withColumn(
        "__b", F.explode(F.sequence(_bucket(left_ts, seconds) - 1, _bucket(left_ts, seconds) + 1))
    )
    rb = right.where(F.col(right_ts).isNotNull()).withColumn("__b", _bucket(right_ts, seconds))
    rb = rb.select(*[F.col(k).alias(f"__r_{k}") for k in on], *[c for c in rb.columns if c not in on])
    cond = [lb[k] == rb[f"__r_{k}"] for k in on] + [lb["__b"] == rb["__b"]]
    diff = F.abs(F.unix_micros(lb[left_ts]) - F.unix_micros(rb[right_ts]))
    pairs = lb.join(rb, cond + [diff <= seconds * 1_000_000], "inner")
    pairs = pairs.select(
        *[lb[c] for c in left.columns],
        *[rb[c] for c in right.columns if c not in on],
    )
    if how == "inner":
        return pairs
    # The pairs feed three outputs (themselves and two anti joins): compute them
    # once and keep them in the shared checkpoint folder.
    shared_dir(pairs.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    parts = [pairs]
    if how in ("left", "full"):
        matched = pairs.select(*left_id).distinct()
        parts.append(left.join(matched, list(left_id), "left_anti"))
    if how in ("right", "full"):
        matched = pairs.select(*right_id).distinct()
        parts.append(right.join(matched, list(right_id), "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
