"""Running aggregates per key: balances after every record and moving averages.

Both are segmented like :mod:`tideline.operators.scan`, so a busy account or
a whole topic partition never has to be ordered inside one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.scan import offset_segment


def _avg_trunc(arr: Column) -> Column:
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)
    n = F.size(arr).cast("long")
    return F.when(n > 0, (F.signum(total) * F.floor(F.abs(total) / n)).cast("long"))


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    offset: str,
    value: Column,
    n: int,
    segment_size: int = 1 << 20,
) -> DataFrame:
    """Integer mean (truncated toward zero) of the last ``n`` non-null values
    of ``value`` in ``offset`` order, after every row of each key.

    A row whose value is null repeats the previous result; rows before the
    first non-null value get a null ``avg``.  Each key's offsets are cut
    into ranges of ``segment_size``; a range needs only the last ``n`` values
    of earlier ranges, found from a table of at most ``n`` rows per range.
    """
    keys = list(keys)
    seg = "__seg"
    rows = df.withColumns({seg: offset_segment(offset, segment_size), "__v": value})
    valid = rows.where(F.col("__v").isNotNull()).select(*keys, seg, offset, "__v")

    # Last n valid values of every range, then the last n values before each range.
    by_seg_desc = Window.partitionBy(*keys, seg).orderBy(F.col(offset).desc())
    tails = valid.withColumn("__r", F.row_number().over(by_seg_desc)).where(F.col("__r") <= n)
    along = Window.partitionBy(*keys).orderBy(seg, offset).rowsBetween(-(n - 1), 0)
    tails = tails.withColumn("__tail", F.collect_list("__v").over(along))
    tail_out = tails.where(F.col("__r") == 1).select(*keys, seg, "__tail")
    segs = rows.select(*keys, seg).distinct().join(tail_out, [*keys, seg], "left")
    before = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    carry = segs.select(*keys, seg, F.last("__tail", ignorenulls=True).over(before).alias("__carry"))

    within = Window.partitionBy(*keys, seg).orderBy(offset)
    recent = valid.withColumns(
        {
            "__recent": F.collect_list("__v").over(within.rowsBetween(-(n - 1), 0)),
            "__k": F.row_number().over(within),
        }
    )
    recent = recent.join(carry, [*keys, seg], "left")
    window_vals = F.when(
        (F.col("__k") < n) & F.col("__carry").isNotNull(), F.concat(F.col("__carry"), F.col("__recent"))
    ).otherwise(F.col("__recent"))
    last_n = F.slice(window_vals, F.greatest(F.size(window_vals) - n + 1, F.lit(1)), n)
    valid_avg = recent.select(*keys, offset, _avg_trunc(last_n).alias("__avg"))

    out = rows.join(valid_avg, [*keys, offset], "left").join(carry, [*keys, seg], "left")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    avg = F.coalesce(F.last("__avg", ignorenulls=True).over(upto), _avg_trunc(F.col("__carry")))
    return out.withColumn("avg", avg).drop(seg, "__v", "__avg", "__carry")
