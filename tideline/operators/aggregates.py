"""Custom ordered aggregates per key, split so that no key is one task.

A caller describes the aggregate with two pandas functions:

* ``fold(rows) -> partial``: fold the rows of one key segment (given in
  order) into a one-row partial result;
* ``merge(partials) -> result``: combine a key's partials (given in segment
  order) into the final one-row result.

The rows of each (key, segment) are folded by ``applyInPandas``; the small
per-key lists of partials are then merged by a second ``applyInPandas``.
Any ordered fold whose state can be combined this way (counts, sums,
extremes, latest values, bounded top-k) runs without sending a hot key's
rows to a single task.
"""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame


def custom_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: str,
    result_schema: str,
) -> DataFrame:
    """Aggregate each key's rows in ``order`` with ``fold`` per segment and ``merge`` across segments.

    ``partial_schema`` lists the partial's columns (without keys);
    ``result_schema`` the result's columns (without keys).
    """
    keys, order = list(keys), list(order)

    def fold_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        part = fold(pdf.sort_values(order, kind="stable"))
        for k in keys + ["__seg"]:
            part[k] = pdf[k].iloc[0]
        return part

    seg_schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields] + ["__seg bigint", partial_schema]
    )
    partials = df.withColumn("__seg", segment.cast("long")).groupBy(*keys, "__seg").applyInPandas(fold_segment, seg_schema)

    def merge_key(pdf: pd.DataFrame) -> pd.DataFrame:
        out = merge(pdf.sort_values("__seg", kind="stable").drop(columns=keys + ["__seg"]))
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out

    key_schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields] + [result_schema])
    return partials.groupBy(*keys).applyInPandas(merge_key, key_schema)
