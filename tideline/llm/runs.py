"""Rows that share a key, found in one streaming pass over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def shared_runs(df: DataFrame, key: str, item: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs with at least two different ``item`` values, once each.

    Adds ``first``, the smallest item of the key, and ``previous``, the next smaller
    item (null for the smallest).  Spark sorts the partitions, spilling where it must,
    and this reads them batch by batch, so a key of any length needs no more memory
    than one batch.  All columns must be non-null longs.
    """
    names = df.columns
    k, v = names.index(key), names.index(item)
    schema = T.StructType([T.StructField(x, T.LongType()) for x in [*names, "first", "previous"]])

    def found(cols, first, previous, known, keep) -> pa.RecordBatch:
        arrays = [pa.array(c[keep]) for c in (*cols, first)] + [pa.array(previous[keep], mask=~known[keep])]
        return pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: whether it is shared depends on the next one
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held:
                cols = [np.concatenate([h, c]) for h, c in zip(held[0], cols, strict=True)]
            new = np.ones(len(cols[k]), bool)
            new[1:] = cols[k][1:] != cols[k][:-1]
            once = new.copy()
            once[1:] |= cols[v][1:] != cols[v][:-1]
            cols, new = [c[once] for c in cols], new[once]
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            first, previous, known = cols[v][at], np.roll(cols[v], 1), ~new
            if held:
                first[at == 0], previous[0], known[0] = held[1], held[2], held[3]
            shared = known.copy()
            shared[:-1] |= ~new[1:]
            shared[-1] = False
            yield found(cols, first, previous, known, shared)
            held = [c[-1:] for c in cols], first[-1], previous[-1], known[-1]
        if held and held[3]:
            yield found(held[0], np.array([held[1]]), np.array([held[2]]), np.array([True]), np.array([True]))

    return df.repartition(key).sortWithinPartitions(key, item).mapInArrow(scan, schema)
