"""Exact top-k search by inner product over integer vectors.

Vectors count as sparse rows of weighted terms.  A block of candidates keeps, for every
term, the postings of the vectors that have it.  A query walks its own terms, adds each
one's weighted postings into a dense array of scores, and picks the best by partition
selection.  Blocks of queries meet every block of candidates once; the few best of each
block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.session import read_table

SCALE = 256
AT_ONCE = 16  # queries whose score arrays are filled together
LONG = (1 << 63) - 1
BLOCK = "block long, ids binary, width int, vectors binary"


def _blocks(scale: int):
    """Pack the usable vectors of every batch, as numbers rounded down after scaling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pc.and_(batch.column(1).is_valid(), batch.column(2).is_valid()))
            vectors = rows.column(2)
            sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
            values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
            owner = np.repeat(np.arange(len(sizes)), sizes)
            good = np.bincount(owner[~np.isfinite(values)], minlength=len(sizes)) == 0
            if not good.any():
                continue
            width = int(sizes[good].max())
            dense = np.zeros((len(sizes), width))
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = good[owner]
            dense[owner[kept], place[kept]] = np.floor(values[kept] * scale)
            ids = np.stack([rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])[:, good].astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([int(ids[0, 0])]), pa.array([ids.tobytes()], pa.binary()), pa.array([width], pa.int32()), pa.array([dense[good].astype("<f8").tobytes()], pa.binary())], names=["block", "ids", "width", "vectors"])

    return run


def _unpacked(ids: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8").reshape(2, -1)
    return ids, np.frombuffer(vectors, "<f8").reshape(ids.shape[1], width)


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products of some queries at a time with all candidates, term by term."""
    width = min(queries.shape[1], candidates.shape[1])
    most = float((np.abs(queries[:, :width]).max(0, initial=0) * np.abs(candidates[:, :width]).max(0, initial=0)).sum())
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object  # whole numbers stay exact
    exact = (lambda x: x.astype(kind)) if kind is not object else np.vectorize(int, otypes=[object])
    postings = []
    for term in range(width):
        holders = np.flatnonzero(candidates[:, term])
        everyone = 2 * len(holders) > len(candidates)
        postings.append((None if everyone else holders, exact(candidates[:, term] if everyone else candidates[holders, term]) if len(holders) else None))
    for a in range(0, len(queries), AT_ONCE):
        some = exact(queries[a : a + AT_ONCE])
        scores = np.zeros((len(some), len(candidates)), kind)
        for term, (holders, weights) in enumerate(postings):
            if weights is None or not some[:, term].any():
                continue
            if holders is None:
                scores += some[:, term, None] * weights
            else:
                scores[:, holders] += some[:, term, None] * weights
        yield scores


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (q_rows, q_ids), queries = _unpacked(row["q_ids"], row["q_width"], row["q_vectors"])
                (rows, ids), candidates = _unpacked(row["ids"], row["width"], row["vectors"])
                out, q = [], 0
                for scores in accumulate(queries, candidates):
                    for s in scores:
                        own = rows == q_rows[q]
                        others = np.flatnonzero(~own)
                        if len(others):
                            s = s[others]
                            if s.dtype == object:
                                s = np.array([max(-LONG, min(LONG, x)) for x in s], object)
                            least = np.partition(s, -k)[-k] if len(s) > k else s.min()
                            top = np.flatnonzero(s >= least)
                            best = sorted(top.tolist(), key=lambda i: (-s[i], ids[others[i]], rows[others[i]]))[:k]
                            out += [(int(q_rows[q]), int(q_ids[q]), int(ids[others[i]]), int(rows[others[i]]), int(s[i])) for i in best]
                        q += 1
                columns = zip(*out, strict=True) if out else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "query_id", "vec_id", "row", "score"])

    return run


def _chosen(every: int):
    """The queries of each block: the vectors whose id is divisible by ``every``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _unpacked(row["ids"], row["width"], row["vectors"])
                asked = ids[1] % every == 0
                if asked.any():
                    yield pa.RecordBatch.from_arrays([pa.array([ids[:, asked].tobytes()], pa.binary()), pa.array([row["width"]], pa.int32()), pa.array([vectors[asked].tobytes()], pa.binary())], names=["q_ids", "q_width", "q_vectors"])

    return run


def top_matches(vectors: DataFrame, k: int = 5, every: int = 50, id_: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the highest inner product.

    Components count as ``floor(scale * x)`` and products are summed exactly; scores outside
    the range of a long are held at its ends.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go by smaller id.  Vectors that are null, have a null id or hold a null
    or non-finite component take no part; shorter ones count as ending in zeros.  A repeated
    id is a vector of its own.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_).cast("long").alias("id"), F.col(vector).alias("vector"))
    blocks = stored(rows.mapInArrow(_blocks(scale), BLOCK), "vector-blocks")
    # Every block of queries is sent to every block of candidates: queries x all rows, each pair once.
    names = blocks.agg(F.collect_list("block")).first()[0]
    asked = blocks.mapInArrow(_chosen(every), "q_ids binary, q_width int, q_vectors binary")
    pairs = asked.withColumn("block", F.explode(F.array(*map(F.lit, names)).cast("array<long>"))).join(blocks, "block")
    found = pairs.mapInArrow(_search(k), "query long, query_id long, vec_id long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest others of every fiftieth vector of ``embeddings``."""
    return top_matches(read_table(spark, base, "embeddings"))
