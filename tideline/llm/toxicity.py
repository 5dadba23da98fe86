"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram is weighted by its naive Bayes log-count ratio, how much more often it
occurs in toxic than in other texts, before a logistic regression is fitted; this
keeps neutral n-grams quiet and learns rare insults from few examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import characters, grams, text_slices
from tideline.llm.samples import id_remainder, training_texts
from tideline.session import read_table

SIZES = (3, 4, 5)
BITS = 18
FEATURES = 600  # n-grams with the clearest ratios that the regression uses
LEAST_TEXTS = 8  # an n-gram in fewer training texts says nothing yet
SAMPLE = 10_000  # most training texts for each label
SLICE = 1 << 19  # bytes of text handled at once; the n-grams of a text take many times its size


@dataclass
class Toxicity:
    """Weights of the chosen n-grams by hashed cell, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        text, cell = present(data, offsets, self.weights != 0)
        total = np.bincount(text, self.weights[cell], len(offsets) - 1) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def present(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, cell) pairs of the n-grams whose cell is wanted."""
    codes, starts = characters(data, offsets)
    found = []
    for size in SIZES:
        cell, text = grams(codes, starts, size, BITS)
        kept = wanted[cell]
        found.append(np.unique((text[kept] << BITS) | cell[kept]))  # one size at a time, to hold fewer at once
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other texts with each n-gram, summed over the task."""
    hits, every = np.zeros((2, 1 << BITS), np.int64), np.ones(1 << BITS, bool)
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text", SLICE):
            text, cell = present(data, offsets, every)
            toxic = rows.column(1).to_numpy(zero_copy_only=False)[text]
            hits[0] += np.bincount(cell[toxic == 0], minlength=1 << BITS)
            hits[1] += np.bincount(cell[toxic == 1], minlength=1 << BITS)
    used = np.flatnonzero(hits.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(hits[0][used]), pa.array(hits[1][used])], names=["cell", "clean", "toxic"])


def fit(texts: DataFrame) -> Toxicity:
    """Fit on a bounded table of ``text`` and ``toxic`` (0 or 1)."""
    size = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:  # nothing to tell apart
        return Toxicity(np.zeros(1 << BITS), 30.0 if size.get(1) else -30.0)
    counts = texts.mapInArrow(_count, "cell long, clean long, toxic long").groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.where(f"clean + toxic >= {LEAST_TEXTS}").toPandas()
    p, q = (counts.toxic + 1) / (size[1] + 2), (counts.clean + 1) / (size[0] + 2)
    ratio = np.log(p / q)
    clear = np.abs(ratio) / np.sqrt(1 / (counts.toxic + 1) + 1 / (counts.clean + 1))  # in standard errors
    best = np.argsort(-clear.to_numpy(), kind="stable")[:FEATURES]
    cells, scale = counts.cell.to_numpy()[best], ratio.to_numpy()[best]
    column = np.full(1 << BITS, -1)
    column[cells] = np.arange(len(cells))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text", SLICE):
                text, cell = present(data, offsets, column >= 0)
                split = np.searchsorted(text, np.arange(len(offsets)))
                packed = column[cell].astype("<i2")
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array([packed[a:b].tobytes() for a, b in zip(split[:-1], split[1:], strict=True)], pa.binary())], names=["toxic", "features"])

    sample = texts.mapInArrow(rows, "toxic int, features binary").toPandas()
    x = np.zeros((len(sample), len(cells) + 1), np.float32)
    x[:, -1] = 1
    for i, f in enumerate(sample.features):
        x[i, np.frombuffer(f, "<i2")] = 1
    x[:, :-1] *= scale.astype(np.float32)
    # The sample holds equal numbers of both labels where it can: weigh texts alike, so that 0.5 parts them evenly.
    weights = logistic_regression(x, sample.toxic.to_numpy(np.float32))
    table = np.zeros(1 << BITS)
    table[cells] = weights[:-1] * scale
    return Toxicity(table, float(weights[-1]))


def logistic_regression(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights by Newton's method; the last column of ``x`` is constant and isn't penalised."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve.astype(np.float64), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def score_texts(docs: DataFrame, model, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id_`` and ``score`` for every whole text; null texts are scored as empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text, SLICE):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.scores(data, offsets), pa.float64())], names=[id_, "score"])

    docs = docs.select(id_, text)
    return docs.mapInArrow(run, f"`{id_}` {docs.schema[id_].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Toxicity, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``most``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE):
                yield rows.filter(pa.array(model.scores(data, offsets) < most))

    return docs.mapInArrow(run, docs.schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Toxicity:
    """Fit on about ``most`` labelled texts for each label.  Ids whose CRC-32 is divisible by
    five stay out, for tests."""
    known = labels.where("toxic in (0, 1)").where(id_remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return fit(training_texts(docs, known, "toxic", most))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from ``labels``."""
    docs = read_table(spark, base, "documents")
    scores = score_texts(docs, fit_on_labels(docs, read_table(spark, base, "labels")))
    held = id_remainder(F.col("doc_id"), 5) == 0
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
