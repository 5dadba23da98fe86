"""Quality scores by attention over a document's passages.

Only whole documents are labelled, but bad text often fills just a part of one.
Every passage is encoded on its own; a gated attention network, trained with the
encoder from the document labels alone, learns which passages decide, and the
weighted mean of the passage codes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import text_slices, words
from tideline.llm.samples import id_remainder, training_texts
from tideline.llm.toxicity import score_texts
from tideline.session import read_table

PASSAGE_BYTES = 800
SHAPE = 4  # figures on word repetition and length beside the byte frequencies
CODE, GATE = 24, 12  # width of a passage's code and of the attention network
SAMPLE = 6_000  # most training texts for each label
EPOCHS, BATCH, RATE = 25, 64, 0.01


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages and the index of each text's first one.

    A text is cut into equal parts of at most ``PASSAGE_BYTES``; an empty text is one
    empty passage.
    """
    sizes = np.diff(offsets)
    parts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(parts)])
    text = np.repeat(np.arange(len(sizes)), parts)
    cuts = np.append(offsets[text] + (np.arange(first[-1]) - first[text]) * sizes[text] // parts[text], offsets[-1])
    owner = np.repeat(np.arange(first[-1]), np.diff(cuts))
    freq = np.bincount((owner << 8) | data, minlength=first[-1] << 8).reshape(-1, 256).astype(np.float32)
    n = np.maximum(freq.sum(1, keepdims=True), 1)
    hashes, begin, end, _ = words(data, offsets)
    at = np.searchsorted(cuts[1:], begin, "right")
    many = np.bincount(at, minlength=first[-1])
    distinct = np.bincount((np.unique((at.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))) >> np.uint64(32)).astype(np.int64), minlength=first[-1])
    length = np.bincount(at, end - begin, minlength=first[-1])
    shape = np.stack([distinct / np.maximum(many, 1), length / np.maximum(many, 1) / 10, np.log1p(many) / 5, n[:, 0] / PASSAGE_BYTES], 1)
    return np.concatenate([np.sqrt(freq / n) * 2, shape.astype(np.float32)], 1), first


@dataclass
class Quality:
    """Weights of the encoder, the gated attention and the output layer."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        s = (t * g) @ w["attend"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, first[:-1]), np.diff(first)))
        a = e / np.repeat(np.add.reduceat(e, first[:-1]), np.diff(first))
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return self.forward(*passages(data, offsets))[-1].astype(np.float64)

    def slopes(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w = self.weights
        h, t, g, a, z, p = self.forward(x, first)
        d = (p - y) / len(y)
        dz = np.repeat(d[:, None] * w["out"], np.diff(first), axis=0)
        da = (dz * h).sum(1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, first[:-1]), np.diff(first)))
        dt, dg = ds[:, None] * w["attend"] * g * (1 - t * t), ds[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "shift": dh.sum(0), "look": h.T @ dt, "gate": h.T @ dg, "attend": (t * g).T @ ds, "out": z.T @ d, "bias": d.sum()}


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            x, first = passages(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array([x[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], names=["quality", "passages"])


def fit(texts: DataFrame, seed: int = 1) -> Quality:
    """Fit on a bounded table of ``text`` and ``quality`` (0 or 1) by Adam.  Without any text all scores are 0.5."""
    rng, width = np.random.default_rng(seed), 256 + SHAPE
    shapes = {"encode": (width, CODE), "shift": (CODE,), "look": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "out": (CODE,), "bias": ()}
    model = Quality({k: (rng.normal(size=s) / np.sqrt(s[0] if s else 1) * (k not in ("shift", "bias"))).astype(np.float32) for k, s in shapes.items()})
    sample = texts.mapInArrow(_passage_rows, "quality int, passages binary").toPandas()
    y = sample.quality.to_numpy(np.float32)
    bags = [np.frombuffer(b, np.float16).reshape(-1, width) for b in sample.passages]
    mean, spread = {k: np.zeros_like(v) for k, v in model.weights.items()}, {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    if not len(y):
        model.weights = mean
    for epoch in range(EPOCHS if len(y) else 0):
        order = rng.permutation(len(y))
        for i in range(0, len(y), BATCH):
            some, step = order[i : i + BATCH], step + 1
            first = np.concatenate([[0], np.cumsum([len(bags[j]) for j in some])])
            slopes = model.slopes(np.concatenate([bags[j] for j in some]).astype(np.float32), first, y[some])
            rate = RATE * (1 - epoch / EPOCHS)
            for k, v in slopes.items():
                v = v + 1e-4 * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * v
                spread[k] = 0.999 * spread[k] + 0.001 * v * v
                model.weights[k] = (model.weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Quality:
    """Fit on about ``most`` labelled texts for each label.  Ids whose CRC-32 is divisible by
    five stay out, for tests."""
    known = labels.where("quality in (0, 1)").where(id_remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").cast("int").alias("quality"))
    return fit(training_texts(docs, known, "quality", most))


def document_quality(spark: SparkSession, base: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from ``labels``; ``predicted`` is 1 from ``least`` on."""
    docs = read_table(spark, base, "documents")
    scores = score_texts(docs, fit_on_labels(docs, read_table(spark, base, "labels")))
    held = id_remainder(F.col("doc_id"), 5) == 0
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
