"""Language of a text, by the nearest of several centroids per language.

A text is its characters' 1- to 3-grams, weighted by frequency and rarity (TF-IDF) and
scaled to length one.  Each language has a few centroids, found by spherical k-means,
since one language may hold prose, tables and shouting that look unlike each
other.  The nearest centroid by cosine names the language; a text much further
from it than that centroid's own training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import characters, grams, text_slices
from tideline.llm.samples import id_remainder, training_texts
from tideline.session import read_table

SIZES = (1, 2, 3)
BITS = 12
CENTROIDS = 4  # for each language
ROUNDS = 4  # of k-means
SAMPLE = 2_500  # most training texts for each language
SPREAD = 5.0  # standard deviations below a centroid's mean cosine at which a text is rejected
ROWS = 256  # texts whose dense vectors are built at once
LETTER = regex.compile(r"\p{L}")
# Code points that are no letters, of Latin, Greek and Cyrillic blocks.
OTHER = np.array([not chr(c).isalpha() for c in range(0x530)])


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters and text offsets with every run of other characters as one space, so
    that symbols, digits and layout say nothing about the language."""
    codes, starts = characters(data, offsets)
    other = (codes < len(OTHER)) & OTHER[np.minimum(codes, len(OTHER) - 1)]
    keep = ~other
    keep[1:] |= ~other[:-1]
    return np.where(other, np.uint32(32), codes)[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def term_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Dense n-gram counts of up to ``ROWS`` texts at a time, damped by a logarithm."""
    codes, starts = letters(data, offsets)
    for a in range(0, len(starts) - 1, ROWS):
        some = starts[a : a + ROWS + 1]
        counts = np.zeros((len(some) - 1) << BITS, np.int64)
        for size in SIZES:
            cell, text = grams(codes[some[0] : some[-1]], some - some[0], size, BITS)
            counts += np.bincount((text << BITS) | cell, minlength=len(counts))
        yield np.log1p(counts.reshape(-1, 1 << BITS).astype(np.float32))


@dataclass
class Languages:
    """Rarity weights, unit centroids with their language, and the least cosine each accepts."""

    rarity: np.ndarray
    names: list[str] = field(default_factory=list)
    centroids: np.ndarray = field(default_factory=lambda: np.zeros((0, 1 << BITS), np.float32))
    floors: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def cosines(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit vectors of some texts and their cosine with every centroid."""
        x = counts * self.rarity
        x /= np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)
        return x, x @ self.centroids.T


def _summed(texts: DataFrame, run) -> dict[tuple[str, int], np.ndarray]:
    """Sum the arrays that ``run`` makes for each (language, number) over all tasks.

    The result has one array for each centroid, whatever the number of texts.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                langs, a = np.array(rows.column(1).to_pylist(), object), 0
                for counts in term_counts(data, offsets):
                    for key, v in run(langs[a : a + len(counts)], counts):
                        sums[key] = sums.get(key, 0) + v
                    a += len(counts)
        keys = list(sums)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()), pa.array([sums[k].astype(np.float64).tolist() for k in keys], pa.list_(pa.float64()))], names=["lang", "part", "total"])

    total: dict[tuple[str, int], np.ndarray] = {}
    for r in texts.mapInArrow(task, "lang string, part long, total array<double>").toLocalIterator():
        total[r.lang, r.part] = total.get((r.lang, r.part), 0) + np.array(r.total)
    return total


def fit(texts: DataFrame) -> Languages:
    """Learn from a bounded table of ``text`` and ``lang``."""
    n_texts = texts.count()
    found = _summed(texts, lambda langs, counts: [(("", 0), (counts > 0).sum(0))])
    if not n_texts:
        return Languages(np.ones(1 << BITS, np.float32))
    model = Languages(np.log((n_texts + 1) / (found["", 0] + 0.5)).clip(0.01).astype(np.float32))

    def deal(langs, counts):  # the first round: texts go to parts by their share of frequent n-grams
        x, _ = model.cosines(counts)
        part = (np.abs(x[:, :64].sum(1) * 1e4).astype(np.int64)) % CENTROIDS
        return [((lang, int(p)), x[(langs == lang) & (part == p)].sum(0)) for lang in set(langs) for p in set(part[langs == lang])]

    def assign(langs, counts):
        x, cos = model.cosines(counts)
        out = []
        for lang in set(langs):
            own = np.array([i for i, n in enumerate(model.names) if n == lang])
            mine = langs == lang
            best = own[cos[np.ix_(mine, own)].argmax(1)]
            top = cos[mine, best]
            for c in set(best):
                near = top[best == c]
                out.append(((lang, int(c)), np.concatenate([x[mine][best == c].sum(0), [len(near), near.sum(), (near**2).sum()]])))
        return out

    sums = _summed(texts, deal)
    for _ in range(ROUNDS):
        keys = sorted(sums)
        model.names = [k[0] for k in keys]
        rows = np.array([sums[k][: 1 << BITS] for k in keys])
        model.centroids = (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        sums = _summed(texts, assign)
    floors = np.zeros(len(model.names))
    for (_, c), v in sums.items():
        n, s, s2 = v[-3:]
        floors[c] = s / n - SPREAD * np.sqrt(max(s2 / n - (s / n) ** 2, 0)) if n > 1 else 0
    model.floors = floors
    return model


def identify(docs: DataFrame, model: Languages, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Name the language of every whole text.

    Returns ``id_``, ``lang`` (the nearest centroid's language, or ``und`` for a text
    that is null or has no letter, or if nothing was learned), ``score`` (cosine, 0 to 1)
    and ``rejected`` (true if the text lies too far from that centroid, or has no language).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.names, "und"], object)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                if model.names:
                    cos = np.concatenate([model.cosines(c)[1] for c in term_counts(data, offsets)])
                else:
                    cos = np.zeros((len(offsets) - 1, 1), np.float32)
                best, raw = cos.argmax(1), data.tobytes()
                score = cos.max(1).astype(float).clip(0, 1)
                lettered = np.array([bool(model.names) and LETTER.search(raw[a:b].decode("utf-8", "replace")) is not None for a, b in zip(offsets[:-1], offsets[1:], strict=True)], bool)
                far = score < (model.floors[best] if model.names else 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(far | ~lettered)], names=[id_, "lang", "score", "rejected"]
                )

    docs = docs.select(id_, text)
    return docs.mapInArrow(run, f"`{id_}` {docs.schema[id_].dataType.simpleString()}, lang string, score double, rejected boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the documents whose language is known.

    Ids whose CRC-32 leaves the remainder 2 when divided by four stay out of training.
    """
    docs = read_table(spark, base, "documents")
    held = id_remainder(F.col("doc_id"), 4) == 2
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held).select("doc_id", "lang")
    found = identify(docs, fit(training_texts(docs, known, "lang", SAMPLE)))
    return found.select("doc_id", held.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")
