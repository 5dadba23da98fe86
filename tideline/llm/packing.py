"""Packing of token sequences by a grouping genetic algorithm.

Documents are cut into pieces that fit a sequence, and pieces are packed into as few
sequences as possible.  The pieces are dealt into groups of bounded size.  On each
group several islands evolve packings of their own: a crossover puts well-filled
sequences of one parent whole into the other, drops the other's sequences that hold
the same pieces, and places the pieces set free by best fit.  After each epoch every
island passes its best packing on to the next one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import text_slices
from tideline.llm.bpe import vocabulary
from tideline.llm.storage import stored
from tideline.session import read_table

CAPACITY = 2048
GROUP = 20_000  # pieces packed together, on average
ISLANDS, EPOCHS = 2, 2
PACKINGS, CHILDREN = 3, 6  # packings that an island keeps, and new ones in each epoch
INJECTED = 0.1  # share of a parent's sequences that a crossover hands on whole
STATE = "group long, island int, lengths binary, places binary"


def token_pieces(docs: DataFrame, vocabulary_file: str, end_id: int = 0, capacity: int = CAPACITY, id_: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each, and cut those longer than ``capacity``.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length`` and ``ids_crc32``, the CRC-32 of its ids as little-endian 32-bit
    integers.  Null texts count as empty and hold ``end_id`` alone.  With ``with_ids`` the ids
    themselves follow as ``ids``, packed in the same way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(vocabulary_file)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                raw = data.tobytes()
                ids, starts = pairs.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                packed = np.insert(ids.astype("<u4"), starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                pieces = -(-np.diff(starts) // capacity)
                row = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = piece * capacity
                length = np.minimum(np.diff(starts)[row] - begin, capacity)
                at = starts[row] + begin
                cut = [packed[a : a + n] for a, n in zip(at, length, strict=True)]
                columns = [rows.column(0).take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), begin, length)), pa.array([zlib.crc32(c) for c in cut], pa.int64())]
                if with_ids:
                    columns.append(pa.array([c.tobytes() for c in cut], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    docs = docs.select(id_, text)
    schema = f"doc_id {docs.schema[id_].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, pieces: np.ndarray, places: np.ndarray, room: np.ndarray, used: int) -> int:
    """Put each of ``pieces``, in their order, into the fullest sequence with room for it.

    ``places`` (sequence of each piece) and ``room`` (space left in each) are updated; new
    sequences are numbered from ``used`` on.  Returns how many numbers are in use.
    """
    by_room: list[list[int]] = [[] for _ in range(int(room.max(initial=0)) + CAPACITY + 1)]
    mask = 0  # bit r is set while some sequence has room r
    for b in np.flatnonzero(room[:used] > 0).tolist():
        by_room[room[b]].append(b)
        mask |= 1 << int(room[b])
    capacity = len(room) and int(room[-1])
    for p, n in zip(pieces.tolist(), lengths[pieces].tolist(), strict=True):
        fitting = mask >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                mask ^= 1 << r
        else:
            r, b, used = capacity, used, used + 1
        places[p], room[b] = b, r - n
        if r > n:
            by_room[r - n].append(b)
            mask |= 1 << (r - n)
    return used


def pack(lengths: np.ndarray, order: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece when all are placed by best fit in ``order``."""
    places, room = np.zeros(len(lengths), np.int64), np.full(len(lengths) + 1, capacity)
    best_fit(lengths, order, places, room, 0)
    return places


def crossover(lengths: np.ndarray, mother: np.ndarray, father: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with some of the father's fullest sequences and what fits them of the mother's."""
    fill = np.bincount(father, lengths)
    full = np.flatnonzero(fill >= np.quantile(fill, 0.5))
    handed = np.zeros(len(fill), bool)
    handed[rng.choice(full, max(1, int(len(fill) * INJECTED)), replace=len(full) < len(fill) * INJECTED)] = True
    injected = handed[father]
    broken = np.zeros(mother.max() + 1, bool)
    broken[mother[injected]] = True
    free = np.flatnonzero(broken[mother] & ~injected)
    # The injected sequences get numbers above the mother's, then all are numbered anew.
    places = np.where(injected, father + len(broken), mother)
    places[free] = -1
    kept, numbered = np.unique(places[places >= 0], return_inverse=True)
    places[places >= 0] = numbered
    room = np.full(len(lengths) + 1, capacity)
    room[: len(kept)] -= np.bincount(numbered, lengths[places >= 0], len(kept)).astype(np.int64)
    best_fit(lengths, free[np.argsort(-lengths[free], kind="stable")], places, room, len(kept))
    return places


def fitness(lengths: np.ndarray, places: np.ndarray) -> tuple[int, float]:
    """Fewest sequences first; then those whose fill is most uneven, as they leave larger gaps to use."""
    fill = np.bincount(places, lengths)
    return int((fill > 0).sum()), -float((fill**2).sum())


def _evolve(capacity: int, islands: int, last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.frombuffer(rows.lengths[0], "<i4").astype(np.int64)
        rng = np.random.default_rng([abs(int(k)) for k in key])
        packings = [np.frombuffer(p, "<i4").astype(np.int64) for p in rows.places if p is not None]
        fewest = -(-int(lengths.sum()) // capacity)
        while len(packings) < PACKINGS:  # longest first, and slightly shuffled forms of that
            blur = rng.uniform(0, 0.2, len(lengths)) * bool(packings or key[1])
            packings.append(pack(lengths, np.argsort(-lengths * (1 - blur), kind="stable"), capacity))
        scored = sorted(((fitness(lengths, p), i, p) for i, p in enumerate(packings)), key=lambda x: x[:2])
        for child in range(CHILDREN):
            if scored[0][0][0] == fewest:
                break  # no packing can use fewer sequences
            a, b = rng.choice(len(scored), 2, replace=False)
            new = crossover(lengths, scored[min(a, b)][2], scored[max(a, b)][2], capacity, rng)
            scored = sorted([*scored, (fitness(lengths, new), len(packings) + child, new)], key=lambda x: x[:2])[:PACKINGS]
        kept = [p.astype("<i4").tobytes() for _, _, p in scored[: 1 if last else PACKINGS]]
        out = [(key[0], key[1], rows.lengths[0], p) for p in kept]
        if not last and islands > 1:
            out.append((key[0], (key[1] + 1) % islands, rows.lengths[0], kept[0]))
        return pd.DataFrame(out, columns=["group", "island", "lengths", "places"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.array(x, "<i4").tobytes() for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.binary())], names=["group", "lengths"])


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Pack pieces into as few sequences of at most ``capacity`` tokens as the search finds.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``.  Returns its columns,
    ``sequence_id`` and ``offset``, the piece's place in its sequence; a sequence has no gaps.
    """
    names = pieces.columns
    groups = max(1, -(-pieces.count() // group))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    held = stored(dealt.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("length", *[c for c in names if c != "length"])), asc=False).alias("pieces")), "packing-groups")
    state = held.select("group", F.col("pieces.length").alias("lengths")).mapInArrow(_groups, "group long, lengths binary")
    state = state.select("group", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths", F.lit(None).cast("binary").alias("places"))
    for epoch in range(epochs):
        state = stored(state.groupBy("group", "island").applyInPandas(_evolve(capacity, islands, epoch == epochs - 1), STATE), "packing-islands")

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.frombuffer(rows.lengths[0], "<i4").astype(np.int64)
        places = min((np.frombuffer(p, "<i4").astype(np.int64) for p in rows.places), key=lambda p: fitness(lengths, p))
        order = np.argsort(places, kind="stable")
        ends = np.cumsum(lengths[order])
        new = np.diff(places[order], prepend=-1) != 0
        before = np.maximum.accumulate(np.where(new, ends - lengths[order], 0))
        offset = np.zeros(len(places), np.int64)
        offset[order] = ends - lengths[order] - before
        return pd.DataFrame({"group": [key[0]], "places": [places], "offsets": [offset]})

    best = state.groupBy("group").applyInPandas(choose, "group long, places array<long>, offsets array<long>")
    rows = held.join(best, "group").select("group", F.explode(F.arrays_zip("pieces", "places", "offsets")).alias("x"))
    return rows.select(*[F.col("x.pieces")[c].alias(c) for c in names], (F.col("group") * F.lit(1 << 32) + F.col("x.places")).alias("sequence_id"), F.col("x.offsets").alias("offset"))


def pack_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Tokenise and pack the texts of ``docs``; each piece comes with its token ids.

    Only lengths take part in the search.  The ids join their places at the end, by the
    number that each piece got when it was stored.
    """
    pieces = stored(token_pieces(docs, vocabulary_file, with_ids=True).withColumn("number", F.monotonically_increasing_id()), "packing-tokens")
    placed = pack_pieces(pieces.select("number", "length")).drop("length")
    return pieces.join(placed, "number").drop("number")


def training_sequences(spark: SparkSession, base: str, vocabulary_file: str | None = None) -> DataFrame:
    """Pack all ``documents`` into training sequences of up to 2,048 tokens."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stored(token_pieces(read_table(spark, base, "documents"), file), "packing-pieces"))
