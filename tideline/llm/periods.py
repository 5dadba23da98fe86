"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words that repeats itself with some period at least three times
and that no word before or after it continues.  Runs are found by matching inside the
text: it is cut into blocks of 8, 16, 32, ... words, and every block looks for itself
in the neighbouring window, where a run that holds the block must repeat it.  A wavelet
tree over the suffix array gives a block's next occurrence after any place.  Three or
more occurrences in one window lie at equal distances, so their first and last edges
tell the possible periods, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import BASE, mixed, text_slices, words

LEAST = 24  # words in a run
TIMES = 3  # times that a run holds its period
BLOCK = 8  # words of the smallest blocks: every run holds one of them and its repeat


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, by doubling the length that is compared until no two are equal.

    Also returns, for the lengths 1, 2, 4, ..., how many suffixes start with a
    smaller stretch of that length than each one: equal numbers mean equal stretches.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, length = [rank], 1
    while not new.all():
        slots = np.flatnonzero(~(new & np.append(new[1:], True)))
        items = order[slots]
        behind = np.where(items + length < n, rank[np.minimum(items + length, n - 1)], -1)
        key = rank[items].astype(np.int64) * (n + 1) + behind + 1
        by_key = np.argsort(key)
        items, key = items[by_key], key[by_key]
        order[slots], new[slots] = items, np.diff(key, prepend=-1) != 0
        rank = rank.copy()
        rank[items] = slots[np.maximum.accumulate(np.where(new[slots], np.arange(len(slots)), 0))]
        ranks.append(rank)
        length *= 2
    return order, ranks


class WaveletTree:
    """Finds the next larger value within any part of an array, for many parts at once."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.zeros = []  # for every bit, highest first: values before each place in which it is 0
        for bit in reversed(range(self.size.bit_length())):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def _down(self, zeros: np.ndarray, one: np.ndarray, place: np.ndarray) -> np.ndarray:
        return np.where(one, zeros[-1] + place - zeros[place], zeros[place])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of ``values[low:high]`` that is ``least`` or more; the array's size if there is none."""
        a, b, before = low, high, np.zeros(len(low), np.int64)
        bits = range(len(self.zeros) - 1, -1, -1)
        for bit, zeros in zip(bits, self.zeros, strict=True):
            one = (least >> bit) & 1 == 1
            before += np.where(one, zeros[b] - zeros[a], 0)
            a, b = self._down(zeros, one, a), self._down(zeros, one, b)
        found = (before < high - low) & (least < self.size)
        a, b, before, value = low[found], high[found], before[found], np.zeros(found.sum(), np.int64)
        for bit, zeros in zip(bits, self.zeros, strict=True):
            below = zeros[b] - zeros[a]
            one = before >= below
            before -= np.where(one, below, 0)
            value |= one.astype(np.int64) << bit
            a, b = self._down(zeros, one, a), self._down(zeros, one, b)
        out = np.full(len(low), self.size)
        out[found] = value
        return out


def stretch(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the longest stretch around ``at`` in which words ``period`` apart are equal."""
    n = len(ranks[0])
    start, end = at.copy(), at.copy()
    for k in reversed(range(len(ranks))):
        rank, size = ranks[k], 1 << k
        more = end + period + size <= n
        more[more] = rank[end[more]] == rank[end[more] + period[more]]
        end += more * size
        more = start >= size
        more[more] = rank[start[more] - size] == rank[start[more] - size + period[more]]
        start -= more * size
    return start, end + period


def find_runs(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    ``longest`` bounds the length of a run.  For a period from B to 2B - 1 words (below 16 for the
    smallest blocks), a run of three periods holds a whole block of B words at a multiple of B,
    and the block's repeat one period before or after it.
    """
    order, ranks = suffix_array(symbols)
    tree, n = WaveletTree(order), len(symbols)
    found = []
    for k in range(BLOCK.bit_length() - 1, len(ranks)):
        size = 1 << k
        if size > BLOCK and TIMES * size > longest:
            break
        blocks = np.arange(0, n - size + 1, size)
        low = ranks[k][blocks].astype(np.int64)
        high = low + np.bincount(ranks[k], minlength=n)[low]
        again = high - low > 1
        blocks, low, high = blocks[again], low[again], high[again]
        windows = [(size, 2 * size), (1 - 2 * size, 1 - size)] + [(1, size), (1 - size, 0)] * (size == BLOCK)
        for nearest, beyond in windows:
            places, at = [], np.maximum(blocks + nearest, 0)
            for _ in range(3):
                at = tree.successor(low, high, at)
                at = np.where(at < blocks + beyond, at, n)
                places.append(at)
                at = at + 1
            for place in places[:2]:
                there = place < n
                found.append((np.minimum(blocks, place)[there], np.abs(place - blocks)[there]))
            many = places[2] < n  # the block itself repeats at this distance, here and there
            here, there = blocks[many], places[0][many]
            distance = (places[1] - places[0])[many]
            found.append((here, distance))
            for a, b in zip(stretch(ranks, here, distance), stretch(ranks, there, distance), strict=True):
                apart = a != b
                found.append((np.minimum(here, here + b - a)[apart], np.abs(b - a)[apart]))
    at, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((2, 0), np.int64)
    inside = (at >= 0) & (at + period < n)
    at, period = at[inside], period[inside]
    start, end = stretch(ranks, at, period)
    kept = end - start >= np.maximum(LEAST, TIMES * period)
    start, end, period = start[kept], end[kept], period[kept]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # A multiple of the smallest period makes the same stretch.
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def may_repeat(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds some ``BLOCK`` words twice, as every text with a run does."""
    hashes, _, _, starts = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(starts))
    n = max(len(hashes) - BLOCK + 1, 0)
    total = mixed(text[:n].astype(np.uint64))
    for i in range(BLOCK):
        total = total * BASE + hashes[i : n + i]
    whole = np.arange(n) + BLOCK <= starts[1:][text[:n]]
    total, text = total[whole], text[:n][whole]
    order = np.argsort(total)
    out = np.zeros(len(offsets) - 1, bool)
    out[text[order[1:][total[order[1:]] == total[order[:-1]]]]] = True
    return out


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs_of(texts: list[bytes], candidates: np.ndarray) -> tuple[pa.Array, list[bytes]]:
    """Runs of every text, and the texts without their repeated words; ``candidates`` are the texts that may have runs."""
    split = [t.split() for t in texts]
    symbols, size = [], np.zeros(len(texts), np.int64)
    used = 0
    for i in np.flatnonzero(candidates):  # equal words of different texts get different numbers
        numbers: dict[bytes, int] = {}
        symbols.append(np.array([numbers.setdefault(w, used + len(numbers)) for w in split[i]], np.int64))
        size[i], used = len(split[i]), used + len(numbers)
    ends = np.cumsum(size)
    start, length, period = find_runs(np.concatenate(symbols), int(size.max())) if symbols else np.zeros((3, 0), np.int64)
    text = np.searchsorted(ends, start, "right")
    change = np.zeros(int(size.sum()) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = np.cumsum(change) == 0
    for i in np.unique(text):
        split[i] = [w for w, k in zip(split[i], keep[ends[i] - size[i] : ends[i]].tolist(), strict=True) if k]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    fields = [pa.array(x, pa.int64()) for x in (start - (ends - size)[text], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUN)))
    return runs, [b" ".join(w) for w in split]


def repeated_runs(docs: DataFrame, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Find all runs of every whole text and cut each down to its first period.

    Returns ``id_``, ``runs`` (``start`` in words from 0, ``length`` and smallest ``period``, by start and
    then period) and ``collapsed``, the words outside the repeats joined by one space.  Words
    are what ASCII white space separates and compare by case.  Runs have at least 24
    words and three periods, and may overlap.  Null texts are empty and have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                runs, collapsed = _runs_of(texts, may_repeat(data, offsets))
                yield pa.RecordBatch.from_arrays([rows.column(0), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], names=[id_, "runs", "collapsed"])

    docs = docs.select(id_, text)
    return docs.mapInArrow(run, f"`{id_}` {docs.schema[id_].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text with its number of runs, the one with the most periods, and digests.

    The run named by ``start``, ``length`` and ``period`` has the greatest exact length / period (``exponent_milli``
    is a thousand times that, rounded down); ties go to the first, then the shortest period.  The digests stand
    for the list of runs and for the text without its repeats, so that two versions of a corpus can be compared.
    """
    found = repeated_runs(docs, id_, text)
    order = "l.length * r.period > r.length * l.period or (l.length * r.period = r.length * l.period and (l.start, l.period) < (r.start, r.period))"
    best = found.withColumn("best", F.expr(f"get(array_sort(runs, (l, r) -> case when {order} then -1 when l = r then 0 else 1 end), 0)"))
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return best.select(
        id_, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
