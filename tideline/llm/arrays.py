"""Words and word shingles of many texts as flat numpy arrays.

Texts stay in one byte array; words are found and hashed with array operations
over all of them, so the cost per word is a few dozen nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # texts handled at once, as their arrays take many times their size; a longer text makes a slice of its own
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Lower-case forms of the first code points (Latin, Greek, Cyrillic), where they are one character.
FOLDED = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x530))], np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE), np.full(n, INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``size`` bytes of text.

    Yields the rows, the UTF-8 bytes of their texts and the offsets of each
    text (one more than rows).  Null texts are empty.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
        part = texts.slice(start, stop - start)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
        yield batch.slice(start, stop - start), data, offsets - offsets[0]
        start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of all texts: hash, first byte, end byte, and per text the
    index of its first word (one more than texts).  Words are runs of anything but
    ASCII white space; A-Z count as a-z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    inside = ~SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edges[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edges[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << int(len(data) - 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[end] - total[begin]) * down[begin]), begin, end, np.searchsorted(begin, offsets)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of each text's first one.

    ``size`` is at most five.  A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(starts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], per_text)
    left = np.repeat(starts[1:], per_text) - at
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = padded[at] * FACTORS[0]
    for k in range(1, size):
        total += np.where(k < left, padded[at + k], np.uint64(k)) * FACTORS[k]
    return mixed(total), first


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, letters in lower case, and the offsets of each text."""
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    if len(codes) != starts[-1]:  # bytes that aren't UTF-8: take each text alone
        parts = [np.frombuffer(data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        codes, starts = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.where(codes < len(FOLDED), FOLDED[np.minimum(codes, len(FOLDED) - 1)], codes), starts


def grams(codes: np.ndarray, starts: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed cell (of ``2**bits``) of every run of ``size`` characters, and the text each belongs to."""
    n = max(len(codes) - size + 1, 0)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += codes[k : k + n] * FACTORS[k]
    total ^= total >> np.uint64(32)
    total *= FACTORS[1]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = np.arange(n) + size <= starts[1:][text]
    return (total[inside] >> np.uint64(64 - bits)).astype(np.int64), text[inside]
