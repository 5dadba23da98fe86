"""Runs of repeated words against a search of all periods, on texts built to repeat."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tideline.llm import periods


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repeating(rng: random.Random, letters: int) -> list[str]:
    """Made-up words with runs inside runs, cut short and slightly changed."""
    out = [str(rng.randrange(letters)) for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(1, 5)):
        piece = [str(rng.randrange(letters)) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40]))]
        if rng.random() < 0.4:
            piece = (piece * rng.randrange(2, 30) + [str(rng.randrange(letters))])[: rng.randrange(2, 200)]
        run = (piece * 9)[: int(len(piece) * rng.uniform(2, 8))]
        if rng.random() < 0.3:
            run[rng.randrange(len(run))] = "x"
        out += run + out[-rng.randrange(1, 20) :]
    return out


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_all_runs_are_found(letters):
    rng = random.Random(letters)
    for _ in range(150):
        words = repeating(rng, letters)
        symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
        got = [tuple(map(int, r)) for r in zip(*periods.find_runs(symbols, len(words)))]
        assert got == plain_runs(words), words


def test_successor_in_wavelet_tree():
    rng = np.random.default_rng(3)
    values = rng.permutation(77)
    tree = periods.WaveletTree(values)
    low = rng.integers(0, 77, 500)
    high, least = rng.integers(low, 78), rng.integers(0, 78, 500)
    want = [min((v for v in values[a:b] if v >= x), default=77) for a, b, x in zip(low, high, least)]
    assert tree.successor(low, high, least).tolist() == want


def test_report_of_whole_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "a " * 24, "a " * 23, "A a " * 12, "Über uns \x85 " * 9 + "Ende", ("x y z " * 30 + "end ") * 4]
    texts += ["  ".join(repeating(rng, 3)) for _ in range(60)] + [" ".join([*map(str, range(30_000))] * 3)]
    texts += texts[:12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    got = {r[0]: tuple(r)[1:] for r in periods.run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 3000 else [(0, 90_000, 30_000)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        collapsed = b" ".join(w for j, w in enumerate(words) if j not in dropped)
        want = (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], sha256(lines.encode()).hexdigest(), sha256(collapsed).hexdigest())
        assert got[i] == want, i


def test_empty_table(spark):
    assert periods.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
