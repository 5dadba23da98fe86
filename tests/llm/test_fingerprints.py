"""Fingerprints: edited texts, equal texts, and collision rates against exact similarities."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from tideline.llm.fingerprints import document_fingerprints, edited_fingerprints, fingerprints, likeness
from tideline.session import read_table


def jaccard(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def edit(text: str, after: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def test_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, base, "documents").collect()}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in document_fingerprints(spark, base).collect()}
    assert sorted(rows) == ids
    near, exact = [], []
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        edited = edit(texts[i], texts[after])
        assert rows[i].n_chars == len(texts[i])
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        near += [rows[i].near_edited, rows[i].near_next]
        exact += [jaccard(texts[i], edited), jaccard(texts[i], texts[after])]
    assert abs(sum(near) - sum(exact)) / len(near) < 0.02
    assert sum(abs(a - b) for a, b in zip(near, exact, strict=True)) / len(near) < 0.12
    seen = {}
    for i in ids:
        assert seen.setdefault(texts[i], rows[i].fingerprint) == rows[i].fingerprint


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    a, b = "x x x x y y z w w w w w w", "x x y y y y z v w w w"
    # Fifty pairs with the same counts but words of their own: 800 independent samples.
    rows = [(i, *[" ".join(f"{w}{i}" for w in text.split()) for text in (a, b)]) for i in range(50)]
    found = fingerprints(spark.createDataFrame(rows, "key long, a string, b string"), "key", "a", "b")
    assert abs(found.agg(F.avg(likeness(F.col("a"), F.col("b")))).first()[0] - jaccard(a, b)) < 0.08


def test_odd_rows(spark):
    rows = [(3, None, 1), (1, "", 2), (2, "one two", 3), (2, "one two", 4), (2, "three  four\nfive", 5), (None, "é 🙂 x", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = edited_fingerprints(df).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 5), (1, 0), (2, 7), (2, 7), (2, 16), (3, 0)]
    assert edited_fingerprints(df.limit(0)).collect() == []
    one = edited_fingerprints(df.where("key = 5")).first()
    assert (one.near_next, one.edited_sha256) == (1.0, hashlib.sha256(b"three  fthree  f").hexdigest())
