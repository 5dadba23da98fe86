"""Top-k search against a brute-force one."""

import math

from tideline.llm.nearest import similar_embeddings, top_matches
from tideline.session import read_table


def brute_force(rows, every: int, k: int = 5) -> list[tuple]:
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (q, x) in enumerate(good):
        if q % every == 0:
            scores = sorted((-max(1 - 2**63, min(2**63 - 1, sum(p * r for p, r in zip(x, y, strict=False)))), i) for b, (i, y) in enumerate(good) if a != b)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_embeddings(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, base, "embeddings").collect()]
    assert sorted(map(tuple, similar_embeddings(spark, base).collect())) == brute_force(rows, 50)


def test_odd_vectors(spark):
    sparse = [(i, [0.0] * (i % 7) + [0.5, -0.01] + [0.0] * (9 - i % 7)) for i in range(60)]
    rows = [*sparse, (0, [1.0]), (2, None), (4, [None, 1.0]), (6, [float("nan")]), (8, [float("inf")]), (None, [1.0]), (10, []), (12, [1e9, 3.0]), (14, [1e16, 1.0]), (14, [1e16, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_matches(df, every=2).collect())) == brute_force(rows, 2)
    assert top_matches(df.limit(0)).collect() == []
    assert top_matches(df.limit(1), every=1).collect() == []
    assert len(top_matches(df.limit(3), every=1).collect()) == 6
