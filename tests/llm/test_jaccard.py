"""The similarity join against a brute-force comparison of all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from tideline.llm import jaccard
from tideline.llm.jaccard import similarity_groups
from tideline.session import read_table


def brute_force(rows: list[tuple]) -> dict:
    sets = []
    for _, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall("[^\x20\x09-\x0d]+", lower)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group[root(i)] = root(j)
    lowest = {}
    for i, (id_, _) in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), id_), id_)
    return {id_: (len(sets[i]), lowest[root(i)]) for i, (id_, _) in enumerate(rows)}


def result(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").select("doc_id", "text")
    more = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text").where("length(text) < 3000")
    for df in (docs, more):
        assert result(similarity_groups(df)) == brute_force([tuple(r) for r in df.collect()])


def test_chains_ties_and_odd_texts(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(900 - i, " ".join(base[i : i + 40])) for i in range(20)]  # neighbours are similar, ends are not
    rows += [(10, None), (11, ""), (12, " \t\n"), (13, "One two"), (14, "one\u000btwo"), (15, "one two three"), (16, " a b c d é"), (17, " ".join(base) * 900)]
    rows += [(2000 + i, " ".join(base[:40])) for i in range(30)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    assert result(similarity_groups(df)) == brute_force(rows)


def test_frequent_shingles(spark):
    common = " ".join(f"c{i}" for i in range(30))
    rows = [(i, common + " " + " ".join(f"u{i // 3}-{j}" for j in range(i % 40))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(similarity_groups(df)) == brute_force(rows)


def test_large_group_of_near_copies(spark, monkeypatch):
    """Copies that differ in a few words each are compared in proportion to their number, not to its square."""
    draw = random.Random(5)
    rows = [(0, " ".join(f"w{j}" for j in range(150)))]
    for i in range(1, 600):
        changed = draw.sample(range(150), draw.randint(2, 3))
        rows.append((i, " ".join(f"x{i}-{j}" if j in changed else f"w{j}" for j in range(150))))
    compared = []

    def counted(df, job, stored=jaccard.stored):
        table = stored(df, job)
        if job == "jaccard-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "stored", counted)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(similarity_groups(df)) == brute_force(rows)
    assert sum(compared) < 3 * len(rows)


def test_memory_of_a_batch():
    """Shingles of a batch of many texts take little memory at once, whatever the size of the batch."""
    texts = [" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    assert sum(len(sets) for _, sets in jaccard.shingle_sets(batch, "text")) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f")]])
def test_small_tables(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.component_id for r in similarity_groups(df).collect()] == [4 if r[1] else r[0] for r in rows]
