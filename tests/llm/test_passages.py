"""Repeated passages: planted ones go from all documents but one, other text stays."""

import random

import numpy as np
import pytest

from tideline.llm.passages import bands_for, copied_words, documents_without_repeats, edit_distances, remove_repeats, repeated_passages
from tideline.session import read_table


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_planted_passages(spark):
    rng = random.Random(4)
    line, passages = prose(rng, 12), [prose(rng, 51) for _ in range(12)]
    own = {i: [prose(rng, rng.randrange(0, 150)), prose(rng, rng.randrange(30, 150))] for i in range(120)}
    rows = [(i, f"{a} {passages[i % 12] if i < 60 else line}\né {b}", "x") for i, (a, b) in own.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert len(got) == len(rows) and got[5].key == "x"
    for i, text, _ in rows:
        if i < 12 or i >= 60:
            assert (got[i].text, got[i].removed_spans) == (text, [])
        else:
            assert passages[i % 12] not in got[i].text and got[i].removed_spans
            assert own[i][0] in got[i].text and own[i][1] in got[i].text
            cut = "".join(text[s.start : s.end] for s in got[i].removed_spans)
            assert len(cut) + len(got[i].text) == len(text)


def test_near_copies_of_passages(spark):
    rng = random.Random(6)
    shared = [prose(rng, 150).split() for _ in range(20)]
    changed = [[w if i % 20 else "changed" for i, w in enumerate(s)] for s in shared]  # no 25 words in a row are equal
    rows = [(i, " ".join(s)) for i, s in enumerate(shared + changed)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.removed_spans == [] for r in got if r.doc_id < 20)
    assert sum(bool(r.removed_spans) for r in got) >= 18


def test_bands_follow_from_the_edits_allowed():
    rng = np.random.default_rng(1)
    for recall in (0.9, 0.99):
        met = []
        for edits in range(1, 7):  # of 23 words between the ends, so many differ
            x = rng.random((4000, 23 + edits, bands_for(recall)))
            met.append((x[:, :23].argmin(1) == np.where(np.arange(23 + edits)[:, None] < edits, 2, x).argmin(1)).any(1).mean())
        assert np.mean(met) > recall - 0.01


def test_passages_with_several_edits(spark):
    rng = random.Random(8)
    rows = []
    for i in range(100):
        passage = prose(rng, 25).split()
        changed = [f"new{k}" if k in (7, 10, 13, 16, 19, 22) else w for k, w in enumerate(passage)]
        rows += [(i, " ".join(passage)), (100 + i, " ".join(changed))]
    found = repeated_passages(spark.createDataFrame(rows, "id long, text string").selectExpr("id as key", "id", "text")).collect()
    assert len(found) >= 90 and all(r.key >= 100 for r in found)


def test_copies_behind_an_unrelated_passage_with_the_same_phrase(spark):
    rng = random.Random(9)
    rows = []
    for i in range(60):
        own = [prose(rng, 25).split() for _ in range(20)]
        for w in own:  # the same words at both ends and one phrase between
            w[0], w[-1], w[8:16] = f"begin{i}", f"end{i}", [f"phrase{i}x{k}" for k in range(8)]
        near = [*own[-1][:4], "other", *own[-1][5:]]
        rows += [(100 * i + k, " ".join(w)) for k, w in enumerate([*own, near])]
    found = repeated_passages(spark.createDataFrame(rows, "id long, text string").selectExpr("id as key", "id", "text")).collect()
    assert {r.key for r in found} == {100 * i + 20 for i in range(60)}


def test_a_passage_goes_at_all_its_places(spark):
    rng = random.Random(11)
    copied, (a, b, c) = prose(rng, 51), (prose(rng, 40) for _ in range(3))
    rows = [(1, copied), (2, f"{a} {copied} {b} {copied} {c}")]
    got = {r.doc_id: r.removed_spans for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (len(got[1]), len(got[2])) == (0, 2)


def test_the_whole_copied_run_goes(spark):
    rng = random.Random(10)
    rows, kept = [], {}
    for i in range(20):
        copied, (a, b, c, d, e) = prose(rng, 51 + i), (prose(rng, 40) for _ in range(5))
        rows += [(i, f"{a} {copied} {b}"), (100 + i, f"{c} {copied} {d} {copied} {e}")]
        kept[100 + i] = f"{c}  {d}  {e}"
    short = {200 + n: prose(rng, n) for n in range(25, 52)}
    rows += [*short.items(), *[(100 + i, t) for i, t in short.items()]]
    got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: got[i] for i in kept} == kept
    assert all(got[i] == t and got[100 + i] == "" for i, t in short.items())


def test_edited_copies_go_nearly_whole(spark):
    """Passages copied into other texts with some words of every 25 changed."""
    rng = random.Random(12)
    rows, copied = [], {}
    for changes in range(5):
        for i in range(60):
            passage = prose(rng, 100).split()
            edited = list(passage)
            for start in range(0, 100, 25):
                for k in rng.sample(range(start, start + 25), changes):
                    edited[k] = prose(rng, 1) + "x"
            id_ = 1000 * changes + i
            before, after = prose(rng, rng.randrange(20, 90)), prose(rng, rng.randrange(20, 90))
            rows += [(id_, f"{prose(rng, 40)} {' '.join(passage)} {prose(rng, 40)}"), (10000 + id_, f"{before} {' '.join(edited)} {after}")]
            copied[10000 + id_] = (changes, len(before) + 1, len(before) + 1 + len(" ".join(edited)))
    got = {r.doc_id: r.removed_spans for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gone, size, beyond = [0] * 5, [0] * 5, 0
    for id_, (changes, start, end) in copied.items():
        size[changes] += end - start
        gone[changes] += sum(max(0, min(s.end, end) - max(s.start, start)) for s in got[id_])
        beyond += sum(max(0, start - s.start) + max(0, s.end - end) for s in got[id_])
    assert all(not got[id_] for id_ in got if id_ < 10000)
    shares = [a / b for a, b in zip(gone, size, strict=True)]
    assert shares[0] == 1 and min(shares[:4]) >= 0.9 and shares[4] >= 0.75, shares
    assert beyond < 0.002 * sum(size)


def test_copied_words():
    x = np.array([[1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 9, 4, 5, 6, 7, 0], [1, 2, 9, 8, 3, 7, 7, 7], [1, 2, 3, 5, 6, 7, 8, 0], [9] * 8])
    y = np.array([[1, 2, 3, 4, 5, 6, 7, 8]] * 5)
    assert copied_words(x, y).tolist() == [8, 7, 2, 7, 0]


def test_edit_distances():
    x = np.array([[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4], [5, 5, 5, 5]])
    y = np.array([[1, 2, 3, 4], [1, 9, 3, 4], [1, 3, 4, 8], [1, 2, 3, 4]])
    assert edit_distances(x, y).tolist() == [0, 1, 2, 4]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, "one two"), (3, "a b " * 4000), (3, "a b " * 4000)]])
def test_odd_rows(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in remove_repeats(df).collect()) == sorted((a or 0, b or "") for a, b in rows)


def test_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in read_table(spark, base, "documents").collect()}
    rows = documents_without_repeats(spark, base).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert any(r.n_removed for r in rows)
    assert all(r.n_removed or r.text == texts[r.doc_id] for r in rows)
