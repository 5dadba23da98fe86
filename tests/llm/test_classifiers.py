"""Language, quality and toxicity on held-out texts, odd rows and against their plain formulas."""

import math
from collections import Counter

import numpy as np
import pytest

from tideline.llm import language, quality, toxicity
from tideline.llm.arrays import grams
from tideline.session import read_table


def separation(scored: list[tuple[float, int]]) -> float:
    """Share of (1, 0) pairs in which the text labelled 1 scores higher; ties count half."""
    ones, zeros = ([s for s, y in scored if y == label] for label in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_languages_of_held_out_texts(spark, sf_dir):
    got = language.document_languages(spark, sf_dir).join(read_table(spark, sf_dir, "documents"), "doc_id").where("held_out and lang is not null and text is not null")
    rows = got.select("lang", "lang_pred").collect()
    assert len(rows) > 150 and sum(a == b for a, b in rows) > 0.97 * len(rows)


@pytest.mark.parametrize("scores,label,least", [(quality.document_quality, "quality", 0.97), (toxicity.toxic_documents, "toxic", 0.85)])
def test_labels_of_held_out_texts(spark, sf_dir, scores, label, least):
    rows = scores(spark, sf_dir).where("held_out").join(read_table(spark, sf_dir, "labels"), "doc_id").select("score", label).collect()
    assert separation([tuple(r) for r in rows]) > least


# Made up for the test: two kinds of text that any of the classifiers can tell apart.
KINDS = [" ".join(f"{a}{b}{a}ing" for b in "abcdefgh"[i % 5 :]) for a in ("quiet", "blunt") for i in range(40)]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(text, int(i >= 40), "ab"[i >= 40]) for i, text in enumerate(KINDS)]
    return spark.createDataFrame(rows, "text string, toxic int, lang string").selectExpr("*", "toxic as quality").repartition(3)


def test_toxicity_is_the_plain_sum_of_weights(examples):
    model = toxicity.fit(examples.select("text", "toxic"))
    for text in [*KINDS[::9], "", "Quietaquieting " * 50, "ß漢"]:
        found = set()
        for size in toxicity.SIZES:
            for i in range(len(text) - size + 1):
                codes = np.array([ord(c) for c in text.lower()[i : i + size]], np.uint32)
                found.add(int(grams(codes, np.array([0, size]), size, toxicity.BITS)[0][0]))
        plain = 1 / (1 + math.exp(-np.clip(model.intercept + sum(model.weights[c] for c in found), -30, 30)))
        raw = np.frombuffer(text.encode(), np.uint8)
        assert model.scores(raw, np.array([0, len(raw)]))[0] == pytest.approx(plain)


def test_kinds_are_told_apart_in_odd_tables(spark, examples):
    """Null and empty texts get one score, repeated rows stay, and the order of rows doesn't matter."""
    texts = [None, "", "1 2 3", KINDS[3], KINDS[3], KINDS[77], KINDS[77] * 3000]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string").repartition(2)
    tox = toxicity.score_texts(docs, toxicity.fit(examples.select("text", "toxic")))
    good = quality.score_texts(docs, quality.fit(examples.select("text", "quality")))
    for scored in (tox, good):
        rows = Counter((r.doc_id, round(r.score, 6)) for r in scored.collect())
        assert rows.total() == len(texts) and all(0 <= score <= 1 for _, score in rows)
        assert len([score for i, score in rows if i == 0]) == 1  # null and empty
        assert max(s for i, s in rows if i == 2 and s < 0.5) < 0.5 < min(s for i, s in rows if i == 3)
    langs = language.identify(docs, language.fit(examples.select("text", "lang"))).collect()
    assert Counter((r.doc_id, r.lang) for r in langs) == {(0, "und"): 2, (1, "und"): 1, (1, "a"): 1, (2, "a"): 1, (2, "b"): 1, (3, "b"): 1}


def test_without_labels_all_texts_score_alike(spark, examples):
    none = examples.limit(0)
    assert {r.score for r in quality.score_texts(examples.withColumn("doc_id", examples.toxic), quality.fit(none.select("text", "quality"))).collect()} == {0.5}
    assert toxicity.score_texts(examples.withColumn("doc_id", examples.toxic), toxicity.fit(none.select("text", "toxic"))).select("score").distinct().count() == 1
    assert {r.lang for r in language.identify(examples.withColumn("doc_id", examples.toxic).drop("lang"), language.fit(none.select("text", "lang"))).collect()} == {"und"}
    empty = none.withColumn("doc_id", none.toxic)
    assert quality.score_texts(empty, quality.fit(examples.select("text", "quality"))).count() == 0
