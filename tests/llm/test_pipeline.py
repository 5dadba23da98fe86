"""The corpus pipeline end to end."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tideline.session import read_table


def test_stages(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = read_table(spark, base, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, base)
        assert docs_after.columns == docs.columns
        docs = corpus_pipeline.stored(docs_after, "test")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.8 * counts[0]
    tokens = defaultdict(dict)
    for r in corpus_pipeline.pack(spark, docs, base).collect():
        tokens[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in docs.select("doc_id", "text").collect():
        pieces = tokens.pop(doc_id)
        assert np.concatenate([pieces[i] for i in range(len(pieces))]).tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]
    assert not tokens


def test_stages_on_odd_rows(spark, tmp_path):
    """Nulls in all columns, empty texts, repeated rows and a further column pass every stage; so does an empty table."""
    prose = " ".join(f"word{i * i % 97} and{i}" for i in range(150))
    rows = [(1, prose, "en", "a", None, "x"), (1, prose, "en", "a", None, "x"), (None, None, None, None, None, None), (3, "", None, "b", 0, "y"), (4, prose + " end", None, None, 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `group` string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for table, left in ((docs, [5, 3, 3, 3]), (docs.limit(0), [0] * 4)):
        for (_, stage), n in zip(corpus_pipeline.STAGES, left):
            after = corpus_pipeline.stored(stage(spark, corpus_pipeline.stored(table, "test"), str(tmp_path)), "test")
            assert (after.columns, after.count()) == (docs.columns, n)
            table = after
        assert corpus_pipeline.pack(spark, table, str(tmp_path)).where("length > 0").count() == left[-1]
