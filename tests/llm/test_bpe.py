"""Token ids and round trips against the tokenizers library."""

import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tideline.llm import bpe
from tideline.llm.bpe import decode_ids, encode_texts, token_digests, vocabulary
from tideline.session import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def same(library, texts: list[str]) -> None:
    ids, starts = vocabulary(FILE).encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_odd_texts(library):
    same(library, ["", " ", "a", "aaaaaaa", "a" * 5001, " \n\n\t x  y ", "don't we'll I'M", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "日本語 テスト 🙂🙂", "é́", "12 345,6%%%%%% ######", "\x00\x01", "hello world " * 4000])


def test_every_kind_of_character(library):
    rng = random.Random(5)
    same(library, [f"a{chr(c)}b {chr(c)} {chr(c)}{chr(c)}1" for c in range(0x3100) if c != 0])
    same(library, ["".join(rng.choice("aeiou \n\t'stlrdm.,12éß漢🙂  ") for _ in range(rng.randrange(80))) for _ in range(3000)])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_frequent_chunks_stay_known(name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 40)
    file = os.path.join(os.path.dirname(FILE), name)
    pairs, library = bpe.BytePairs(file), Tokenizer.from_file(file)
    rng = random.Random(7)
    for _ in range(60):
        # Made-up words between all kinds of white space, and control characters that are none.
        rare = ["".join(rng.choice("abcdé'1.") for _ in range(8)) for _ in range(9)]
        text = "".join(w + rng.choice([" ", "\n", "\x1c", "\x1f", "\x85", "\u2003", "  "]) for w in ["often", *rare, "often"]) + " often often"
        before = len(pairs.known)
        ids, _ = pairs.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        if before > 40:  # the cache was full: half of it stays, next to the new words
            assert len(pairs.known) > 20 and any(c.strip() == "often" for c in [*pairs.known][:20])


def test_documents(spark, data_root, library):
    base = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in read_table(spark, base, "documents").collect()}
    rows = token_digests(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_round_trip_and_nulls(spark):
    rows = [(1, None, "x"), (2, "", "y"), (2, "ein Wort\n", "z"), (None, "né <|endoftext|>", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(df, FILE), FILE).collect()
    assert sorted(r.decoded for r in got) == sorted(r[1] or "" for r in rows)
    assert encode_texts(df.limit(0), FILE).collect() == []
