"""Token pieces against the tokenizers library, and packings against their rules."""

import os
import random
import struct
import unicodedata
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tideline.llm.bpe import vocabulary
from tideline.llm.packing import crossover, pack, pack_pieces, training_sequences
from tideline.session import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, capacity: int) -> int:
    """Every sequence is full from its start without gaps or overlaps; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_ids_of_odd_texts():
    library, rng = Tokenizer.from_file(FILE), random.Random(3)
    texts = ["", " ", "ΑΣ ΣΑΣ", "İstanbul", "éå", "x<|endoftext|>Y", "a" * 3000, "don't I'LL 1234 ½²", "\x1c\x85x y᠎z", "KK ﬁ"]
    texts += [f"A{chr(c)}b {chr(c)}{chr(c)}1" for c in range(1, 0x3100) if unicodedata.category(chr(c)) != "Cn"]  # libraries know different Unicode versions
    texts += ["".join(rng.choice("AEIou \n\t'stlrdm.,12éßÉ́漢🙂  ") for _ in range(rng.randrange(80))) for _ in range(2000)]
    ids, starts = vocabulary(FILE).encode(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_documents(spark, data_root):
    base, library = f"{data_root}/sf0.001", Tokenizer.from_file(FILE)
    texts = {r.doc_id: r.text for r in read_table(spark, base, "documents").collect()}
    rows = training_sequences(spark, base).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
    total = 0
    for doc_id, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        cut = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert found[doc_id] == {i: (i * 2048, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for i, c in enumerate(cut)}
    assert -(-total // 2048) <= check(rows, 2048) <= total / 2048 * 1.01 + 2


def test_groups_ties_and_small_tables(spark):
    rng = random.Random(1)
    rows = [(i // 2, rng.choice([1, 3, 3, 40, 51, 99, 100])) for i in range(900)] + [(None, 100)]
    df = spark.createDataFrame(rows, "doc_id long, length long")
    got = pack_pieces(df, capacity=100, group=200).collect()
    assert sorted((r.doc_id or -1, r.length) for r in got) == sorted((a or -1, b) for a, b in rows)
    assert check(got, 100) >= sum(b for _, b in rows) / 100
    assert pack_pieces(df.limit(0)).collect() == []


def test_crossover_keeps_every_piece():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 100, 500)
    mother, father = (pack(lengths, rng.permutation(500), 100) for _ in range(2))
    child = crossover(lengths, mother, father, 100, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 100
