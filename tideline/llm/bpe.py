"""Byte-pair encoding over bytes: whole texts to token ids and back.

Each task merges the distinct words of many texts at once.  Their symbols lie in
one flat array; in every round each word's lowest-ranked pair is found by binary
search over the sorted pair keys and merged, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrays import text_slices
from tideline.session import read_table

# How byte-level vocabularies split text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same at white space only: no word spans two of these chunks, and each is split into words just once.
# Python's own \s holds four control characters that are no white space here.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
UNSPACED = re.compile(rf"[^{WHITE}]+")
NONE = np.int64(1 << 40)
CACHED_CHUNKS = 200_000  # chunks whose ids a task remembers; beyond that it keeps the more frequent half


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes for 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def gather(values: np.ndarray, offsets: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[i]:offsets[i + 1]]`` of all ``items``; also each run's start."""
    sizes = offsets[items + 1] - offsets[items]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(starts[-1]) + np.repeat(offsets[items] - starts[:-1], sizes)], starts


def numbered(words: Iterable[str] = ()) -> defaultdict[str, int]:
    """Numbers ``words``, then others in the order in which they are first asked for."""
    known = dict(zip(words, count()))
    return defaultdict(count(len(known)).__next__, known)


def unspaced(text: str) -> list[str]:
    """The chunks of ``text`` between white space."""
    # str.split takes the same characters for white space, and these four.
    return UNSPACED.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


def lowered(text: str) -> str:
    """Composed (NFC) text in lower case, letter by letter: a final sigma is no special case."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


class BytePairs:
    """A BPE vocabulary over bytes from a ``tokenizers`` JSON file.

    Reads files that split texts into words by the usual pattern, or by one of their
    own that drops white space, with or without lower-casing and word-end marks.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, kind = spec["model"], spec["pre_tokenizer"]
        steps = kind.get("pretokenizers", [kind])
        changes = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or changes not in ([], ["NFC", "Replace", "Lowercase"]):
            raise ValueError(f"{path} is no BPE vocabulary over bytes of a known kind")
        self.words = WORD if len(steps) == 1 else regex.compile(steps[0]["pattern"]["Regex"])
        self.chunks = SPACED.findall if len(steps) == 1 else unspaced
        self.normal = lowered if changes else str
        vocab, letters = model["vocab"], byte_letters()
        end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.first, self.last = np.zeros((2, 256), np.int64)
        for letter, byte in letters.items():
            self.first[byte], self.last[byte] = vocab[letter], vocab[letter + end]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        spelled = {i: bytes(letters[c] for c in t.removesuffix(end)) + b" " * bool(end and t.endswith(end)) for t, i in vocab.items() if i not in self.special.values()} | {i: t.encode() for t, i in self.special.items()}
        pieces = [spelled.get(i, b"") for i in range(self.size)]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.marks = regex.compile("|".join(regex.escape(t) for t in self.special)) if self.special else None
        self.known = numbered()
        self.uses = np.zeros(0, np.int64)  # how often each known chunk was met
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the ids of the chunks met most often."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: CACHED_CHUNKS // 2])
        chunks = [*self.known]
        self.known = numbered(chunks[i] for i in kept.tolist())
        self.uses = self.uses[kept] // 2
        self.ids, self.starts = gather(self.ids, self.starts, kept)

    def _split(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all chunks, and the index of each chunk's first one."""
        if self.chunks is unspaced:  # no word spans white space, and words leave out nothing else
            words = self.words.findall("\n".join(chunks))
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            return words, np.concatenate([[0], np.searchsorted(ends, np.cumsum([len(c) for c in chunks])) + 1])
        split = [self.words.findall(c) for c in chunks]
        return [*chain.from_iterable(split)], np.concatenate([[0], np.cumsum([len(ws) for ws in split])])

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the start of each word in it."""
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.first[raw], np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NONE)  # of the pair that each symbol makes with the next one
        new = np.arange(len(symbols) - 1)  # pairs whose rank isn't known yet
        while len(symbols):
            key = symbols[new] * self.size + symbols[new + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (word[new] == word[new + 1])
            rank[new] = np.where(found, self.ranks[at], NONE)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
            over = lowest == NONE
            done.append((word[over], symbols[over]))
            hit = (rank == lowest) & ~over
            # Of overlapping equal pairs, as in "aaa", every second one is merged, from the left.
            index = np.arange(len(hit))
            since = index - np.maximum.accumulate(np.where(hit, -1, index))
            hit &= since % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            keep = ~over
            keep[1:] &= ~hit[:-1]
            symbols, word, rank, hit = symbols[keep], word[keep], rank[keep], hit[keep]
            hit[:-1] |= hit[1:]  # a merged symbol also makes a new pair with the one before it
            rank[hit] = NONE
            new = np.flatnonzero(hit[:-1])
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the start of each text in it."""
        if len(self.known) > CACHED_CHUNKS:
            self._forget()
        before, counts = len(self.known), []
        number, chunks = self.known.__getitem__, self.chunks
        at = array("q")
        for text in texts:
            start = len(at)
            for part, mark in self._parts(text):
                at.extend(map(number, chunks(self.normal(part))))
                if mark is not None:
                    at.append(-1 - mark)
            counts.append(len(at) - start)
        fresh = [*islice(reversed(self.known), len(self.known) - before)][::-1]
        if fresh:
            words, first = self._split(fresh)
            each = numbered()
            word = np.fromiter(map(each.__getitem__, words), np.int64, len(words))
            ids, ends = gather(*self.merge([w.encode() for w in each]), word)
            self.starts = np.concatenate([self.starts, ends[first][1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        at = np.frombuffer(at, np.int64) if len(at) else np.zeros(0, np.int64)
        uses = np.bincount(at[at >= 0], minlength=len(self.known))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        # Special tokens stand behind the known chunks, one id each.
        values = np.concatenate([self.ids, np.arange(self.size)]) if (at < 0).any() else self.ids
        offsets = self.starts if values is self.ids else np.concatenate([self.starts, len(self.ids) + 1 + np.arange(self.size)])
        at = np.where(at < 0, len(self.starts) - 2 - at, at)
        ids, starts = gather(values, offsets, at)
        return ids, starts[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def _parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        start = 0
        for m in self.marks.finditer(text) if self.marks else ():
            yield text[start : m.start()], self.special[m[0]]
            start = m.end()
        yield text[start:], None

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return gather(self.bytes, self.offsets, ids)[0].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text.

    Returns ``id_`` and ``ids``, the token ids as packed little-endian unsigned 32-bit
    integers (a quarter of the size of an array of longs).  Null texts count as
    empty and have no ids.  The vocabulary file must be readable by every executor.
    Strings of special tokens in a text become those tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(vocabulary_file)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, text):
                raw = data.tobytes()
                ids, starts = pairs.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
                packed = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([packed[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())], names=[id_, "ids"])

    docs = docs.select(id_, text)
    return docs.mapInArrow(run, f"`{id_}` {docs.schema[id_].dataType.simpleString()}, ids binary")


def decode_ids(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded``, the text of the packed token ids in column ``ids``."""
    names = tokens.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(vocabulary_file)
        for batch in batches:
            ids = batch.column(names.index("ids"))
            texts = [pairs.decode(np.frombuffer(x.as_buffer(), "<u4").astype(np.int64)) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema, T.StructField("decoded", T.StringType())]))


def token_digests(spark: SparkSession, base: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of all ``documents``,
    to compare two tokenisers, or two versions of one, without storing any tokens."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = decode_ids(encode_texts(read_table(spark, base, "documents"), file), file)
    n = (F.octet_length("ids") / 4).cast("long")
    return tokens.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
