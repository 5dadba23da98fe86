"""Removal of passages that repeat across documents.

Texts are cut into overlapping passages of a fixed number of words that start where the
text itself says so (at the smallest hash of two words among its neighbours), so a passage
copied into the middle of another text is cut alike there.  Passages that begin and end
with the same words and share a MinHash value of those between are compared by edit distance,
similar ones form components, and every component stays in one document only.  From the
others, the words around it that are copied from that document go as well, edited ones included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import mixed, shingles, text_slices, words
from tideline.llm.components import connected_components
from tideline.llm.runs import shared_runs
from tideline.llm.storage import stored
from tideline.session import read_table

ANCHOR_WORDS = 2  # words that decide where a passage starts: the fewer, the more starts survive edits
WORDS = 25  # in a passage
SPAN = WORDS - ANCHOR_WORDS + 1  # possible anchors in a passage
GAP = 26  # at least one passage starts in any 26 words; so 51 copied words always hold a whole one
PERCENT = 75
RECALL = 0.99  # share of similar passages that must meet in some band, over all numbers of edits alike
EDIT_COST = 2  # equal words that outweigh an edit beside a passage
MOST_SHIFT = 4  # words by which added or left-out ones may shift two copies beside a passage


def bands_for(recall: float, percent: int = PERCENT) -> int:
    """Number of one-row MinHash bands in which passages that are ``percent`` equal meet with probability ``recall``.

    Every edit may take one of the words between the first and the last one and bring a new one."""
    inner, most = WORDS - 2, WORDS * (100 - percent) // 100
    apart = np.array([1 - (inner - e) / (inner + e) for e in range(1, most + 1)])
    bands = 1
    while most and 1 - np.mean(apart**bands) < recall:
        bands += 1
    return bands


def anchors(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first shingle of every passage, and its text.  Texts of a passage's length or more have one at least."""
    n = len(hashes) - GAP + 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.zeros(0, np.int64)
    if n > 0:
        at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(hashes, GAP).argmin(1)
        at = np.unique(at[text[:n] == text[GAP - 1 :]])  # windows within one text
        at = at[at + SPAN <= first[1:][text[at]]]
    without = np.flatnonzero((np.diff(first) >= SPAN) & (np.bincount(text[at], minlength=len(first) - 1) == 0))
    at = np.sort(np.concatenate([at, np.array([first[t] + hashes[first[t] : first[t + 1] - SPAN + 1].argmin() for t in without], np.int64)]))
    return at, text[at]


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the index of each text's first word, and for every passage its first word, its text and its own hash."""
    hashes, _, _, starts = words(data, offsets)
    all_, first = shingles(hashes, starts, ANCHOR_WORDS)
    at, text = anchors(all_, first)
    at = at - first[text] + starts[text]
    whole = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        whole = mixed(whole + hashes[at + k])
    return hashes, starts, at, text, whole.view(np.int64)


def _keys(bands: int):
    """Rows by which passages meet: the hash of each one with its document, and its band keys with that hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                hashes, _, at, text, whole = _passages(data, offsets)
                doc = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64)[text]
                one = np.unique(mixed(whole.view(np.uint64) + text.astype(np.uint64)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(x[one]) for x in (whole, doc, doc)], names=["key", "item", "doc"])
                one = np.unique(whole, return_index=True)[1]
                at, whole, doc = at[one], whole[one], doc[one]
                begin, end, inner = hashes[at], hashes[at + WORDS - 1], at[:, None] + np.arange(1, WORDS - 1)
                # Both ends are in the key already; as table bars, say, they would hide the words between.
                known = (hashes[inner] == begin[:, None]) | (hashes[inner] == end[:, None])
                for k in range(1, ANCHOR_WORDS):  # passages that start alike have the whole anchor in common
                    begin = mixed(begin + hashes[at + k])
                for band in range(1, bands + 1):
                    least = np.where(known, np.uint64(2**64 - 1), mixed(hashes ^ np.uint64(band))[inner]).min(1)
                    key = mixed(mixed(begin + np.uint64(band)) + np.uint64(3) * end + least)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), whole, doc)], names=["key", "item", "doc"])

    return run


def _chosen(text: np.ndarray, whole: np.ndarray, wanted: list[list[dict]]) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """The passages that are wanted of their text: their indices, and for each the index of its entry among all of ``wanted``."""
    entries = [w for of_text in wanted for w in of_text]
    sought = mixed(np.array([w["whole"] for w in entries], np.int64).view(np.uint64) + np.repeat(np.arange(len(wanted)), [len(w) for w in wanted]).astype(np.uint64))
    order = np.argsort(sought)
    have = mixed(whole.view(np.uint64) + text.astype(np.uint64))
    place = np.minimum(np.searchsorted(sought[order], have), len(sought) - 1)
    found = np.flatnonzero(sought[order][place] == have) if len(sought) else np.zeros(0, np.int64)
    return found, order[place[found]], entries


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted passages of each text, and 64 bits that tell which hashes occur."""
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            hashes, _, at, text, whole = _passages(data, offsets)
            found, _, _ = _chosen(text, whole, rows.column(1).to_pylist())
            found = found[np.unique(whole[found], return_index=True)[1]]
            spans = hashes[at[found][:, None] + np.arange(WORDS)]
            bits = np.bitwise_or.reduce(np.uint64(1) << (spans >> np.uint64(58)), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(whole[found]), pa.array([x.tobytes() for x in spans.astype(np.uint32)], pa.binary()), pa.array(bits)], names=["item", "words", "bits"])


EDGES = "component long, side int, gone boolean, doc long, start long, stop long, words binary"


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words beside passages, nearest first: on both sides of those that stay, and of each run of those that go.

    The row for a run's left side has its place in the text, the one for the right side only its end."""
    names = [field.split()[0] for field in EDGES.split(", ")]
    for batch in batches:
        for rows, data, offsets in text_slices(batch, "text"):
            hashes, starts, at, text, whole = _passages(data, offsets)
            found, entry, entries = _chosen(text, whole, rows.column(1).to_pylist())
            at, text = at[found], text[found]
            component = np.array([w["component"] for w in entries], np.int64)[entry]
            gone = np.array([w["gone"] for w in entries], bool)[entry]
            doc = rows.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for going in (False, True):
                a, t, c = at[gone == going], text[gone == going], component[gone == going]
                new = np.ones(len(a) + 1, bool)
                if going:
                    new[1:-1] = (t[1:] != t[:-1]) | (a[1:] > a[:-1] + WORDS)
                left, right = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
                begin, end, t = a[left], a[right] + WORDS, t[left]
                for side, of in ((0, left), (1, right)):
                    near = end[:, None] + np.arange(GAP) if side else begin[:, None] - 1 - np.arange(GAP)
                    inside = (near >= starts[t][:, None]) & (near < starts[t + 1][:, None])
                    # Beyond the text stand numbers that no word has and that differ between both kinds.
                    beside = np.where(inside, hashes[np.clip(near, 0, max(len(hashes) - 1, 0))].astype(np.uint32) | np.uint32(2), np.uint32(going))
                    start, stop = (end if side else begin) - starts[t], end - starts[t]
                    columns = [pa.array(c[of]), pa.array(np.full(len(t), side, np.int32)), pa.array(np.full(len(t), going)), *map(pa.array, (doc[t], start, stop))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in beside], pa.binary())], names=names)


def copied_words(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words at the beginning of each row of ``x`` are copied from the same row of ``y``, or the other way round.

    A copy may have edits: it ends where equal words less ``EDIT_COST`` for every word changed, added
    or left out are most.  So an edit counts as part of it only if three equal words or more follow.
    """
    length = x.shape[1]
    reach = np.logical_and.accumulate(x == y, axis=1).sum(1)
    edited = np.flatnonzero(reach < length)
    x, y = x[edited], y[edited]
    best, at = np.zeros((2, len(edited)), np.int16)
    row = {j: np.full(len(edited), -EDIT_COST * j, np.int16) for j in range(MOST_SHIFT + 1)}
    for i in range(1, length + 1):
        above, row = row, {}
        for j in range(max(0, i - MOST_SHIFT), min(length, i + MOST_SHIFT) + 1):
            ways = [d[k] - EDIT_COST for d, k in ((above, j), (row, j - 1)) if k in d]
            if j:
                ways.append(above[j - 1] + np.where(x[:, i - 1] == y[:, j - 1], 1, -EDIT_COST).astype(np.int16))
            row[j] = np.maximum.reduce(ways)
            more = row[j] > best
            best[more], at[more] = row[j][more], i
    reach[edited] = at
    return reach


def _reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of copied words from the passage outwards."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, GAP) for c in batch.columns[4:])
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(copied_words(x, y).astype(np.int64))], names=["doc", "side", "start", "stop", "n"])


def edit_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Edit distance, in words, between the passages in the rows of ``x`` and ``y``."""
    row = np.tile(np.arange(y.shape[1] + 1, dtype=np.int16)[:, None], len(y))
    for i in range(x.shape[1]):
        above, row = row, np.empty_like(row)
        row[0] = i + 1
        for j in range(y.shape[1]):
            row[j + 1] = np.minimum(np.minimum(above[j + 1], row[j]) + 1, above[j] + (x[:, i] != y[:, j]))
    return row[-1]


def _similar(percent: int):
    """Keep the pairs with few enough edits.  Both must begin and end with the same word,
    so that no words beside a copied passage count as part of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, WORDS) for c in batch.columns[2:])
            keep = (x[:, [0, -1]] == y[:, [0, -1]]).all(1)
            keep[keep] = 100 * (WORDS - edit_distances(x[keep], y[keep])) >= percent * WORDS
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _pairs_apart(near: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of passages that share a key and are still in different groups.

    Those in a key's largest group aren't paired with each other: only the rest is, with each other and with that group.
    An edit changes two of a passage's ``bits`` at most, so pairs that differ in more can't be similar."""
    named = near.join(groups, F.col("item") == F.col("node"), "left").select("key", "item", "bits", F.coalesce("component", "item").alias("group"))
    sizes = named.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    apart = stored(named.join(largest.drop("groups"), "key"), "passage-apart")
    close = F.expr(f"bit_count(a.bits ^ b.bits) <= {2 * (WORDS * (100 - percent) // 100)}")
    pairs = apart.where("group <> largest").alias("a").join(apart.alias("b"), F.expr("a.key = b.key and a.group <> b.group and (b.group = b.largest or a.item < b.item)") & close)
    return pairs.select(F.least("a.item", "b.item").alias("a"), F.greatest("a.item", "b.item").alias("b")).distinct()


def repeated_passages(texts: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """Parts of ``texts(key, id, text)`` that a document before it by (``id``, ``key``) has too.

    Returns ``key`` and ``places``, sorted pairs of each part's first word and the one after its last.
    """
    found = texts.select("key", "text").mapInArrow(_keys(bands_for(recall, percent)), "key long, item long, doc long")
    shared = stored(shared_runs(found, "key", "item").drop("previous"), "passage-keys")
    same, near = shared.where("item = doc"), shared.where("item <> doc")

    wanted = near.groupBy("item").agg(F.min("doc").alias("doc")).groupBy("doc").agg(F.collect_list(F.struct(F.col("item").alias("whole"))).alias("wanted"))
    spans = texts.join(wanted, texts["key"] == wanted["doc"]).select("text", "wanted").mapInArrow(_spans, "item long, words binary, bits long")
    spans = stored(spans.dropDuplicates(["item"]), "passage-words")

    def checked(pairs: DataFrame) -> DataFrame:
        for side, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(spans.select(F.col("item").alias(side), F.col("words").alias(name)), side)
        return stored(pairs.select("a", "b", "x", "y").mapInArrow(_similar(percent), "a long, b long"), "passage-links")

    # First every passage is compared with one of each key, then those that this has not brought together.
    groups = connected_components(checked(near.where("item <> first").select(F.col("item").alias("a"), F.col("first").alias("b")).distinct()))
    groups = connected_components(checked(_pairs_apart(near.join(spans.select("item", "bits"), "item"), groups, percent)), groups)

    holders = same.select(F.col("key").alias("whole"), "doc").union(near.join(groups, near["item"] == groups["node"], "left_semi").select("item", "doc")).distinct()
    named = holders.join(groups, holders["whole"] == groups["node"], "left").select("whole", "doc", F.coalesce("component", "whole").alias("component"))
    named = stored(named.join(texts.select(F.col("key").alias("doc"), "id").distinct(), "doc"), "passage-holders")
    keeper = named.groupBy("component").agg(F.min(F.struct("id", "doc")).alias("keeper"), (F.min("doc") < F.max("doc")).alias("several")).where("several")
    marked = named.join(keeper, "component").select("doc", F.struct("whole", "component", (F.col("doc") != F.col("keeper.doc")).alias("gone")).alias("entry"), "keeper")
    marked = marked.where("entry.gone or doc = keeper.doc").groupBy("doc").agg(F.collect_list("entry").alias("wanted"))
    edges = texts.dropDuplicates(["key"]).join(marked, texts["key"] == marked["doc"]).select("text", "wanted", "doc").mapInArrow(_edges, EDGES)
    edges = stored(edges, "passage-edges")

    stay = edges.where("not gone").select("component", "side", F.col("words").alias("other")).distinct()
    both = edges.where("gone").join(stay, ["component", "side"]).select("doc", "side", "start", "stop", "words", "other")
    reach = both.mapInArrow(_reach,"doc long, side int, start long, stop long, n long").groupBy("doc", "side", "start", "stop").agg(F.max("n").alias("n"))
    part = F.struct((F.col("start") - F.when(F.col("side") == 0, F.col("n")).otherwise(0)).alias("start"), (F.col("stop") + F.when(F.col("side") == 1, F.col("n")).otherwise(0)).alias("stop"))
    return reach.select(F.col("doc").alias("key"), part.alias("part")).where("part.start < part.stop").groupBy("key").agg(F.sort_array(F.collect_list("part")).alias("places"))


def _cut(names: list[str]):
    """Take the parts at ``places`` out of each text, and list what was taken."""
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                _, begin, end, starts = words(data, offsets)
                raw, texts, removed = data.tobytes(), rows.column(at).to_pylist(), []
                for i, places in enumerate(rows.column(len(names)).to_pylist()):
                    spans: list[list[int]] = []
                    for p in places or ():
                        a, b = int(begin[starts[i] + p["start"]]), int(end[starts[i] + p["stop"] - 1])
                        if spans and a <= spans[-1][1] + 1:
                            spans[-1][1] = max(b, spans[-1][1])
                        else:
                            spans.append([a, b])
                    kept, last, chars = [], int(offsets[i]), []
                    for a, b in spans:
                        before = len(raw[offsets[i] : a].decode("utf-8", "replace"))
                        chars.append({"start": before, "end": before + len(raw[a:b].decode("utf-8", "replace"))})
                        kept.append(raw[last:a])
                        last = b
                    if spans:
                        texts[i] = b"".join([*kept, raw[last : offsets[i + 1]]]).decode("utf-8", "replace")
                    removed.append(chars)
                columns = [pa.array(texts, pa.string()) if j == at else rows.column(j) for j in range(len(names))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=[*names, "removed_spans"])

    return run


def remove_repeats(docs: DataFrame, id_: str = "doc_id") -> DataFrame:
    """Cut passages of 25 words or more that repeat across documents out of all but the first one.

    Returns every row and column of ``docs``, with ``text`` cut, and ``removed_spans``, the cut
    parts as character offsets of the old text (end exclusive).  Of any 51 words in a row that
    an earlier document (by ``id_``) holds as well, at least one passage goes, at all its places in
    the text, with all words around it that are copied from the document that keeps it; repeats
    within one document stay.  Texts that are null, empty or shorter than a passage stay as they are.  Rows that
    repeat both id and text count as one document.  A column ``removed_spans`` of ``docs`` is replaced.
    """
    docs = docs.drop("removed_spans")
    key = F.xxhash64(F.col(f"`{id_}`"), "text")
    texts = docs.select(key.alias("key"), F.col(f"`{id_}`").alias("id"), "text")
    places = stored(repeated_passages(texts), "passage-places").select(F.col("key").alias("passage_key"), F.col("places").alias("passage_places"))
    joined = docs.join(places, key == F.col("passage_key"), "left").select(*[docs[f"`{c}`"] for c in docs.columns], "passage_places")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_cut(docs.columns), f"{schema}, removed_spans array<struct<start: long, end: long>>")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` without the passages that an earlier document holds as well."""
    cut = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "text", F.size("removed_spans").alias("n_removed"), "removed_spans")
