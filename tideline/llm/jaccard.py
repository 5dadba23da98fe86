"""Exact similarity join of texts on their sets of word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from prefixes: with all shingles in one fixed order,
rarest first, two similar sets must share one of their first few shingles, and
they must share ``m`` of them once each prefix is ``m - 1`` shingles longer.  Every
text picks the ``m`` with the lowest estimated cost, so texts made of frequent
shingles pay for a longer prefix and are compared with far fewer others.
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

SHINGLE_WORDS = 5
PERCENT = 75
MOST_MATCHES = 4  # longest choice of shared prefix shingles
PAIR_MATCHES = 2  # shared shingles that the complete comparison asks of a pair: more cost more rows than they save checks
CHECK_COST = 8.0  # cost of checking a candidate, in prefix rows read
SKETCH_BITS = 22  # shingle frequencies are counted in 2**22 hashed cells, whatever the input's size
SKETCH_WORDS = 8  # size of a set's sketch, in 64-bit numbers
PART_BITS = 16  # cells that are summed together; a cell's place in its part takes 16 bits


def shingle_sets(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted distinct shingles of every text, slice by slice."""
    for rows, data, offsets in text_slices(batch, text):
        hashes, _, _, starts = words(data, offsets)
        all_, first = shingles(hashes, starts, SHINGLE_WORDS)
        yield rows, [np.unique(all_[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def class_id(shingle_set: np.ndarray) -> int | None:
    """One number for equal sets; none for the empty set."""
    if not len(shingle_set):
        return None
    total = mixed(shingle_set + np.uint64(len(shingle_set))).sum(dtype=np.uint64)
    return int(mixed(np.array([total]))[0].astype(np.int64))


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set must share with any set that is similar enough."""
    return -(-size * percent // 100)


PROFILE = "id long, key long, n_shingles long, class long, sketch array<long>, part long, places binary, hits binary"


def parities(shingle_set: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_WORDS`` * 64 cells holds an odd number of the shingles, as 64-bit numbers.

    Two sets differ in at least as many shingles as their parities do.
    """
    counts = np.bincount((shingle_set % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _cells(shingle_set: np.ndarray) -> np.ndarray:
    return (shingle_set >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _profile(text: str):
    """Per text its set's size and class; per task the shingle counts of all cells in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PROFILE.split(", ")]
        no_sketch = pa.nulls(1, pa.list_(pa.int64()))
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for rows, sets in shingle_sets(batch, text):
                for s in sets:
                    np.add.at(counts, _cells(s), 1)
                n = len(sets)
                sizes, classes = pa.array([len(s) for s in sets], pa.int64()), pa.array([class_id(s) for s in sets], pa.int64())
                sketches = pa.array([parities(s) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), sizes, classes, sketches, pa.nulls(n, pa.int64()), *[pa.nulls(n, pa.binary())] * 2], names=names)
        for part, of_part in enumerate(counts.reshape(-1, 1 << PART_BITS)):
            used = np.flatnonzero(of_part)
            if len(used):
                found = [pa.array([part]), pa.array([used.astype(np.uint16).tobytes()], pa.binary()), pa.array([of_part[used].tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, no_sketch, *found], names=names)

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the cells of each part."""
    sums = {}
    for batch in batches:
        for part, places, hits in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            total = sums.setdefault(part, np.zeros(1 << PART_BITS, np.int64))
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(hits, np.int64)
    for part, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["part", "hits"])


def _frequencies(profile: DataFrame) -> np.ndarray:
    """Estimated number of texts with the shingles of each cell: what it holds above the noise of rare ones."""
    counts = np.zeros((1 << (SKETCH_BITS - PART_BITS), 1 << PART_BITS), np.float32)
    parts = profile.where("part is not null").select("part", "places", "hits").repartition("part")
    for part, hits in parts.mapInArrow(_sums, "part long, hits binary").collect():  # 16 MB in all, whatever the input
        counts[part] = np.frombuffer(hits, np.float32)
    mean = counts.mean(dtype=np.float64)
    counts -= np.float32(mean + 3 * np.sqrt(mean))
    return np.maximum(counts, 0, out=counts).ravel() + np.float32(1)


def _prefixes(text: str, often: np.ndarray, percent: int):
    """Prefix shingles of every text, each class once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, sets in shingle_sets(batch, text):
                out = []
                for s in sets:
                    c = class_id(s)
                    if c is None or c in seen:
                        continue
                    seen.add(c)
                    df = often[_cells(s)]
                    order = np.argsort(df, kind="stable")
                    shortest = len(s) - least_overlap(len(s), percent) + 1
                    ends = np.arange(shortest, min(shortest + MOST_MATCHES - 1, len(s)) + 1)
                    rows_read = np.cumsum(df[order[: ends[-1]]])[ends - 1]
                    m = int(np.argmin(rows_read * (1 + CHECK_COST / np.arange(1, len(ends) + 1))))
                    kept = s[order[: ends[m]]]
                    out.append((kept, np.full(len(kept), c), np.full(len(kept), len(s)), np.full(len(kept), m + 1), np.arange(len(kept))))
                if out:
                    token, *rest = (np.concatenate(x) for x in zip(*out, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), *map(pa.array, rest)], names=["token", "class", "size", "needed", "place"])

    return run


def _similar(percent: int):
    """The groups of the pairs whose texts are of the named classes and similar enough, counted exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, left in shingle_sets(batch, "x"):
                right = [s for _, sets in shingle_sets(rows, "y") for s in sets]
                keep = []
                for a, b, x, y in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), left, right, strict=True):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both) and class_id(x) == a and class_id(y) == b)
                yield rows.select([2, 3]).filter(pa.array(keep, pa.bool_()))

    return run


def _worth_checking(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that may still be similar, from sizes and the number of shared prefix shingles.

    A set has ``least_overlap - needed`` shingles behind its prefix.  Similar sets share
    ``percent / (100 + percent)`` of their total size; what the part behind the prefix
    can't supply must be among the shared prefix shingles.
    """
    counted = pairs.groupBy("a", "b").agg(F.sum("weight").alias("shared"), *[F.first(c).alias(c) for c in ("size_a", "size_b", "needed_a", "needed_b", "group_a", "group_b")])
    behind = [F.ceil(F.col(f"size_{x}") * percent / 100) - F.col(f"needed_{x}") for x in "ab"]
    overlap = F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent))
    enough = (F.col("shared") >= F.least("needed_a", "needed_b")) & (F.col("shared") + F.greatest(*behind) >= overlap)
    return counted.where(enough).select("a", "b", "group_a", "group_b")


def similarity_groups(docs: DataFrame, id_: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group texts that are linked, directly or over others, by similar shingle sets.

    Returns one row per row of ``docs``: ``id_``, ``n_shingles`` (size of its set of
    distinct five-word shingles; a shorter text is one shingle) and ``component_id``,
    the smallest ``id_`` in its group.  Null and empty texts have no shingles and form
    groups of their own.  Equal sets count as one text throughout, so copies are never
    paired with each other.  ``id_`` must be an integer column; repeated ids are
    allowed, and a row with a null id takes the smallest id of its group, if any.

    Large groups of near copies are joined step by step: twice the texts with a common prefix
    shingle are compared with the most central of them; then only texts that are still in
    different groups are compared, and those completely.
    """
    docs = docs.select(F.col(id_).cast("long").alias("id"), F.col(text).alias("text"))
    keyed = docs.select("id", F.coalesce("id", F.xxhash64("text")).alias("key"), "text")
    seen = stored(keyed.mapInArrow(_profile("text"), PROFILE), "jaccard-profile")
    rows = seen.where("part is null").select("id", "key", "n_shingles", "class", "sketch")

    prefixes = docs.select("text").mapInArrow(_prefixes("text", _frequencies(seen), percent), "token long, class long, size long, needed long, place long")
    shared = stored(shared_runs(prefixes, "token", "class").drop("first", "previous"), "jaccard-prefixes")
    samples = stored(rows.where("class is not null").groupBy("class").agg(F.min("key").alias("key"), F.first("sketch").alias("sketch")), "jaccard-classes")
    texts = keyed.select("key", "text")

    def checked(pairs: DataFrame) -> DataFrame:
        """Links between the groups of similar texts; one text stands for each class."""
        for side, name in (("a", "x"), ("b", "y")):
            pairs = pairs.join(samples.select(F.col("class").alias(side), F.col("key").alias(f"key_{name}")), side)
        pairs = stored(pairs, "jaccard-pairs")
        for name in ("x", "y"):
            # A row that the table repeats is needed once.
            wanted = texts.join(pairs.select(F.col(f"key_{name}").alias("key")).distinct(), "key", "left_semi").distinct()
            pairs = pairs.join(wanted.withColumnRenamed("text", name), F.col(f"key_{name}") == F.col("key")).drop("key", f"key_{name}")
        return stored(pairs.select("a", "b", "group_a", "group_b", "x", "y").mapInArrow(_similar(percent), "group_a long, group_b long"), "jaccard-links").toDF("a", "b")

    alone = shared.withColumns({"group": F.col("class"), "weight": F.lit(1)})
    groups = connected_components(checked(_worth_checking(_with_centre(alone), percent)))
    groups = connected_components(checked(_worth_checking(_with_centre(_still_apart(shared, groups)), percent)), groups)
    apart = _still_apart(shared, groups).join(samples.select("class", "sketch"), "class")
    groups = connected_components(checked(_pairs_apart(apart, percent)), groups)

    grouped = rows.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("component", "class"))
    lowest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(lowest, "group", "left").select(F.col("id").alias(id_), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _still_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix shingles that occur in several groups, with the largest of these.

    A copied passage gives many shingles with the very same texts; the first
    in the prefixes stands for all, and ``weight`` counts them.
    """
    named = shared.join(groups.withColumnRenamed("node", "class"), "class", "left").select("token", "class", "size", "needed", "place", F.coalesce("component", "class").alias("group"))
    members = [F.count("*").alias("n"), F.bit_xor("class").alias("x"), F.bit_xor(F.xxhash64("class")).alias("y"), F.min("place").alias("place")]
    counts = named.groupBy("token", "group").agg(*members).groupBy("token").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"), F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.min("place").alias("place")
    )
    alike = counts.where("groups > 1").groupBy("n", "x", "y", "largest").agg(F.min_by("token", F.struct("place", "token")).alias("token"), F.count("*").alias("weight"))
    return stored(named.join(alike.select("token", "largest", "weight"), "token"), "jaccard-apart")


def _with_centre(shared: DataFrame) -> DataFrame:
    """Pair the texts of each shingle with the most central of them, unless it is of their group.

    That is the text with the most shared shingles in its prefix.  Among near copies that
    differ in a few places each, it is the one with the fewest changes of its own, so most
    of the others are similar to it even where they aren't to each other.
    """
    ranked = shared.join(shared.groupBy("class").agg(F.sum("weight").alias("rank")), "class")
    centre = F.max_by(F.struct("class", "size", "needed", "group"), F.struct("rank", "class"))
    pairs = shared.join(ranked.groupBy("token").agg(centre.alias("b")), "token").where("group <> b.group")
    sides = [F.col(f"{side}{c}").alias(f"{c}_{name}") for c in ("size", "needed", "group") for side, name in (("", "a"), ("b.", "b"))]
    return pairs.select(F.col("class").alias("a"), F.col("b.class").alias("b"), "weight", *sides)


def _pairs_apart(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts in different groups that may be similar.

    Of the texts with one shingle, those in its largest group aren't paired with each
    other: only the rest is paired, with each other and with that group.

    The sizes of two texts tell how many shingles they must share, often more than either
    text alone requires.  The first ``matches`` of these then lie within a shorter prefix of
    both, so shingles behind it make no pair, and pairs with fewer common ones are dropped.
    So are pairs whose sketches differ in more places than two similar sets can: among many
    loosely related texts this leaves little but the similar pairs.
    """
    a, b = apart.where("group <> largest").alias("a"), apart.alias("b")
    close = F.expr(f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)")
    once = F.expr("b.group = b.largest or a.class < b.class")
    overlap = F.ceil((F.col("a.size") + F.col("b.size")) * percent / (100 + percent))
    reach = [overlap - F.ceil(F.col(f"{x}.size") * percent / 100) + F.col(f"{x}.needed") for x in "ab"]  # as far as the stored prefixes go
    matches = F.least(F.lit(PAIR_MATCHES), *reach)
    differing = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    alike = differing <= F.col("a.size") + F.col("b.size") - 2 * overlap
    early = [F.col(f"{x}.place") < F.col(f"{x}.size") - overlap + matches for x in "ab"]
    pairs = a.join(b, F.expr("a.token = b.token and a.group <> b.group") & close & once & early[0] & early[1] & alike)
    # The same shingle may make a pair either way round, so both ways are named alike.
    named = pairs.select(F.least("a.class", "b.class").alias("a"), F.greatest("a.class", "b.class").alias("b"), "a.weight", matches.alias("matches"), F.least("a.group", "b.group").alias("group_a"), F.greatest("a.group", "b.group").alias("group_b"))
    counted = named.groupBy("a", "b").agg(F.sum("weight").alias("shared"), *[F.first(c).alias(c) for c in ("matches", "group_a", "group_b")])
    return counted.where("shared >= matches").select("a", "b", "group_a", "group_b")


def drop_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Keep one row, the first in the table, of each group of similar texts; texts without words all stay.

    ``docs`` must be a stored table, whose rows keep their order from one read to the next.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = stored(similarity_groups(numbered, "_row", percent=percent), "jaccard-kept")
    return numbered.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").drop("_row")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-copies among all ``documents``."""
    return similarity_groups(read_table(spark, base, "documents"))
