"""What text filters remove alone, together and in every order.

A filter that runs late finds little left to remove, so its own count says little about
its worth.  The audit counts documents by the set of filters that they fail and derives
from it what each filter removes at each place of each order.

Copies are found in radix tries.  Texts are dealt into ranges by prefixes just long enough
to part them evenly, and every range fills one compressed trie, whose terminals hold the
smallest id with their text.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import groupby, permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import text_slices
from tideline.llm.storage import stored
from tideline.session import read_table

CAPITALS = bytes(range(65, 91))
LATER_BYTES = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first one
SYMBOLS = re.compile(rb"[#$%&*|]")
RANGE_BYTES = 32 << 20  # text that one trie should hold
SAMPLES = 50  # sampled texts for each range
MOST_SAMPLES = 100_000
PREFIX = 256  # characters of a sampled text

FILTER_INTERACTIONS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT *, list_filter(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS words FROM docs
), marks AS (
    SELECT doc_id, part, unnest(['A', 'B', 'C', 'D', 'E']) AS filter, unnest([
        len(words) < 200,
        100 * len(list_distinct(words)) < 50 * len(words),
        100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)
    ]) AS fails
    FROM split
), failing AS (
    SELECT doc_id, part, coalesce(string_agg(filter, '') FILTER (fails), '') AS failing FROM marks GROUP BY ALL
), counts AS (
    SELECT part, failing, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), removals AS (
    SELECT part, filter_order, failing, n, good, toxic,
           CASE WHEN failing = '' THEN 6 ELSE list_min(list_transform(string_split(failing, ''), lambda f: strpos(filter_order, f))) END AS at_step
    FROM counts, orders
), steps AS (
    SELECT part, filter_order, step::INT AS step, substr(filter_order, step, 1) AS filter,
           sum(n) FILTER (at_step > step) AS kept, sum(n) FILTER (at_step = step) AS removed,
           sum(n) FILTER (at_step < step AND contains(failing, substr(filter_order, step, 1))) AS redundant,
           sum(n) FILTER (failing = substr(filter_order, step, 1)) AS unique_fails,
           sum(good) FILTER (at_step = step) AS good_lost, sum(toxic) FILTER (at_step = step) AS toxic_lost
    FROM removals, range(1, 6) s(step) GROUP BY ALL
)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, filter), 0)::BIGINT AS shapley
FROM steps
"""


def too_short(text: bytes, words: list[bytes]) -> bool:
    return len(words) < 200


def repetitive(text: bytes, words: list[bytes]) -> bool:
    return 2 * len(set(words)) < len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    """More than 2 % of the characters are A-Z."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return 50 * capitals > len(text.translate(None, LATER_BYTES))


def symbols(text: bytes, words: list[bytes]) -> bool:
    return SYMBOLS.search(text) is not None


# Filters by letter; each takes a text and its words.  One letter more stands for copies.
FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {"A": too_short, "B": repetitive, "C": shouting, "D": symbols}
COPY = "E"


@dataclass
class Node:
    """The end of an edge in a trie: the edge's text, the edges that follow, and the smallest id whose text ends here."""

    label: bytes
    edges: dict[int, Node] = field(default_factory=dict)
    lowest: int | None = None


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, halving the part in question."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, id_: int) -> int:
    """Put ``text`` into the trie and return the smallest id that it was put in with."""
    node, at = root, 0
    while at < len(text):
        edge = node.edges.get(text[at])
        if edge is None:
            edge = node.edges[text[at]] = Node(text[at:])
        elif not text.startswith(edge.label, at):
            shared = common(edge.label, text[at : at + len(edge.label)])
            upper = node.edges[text[at]] = Node(edge.label[:shared], {edge.label[shared]: edge})
            edge.label = edge.label[shared:]
            edge = upper
        node, at = edge, at + len(edge.label)
    node.lowest = id_ if node.lowest is None else min(node.lowest, id_)
    return node.lowest


@dataclass
class Ranges:
    """Lower bounds of text ranges, the number of parts of each, and the first part's number."""

    bounds: list[bytes]
    parts: list[int]
    first: list[int]

    def of(self, text: bytes) -> int:
        """The range's part that a text belongs to; equal texts belong to the same one."""
        i = bisect_right(self.bounds, text) - 1
        return self.first[i] + (zlib.crc32(text) % self.parts[i] if self.parts[i] > 1 else 0)


def even_ranges(sample: list[tuple[bytes, int]], count: int) -> Ranges:
    """Cut sorted texts into about ``count`` ranges of equal size, from a sample of (prefix, size).

    A bound is only as long as it must be to part two neighbours.  If one prefix makes
    up several ranges alone, texts are dealt among that many parts by their hash.
    """
    share = sum(size for _, size in sample) / count
    bounds, sizes, last = [b""], [0], b""
    for prefix, same in groupby(sorted(sample), key=lambda x: x[0]):
        size = sum(n for _, n in same)
        if sizes[-1] and sizes[-1] + size > share:
            bounds.append(prefix[: common(last, prefix) + 1])
            sizes.append(0)
        sizes[-1] += size
        last = prefix
    parts = [max(1, round(size / share)) for size in sizes]
    return Ranges(bounds, parts, [sum(parts[:i]) for i in range(len(parts))])


def text_ranges(docs: DataFrame, id_: str, text: str) -> Ranges:
    """Ranges of about ``RANGE_BYTES`` of text each, from a bounded sample of prefixes."""
    total = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    count = -(-total.bytes // RANGE_BYTES)
    if count < 2:
        return Ranges([b""], [1], [0])
    cells = min(1.0, min(SAMPLES * count, MOST_SAMPLES) / total.rows) * (1 << 30)
    chosen = docs.where(F.pmod(F.xxhash64(id_, F.octet_length(text)), F.lit(1 << 30)) < cells).where(F.octet_length(text) > 0)
    sample = chosen.select(F.substring(text, 1, PREFIX).cast("binary").alias("prefix"), F.octet_length(text).alias("size")).collect()
    return even_ranges([(bytes(r.prefix), r.size) for r in sample], count) if sample else Ranges([b""], [1], [0])


ROWS = "id long, part string, failing string, n long"


def _examine(ranges: Ranges):
    """Apply the filters to every text, and name copies whose lower id came earlier in the task.

    These, and texts without an id, go on without their text: only the others must meet.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: dict[bytes, int] = {}
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                raw, found = data.tobytes(), Counter()
                for id_, part, a, b in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    text = raw[a:b]
                    words = text.split()
                    failing = "".join(letter for letter, fails in FILTERS.items() if fails(text, words))
                    key = blake2b(text, digest_size=16).digest()
                    if id_ is None or lowest.get(key, id_) < id_:
                        found[id_, part, failing + COPY * (id_ is not None), None] += 1
                    else:
                        lowest[key] = id_
                        found[id_, part, failing, text] += 1
                ids, parts, failing, texts = (list(c) for c in zip(*found, strict=True))
                at = [(id_ or 0) % (ranges.first[-1] + ranges.parts[-1]) if text is None else ranges.of(text) for id_, text in zip(ids, texts, strict=True)]
                columns = [pa.array(ids, pa.int64()), pa.array(parts, pa.string()), pa.array(failing, pa.string()), pa.array(found.values(), pa.int64()), pa.array(at, pa.int32()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "failing", "n", "range", "text"])

    return run


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the rows whose text a smaller id has too.  Rows come by range and id, so the smallest id is the first."""
    trie, current = Node(b""), None
    for batch in batches:
        failing = []
        for id_, letters, range_, text in zip(*(batch.column(i) for i in (0, 2, 4, 5)), strict=True):
            if range_.as_py() != current:
                trie, current = Node(b""), range_.as_py()
            copy = text.is_valid and insert(trie, text.as_py(), id_.as_py()) < id_.as_py()
            failing.append(letters.as_py() + COPY * copy)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(failing, pa.string()), batch.column(3)], names=["id", "part", "failing", "n"])


def failed_filters(docs: DataFrame, id_: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """The filters that each document fails.

    Returns ``id``, ``part``, ``failing`` (letters in order, empty if it passes all) and ``n``, the
    number of equal rows counted together.  A null text is empty and a null ``part``
    an empty string.  A text is a copy if a smaller id has the same one; rows with a
    null id neither are copies nor have any.
    """
    docs = docs.select(F.col(id_).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    examined = docs.mapInArrow(_examine(text_ranges(docs, "id", "text")), f"{ROWS}, range int, text binary")
    return examined.repartition("range").sortWithinPartitions("range", "id").mapInArrow(_find_copies, ROWS)


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of each filter at each step of each order, for every ``part`` of ``failed``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document labelled twice counts once.  See
    :func:`document_filter_audit` for the columns.
    """
    spark, letters = failed.sparkSession, "".join([*FILTERS, COPY])
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    sums = [F.sum("n").alias("n"), *[F.sum(F.when(F.col(c) == 1, F.col("n")).otherwise(0)).alias(c) for c in ("quality", "toxic")]]
    counts = failed.join(marks, failed.id == marks.doc_id, "left").groupBy("part", "failing").agg(*sums)

    # What a step removes depends on which filters ran before it, not on their order.
    orders = [("".join(order), i + 1, "".join(sorted(order[:i])), letter) for order in permutations(letters) for i, letter in enumerate(order)]
    steps = [F.struct(F.lit(before).alias("before"), F.lit(letter).alias("letter")) for before, letter in sorted({o[2:] for o in orders})]
    fails = F.contains("failing", F.col("step.letter"))
    gone = F.expr("translate(failing, step.before, '') <> failing")
    first = fails & ~gone

    def total(condition, column: str = "n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    at_step = counts.withColumn("step", F.explode(F.array(*steps))).groupBy("part", "step.before", "step.letter").agg(
        total(~fails & ~gone).alias("kept"), total(first).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failing") == F.col("step.letter")).alias("unique_fails"), total(first, "quality").alias("good_lost"), total(first, "toxic").alias("toxic_lost"),
        # Each of a document's failed filters comes first, and removes it, in an equal share of the orders.
        F.sum(F.when(fails, F.col("n") * F.lit(len(orders) // len(letters)) / F.char_length("failing")).otherwise(0)).cast("long").alias("shapley"),
    )
    named = spark.createDataFrame(orders, "filter_order string, step int, before string, letter string")
    return at_step.join(F.broadcast(named), ["before", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove from each source of ``documents``, in all 120 orders.

    One row per ``part`` (source), ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (its filter would remove them, but an earlier one has),
    ``unique_fails`` (they fail this filter only), removed ones labelled good or toxic, and
    ``shapley``, all that the filter removes in the 120 orders together.
    """
    failed = stored(failed_filters(read_table(spark, base, "documents")), "failed-filters")
    return filter_interactions(failed, read_table(spark, base, "labels"))
