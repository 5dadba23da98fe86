"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

Words are terms and their counts are weights.  For every sample, each term draws two
gamma variates and a uniform one from its own hash, which with its weight give it a
position on an exponential clock; the earliest term, with its rounded weight, is the
sample.  Two texts agree on a sample with a probability that equals the generalised
Jaccard similarity of their word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.session import read_table

SAMPLES = 16
BREAKS = "\t\n\u000b\f\r"  # with the space, what parts words


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1 from ``width`` bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) / float(1 << width)


def _draws(term: Column, sample: int) -> tuple[Column, Column, Column]:
    """Gamma(2, 1) variate r, logarithm of another one, and a uniform variate, fixed by term and sample."""
    a, b = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    r = -F.ln(_uniform(a, 0, 21) * _uniform(a, 21, 21))
    return r, F.ln(-F.ln(_uniform(b, 0, 31) * _uniform(b, 31, 31))), _uniform(a, 42, 21)


def _position(term: Column, log_weight: Column, r: Column, log_c: Column, uniform: Column) -> Column:
    """Place of a term on the clock in the upper bits, and in the lower ones a mark of the
    term and its rounded weight, so that the smallest number is the sample itself."""
    step = F.floor(log_weight / r + uniform)
    place = F.floor((log_c - r * (step - uniform) - r + 128.0) * float(1 << 31))
    return F.shiftleft(place, 24).bitwiseOR(F.xxhash64(term, step).bitwiseAND(F.lit((1 << 24) - 1)))


def _words(text: Column) -> Column:
    return F.split(F.translate(text, BREAKS, " " * len(BREAKS)), " ")


def fingerprints(texts: DataFrame, key: str, first: str, second: str, samples: int = SAMPLES) -> DataFrame:
    """Sample the word counts of two text columns in one pass.

    ``key`` must be unique and non-null.  Returns ``key`` and, named like the columns, an array of
    ``samples`` longs for each text; a text without words has zeros.  The two texts of a row
    share their terms' draws, which are most of the work.
    """
    # The empty word, which every row gets once and which has no weight, keeps rows without words.
    both = texts.select(key, F.posexplode(F.array(_words(F.col(first)), _words(F.col(second)))).alias("side", "words"))
    words = both.select(key, "side", F.explode("words").alias("word"))
    counted = words.select(key, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"), "side")
    counts = counted.groupBy(key, "term").agg(F.sum(1 - F.col("side")).alias("n0"), F.sum("side").alias("n1"))
    logs = counts.select(key, "term", *[F.when(F.col("term").isNotNull(), F.ln(f"n{i}")).alias(f"log{i}") for i in (0, 1)])
    draws = [_draws(F.col("term"), s) for s in range(samples)]
    mins = [F.min(_position(F.col("term"), F.col(f"log{i}"), *d)).alias(f"s{i}_{s}") for i in (0, 1) for s, d in enumerate(draws)]
    found = logs.groupBy(key).agg(*mins)
    return found.select(key, *[F.array(*[F.coalesce(f"s{i}_{s}", F.lit(0)) for s in range(samples)]).alias(c) for i, c in enumerate((first, second))])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def spelled(samples: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each sample."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 16, "0")), "")


def _followers(places: DataFrame) -> DataFrame:
    """For every text, its ``id`` and the text before it by id: ``key``, ``before`` and ``half`` of that one's length.

    Sorts narrow rows by ranges; only the number of rows in each range, not rows,
    passes through the driver to join their ends.
    """
    sorted_ = places.repartitionByRange("id", "key").sortWithinPartitions("id", "key")
    placed = stored(sorted_.withColumn("at", F.monotonically_increasing_id()), "fingerprint-order")
    last = [r.last for r in placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.max("at").alias("last")).orderBy("part").collect()]
    heads = [at >> 33 << 33 for at in last]
    ends = placed.sparkSession.createDataFrame([*zip(last, heads[1:] + heads[:1], strict=True)], "at long, next long")
    next_ = placed.join(F.broadcast(ends), "at", "left").select(F.col("key").alias("before"), F.floor(F.col("n") / 2).alias("half"), F.coalesce("next", F.col("at") + 1).alias("at"))
    return placed.select("key", "id", "at").join(next_, "at").select("key", "id", "before", F.col("half").cast("int").alias("half"))


def edited_fingerprints(docs: DataFrame, id_: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every whole text and an edited form of it, to see how far fingerprints follow an edit.

    The edited text has its second half replaced by as much of the start of the next text by
    ascending id (after the last comes the first).  Returns ``id_``, ``n_chars``, ``edited_sha256``,
    both fingerprints, and the likeness of the text's fingerprint to the edited one's
    (``near_edited``) and to the next text's (``near_next``).  Null texts count as empty, null
    ids come first, texts with the same id go by a hash, and rows that repeat both id and text
    share a place and a next text.
    """
    rows = docs.select(F.col(id_).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    places = rows.groupBy("key").agg(F.min("id").alias("id"), F.max(F.char_length("text")).alias("n"), F.count("*").alias("copies"))
    order = stored(_followers(places).join(places.select("key", "copies"), "key"), "fingerprint-followers")
    # Each text meets the length of the half it must fill in the text before it.  All branches read the same
    # columns of the texts and of the halves given on, so that Spark shuffles each of them once; repeated rows
    # fall together where the join has sorted them.
    texts = rows.select("key", "text").join(order, "key").groupBy("key").agg(*[F.first(c).alias(c) for c in ("text", "before", "half")])
    given = texts.select(F.col("before").alias("key"), F.left("text", F.col("half")).alias("given"))
    n = F.char_length("text")
    edited = F.concat(F.left("text", (n - F.floor(n / 2)).cast("int")), F.col("given"))
    pairs = texts.join(given, "key").select("key", "text", edited.alias("edited"))
    prints = fingerprints(pairs, "key", "text", "edited", samples)
    facts = pairs.select("key", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    prints = stored(facts.join(prints, "key"), "fingerprints")
    after = prints.join(order, "key").select(F.col("before").alias("key"), F.col("text").alias("after"))
    whole = prints.join(order.select("key", "id", F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy")), "key").join(after, "key")
    return whole.select(
        F.col("id").alias(id_), "n_chars", "edited_sha256", spelled(F.col("text")).alias("fingerprint"), spelled(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("after")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited forms."""
    return edited_fingerprints(read_table(spark, base, "documents"))
