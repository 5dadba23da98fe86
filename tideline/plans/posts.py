"""Captured social posts: typed ingestion, word counts (all-time, tumbling
and hopping windows), language routing, entity sentiment for coin terms, a
search index keyed by post id with queries on it, and a text archive.

Input: ``post_lines`` (``source_file``, ``line_no``, ``raw``), one JSON
object per line.  The same post may be captured again in another file.
"""

from __future__ import annotations

import logging
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tideline.functions.text import ascii_words, space_words, strip_literal
from tideline.functions.time import utc_day
from tideline.operators.changelog import last_per_key
from tideline.operators.windows import windowed
from tideline.session import run_dir, stream_table
from tideline.sinks.keyed import lookup_keyed, read_keyed, write_keyed, write_quarantine
from tideline.sources.posts import POST_COLUMNS, accepted_posts, parse_posts, parse_raw, post_lines

log = logging.getLogger(__name__)

# Coin names whose mentions are scored.
COIN_TERMS = ["orbium", "zentacoin", "krypta", "velocoin", "nimbex"]
TRANSLATED_PREFIX = "Translated: "
ENTITY_COLUMNS = ["CreatedAt", "Id", "Entity", "Text", "SentimentScore", "SentimentMagnitude", "Salience"]


def post_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse post lines with a declared schema into typed posts keyed by Id.

    Rejected lines (not a JSON object, or no integer id) go to a quarantine
    table; accepted posts are written hash-partitioned by Id, one row per
    accepted line (a post captured twice gives two rows).
    """
    out = out or run_dir(spark, "post_ingest")
    parsed = parse_posts(post_lines(spark, base)).persist()
    write_quarantine(
        parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "raw", "reason"),
        f"{out}/rejected",
    )
    posts = parsed.where(F.col("reason").isNull()).select(*POST_COLUMNS)
    posts.repartition("Id").write.mode("errorifexists").parquet(f"{out}/posts")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/posts").select(*POST_COLUMNS)


# Accepted posts in DuckDB terms, shared by the SQL oracles below.
_POSTS_SQL = """
WITH l AS (
  SELECT source_file, line_no, raw, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS j
  FROM post_lines
), posts AS (
  SELECT source_file, line_no,
    epoch(try_strptime(json_extract_string(j, '$.date') || ' ' || json_extract_string(j, '$.time'), '%Y-%m-%d %H:%M:%S'))::BIGINT AS CreatedAt,
    TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS Id,
    json_extract_string(j, '$.language') AS Lang,
    CASE WHEN json_type(j, '$.retweet') = 'BOOLEAN' THEN json_extract(j, '$.retweet')::BOOLEAN END AS Retweet,
    lower(json_extract_string(j, '$.tweet')) AS Text
  FROM l WHERE j IS NOT NULL AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL
)
"""
POST_INGEST_SQL = _POSTS_SQL + "SELECT * FROM posts"


def _word_counts(posts: DataFrame) -> DataFrame:
    words = posts.select(F.explode(space_words(F.col("Text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All-time count of every word of the (lower-cased) post texts, split at
    single spaces, kept as a table keyed by word."""
    out = out or run_dir(spark, "word_count")
    counts = _word_counts(accepted_posts(spark, base).where(F.col("Text").isNotNull()))
    write_keyed(counts, f"{out}/counts", ["word"], "replace")
    return read_keyed(spark, f"{out}/counts").select("word", "count")


WORD_COUNT_SQL = _POSTS_SQL + r"""
, w AS (
  SELECT CASE WHEN Text = '' THEN [''] WHEN regexp_replace(Text, '( )+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(Text, '( )+$', ''), ' ') END AS ws
  FROM posts WHERE Text IS NOT NULL
)
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(ws) AS word FROM w) GROUP BY word
"""


def _words_per_second(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word per creation second (word tokenizer), before windowing."""
    posts = accepted_posts(spark, base).where(F.col("CreatedAt").isNotNull() & F.col("Text").isNotNull())
    words = posts.select("CreatedAt", F.explode(ascii_words(F.col("Text"))).alias("word"))
    return words.groupBy("word", "CreatedAt").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "ts", F.timestamp_seconds("CreatedAt")
    )


def word_count_windowed(spark: SparkSession, base: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of post creation time, splitting on non-word characters."""
    per_second = _words_per_second(spark, base)
    return windowed(per_second, ["word"], "ts", size).agg(F.sum("n").alias("count")).select(
        "word", "window_start", "window_end", "count"
    )


_ASCII_WORDS_SQL = _POSTS_SQL + r"""
, w AS (
  SELECT CreatedAt, CASE WHEN Text = '' THEN [''] WHEN regexp_replace(Text, '([^A-Za-z0-9_]+)+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(Text, '([^A-Za-z0-9_]+)+$', ''), '[^A-Za-z0-9_]+') END AS ws
  FROM posts WHERE Text IS NOT NULL AND CreatedAt IS NOT NULL
), words AS (SELECT CreatedAt, unnest(ws) AS word FROM w)
"""
WORD_COUNT_WINDOWED_SQL = _ASCII_WORDS_SQL + """
SELECT word, to_timestamp(CreatedAt - CreatedAt % 5) AS window_start, to_timestamp(CreatedAt - CreatedAt % 5 + 5) AS window_end,
       count(*)::BIGINT AS count
FROM words GROUP BY ALL
"""


def word_count_hopping(
    spark: SparkSession, base: str, size: str = "5 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Word counts over overlapping windows of ``size`` advancing by ``slide``."""
    per_second = _words_per_second(spark, base)
    return windowed(per_second, ["word"], "ts", size, slide).agg(F.sum("n").alias("count")).select(
        "word", "window_start", "window_end", "count"
    )


WORD_COUNT_HOPPING_SQL = _ASCII_WORDS_SQL + """
, starts AS (
  SELECT word, CreatedAt, unnest(range(CreatedAt - CreatedAt % 2 - 4, CreatedAt + 1, 2)) AS s FROM words
)
SELECT word, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, count(*)::BIGINT AS count
FROM starts WHERE CreatedAt >= s AND CreatedAt < s + 5 GROUP BY ALL
"""


def store_words(spark: SparkSession, base: str, out: str) -> None:
    """Store the counts of all words (non-word characters part them): of all time in ``words``, per minute in ``minutes``."""
    posts = accepted_posts(spark, base).where(F.col("Text").isNotNull())
    minute = F.timestamp_seconds(F.col("CreatedAt") - F.pmod(F.col("CreatedAt"), F.lit(60)))
    words = posts.select(minute.alias("window_start"), F.explode(ascii_words(F.col("Text"))).alias("word"))
    per_minute = words.groupBy("word", "window_start").agg(F.count("*").alias("count")).persist()
    write_keyed(per_minute.groupBy("word").agg(F.sum("count").alias("count")), f"{out}/words", ["word"])
    write_keyed(per_minute.where(F.col("window_start").isNotNull()), f"{out}/minutes", ["word", "window_start"], deal_by=["word"])
    per_minute.unpersist()


def word_total(spark: SparkSession, store: str, word: str) -> DataFrame:
    """Stored all-time count of one word; no row if it never occurred.  Reads one bucket."""
    return lookup_keyed(spark, f"{store}/words", word=word).select("word", "count")


def word_range(spark: SparkSession, store: str, low: str, high: str) -> DataFrame:
    """Stored all-time counts of the words from ``low`` to ``high``, inclusive, in the order of their bytes.

    Buckets are sorted by word, so only the parts of files that hold the range are read.
    """
    return read_keyed(spark, f"{store}/words").where(F.col("word").between(low, high)).select("word", "count")


def word_minutes(spark: SparkSession, store: str, word: str, start: str, end: str) -> DataFrame:
    """Stored counts of one word per minute that starts from ``start`` to ``end``, inclusive.  Reads one bucket."""
    between = F.col("window_start").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    return lookup_keyed(spark, f"{store}/minutes", word=word).where(between).select("word", "window_start", "count")


def word_store_lookups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Answer three requests from stored word counts: one word, a range of words, and one word's minutes in a week."""
    out = out or run_dir(spark, "word_store_lookups")
    store_words(spark, base, out)
    never = F.lit(None).cast("timestamp").alias("window_start")
    one = word_total(spark, out, "orbium").select(F.lit("key").alias("request"), "word", never, "count")
    some = word_range(spark, out, "krypta", "orbium").select(F.lit("range").alias("request"), "word", never, "count")
    minutes = word_minutes(spark, out, "orbium", "2024-03-10 00:00:00+00:00", "2024-03-17 00:00:00+00:00")
    return one.unionByName(some).unionByName(minutes.withColumn("request", F.lit("windows")))


WORD_STORE_LOOKUPS_SQL = _ASCII_WORDS_SQL.replace(" AND CreatedAt IS NOT NULL", "") + """
, totals AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)
SELECT 'key' AS request, word, NULL::TIMESTAMPTZ AS window_start, count FROM totals WHERE word = 'orbium'
UNION ALL SELECT 'range', word, NULL, count FROM totals WHERE word BETWEEN 'krypta' AND 'orbium'
UNION ALL SELECT 'windows', word, to_timestamp(CreatedAt - CreatedAt % 60), count(*)::BIGINT FROM words
WHERE word = 'orbium' AND to_timestamp(CreatedAt - CreatedAt % 60) BETWEEN '2024-03-10 00:00:00+00' AND '2024-03-17 00:00:00+00' GROUP BY ALL
"""


def _originals(spark: SparkSession, base: str) -> DataFrame:
    return accepted_posts(spark, base).where(F.col("Retweet") == F.lit(False))


def post_language_routes(spark: SparkSession, base: str) -> DataFrame:
    """Original (not reposted) posts routed to an English or a non-English branch."""
    return _originals(spark, base).select(
        "source_file", "line_no", "Id", "Lang",
        F.when(F.col("Lang") == "en", F.lit("english")).otherwise(F.lit("other")).alias("route"),
    )


POST_LANGUAGE_ROUTES_SQL = _POSTS_SQL + """
SELECT source_file, line_no, Id, Lang, CASE WHEN Lang = 'en' THEN 'english' ELSE 'other' END AS route
FROM posts WHERE Retweet = false
"""

Translator = Callable[[pd.Series, pd.Series], pd.Series]
Scorer = Callable[[pd.DataFrame], pd.DataFrame]


def translate_posts(posts: DataFrame, translator: Translator | None = None) -> DataFrame:
    """Translate non-English texts (Lang not exactly ``en``).

    The default prefixes ``Translated: `` natively; a caller's translator
    receives batches of texts and languages through an Arrow pandas UDF.
    """
    english = F.coalesce(F.col("Lang") == "en", F.lit(False))
    if translator is None:
        translated = F.concat(F.lit(TRANSLATED_PREFIX), F.col("Text"))
    else:

        def translate_batch(text: pd.Series, lang: pd.Series) -> pd.Series:
            return translator(text, lang)

        translated = F.pandas_udf(translate_batch, StringType())(F.col("Text"), F.col("Lang"))
    return posts.withColumn("Text", F.when(english, F.col("Text")).otherwise(translated))


def _unit_hash(*cols) -> F.Column:
    """A value in [0, 1) derived from a hash of the columns."""
    scale = 1 << 53
    return F.pmod(F.xxhash64(*cols), F.lit(scale)).cast("double") / F.lit(float(scale))


def score_entities(entities: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Attach SentimentScore, SentimentMagnitude and Salience to entity rows.

    The default gives placeholder values in [0, 1) from a hash of the post,
    entity and position; a caller's scorer receives pandas batches of
    entity rows and returns them with the three score columns.
    """
    if scorer is None:
        key = [F.col("Id"), F.col("Entity"), F.col("pos")]
        return entities.withColumns(
            {
                "SentimentScore": _unit_hash(*key, F.lit("score")),
                "SentimentMagnitude": _unit_hash(*key, F.lit("magnitude")),
                "Salience": _unit_hash(*key, F.lit("salience")),
            }
        )
    schema = entities.schema.simpleString()[len("struct<"):-1]
    schema += ",SentimentScore double,SentimentMagnitude double,Salience double"

    def run(batches):
        for pdf in batches:
            yield scorer(pdf)

    return entities.mapInPandas(run, schema)


def term_entities(posts: DataFrame, terms: list[str]) -> DataFrame:
    """One row per mention of a listed term: the text lower-cased, ``#`` removed, split at single spaces."""
    tokens = F.split(strip_literal(F.lower(F.col("Text")), "#"), " ", -1)
    exploded = posts.select("CreatedAt", "Id", "Text", F.posexplode(tokens).alias("pos", "Entity"))
    return exploded.where(F.col("Entity").isin(terms))


def term_sentiment(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    terms: list[str] | None = None,
    translator: Translator | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Drop reposts, translate non-English posts, score every mention of a
    listed coin term and write the entity rows to their own output."""
    out = out or run_dir(spark, "term_sentiment")
    posts = translate_posts(_originals(spark, base), translator)
    scored = score_entities(term_entities(posts, terms or COIN_TERMS), scorer)
    scored.select(*ENTITY_COLUMNS).write.mode("errorifexists").parquet(f"{out}/entities")
    return spark.read.parquet(f"{out}/entities").select(*ENTITY_COLUMNS)


# Entity rows without their (pluggable) scores, for tests.
TERM_ENTITIES_SQL = _POSTS_SQL + """
, t AS (
  SELECT CreatedAt, Id, CASE WHEN Lang = 'en' THEN Text ELSE 'Translated: ' || Text END AS Text FROM posts
  WHERE Retweet = false
)
SELECT CreatedAt, Id, Entity, Text FROM (
  SELECT CreatedAt, Id, Text, unnest(string_split(replace(lower(Text), '#', ''), ' ')) AS Entity FROM t
) WHERE Entity IN ('orbium', 'zentacoin', 'krypta', 'velocoin', 'nimbex')
"""


def indexable_posts(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are JSON objects with a non-null integer id, with ``id`` and the raw line as ``doc``."""
    parsed = parse_raw(post_lines(spark, base))
    return parsed.where(F.col("post.id").isNotNull()).select(
        "source_file", "line_no", F.col("post.id").alias("id"), F.col("raw").alias("doc")
    )


def post_search_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store each raw post under its id, the last capture of an id winning;
    lines without an integer id are skipped and counted."""
    out = out or run_dir(spark, "post_search_index")
    lines = post_lines(spark, base)
    stats = Observation("post_search_index")
    observed = parse_raw(lines).observe(
        stats,
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("post.id").isNull(), 1)).alias("skipped"),
    )
    docs = observed.where(F.col("post.id").isNotNull()).select(
        "source_file", "line_no", F.col("post.id").alias("id"), F.col("raw").alias("doc")
    )
    latest = last_per_key(docs, ["id"], ["source_file", "line_no"]).select("id", "doc")
    write_keyed(latest, f"{out}/index", ["id"], "replace")
    log.info("post index: %s", stats.get)
    return read_keyed(spark, f"{out}/index").select("id", "doc")


_INDEX_SQL = """
WITH l AS (
  SELECT source_file, line_no, raw, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS j
  FROM post_lines
), ok AS (
  SELECT source_file, line_no, raw, TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS id FROM l
  WHERE j IS NOT NULL AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
), idx AS (
  SELECT id, raw AS doc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, line_no DESC) AS k FROM ok
    WHERE id IS NOT NULL) WHERE k = 1
), liked AS (
  SELECT id, CASE WHEN json_type(doc, '$.likes_count') IN ('UBIGINT', 'BIGINT')
                  THEN TRY_CAST(json_extract(doc, '$.likes_count') AS BIGINT) END AS likes_count FROM idx
)
"""
POST_SEARCH_INDEX_SQL = _INDEX_SQL + "SELECT id, doc FROM idx"


def _liked(index: DataFrame) -> DataFrame:
    likes = F.from_json(F.col("doc"), "likes_count BIGINT").getField("likes_count")
    return index.select("id", likes.alias("likes_count")).where(F.col("likes_count").isNotNull())


def popular_posts(spark: SparkSession, base: str, threshold: int = 1000) -> DataFrame:
    """Indexed posts with more than ``threshold`` likes, most liked first (ties by id)."""
    liked = _liked(post_search_index(spark, base))
    return liked.where(F.col("likes_count") > threshold).orderBy(F.col("likes_count").desc(), F.col("id"))


POPULAR_POSTS_SQL = _INDEX_SQL + "SELECT id, likes_count FROM liked WHERE likes_count > 1000 ORDER BY likes_count DESC, id"


def post_likes_range(spark: SparkSession, base: str, gte: int = 100, lte: int = 500) -> DataFrame:
    """Indexed posts whose likes lie in ``[gte, lte]``."""
    liked = _liked(post_search_index(spark, base))
    return liked.where(F.col("likes_count").between(gte, lte))


POST_LIKES_RANGE_SQL = _INDEX_SQL + "SELECT id, likes_count FROM liked WHERE likes_count BETWEEN 100 AND 500"


def archive_texts(spark: SparkSession, base: str, folder: str, checkpoint: str) -> None:
    """Append each accepted post's text as one line of text files in ``folder``.

    Runs as a checkpointed stream over the post files: the file sink's commit
    log makes every batch land once, so rerunning over the same input with
    the same checkpoint adds nothing.
    """
    source = stream_table(spark, base, "post_lines")
    texts = parse_posts(source).where(F.col("reason").isNull() & F.col("Text").isNotNull())
    query = (
        texts.select(F.col("Text").alias("value"))
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(folder)
    )
    query.awaitTermination()


def post_text_archive(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive post texts as lines of text files; returns the lines read back."""
    out = out or run_dir(spark, "post_text_archive")
    archive_texts(spark, base, f"{out}/texts", f"{out}/checkpoint")
    return spark.read.text(f"{out}/texts").select("value")


POST_TEXT_ARCHIVE_SQL = _POSTS_SQL + "SELECT Text AS value FROM posts WHERE Text IS NOT NULL"


def posts_per_word(posts: DataFrame) -> DataFrame:
    """Number of posts that hold each word, by UTC day.  Each post counts once, by its last capture, and
    reposts don't count.  A day whose posts have no words keeps a row with a null word."""
    last = last_per_key(posts.select("Id", "CreatedAt", "Retweet", "Text", "source_file", "line_no"), ["Id"], ["source_file", "line_no"])
    original = last.where(~F.col("Retweet") & F.col("CreatedAt").isNotNull() & F.col("Text").isNotNull())
    words = F.array_distinct(F.array_remove(F.split(strip_literal(F.col("Text"), "#"), " "), ""))
    held = original.select(utc_day(F.col("CreatedAt")).alias("day"), F.explode_outer(words).alias("word"))
    return held.groupBy("day", "word").agg(F.count(F.lit(1)).alias("posts"))


def trending(daily: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` words per day that most outgrew their use in the ``days`` days before.

    ``daily`` is a stored result of :func:`posts_per_word`, as it is read twice.  The score is the day's posts over
    the daily mean before, both slightly raised so that rare words don't win by chance.  The first
    ``days`` days have nothing complete to compare with and no rows.
    """
    first = daily.agg(F.min("day")).first()[0]
    number = F.unix_date("day")
    before = Window.partitionBy("word").orderBy(number).rangeBetween(-days, -1)
    counted = daily.where(F.col("word").isNotNull()).withColumn("earlier", F.coalesce(F.sum("posts").over(before), F.lit(0)))
    score = (days * (F.col("posts") + 1)) / (F.col("earlier") + days)
    full = counted.withColumn("score", score).where(F.col("day") >= F.date_add(F.lit(first).cast("date"), days))
    ranked = Window.partitionBy("day").orderBy(F.desc("score"), F.desc("posts"), "word")
    return full.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "day", "rank", "word", "posts", "earlier", "score"
    )


def trending_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per day, the ten words that most outgrew their use in the seven days before."""
    out = out or run_dir(spark, "trending_words")
    posts_per_word(accepted_posts(spark, base)).write.mode("errorifexists").parquet(f"{out}/daily")
    return trending(spark.read.parquet(f"{out}/daily"))


TRENDING_WORDS_SQL = _POSTS_SQL + """
, last AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, line_no DESC) = 1
), original AS (
  SELECT Id, (CreatedAt // 86400)::INT AS n, Text FROM last WHERE Retweet = false AND CreatedAt IS NOT NULL AND Text IS NOT NULL
), held AS (
  SELECT DISTINCT Id, n, unnest(string_split(replace(Text, '#', ''), ' ')) AS word FROM original
), daily AS (
  SELECT n, word, count(*) AS posts FROM held WHERE word <> '' GROUP BY ALL
), counted AS (
  SELECT *, coalesce(sum(posts) OVER (PARTITION BY word ORDER BY n RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS earlier
  FROM daily
), scored AS (
  SELECT *, 7 * (posts + 1) / (earlier + 7) AS score FROM counted WHERE n >= (SELECT min(n) FROM original) + 7
)
SELECT DATE '1970-01-01' + n AS day, row_number() OVER (PARTITION BY n ORDER BY score DESC, posts DESC, word)::INT AS rank,
       word, posts, earlier, score
FROM scored QUALIFY rank <= 10
"""
