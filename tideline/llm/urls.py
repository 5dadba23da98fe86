"""Verdicts on URLs from a list of allowed and blocked hosts and paths.

The list may be far larger than memory allows to copy to every task.  A blocked Bloom
filter of it, of a few megabytes at most, goes to all tasks and lets through only the
keys that are possibly listed; an exact join with the list then drops the false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import read_table

BITS_PER_RULE = 16
HASHES = 5  # bits set for a key, all in one 64-bit block, so a look-up reads one number
MOST_BLOCKS = 1 << 20  # 8 MB; longer lists get more false hits, which the join drops
ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What the library's own crawl keeps: (host, path, verdict).
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

PAGE_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), found AS (
    SELECT page_id, url, strpos(url, '://') AS place FROM pages
), rest AS (
    SELECT page_id, CASE WHEN place > 0 THEN substr(url, place + 3) ELSE '' END AS rest FROM found
), named AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest
)
SELECT n.page_id, n.host, n.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM named n LEFT JOIN LATERAL (
    SELECT * FROM rules r WHERE (n.host = r.host OR ends_with(n.host, '.' || r.host)) AND starts_with(n.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) r ON true
"""


def address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty if it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key in the filter and the bits that it sets there."""
    bits = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), mask


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row with ``blocks``, the filter of all values of ``key`` as an array of 64-bit blocks."""
    block, mask = _place(F.col(key), blocks)
    used = keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("mask"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(used, "block", "left")
    rows = F.array_sort(F.collect_list(F.struct("block", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))))
    return every.agg(rows["mask"].alias("blocks"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ("allow" or "block").  A rule fits its host and
    all hosts below it where the path starts with the rule's path.  The longest rule
    wins; of two equal ones, the blocking one.  Where none fits, ``rule`` is null and the verdict is
    ``default``.  A null URL, or one without ``://``, has an empty host and path.  Rules with nulls
    are ignored.  Columns of ``pages`` with the names of new ones are replaced.
    """
    host, path = address(F.col(url))
    named = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    listed = rules.dropna(subset=["host", "path", "verdict"]).groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.first(F.size(F.split("host", r"\."))).alias("labels"), F.first(F.char_length("path")).alias("length")
    )
    count = listed.count()
    # Labels and path lengths in use: no more than the longest URL allows, whatever the number of rules.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.length).alias("length")) for r in listed.select("labels", "length").distinct().sort("labels", "length").collect()]
    if not shapes:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    blocks = min(MOST_BLOCKS, -(-count * BITS_PER_RULE // 64))
    block, mask = _place(F.col("rule"), blocks)
    urls = named.select("host", "path").distinct().select("host", "path", F.explode(F.array(*shapes)).alias("shape"))
    keys = urls.where("char_length(path) >= shape.length").select(
        "host", "path", F.expr("substring_index(host, '.', -shape.labels) || substring(path, 1, shape.length)").alias("rule")
    )
    possible = keys.where(F.get(bloom_filter(listed, "rule", blocks).scalar(), block).bitwiseAND(mask) == mask)
    longest = F.max(F.struct(F.char_length("rule").alias("n"), "rule", "verdict"))
    judged = possible.join(listed.select("rule", "verdict"), "rule").groupBy("host", "path").agg(longest.alias("best"))
    judged = judged.select("host", "path", "best.rule", "best.verdict")
    out = named.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return out.select(*[F.col(f"`{c}`") for c in named.columns], "rule", "verdict")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the URLs of all ``pages`` before anything is fetched from them again."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), rules).drop("url")
