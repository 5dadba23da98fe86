"""Game scores: enrichment with player and game names, leaderboards and the
queries served from them, per-game aggregates and per-player hourly lists.

Inputs: ``score_events`` (a stream of scores), ``players`` (a changelog of
player names; a null name deletes the player) and ``games`` (a lookup).
Across scores and players records are ordered by ``(record_ts, players
before scores, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.asof import asof_join
from tideline.operators.lookup import lookup_join
from tideline.operators.ranking import top_distinct_holders, top_values
from tideline.operators.windows import ordered_list, windowed
from tideline.session import read_table, run_dir
from tideline.sinks.keyed import lookup_keyed, read_keyed, write_keyed

ORDER = ["record_ts", "partition", "offset"]
BOARD_COLUMNS = ["product_id", "rank", "score", "player_id", "player_name", "game_name"]


def enrich_scores(scores: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Score events with their player's name at scoring time and their game's name.

    Events without a player version at that time (or whose player was
    deleted) and events of unknown games are dropped.
    """
    events = scores.where(F.col("player_id").isNotNull() & F.col("score").isNotNull()).select(
        "partition", "offset", "record_ts", "player_id", "product_id", "score"
    )
    names = players.select("player_id", "record_ts", "partition", "offset", F.col("name").alias("player_name"))
    named = asof_join(
        events, names, on=["player_id"], time_col="record_ts", tie_cols=["partition", "offset"],
        value_cols=["player_name"], deleted=F.col("player_name").isNull(), how="inner",
    )
    game_names = games.select(F.col("game_id").alias("product_id"), F.col("name").alias("game_name"))
    return lookup_join(named, game_names, ["product_id"], "inner")


def scores_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Each kept score event with its player's name at that time and its game name."""
    enriched = enrich_scores(
        read_table(spark, base, "score_events"), read_table(spark, base, "players"), read_table(spark, base, "games")
    )
    return enriched.select("partition", "offset", "player_id", "product_id", "player_name", "game_name", "score")


SCORES_ENRICHED_SQL = """
WITH tl AS (
  SELECT player_id, record_ts, 0 AS side, "partition", "offset", true AS is_player,
         struct_pack(n := name) AS ver, NULL::BIGINT AS product_id, NULL::DOUBLE AS score
  FROM players
  UNION ALL
  SELECT player_id, record_ts, 1, "partition", "offset", false, NULL, product_id, score
  FROM score_events WHERE player_id IS NOT NULL AND score IS NOT NULL
), cur AS (
  SELECT *, last_value(ver IGNORE NULLS) OVER (
      PARTITION BY player_id ORDER BY record_ts, side, "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM tl
)
SELECT c."partition", c."offset", c.player_id, c.product_id, c.v.n AS player_name, g.name AS game_name, c.score
FROM cur c JOIN games g ON g.game_id = c.product_id
WHERE NOT c.is_player AND c.v.n IS NOT NULL
"""


def rank_board(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Holders of the ``k`` highest distinct scores per game (first holder of a score keeps it)."""
    board = top_distinct_holders(enriched, ["product_id"], "score", ORDER, k)
    return board.select(*BOARD_COLUMNS)


def leaderboard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Top three distinct scores per game with player and game names.

    Writes the enriched score stream and keeps the leaderboard as a keyed
    table (by game and rank) that the lookup queries read.
    """
    out = out or run_dir(spark, "leaderboard")
    enriched = enrich_scores(
        read_table(spark, base, "score_events"), read_table(spark, base, "players"), read_table(spark, base, "games")
    )
    enriched.write.mode("errorifexists").parquet(f"{out}/scores_enriched")
    board = rank_board(spark.read.parquet(f"{out}/scores_enriched"))
    write_keyed(board, f"{out}/leaderboard", ["product_id", "rank"], "replace", deal_by=["product_id"])
    return read_keyed(spark, f"{out}/leaderboard").select(*BOARD_COLUMNS)


LEADERBOARD_SQL = f"""
WITH e AS ({SCORES_ENRICHED_SQL.replace('SELECT c."partition", c."offset",', 'SELECT c.record_ts, c."partition", c."offset",')}),
h AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, score ORDER BY record_ts, "partition", "offset") AS f FROM e
  ) WHERE f = 1
)
SELECT product_id, rank::INTEGER AS rank, score, player_id, player_name, game_name FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC) AS rank FROM h
) WHERE rank <= 3
"""


def leaderboard_lookup_game(spark: SparkSession, base: str, key: str = "1001") -> DataFrame:
    """Current leaderboard entries of one game, looked up by its key as text."""
    out = run_dir(spark, "leaderboard")
    leaderboard(spark, base, out)
    found = lookup_keyed(spark, f"{out}/leaderboard", product_id=key)
    return found.where(F.col("product_id").cast("string") == F.lit(key)).select(*BOARD_COLUMNS)


LEADERBOARD_LOOKUP_GAME_SQL = f"SELECT * FROM ({LEADERBOARD_SQL}) WHERE product_id::VARCHAR = '1001'"


def leaderboard_range(spark: SparkSession, base: str, low: str = "1005", high: str = "1012") -> DataFrame:
    """Leaderboard entries of games whose key, as text, lies in ``[low, high]`` in text order."""
    key = F.col("product_id").cast("string")
    return leaderboard(spark, base).where((key >= F.lit(low)) & (key <= F.lit(high)))


LEADERBOARD_RANGE_SQL = (
    f"SELECT * FROM ({LEADERBOARD_SQL}) WHERE product_id::VARCHAR >= '1005' AND product_id::VARCHAR <= '1012'"
)


def leaderboard_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of games that have a leaderboard entry."""
    return leaderboard(spark, base).agg(F.countDistinct("product_id").alias("entries"))


LEADERBOARD_COUNT_SQL = f"SELECT count(DISTINCT product_id)::BIGINT AS entries FROM ({LEADERBOARD_SQL})"


def game_topk_values(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per game, the ``k`` largest scores in descending order, repeats kept."""
    return top_values(read_table(spark, base, "score_events"), ["product_id"], "score", k)


GAME_TOPK_VALUES_SQL = """
SELECT product_id, list(score ORDER BY score DESC)[1:3] AS top
FROM score_events WHERE score IS NOT NULL GROUP BY product_id
"""


def max_score_per_game(spark: SparkSession, base: str) -> DataFrame:
    """Highest score per game."""
    return (
        read_table(spark, base, "score_events")
        .where(F.col("score").isNotNull())
        .groupBy("product_id")
        .agg(F.max("score").alias("max_score"))
    )


MAX_SCORE_PER_GAME_SQL = """
SELECT product_id, max(score) AS max_score FROM score_events WHERE score IS NOT NULL GROUP BY product_id
"""


def game_score_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Number of score events per game, kept as a keyed table."""
    out = out or run_dir(spark, "game_score_counts")
    counts = read_table(spark, base, "score_events").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    write_keyed(counts, f"{out}/counts", ["product_id"], "replace")
    return read_keyed(spark, f"{out}/counts").select("product_id", "events")


GAME_SCORE_COUNTS_SQL = "SELECT product_id, count(*)::BIGINT AS events FROM score_events GROUP BY product_id"


def player_hourly_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per player and hour, the scores in arrival order, repeats and nulls kept."""
    scores = read_table(spark, base, "score_events").where(F.col("player_id").isNotNull())
    return windowed(scores, ["player_id"], "record_ts", "1 hour").agg(
        ordered_list("score", ORDER).alias("scores")
    ).select("player_id", "window_start", "window_end", "scores")


PLAYER_HOURLY_SCORES_SQL = """
SELECT player_id, to_timestamp(floor(epoch(record_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(record_ts) / 3600) * 3600 + 3600) AS window_end,
       list(score ORDER BY record_ts, "partition", "offset") AS scores
FROM score_events WHERE player_id IS NOT NULL GROUP BY ALL
"""
