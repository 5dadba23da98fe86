"""The leaderboard maintained from the score and player topics as streams.

Scores get the name that their player had at the time, whichever topic runs ahead, and
their game's name.  A batch is reduced to the first holder of each game's scores before it
meets the stored entries, so no game's scores are handled in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.ranking import top_distinct_holders
from tideline.plans.scores import BOARD_COLUMNS, ORDER, enrich_scores
from tideline.session import read_table, run_dir
from tideline.streaming.asof import both_topics, settled
from tideline.streaming.common import topic_stream
from tideline.streaming.steps import Tables, read_result, run_steps


def _rank(games: DataFrame, places: int = 3):
    def step(batch: DataFrame, tables: Tables) -> None:
        scores, players = settled(batch, tables, "player_id", ["player_id", "record_ts", "partition", "offset", "name"])
        named = tables.write("enriched", enrich_scores(scores, players, games), append=False)
        held = tables.read("board", named.schema).join(named.select("product_id").distinct(), "product_id", "left_semi")
        rows = named.unionByName(held.select(*named.columns))
        tables.merge("board", top_distinct_holders(rows, ["product_id"], "score", ORDER, places), ["product_id", "rank"])

    return step


def run_leaderboard_stream(spark: SparkSession, source: str, games_dir: str, out: str, files_per_trigger: int | None = None, end: bool = False) -> None:
    """Rank the scores available under ``source`` in the table ``board`` under ``out``; ``end`` says that both topics are complete."""
    scores = topic_stream(spark, source, "score_events", files_per_trigger)
    players = topic_stream(spark, source, "players", files_per_trigger)
    run_steps(both_topics(scores, players), out, _rank(read_table(spark, games_dir, "games")), end)


def leaderboard_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Leaderboard maintained from score and player topics read as streams (checkpointed)."""
    out = out or run_dir(spark, "leaderboard_stream")
    run_leaderboard_stream(spark, base, base, out, end=True)
    return read_result(spark, out, "board").select(*BOARD_COLUMNS)
