import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.operators.ranking import top_distinct_holders
from tideline.plans import scores

ORACLES = [
    ("scores_enriched", scores.scores_enriched, scores.SCORES_ENRICHED_SQL),
    ("leaderboard", scores.leaderboard, scores.LEADERBOARD_SQL),
    ("leaderboard_lookup_game", scores.leaderboard_lookup_game, scores.LEADERBOARD_LOOKUP_GAME_SQL),
    ("leaderboard_range", scores.leaderboard_range, scores.LEADERBOARD_RANGE_SQL),
    ("leaderboard_count", scores.leaderboard_count, scores.LEADERBOARD_COUNT_SQL),
    ("game_topk_values", scores.game_topk_values, scores.GAME_TOPK_VALUES_SQL),
    ("max_score_per_game", scores.max_score_per_game, scores.MAX_SCORE_PER_GAME_SQL),
    ("game_score_counts", scores.game_score_counts, scores.GAME_SCORE_COUNTS_SQL),
    ("player_hourly_scores", scores.player_hourly_scores, scores.PLAYER_HOURLY_SCORES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_first_holder_keeps_a_tied_score(spark):
    # a 90, b 90, a 80, c 70, d 95, e 70 gives d 95, a 90, a 80.
    rows = [("a", 90.0, 1), ("b", 90.0, 2), ("a", 80.0, 3), ("c", 70.0, 4), ("d", 95.0, 5), ("e", 70.0, 6)]
    df = spark.createDataFrame([(1, p, s, o) for p, s, o in rows], "g int, player string, score double, o int")
    got = top_distinct_holders(df, ["g"], "score", ["o"], 3).orderBy("rank").collect()
    assert [(r.player, r.score, r["rank"]) for r in got] == [("d", 95.0, 1), ("a", 90.0, 2), ("a", 80.0, 3)]
