import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import posts

ORACLES = [
    ("post_ingest", posts.post_ingest, posts.POST_INGEST_SQL),
    ("word_count", posts.word_count, posts.WORD_COUNT_SQL),
    ("word_count_windowed", posts.word_count_windowed, posts.WORD_COUNT_WINDOWED_SQL),
    ("word_count_hopping", posts.word_count_hopping, posts.WORD_COUNT_HOPPING_SQL),
    ("trending_words", posts.trending_words, posts.TRENDING_WORDS_SQL),
    ("post_language_routes", posts.post_language_routes, posts.POST_LANGUAGE_ROUTES_SQL),
    ("post_search_index", posts.post_search_index, posts.POST_SEARCH_INDEX_SQL),
    ("post_likes_range", posts.post_likes_range, posts.POST_LIKES_RANGE_SQL),
    ("post_text_archive", posts.post_text_archive, posts.POST_TEXT_ARCHIVE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_popular_posts_in_order(spark, sf_dir, duck_sf):
    got = rows_of_spark(posts.popular_posts(spark, sf_dir))
    assert_same_rows(got, rows_of_duck(duck_sf, posts.POPULAR_POSTS_SQL), ordered=True)


def test_term_sentiment_rows_and_score_range(spark, sf_dir, duck_sf):
    got = posts.term_sentiment(spark, sf_dir)
    assert_same_rows(
        rows_of_spark(got.select("CreatedAt", "Id", "Entity", "Text")), rows_of_duck(duck_sf, posts.TERM_ENTITIES_SQL)
    )
    bad = got.where(
        "NOT (SentimentScore >= 0 AND SentimentScore < 1 AND SentimentMagnitude >= 0 AND SentimentMagnitude < 1 "
        "AND Salience >= 0 AND Salience < 1)"
    )
    assert bad.count() == 0


def test_term_sentiment_with_custom_functions(spark, sf_dir, tmp_path):
    def shout(text, lang):
        return "[" + lang.fillna("?") + "] " + text

    def fixed(pdf):
        return pdf.assign(SentimentScore=0.25, SentimentMagnitude=0.5, Salience=0.75)

    got = posts.term_sentiment(spark, sf_dir, out=str(tmp_path), translator=shout, scorer=fixed).collect()
    assert got
    assert all(r.SentimentScore == 0.25 and r.Salience == 0.75 for r in got)
    assert all(r.Text.startswith("[") or not r.Text.startswith("translated") for r in got)


def test_text_archive_rerun_adds_nothing(spark, sf_dir, tmp_path):
    posts.archive_texts(spark, sf_dir, str(tmp_path / "t"), str(tmp_path / "c"))
    first = spark.read.text(str(tmp_path / "t")).count()
    posts.archive_texts(spark, sf_dir, str(tmp_path / "t"), str(tmp_path / "c"))
    assert spark.read.text(str(tmp_path / "t")).count() == first


def test_tokenizers_follow_split_rules(spark):
    from pyspark.sql import functions as F

    from tideline.functions.text import ascii_words, space_words

    df = spark.createDataFrame([(" a b!",), ("",), ("!!",), ("a  b ",), ("café x",)], "s string")
    got = [(r.w, r.sp) for r in df.select(ascii_words(F.col("s")).alias("w"), space_words(F.col("s")).alias("sp")).collect()]
    assert got[0] == (["", "a", "b"], ["", "a", "b!"])
    assert got[1] == ([""], [""])
    assert got[2] == ([], ["!!"])
    assert got[3] == (["a", "b"], ["a", "", "b"])
    assert got[4][0] == ["caf", "x"]


def test_trending_compares_with_the_days_before_and_breaks_ties(spark):
    import datetime as dt

    first = dt.date(2024, 3, 1)
    # A day of posts without words starts the comparison; "old" was used daily, "new" and "few" were not.
    rows = [(first, None, 3)] + [(first + dt.timedelta(days=d), "old", 4) for d in range(1, 8)]
    rows += [(first + dt.timedelta(days=7), word, n) for word, n in [("new", 4), ("few", 1), ("also", 4)]]
    daily = spark.createDataFrame(rows, "day date, word string, posts long")
    got = [tuple(r)[1:] for r in posts.trending(daily, k=3).orderBy("rank").collect()]
    assert got == [(1, "also", 4, 0, 5.0), (2, "new", 4, 0, 5.0), (3, "few", 1, 0, 2.0)]
