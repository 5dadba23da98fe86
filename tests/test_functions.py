"""Column functions on edge cases."""

import time

from pyspark.sql import functions as F

from tideline.functions.numbers import parse_decimal, parse_int
from tideline.functions.text import ascii_words, space_words


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("-7.5",), ("-7.5\n",)], "t string")
    rows = df.select(parse_int(F.col("t")).alias("i"), parse_decimal(F.col("t")).cast("double").alias("d")).collect()
    assert [(r.i, r.d) for r in rows] == [(5, 5.0), (None, None), (None, -7.5), (None, None)]


def test_long_runs_of_separators_take_linear_time(spark):
    df = spark.createDataFrame([("word " + "नमस्ते" * 20_000 + " end",), ("  a  b  ",)], "t string")
    began = time.time()
    rows = df.select(ascii_words(F.col("t")).alias("w"), space_words(F.col("t")).alias("s")).collect()
    assert time.time() - began < 20
    assert rows[0].w == ["word", "end"] and rows[1].w == ["", "a", "b"] and rows[1].s == ["", "", "a", "", "b"]
