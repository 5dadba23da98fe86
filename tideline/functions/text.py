"""Text functions: case folding, literal removal and tokenizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the word tokenizer: anything but ASCII letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]"
SPACE = "[ ]"


def split_keep_leading(text: Column, separator: str, runs: bool = False) -> Column:
    """Split ``text`` at every match of the character class ``separator`` (or at every run of it), with the rules of
    Java's ``String.split``: a leading separator gives a leading empty token,
    inner repeats give empty tokens, trailing empty tokens are removed, and
    an empty text gives one empty token."""
    # A trailing run is tried once, from its start: runs of any length take linear time.
    stripped = F.regexp_replace(text, rf"(?<!{separator}){separator}++\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator + "+" * runs, -1))
    )


def space_words(text: Column) -> Column:
    """Words between single spaces (tabs and other white space stay inside words)."""
    return split_keep_leading(text, SPACE)


def ascii_words(text: Column) -> Column:
    """Words between runs of non-word characters (ASCII letters, digits and ``_`` form words)."""
    return split_keep_leading(text, NON_WORD, runs=True)


def strip_literal(text: Column, literal: str) -> Column:
    """Remove every occurrence of ``literal``."""
    return F.replace(text, F.lit(literal), F.lit(""))


def window_label(word: Column, start: Column, end: Column) -> Column:
    """``word start->end`` text for a windowed count."""
    return F.concat(word, F.lit(" "), start.cast("string"), F.lit("->"), end.cast("string"))
