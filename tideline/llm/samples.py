"""Bounded training samples and held-out parts of document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import stored

CELLS = 1 << 20


def id_remainder(id_: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % modulus, F.lit(-1))


def training_texts(docs: DataFrame, rows: DataFrame, target: str, most: int) -> DataFrame:
    """Texts to learn from: about ``most`` rows for each value of ``target``, or all if fewer.

    ``docs`` has ``doc_id`` and ``text``; ``rows`` has ``doc_id`` and ``target``, which may not
    be null.  Rows are taken by the hash of their id, so a rerun learns from the same
    ones.  The chosen ids number at most about ``most`` times the number of values, which
    is why they can be broadcast and the texts need no shuffle.
    """
    counts = rows.groupBy(target).agg(F.count("*").alias("n"))
    part = F.broadcast(counts.select(F.col(target).alias("value"), (F.lit(most * CELLS) / F.col("n")).alias("cells")))
    chosen = rows.join(part, rows[target] == part["value"]).where(F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)) < F.col("cells"))
    chosen = chosen.groupBy("doc_id").agg(F.max(target).alias(target))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", target), "training-texts")
