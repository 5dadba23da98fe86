"""Connected components of a link table, wholly as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tideline.llm.storage import stored


def _edges(df: DataFrame) -> tuple[DataFrame, dict]:
    """Store the distinct edges.  Their number and the sum of their hashes, taken on the way, tell whether they changed."""
    state = Observation()
    sums = F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("total")
    table = stored(df.distinct().observe(state, *sums), "components")
    return table, state.get


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    The links turn into stars around the smallest node of each component, in
    about log(n) steps.  Minima are combined before the shuffle, so a node with
    very many links is no hot spot.  Returns ``node``, ``component``; links of a
    node to itself and links with nulls are ignored.  ``known``, an earlier result, stands
    for the links that it came from, so adding a few links takes a few steps only.
    """
    if known is not None:
        links = links.select("a", "b").unionAll(known.select("node", "component"))
    edges, state = _edges(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, new = _edges(small.unionAll(lowest.select("u", F.col("m").alias("v"))))
        if new == state:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
        state = new
