"""Streaming as-of joins: events meet the changelog version current at their time.

The two topics may be cut into batches at different times.  An event waits until the
changelog has been read past its time, and a change until the events before it are in; then
both take part in an ordinary as-of join on top of the versions kept from earlier
batches.  No event is credited to a version that a late batch would have replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.changelog import last_per_key
from tideline.streaming.steps import Tables

TOPIC = "topic"
EVENTS, CHANGES = "events", "changes"


def both_topics(events: DataFrame, changes: DataFrame) -> DataFrame:
    """One stream of both topics; columns that a topic lacks are null."""
    tagged = [df.withColumn(TOPIC, F.lit(name)) for df, name in ((events, EVENTS), (changes, CHANGES))]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)


def settled(batch: DataFrame, tables: Tables, key: str, change_columns: list[str], time: str = "record_ts") -> tuple[DataFrame, DataFrame]:
    """Events whose time both topics have passed, and the changes they may need.

    The changes are the last one of each key in earlier batches and those since.  Keeps the
    rest of the batch waiting and the last change of each key for the next batch.
    """
    tables.advance(batch, TOPIC, time)
    limit = tables.complete_to((EVENTS, CHANGES))
    known = batch.unionByName(tables.read("waiting", batch.schema))
    due = F.unix_micros(time) < limit
    ready = tables.write("ready", known.where(due), append=False)
    tables.write("waiting", known.where(~due), append=False)
    fresh = ready.where(F.col(TOPIC) == CHANGES).select(*change_columns)
    changes = tables.read("changes", fresh.schema, like=ready).select(*change_columns).unionByName(fresh)
    tables.merge("changes", last_per_key(changes, [key], [time, "partition", "offset"]), [key])
    return ready.where(F.col(TOPIC) == EVENTS), changes
