"""Change feeds of a document store: optional snapshot, then change events.

A change event has an operation type and the full document.  A snapshot of
the existing documents can be prepended as ``insert`` events; a filter
keeps the wanted operation types; a feed can be exposed either as
envelopes or as the bare documents.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.changelog import last_per_key


def change_feed(
    events: DataFrame,
    snapshot: DataFrame | None = None,
    operations: Sequence[str] = ("insert", "update", "replace"),
    op_col: str = "op_type",
    document_col: str = "full_document",
    documents_only: bool = False,
) -> DataFrame:
    """Change events of the wanted ``operations``, preceded by ``snapshot``
    documents tagged as inserts; with ``documents_only`` just the documents' fields."""
    feed = events
    if snapshot is not None:
        snap = snapshot.select(F.lit("insert").alias(op_col), F.struct(*snapshot.columns).alias(document_col))
        feed = snap.unionByName(events, allowMissingColumns=True)
    feed = feed.where(F.col(op_col).isin(list(operations)))
    return feed.select(f"{document_col}.*") if documents_only else feed


def subscribe_with_snapshot(events: DataFrame, start: str, topic: str, time: str = "cluster_ts") -> None:
    """Publish a document store to a new subscriber: what exists at ``start``, then what changes.

    ``events`` has ``event_id``, ``seq``, ``op_type``, ``doc_id`` and ``full_document``.  Each existing document comes
    from its last event before ``start``, unless that deleted it.  Later inserts, updates and replaces
    follow; both phases go to the one folder ``topic``, the documents first.  An event is either
    before ``start`` or not, so none is missed or published twice around it.
    """
    begin = F.lit(start).cast("timestamp")
    known = last_per_key(events.where(F.col(time) < begin), ["doc_id"], ["seq", "event_id"]).where(F.col("op_type") != "delete")
    for phase, rows in (("existing", known), ("change", change_feed(events.where(F.col(time) >= begin)))):
        documents = rows.where(F.col("full_document").isNotNull())
        documents.select("event_id", F.lit(phase).alias("phase"), "seq", "doc_id", "full_document.*").write.mode("append").parquet(topic)
