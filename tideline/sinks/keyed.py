"""Keyed tables with a conflict rule, and quarantine tables.

A keyed table is dealt into buckets by a hash of its key; within a bucket rows are sorted
by key.  A merge writes new files for the buckets that its batch touches and then
commits a new version (see :mod:`tideline.sinks.versions`), so a table is never seen half
merged, and a merge that broke off can simply run again.  A look-up by key reads one
bucket.  Deleted keys stay as rows flagged ``_deleted``.

Conflict rules:

* ``ignore``  - insert-if-absent: rows whose key is already stored are skipped
  (the first row per key wins across runs; a rerun changes nothing);
* ``replace`` - upsert: a new row replaces the stored one (the last row wins);
  rows flagged as deleted remove their key;
* ``error``   - insert-only: keys repeated in the batch or already stored are
  refused and reported, the other rows are appended.

Incoming batches must already hold one row per key for ``ignore`` and
``replace`` (see :mod:`tideline.operators.changelog`).

A table is described by a small dictionary: ``schema``, ``deal_by`` (the columns whose hash gives a
row's bucket), ``buckets`` and the data folders of each bucket.  Jobs that keep several tables in step merge into these
descriptions and commit them together.
"""

from __future__ import annotations

import json
import uuid
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.sinks.versions import commit_version, folder_names, latest_version

BUCKET = "_bucket"
DELETED = "_deleted"
OCCURRENCES = "_occurrences"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Bucket number of a key: ``pmod(xxhash64(keys), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a plain Parquet table lies at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _stored(spark: SparkSession, path: str, table: dict, buckets: Sequence[int] | None = None) -> DataFrame:
    """Rows of all or some buckets, deleted ones included."""
    schema = StructType.fromJson(json.loads(table["schema"]))
    folders = table["folders"]
    every = {f for of_bucket in folders.values() for f in of_bucket}
    if buckets is None and len(every) == 1:
        paths = [f"{path}/data/{every.pop()}"]
    else:
        chosen = folders if buckets is None else {str(b) for b in buckets} & set(folders)
        paths = [f"{path}/data/{f}/{BUCKET}={b}" for b in sorted(chosen) for f in folders[b]]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def stored_rows(spark: SparkSession, path: str, table: dict, like: DataFrame | None = None) -> DataFrame:
    """Present rows of a table; with ``like``, at least those with the keys of that DataFrame.

    ``like`` must have the columns by which the table is dealt.  Only the buckets of its keys are read.
    """
    buckets = None
    if like is not None:
        buckets = [r[0] for r in like.select(bucket_of(table["deal_by"], table["buckets"])).distinct().collect()]
    return _stored(spark, path, table, buckets).where(~F.col(DELETED)).drop(DELETED)


def merge_keyed(
    df: DataFrame,
    path: str,
    table: dict | None,
    keys: Sequence[str],
    on_conflict: str = "replace",
    buckets: int | None = None,
    deleted: Column | str | None = None,
    deal_by: Sequence[str] | None = None,
) -> tuple[dict, DataFrame | None]:
    """Write the files of ``table`` merged with ``df`` and return the new description, uncommitted.

    The second result holds the refused rows for ``error``.  See :func:`write_keyed`.
    """
    if on_conflict not in ("ignore", "replace", "error"):
        raise ValueError(f"unknown conflict rule {on_conflict!r}")
    spark, keys = df.sparkSession, list(keys)
    flag = F.col(deleted) if isinstance(deleted, str) else deleted
    rows = df.withColumn(DELETED, F.coalesce(flag, F.lit(False)) if flag is not None else F.lit(False))
    if isinstance(deleted, str):
        rows = rows.drop(deleted)
    count = table["buckets"] if table else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    deal_by = table["deal_by"] if table else list(deal_by or keys)
    bucket, refused, incoming = bucket_of(deal_by, count), None, rows
    if on_conflict != "replace":
        rows = rows.where(~F.col(DELETED))
    if on_conflict == "error":
        # Counted in place: a batch that is already dealt by its keys isn't shuffled.
        counted = rows.withColumn(OCCURRENCES, F.count("*").over(Window.partitionBy(*keys)))
        refused = counted.where(F.col(OCCURRENCES) > 1).drop(OCCURRENCES).withColumn("reason", F.lit("key repeated in batch"))
        rows = counted.where(F.col(OCCURRENCES) == 1).drop(OCCURRENCES)
    if table:
        # The batch is needed to find the buckets it touches and again to merge them.
        incoming = incoming.persist()
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
        old = _stored(spark, path, table, touched)
        if on_conflict == "replace":
            new_keys = rows.select(*keys)
            rows = old.join(new_keys, _key_match(old, new_keys, keys), "left_anti").unionByName(rows)
        else:
            present = old.where(~F.col(DELETED)).select(*keys)
            if refused is not None:
                clash = rows.join(present, _key_match(rows, present, keys), "left_semi")
                refused = refused.unionByName(clash.withColumn("reason", F.lit("key already stored")))
            rows = rows.join(present, _key_match(rows, present, keys), "left_anti")
    folder = uuid.uuid4().hex
    dealt = rows.withColumn(BUCKET, bucket)
    # Many buckets mean a large table: each gets a task of its own.
    many = count > int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartitionById(count, BUCKET) if many else dealt.repartition(BUCKET)
    dealt.sortWithinPartitions(BUCKET, *keys).write.partitionBy(BUCKET).parquet(f"{path}/data/{folder}")
    if table:
        incoming.unpersist()
    written = [n.split("=")[1] for n in folder_names(spark, f"{path}/data/{folder}") if n.startswith(f"{BUCKET}=")]
    folders = dict(table["folders"]) if table else {}
    for b in written:
        folders[b] = [folder] if on_conflict == "replace" else [*folders.get(b, []), folder]
    schema = table["schema"] if table else rows.schema.json()
    return {"schema": schema, "deal_by": deal_by, "buckets": count, "folders": folders}, refused.drop(DELETED) if refused is not None else None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read the present rows of a keyed table, without bookkeeping columns."""
    return stored_rows(spark, path, latest_version(spark, path))


def lookup_keyed(spark: SparkSession, path: str, **key) -> DataFrame:
    """The rows of one key, given by the columns by which the table is dealt; only its bucket is read."""
    table = latest_version(spark, path)
    types = {f["name"]: f["type"] for f in json.loads(table["schema"])["fields"]}
    wanted = spark.range(1).select(*[F.lit(key[k]).try_cast(types[k]).alias(k) for k in table["deal_by"]])
    rows = stored_rows(spark, path, table, wanted)
    for k in table["deal_by"]:
        rows = rows.where(F.col(k) == F.lit(key[k]).try_cast(types[k]))
    return rows


def write_keyed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    on_conflict: str = "replace",
    buckets: int | None = None,
    deleted: Column | str | None = None,
    deal_by: Sequence[str] | None = None,
) -> DataFrame | None:
    """Merge ``df`` into the keyed table at ``path`` under ``on_conflict``, in one step.

    ``deleted`` flags tombstone rows, as a condition or as the name of a
    boolean column of ``df`` (which is then not stored).  ``buckets`` fixes
    the table's bucket count when it is created (default: the session's
    shuffle partition count, which is sized to the cluster); an existing
    table keeps its own.  ``deal_by`` names the key columns that look-ups give, if not
    all.  Returns the refused rows (with a ``reason``) for ``error``, else None.
    """
    spark = df.sparkSession
    current = latest_version(spark, path)
    table, refused = merge_keyed(df, path, current or None, keys, on_conflict, buckets, deleted, deal_by)
    commit_version(spark, path, table, current)
    return refused


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Add rejected input rows, each with its ``reason``, to a quarantine table.

    Rows that the table already holds are left out, so loading the same input again adds nothing.
    """
    if table_exists(rejects.sparkSession, path):
        known = rejects.sparkSession.read.parquet(path)
        rejects = rejects.join(known, _key_match(rejects, known, rejects.columns), "left_anti")
    rejects.write.mode("append").parquet(path)
