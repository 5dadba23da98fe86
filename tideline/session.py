"""Session helpers: where shared job outputs live and how tables are read."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tideline.sinks.versions import folder_bytes


def shared_dir(spark: SparkSession) -> str:
    """Folder the whole cluster can read and write, from ``spark.checkpoint.dir``.

    Job outputs (keyed tables, quarantine tables, archives, streaming
    checkpoints) and lineage cuts go below it.  On a cluster the setting must
    name shared storage; only a local-mode session without the setting gets a
    private temporary folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tideline-")
        sc.setCheckpointDir(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/tideline/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def table_parts(spark: SparkSession, base: str, name: str, part_bytes: int = 16 << 20) -> int:
    """Number of partitions for shuffling whole rows of a table: one for every ``part_bytes`` of
    its files, at least the session's shuffle partitions.  So a task's share stays the same as the table grows."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-folder_bytes(spark, os.path.join(base, f"{name}.parquet")) // part_bytes))


def stream_table(spark: SparkSession, base: str, name: str, **options) -> DataFrame:
    """Read table ``<base>/<name>.parquet`` as a stream, be it one file or a folder of part files."""
    schema = read_table(spark, base, name).schema
    # Streams take a single file only from a path with a wildcard; this one matches nothing else.
    return spark.readStream.schema(schema).options(**options).parquet(f"{base}/{name}.parque[t]")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields fewer
    partitions than that (a file written as a single row group is read by one
    task).  Large inputs already split into many partitions are left alone,
    so this never adds a shuffle at scale.  Worth it only before CPU-heavy
    per-row work; filters still run before the shuffle."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
