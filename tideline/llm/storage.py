"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a reread of the files, not a
    rerun of the steps that made them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
