"""Row-level helpers: limits in record order, observation of a stream, literal inserts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType


def limit_rows(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a global top-n; Spark keeps n rows per task before merging)."""
    return df.orderBy(*order).limit(n)


def tap(df: DataFrame, label: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe ``df`` without changing it: the returned observation holds the
    ``metrics`` once an action (or a streaming batch) has run."""
    observation = Observation(label)
    return df.observe(observation, *metrics), observation


def insert_values(spark: SparkSession, rows: list[tuple], schema: StructType | str, path: str) -> None:
    """Append literal rows to the table at ``path``; a repeated key is simply another row."""
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
