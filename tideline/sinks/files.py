"""File archives: rolling files per folder, merging small files, JSON-lines export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sinks.versions import folder_bytes


def write_rolling(df: DataFrame, path: str, folder_by: str, max_records: int) -> None:
    """Write one folder per value of ``folder_by``; no file holds more than ``max_records`` rows.

    Every task writes its own rows, rolling to a new file every
    ``max_records`` rows, so a busy folder is written by many tasks in
    parallel and nothing is shuffled.  Inputs split along the folder key
    (report files are per trade date) give few files per folder; otherwise
    :func:`merge_files` compacts them.
    """
    (
        df.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records)
        .partitionBy(folder_by)
        .parquet(path)
    )


def merge_files(
    spark: SparkSession, source: str, target: str, files: int | None = None, sort_by: str | None = None,
    file_bytes: int = 128 << 20, file_rows: int = 2_000_000,
) -> tuple[int, int]:
    """Rewrite the archive at ``source`` into at most ``files`` files at ``target``.

    Unless it is given, the number of files follows from the archive's size, for files of about
    ``file_bytes``, or ``file_rows`` rows if these are smaller: a task sorts the rows of a file, and well
    compressed ones take many times their size on disk.  Rows are dealt in the order of ``sort_by``, so a reader of one value skips most
    files, and a frequent value is shared by several tasks.  The source is only read.  Returns
    (source rows, target rows); a difference raises, so a lost or repeated file never goes unnoticed.
    """
    data = spark.read.parquet(source)
    before = data.count()
    files = files or max(1, -(-folder_bytes(spark, source) // file_bytes), -(-before // file_rows))
    if sort_by:
        merged = data.repartitionByRange(files, sort_by, F.xxhash64(*data.columns)).sortWithinPartitions(sort_by)
    else:
        merged = data.repartition(files)
    merged.write.mode("errorifexists").parquet(target)
    after = spark.read.parquet(target).count()
    if before != after:
        raise RuntimeError(f"merged archive has {after} rows, source has {before}")
    return before, after


def export_json_lines(df: DataFrame, path: str) -> None:
    """Export rows as JSON lines."""
    df.write.mode("errorifexists").json(path)
