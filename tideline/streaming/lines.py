"""Following a folder of text files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tideline.streaming.common import run_available


def follow_folder(spark: SparkSession, folder: str, topic: str, checkpoint: str, header: str | None = None, files_per_trigger: int | None = None) -> None:
    """Publish each line of the files that have arrived in ``folder``, and its subfolders, once as a record.

    Call it again when more files are there or after a stop: the checkpoint knows the files
    that are done.  Lines end at a line feed only and are otherwise unchanged.  Lines that start with
    ``header`` are left out.
    """
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    lines = spark.readStream.schema("value string").options(lineSep="\n", recursiveFileLookup="true", **options).text(folder)
    if header is not None:
        lines = lines.where(~F.startswith("value", F.lit(header)))
    run_available(lines.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", topic))
