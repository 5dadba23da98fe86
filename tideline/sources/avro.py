"""Avro datasets, including files written with older or newer schema versions.

Reading with a *reader schema* projects every file onto it: fields the
writer did not have take the reader's defaults, fields the reader does not
know are dropped.  An explicit null written by the producer stays null.
The built-in Avro data source is addressed by its class name, which works
whether or not the short ``avro`` name is registered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str, reader_schema: dict | str | None = None) -> DataFrame:
    """Rows of the Avro files at ``path``, optionally through ``reader_schema``."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        text = reader_schema if isinstance(reader_schema, str) else json.dumps(reader_schema)
        reader = reader.option("avroSchema", text)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, writer_schema: dict | str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Avro files, optionally with an explicit writer schema."""
    writer = df.write.format(AVRO_FORMAT).mode(mode)
    if writer_schema is not None:
        text = writer_schema if isinstance(writer_schema, str) else json.dumps(writer_schema)
        writer = writer.option("avroSchema", text)
    writer.save(path)
