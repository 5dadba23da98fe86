"""City weather topic: nested JSON readings flattened into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json import is_json_object
from tideline.session import read_table

# Leaves are read as text so that numbers sent as strings are still read as numbers.
WEATHER_TEXT_SCHEMA = (
    "city STRUCT<name: STRING, citycode: STRING, latitude: STRING, longitude: STRING>, "
    "description STRING, clouds STRING, deg STRING, humidity STRING, pressure STRING, rain STRING"
)
READING_COLUMNS = [
    "city_name", "city_code", "latitude", "longitude", "description",
    "clouds", "deg", "humidity", "pressure", "rain",
]


def weather_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_lines")


def _number(text: str, type_: str):
    return F.col(text).try_cast(type_)


def flatten_readings(lines: DataFrame) -> DataFrame:
    """Flattened readings with the envelope, plus ``reason`` for values that are not JSON objects."""
    parsed = lines.withColumns(
        {
            "__obj": is_json_object(F.col("value")),
            "__w": F.from_json(F.col("value"), WEATHER_TEXT_SCHEMA),
        }
    )
    return parsed.select(
        "partition", "offset", "record_ts", "value",
        F.col("__w.city.name").alias("city_name"),
        F.col("__w.city.citycode").alias("city_code"),
        _number("__w.city.latitude", "double").alias("latitude"),
        _number("__w.city.longitude", "double").alias("longitude"),
        F.col("__w.description").alias("description"),
        _number("__w.clouds", "bigint").alias("clouds"),
        _number("__w.deg", "bigint").alias("deg"),
        _number("__w.humidity", "bigint").alias("humidity"),
        _number("__w.pressure", "double").alias("pressure"),
        _number("__w.rain", "double").alias("rain"),
        F.when(~F.col("__obj"), F.lit("value is not a JSON object")).alias("reason"),
    )


def city_readings(spark: SparkSession, base: str) -> DataFrame:
    """Accepted readings that name a city."""
    flat = flatten_readings(weather_lines(spark, base))
    return flat.where(F.col("reason").isNull() & F.col("city_name").isNotNull()).drop("reason", "value")
