"""Ride requests and city weather: the latest weather per city, ride distance
sentences, the merged ride feed and per-minute, hopping and session
aggregates over it.

Inputs: ``ride_requests`` (two feeds, ``riderequest-north`` and
``riderequest-south``) and ``weather_lines`` (nested JSON readings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.geo import great_circle_km
from tideline.functions.numbers import round_half_up
from tideline.functions.time import utc_clock_text
from tideline.operators.asof import asof_join
from tideline.operators.changelog import last_per_key
from tideline.operators.ranking import top_values
from tideline.operators.windows import gap_sessions, ordered_list, windowed
from tideline.session import read_table, run_dir
from tideline.sinks.keyed import read_keyed, write_keyed
from tideline.sources.text import DRIVER_PROFILES_SQL, driver_lines
from tideline.sources.weather import READING_COLUMNS, city_readings, flatten_readings, weather_lines

ORDER = ["record_ts", "partition", "offset"]
# Source tag of each ride feed.
FEED_TAGS = {"riderequest-north": "North", "riderequest-south": "South"}
RIDE_COLUMNS = [
    "data_source", "topic", "partition", "offset", "requesttime", "latitude", "longitude", "rideid", "user", "city_name",
]


def store_readings(spark: SparkSession, base: str, out: str) -> str:
    """Flatten the weather topic into a stored stream of readings (checkpointed
    file sink, so reruns add nothing) and stream values that are not JSON
    objects to a quarantine folder.  Returns the readings folder."""
    from tideline.streaming.common import run_available, topic_stream

    flat = flatten_readings(topic_stream(spark, base, "weather_lines"))
    run_available(
        flat.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/rejected")
        .option("path", f"{out}/rejected")
    )
    run_available(
        flat.where(F.col("reason").isNull()).drop("reason", "value")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/readings")
        .option("path", f"{out}/readings")
    )
    return f"{out}/readings"


def current_weather(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Flatten weather readings into a stored stream (rejecting values that are
    not JSON objects) and keep the latest reading per city as a keyed table."""
    out = out or run_dir(spark, "current_weather")
    readings = spark.read.parquet(store_readings(spark, base, out)).where(F.col("city_name").isNotNull())
    latest = last_per_key(readings, ["city_name"], ORDER).select(*READING_COLUMNS, "record_ts")
    write_keyed(latest, f"{out}/current", ["city_name"], "replace")
    return read_keyed(spark, f"{out}/current").select(*READING_COLUMNS, "record_ts")


# Flattened readings in DuckDB terms, shared by the SQL oracles below.
_READINGS_SQL = """
WITH w AS (
  SELECT "partition", "offset", record_ts, value FROM weather_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), readings AS (
  SELECT "partition", "offset", record_ts,
    json_extract_string(value, '$.city.name') AS city_name,
    json_extract_string(value, '$.city.citycode') AS city_code,
    TRY_CAST(json_extract_string(value, '$.city.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(value, '$.city.longitude') AS DOUBLE) AS longitude,
    json_extract_string(value, '$.description') AS description,
    TRY_CAST(json_extract_string(value, '$.clouds') AS BIGINT) AS clouds,
    TRY_CAST(json_extract_string(value, '$.deg') AS BIGINT) AS deg,
    TRY_CAST(json_extract_string(value, '$.humidity') AS BIGINT) AS humidity,
    TRY_CAST(json_extract_string(value, '$.pressure') AS DOUBLE) AS pressure,
    TRY_CAST(json_extract_string(value, '$.rain') AS DOUBLE) AS rain
  FROM w
), cities AS (SELECT * FROM readings WHERE city_name IS NOT NULL)
"""
CURRENT_WEATHER_SQL = _READINGS_SQL + """
SELECT city_name, city_code, latitude, longitude, description, clouds, deg, humidity, pressure, rain, record_ts
FROM (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS k
      FROM cities) WHERE k = 1
"""


def weather_pressure_range(spark: SparkSession, base: str, gte: float = 1000, lte: float = 1020) -> DataFrame:
    """Every weather reading whose pressure lies in ``[gte, lte]``."""
    readings = city_readings(spark, base)
    return readings.where(F.col("pressure").between(gte, lte)).select("partition", "offset", "city_name", "pressure")


WEATHER_PRESSURE_RANGE_SQL = _READINGS_SQL + """
SELECT "partition", "offset", city_name, pressure FROM cities WHERE pressure BETWEEN 1000 AND 1020
"""


def ride_feed(spark: SparkSession, base: str) -> DataFrame:
    """Both ride feeds merged into one stream, each row tagged with its source."""
    rides = read_table(spark, base, "ride_requests")
    feeds = [
        rides.where(F.col("topic") == topic).withColumn("data_source", F.lit(tag))
        for topic, tag in FEED_TAGS.items()
    ]
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    return merged.select(*RIDE_COLUMNS, "record_ts")


def ride_feed_union(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the two ride feeds, tagging each row with its source, through one writer."""
    out = out or run_dir(spark, "ride_feed_union")
    ride_feed(spark, base).select(*RIDE_COLUMNS).write.mode("errorifexists").parquet(f"{out}/rides")
    return spark.read.parquet(f"{out}/rides").select(*RIDE_COLUMNS)


_FEED_SQL = """
WITH feed AS (
  SELECT CASE topic WHEN 'riderequest-north' THEN 'North' WHEN 'riderequest-south' THEN 'South' END AS data_source, *
  FROM ride_requests WHERE topic IN ('riderequest-north', 'riderequest-south')
)
"""
RIDE_FEED_UNION_SQL = _FEED_SQL + """
SELECT data_source, topic, "partition", "offset", requesttime, latitude, longitude, rideid, "user", city_name FROM feed
"""


def ride_distance(spark: SparkSession, base: str) -> DataFrame:
    """For each ride request, the great-circle distance to its destination city
    and the city's weather at request time, as a sentence."""
    rides = read_table(spark, base, "ride_requests").select(
        "topic", "partition", "offset", "record_ts", "user", "city_name", "latitude", "longitude"
    )
    weather = city_readings(spark, base).select(
        "city_name", "record_ts", "partition", "offset", "city_code",
        F.col("latitude").alias("city_lat"), F.col("longitude").alias("city_lon"), "description", "rain",
    )
    joined = asof_join(
        rides, weather, on=["city_name"], time_col="record_ts", tie_cols=["partition", "offset"],
        value_cols=["city_code", "city_lat", "city_lon", "description", "rain"], how="left",
    )
    dist = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("city_lat"), F.col("city_lon"))
    with_dist = joined.withColumn("dist", dist).withColumn("rounded", round_half_up(F.col("dist")))
    sentence = F.concat(
        F.col("user"), F.lit(" is travelling "), F.col("rounded").cast("string"), F.lit(" km to "),
        F.col("city_name"), F.lit(" where the weather is reported as "), F.col("description"),
        F.lit(" and has received rainfall = "), F.col("rain").cast("string"), F.lit(" "),
    )
    return with_dist.select(
        "topic", "partition", "offset", "user", "city_name", "city_code", "dist", "rounded",
        sentence.alias("sentence"),
    )


RIDE_DISTANCE_SQL = _READINGS_SQL + """
, tl AS (
  SELECT city_name, record_ts, 0 AS side, "partition", "offset", NULL AS topic, NULL AS "user",
         NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
         struct_pack(code := city_code, clat := latitude, clon := longitude, d := description, r := rain) AS ver
  FROM cities
  UNION ALL
  SELECT city_name, record_ts, 1, "partition", "offset", topic, "user", latitude, longitude, NULL FROM ride_requests
), cur AS (
  SELECT *, last_value(ver IGNORE NULLS) OVER (
      PARTITION BY city_name ORDER BY record_ts, side, "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM tl
), dd AS (
  SELECT topic, "partition", "offset", "user", city_name, v.code AS city_code, v.d AS description, v.r AS rain,
    pow(sin((radians(v.clat) - radians(lat)) / 2), 2)
      + cos(radians(lat)) * cos(radians(v.clat)) * pow(sin((radians(v.clon) - radians(lon)) / 2), 2) AS a
  FROM cur WHERE side = 1
), d2 AS (
  SELECT *, 2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END)) AS dist FROM dd
)
SELECT topic, "partition", "offset", "user", city_name, city_code, dist, floor(dist + 0.5)::BIGINT AS rounded,
  "user" || ' is travelling ' || floor(dist + 0.5)::BIGINT::VARCHAR || ' km to ' || city_name
    || ' where the weather is reported as ' || description || ' and has received rainfall = ' || rain::VARCHAR || ' '
    AS sentence
FROM d2
"""


def _minute_rides(spark: SparkSession, base: str) -> DataFrame:
    return ride_feed(spark, base).where(F.col("city_name").isNotNull()).withColumn(
        "ts", F.timestamp_millis("requesttime")
    )


def city_ride_counts_minute(spark: SparkSession, base: str) -> DataFrame:
    """Ride requests per source and city in one-minute tumbling windows of request time."""
    return windowed(_minute_rides(spark, base), ["data_source", "city_name"], "ts", "1 minute").agg(
        F.count(F.lit(1)).alias("requests")
    ).select("data_source", "city_name", "window_start", "window_end", "requests")


_MINUTE_SQL = _FEED_SQL + """
, m AS (
  SELECT *, to_timestamp((requesttime - requesttime % 60000) / 1000) AS window_start FROM feed WHERE city_name IS NOT NULL
)
"""
CITY_RIDE_COUNTS_MINUTE_SQL = _MINUTE_SQL + """
SELECT data_source, city_name, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*)::BIGINT AS requests
FROM m GROUP BY ALL
"""


def city_riders_minute(spark: SparkSession, base: str) -> DataFrame:
    """Users asking for rides per source, city and minute, in arrival order."""
    order = ["record_ts", "topic", "partition", "offset"]
    return windowed(_minute_rides(spark, base), ["data_source", "city_name"], "ts", "1 minute").agg(
        ordered_list("user", order).alias("users")
    ).select("data_source", "city_name", "window_start", "users")


CITY_RIDERS_MINUTE_SQL = _MINUTE_SQL + """
SELECT data_source, city_name, window_start, list("user" ORDER BY record_ts, topic, "partition", "offset") AS users
FROM m GROUP BY ALL
"""


def city_rider_sessions(spark: SparkSession, base: str, gap_seconds: int = 60) -> DataFrame:
    """Users per source and city grouped into sessions of ``gap_seconds`` inactivity."""
    rides = _minute_rides(spark, base)
    ties = ["topic", "partition", "offset"]
    rows = gap_sessions(rides, ["data_source", "city_name"], "ts", gap_seconds, ties)
    return rows.groupBy("data_source", "city_name", "session_start").agg(
        F.max("ts").alias("session_end"), ordered_list("user", ["ts", *ties]).alias("users")
    )


CITY_RIDER_SESSIONS_SQL = _MINUTE_SQL + """
, s AS (
  SELECT *, CASE WHEN lag(requesttime) OVER w IS NULL OR requesttime - lag(requesttime) OVER w > 60000
                 THEN 1 ELSE 0 END AS st
  FROM m WINDOW w AS (PARTITION BY data_source, city_name ORDER BY requesttime, topic, "partition", "offset")
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY data_source, city_name ORDER BY requesttime, topic, "partition", "offset"
                          ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT data_source, city_name, to_timestamp(min(requesttime) / 1000) AS session_start,
       to_timestamp(max(requesttime) / 1000) AS session_end,
       list("user" ORDER BY requesttime, topic, "partition", "offset") AS users
FROM g GROUP BY data_source, city_name, sid
"""


def source_topk_cities_minute(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per source and minute, the ``k`` greatest city names in text order (repeats
    kept) and the number of requests, with window bounds as UTC clock text."""
    rides = ride_feed(spark, base).withColumn("ts", F.timestamp_millis("requesttime"))
    minute = F.window("ts", "1 minute")
    rides = rides.withColumns({"window_start": minute.start, "window_end": minute.end})
    counts = rides.groupBy("data_source", "window_start", "window_end").agg(F.count(F.lit(1)).alias("requests"))
    top = top_values(rides, ["data_source", "window_start"], "city_name", k)
    joined = counts.join(top, ["data_source", "window_start"], "left")
    return joined.select(
        "data_source", "window_start",
        utc_clock_text(F.col("window_start")).alias("start_text"),
        utc_clock_text(F.col("window_end")).alias("end_text"),
        F.coalesce(F.col("top"), F.array().cast("array<string>")).alias("top"),
        "requests",
    )


SOURCE_TOPK_CITIES_MINUTE_SQL = _FEED_SQL + """
, m AS (SELECT *, to_timestamp((requesttime - requesttime % 60000) / 1000) AS window_start FROM feed)
SELECT data_source, window_start, strftime(window_start, '%H:%M:%S') AS start_text,
       strftime(window_start + INTERVAL 60 SECOND, '%H:%M:%S') AS end_text,
       coalesce(list(city_name ORDER BY city_name DESC) FILTER (WHERE city_name IS NOT NULL), [])[1:3] AS top,
       count(*)::BIGINT AS requests
FROM m GROUP BY data_source, window_start
"""


def source_hopping_counts(
    spark: SparkSession, base: str, size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Requests per source over windows of ``size`` advancing by ``slide``."""
    rides = ride_feed(spark, base).withColumn("ts", F.timestamp_millis("requesttime"))
    return windowed(rides, ["data_source"], "ts", size, slide).agg(F.count(F.lit(1)).alias("requests")).select(
        "data_source", "window_start", "window_end", "requests"
    )


SOURCE_HOPPING_COUNTS_SQL = _FEED_SQL + """
, s AS (
  SELECT data_source, requesttime, unnest(range(requesttime - requesttime % 5000 - 5000, requesttime + 1, 5000)) AS st
  FROM feed
)
SELECT data_source, to_timestamp(st / 1000) AS window_start, to_timestamp((st + 10000) / 1000) AS window_end,
       count(*)::BIGINT AS requests
FROM s WHERE requesttime >= st AND requesttime < st + 10000 GROUP BY ALL
"""


def city_driver_demand(spark: SparkSession, base: str) -> DataFrame:
    """Drivers, their best rating and distinct ride requests per city, to show where drivers are short.

    A driver's latest line says in which city they drive, by its code; the latest weather reading with that code
    names the city.  Names and codes match in any case.
    """
    named = driver_lines(spark, base).where(F.col("reason").isNull() & F.col("name").isNotNull())
    drivers = last_per_key(named.select("name", "citycode", "rating", *ORDER), ["name"], ORDER)
    readings = city_readings(spark, base).where(F.col("city_code").isNotNull()).select(
        F.upper("city_code").alias("code"), F.upper("city_name").alias("city_name"), *ORDER
    )
    cities = last_per_key(readings, ["code"], ORDER).select("code", "city_name")
    # Drivers are counted per code first, so the join meets one row per code.
    per_code = drivers.groupBy(F.upper(F.trim("citycode")).alias("code")).agg(
        F.count(F.lit(1)).alias("drivers"), F.max("rating").alias("best_rating")
    )
    supply = per_code.join(cities, "code").groupBy("city_name").agg(
        F.sum("drivers").alias("drivers"), F.max("best_rating").alias("best_rating")
    )
    rides = read_table(spark, base, "ride_requests").where(F.col("topic").isin(*FEED_TAGS) & F.col("city_name").isNotNull())
    demand = rides.groupBy(F.upper("city_name").alias("city_name")).agg(F.count_distinct("rideid").alias("requests"))
    both = supply.join(demand, "city_name", "full").fillna(0, ["drivers", "requests"])
    return both.select(
        "city_name", "drivers", "best_rating", "requests",
        F.when(F.col("drivers") > 0, F.col("requests") / F.col("drivers")).alias("requests_per_driver"),
    )


CITY_DRIVER_DEMAND_SQL = _READINGS_SQL + f"""
, drivers AS (
  SELECT upper(trim(citycode, ' ')) AS code, rating
  FROM ({DRIVER_PROFILES_SQL}) JOIN (SELECT DISTINCT "partition", "offset", record_ts FROM driver_lines) USING ("partition", "offset")
  WHERE NOT rejected AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) = 1
), codes AS (
  SELECT upper(city_code) AS code, upper(city_name) AS city_name FROM cities WHERE city_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(city_code) ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) = 1
), supply AS (
  SELECT city_name, count(*) AS drivers, max(rating) AS best_rating FROM drivers JOIN codes USING (code) GROUP BY city_name
), demand AS (
  SELECT upper(city_name) AS city_name, count(DISTINCT rideid) AS requests FROM ride_requests
  WHERE topic IN ('riderequest-north', 'riderequest-south') AND city_name IS NOT NULL GROUP BY ALL
)
SELECT city_name, coalesce(drivers, 0) AS drivers, best_rating, coalesce(requests, 0) AS requests,
       coalesce(requests, 0) / drivers AS requests_per_driver
FROM supply FULL JOIN demand USING (city_name)
"""
