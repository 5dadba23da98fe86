import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tideline.plans import profiles, rides
from tideline.sources import text

ORACLES = [
    ("current_weather", rides.current_weather, rides.CURRENT_WEATHER_SQL),
    ("weather_pressure_range", rides.weather_pressure_range, rides.WEATHER_PRESSURE_RANGE_SQL),
    ("ride_feed_union", rides.ride_feed_union, rides.RIDE_FEED_UNION_SQL),
    ("ride_distance", rides.ride_distance, rides.RIDE_DISTANCE_SQL),
    ("city_driver_demand", rides.city_driver_demand, rides.CITY_DRIVER_DEMAND_SQL),
    ("driver_profiles", text.driver_profiles, text.DRIVER_PROFILES_SQL),
    ("city_ride_counts_minute", rides.city_ride_counts_minute, rides.CITY_RIDE_COUNTS_MINUTE_SQL),
    ("city_riders_minute", rides.city_riders_minute, rides.CITY_RIDERS_MINUTE_SQL),
    ("city_rider_sessions", rides.city_rider_sessions, rides.CITY_RIDER_SESSIONS_SQL),
    ("source_topk_cities_minute", rides.source_topk_cities_minute, rides.SOURCE_TOPK_CITIES_MINUTE_SQL),
    ("source_hopping_counts", rides.source_hopping_counts, rides.SOURCE_HOPPING_COUNTS_SQL),
    ("profile_description", profiles.profile_description, profiles.PROFILE_DESCRIPTION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_sql(spark, sf_dir, duck_sf, name, fn, sql):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck_sf, sql))


def test_rating_bands(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(2.4,), (2.5,), (4.2,), (4.3,), (None,)], "r double")
    got = [r.b for r in df.select(profiles.rating_band(F.col("r")).alias("b")).collect()]
    assert got == ["Poor", "Good", "Good", "Excellent", "Excellent"]


def test_round_half_up_and_distance(spark):
    from pyspark.sql import functions as F

    from tideline.functions.geo import great_circle_km
    from tideline.functions.numbers import round_half_up

    df = spark.createDataFrame([(2.5,), (-2.5,), (163.6,)], "x double")
    assert [r.r for r in df.select(round_half_up(F.col("x")).alias("r")).collect()] == [3, -2, 164]
    one = spark.range(1).select(great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first().d
    assert abs(one - 111.19492664455873) < 1e-9
