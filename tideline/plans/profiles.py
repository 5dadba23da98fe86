"""User profiles described in a sentence with their city and a rating band.

Profiles are built from ``customer`` (id, name split at its first ``#`` into
first and last name, nation as the city code, a rating from the account
balance) and cities from ``nation``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.lookup import lookup_join
from tideline.session import read_table


def rating_band(rating: Column) -> Column:
    """``Poor`` below 2.5, ``Good`` from 2.5 to 4.2 inclusive, otherwise (null too) ``Excellent``."""
    return F.when(rating < 2.5, F.lit("Poor")).when(rating.between(2.5, 4.2), F.lit("Good")).otherwise(
        F.lit("Excellent")
    )


def profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles derived from customers: userid, firstname, lastname, citycode and rating."""
    cust = read_table(spark, base, "customer")
    has_hash = F.instr(F.col("c_name"), "#") > 0
    return cust.select(
        F.col("c_custkey").alias("userid"),
        F.when(has_hash, F.substring_index(F.col("c_name"), "#", 1)).otherwise(F.col("c_name")).alias("firstname"),
        F.when(has_hash, F.expr("substr(c_name, instr(c_name, '#') + 1)")).alias("lastname"),
        F.col("c_nationkey").cast("string").alias("citycode"),
        F.round(F.col("c_acctbal") / 2000, 1).alias("rating"),
    )


def cities(spark: SparkSession, base: str) -> DataFrame:
    nation = read_table(spark, base, "nation")
    return nation.select(F.col("n_nationkey").cast("string").alias("citycode"), F.col("n_name").alias("cityname"))


def describe(profile: DataFrame, city: DataFrame) -> DataFrame:
    joined = lookup_join(profile, city, ["citycode"], "left")
    description = F.concat(
        F.col("firstname"), F.lit(" "), F.upper(F.col("lastname")), F.lit(" from "), F.col("cityname"),
        F.lit(" has a rating of "), F.col("rating").cast("string"), F.lit(" stars."), rating_band(F.col("rating")),
    )
    return joined.select("userid", description.alias("description"))


def profile_description(spark: SparkSession, base: str) -> DataFrame:
    """Describe each profile in a sentence with name, city and rating band."""
    return describe(profiles(spark, base), cities(spark, base))


PROFILE_DESCRIPTION_SQL = """
WITH p AS (
  SELECT c_custkey AS userid,
    CASE WHEN strpos(c_name, '#') > 0 THEN substr(c_name, 1, strpos(c_name, '#') - 1) ELSE c_name END AS firstname,
    CASE WHEN strpos(c_name, '#') > 0 THEN substr(c_name, strpos(c_name, '#') + 1) END AS lastname,
    c_nationkey::VARCHAR AS citycode, round(c_acctbal / 2000, 1) + 0.0 AS rating
  FROM customer
)
SELECT userid, firstname || ' ' || upper(lastname) || ' from ' || n_name || ' has a rating of ' || rating::VARCHAR
  || ' stars.' || CASE WHEN rating < 2.5 THEN 'Poor' WHEN rating BETWEEN 2.5 AND 4.2 THEN 'Good' ELSE 'Excellent' END
  AS description
FROM p LEFT JOIN nation ON n_nationkey::VARCHAR = p.citycode
"""
