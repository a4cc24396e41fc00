"""Airport geography reports over the airport list, repeats included.

The airport list is a fixed-size dimension, so these are single-scan aggregates; top-k lists
use Spark's distributed take-ordered (each task keeps k rows) before numbering the k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.flights import (CENTRAL_LATITUDE, HIGH_RISK_STATES, HUB_CLASSES, airport_class,
                                      longitude_deviation)
from runway.operators.cleaning import dedup_drop_all, dedup_keep
from runway.plans.flights import unpivot
from runway.sources import tables as T

DEDUP_ORDER = ["airport", "city", "state", "latitude", "longitude"]


def top_k(df: DataFrame, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (k is small by definition)."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def airport_class_counts_from(airports: DataFrame) -> DataFrame:
    return (airports.groupBy(airport_class("airport").alias("airport_class"))
            .agg(F.count(F.lit(1)).alias("airport_count"))
            .orderBy(F.desc("airport_count"), "airport_class"))


def state_stress_index_from(airports: DataFrame) -> DataFrame:
    per_state = (airports.filter("state IS NOT NULL").groupBy("state")
                 .agg(F.count(F.lit(1)).alias("airport_count"), F.min("latitude").alias("lat_min"),
                      F.max("latitude").alias("lat_max")))
    return per_state.select(
        "state", "airport_count", "lat_min", "lat_max",
        (F.col("lat_max") - F.col("lat_min")).alias("lat_range"),
        (F.col("airport_count") * (F.col("lat_max") - F.col("lat_min"))).cast("double").alias("stress_index"))


def state_network_profile_from(airports: DataFrame) -> DataFrame:
    per_state = (airports.filter("state IS NOT NULL").groupBy("state")
                 .agg(F.avg("latitude").alias("avg_latitude"), F.stddev_samp("latitude").alias("_sd"),
                      F.count("latitude").alias("_n_lat"),
                      (F.max("latitude") - F.min("latitude")).alias("lat_range"),
                      F.count(F.lit(1)).alias("airport_count")))
    return per_state.select(
        "state",
        F.coalesce("avg_latitude", F.lit(0.0)).alias("avg_latitude"),
        F.coalesce(F.when(F.col("_n_lat") == 1, F.lit(0.0)).otherwise(F.col("_sd")), F.lit(0.0)).alias("lat_stddev"),
        F.coalesce("lat_range", F.lit(0.0)).alias("lat_range"),
        "airport_count",
        F.coalesce(F.abs(F.col("avg_latitude") - F.lit(CENTRAL_LATITUDE)), F.lit(0.0)).alias("centrality"),
        F.coalesce((F.col("airport_count") * F.col("lat_range")).cast("double"), F.lit(0.0)).alias("network_index"))


def top_states_by_stress_from(airports: DataFrame) -> DataFrame:
    stress = top_k(state_stress_index_from(airports).filter("stress_index IS NOT NULL"),
                   [F.desc("stress_index"), F.asc("state")], 10)
    network = top_k(state_network_profile_from(airports), [F.desc("network_index"), F.asc("state")], 5)
    return (stress.select(F.lit("stress").alias("ranking"), "rank", "state", F.col("stress_index").alias("value"))
            .unionByName(network.select(F.lit("network").alias("ranking"), "rank", "state",
                                        F.col("network_index").alias("value"))))


def state_density_risk_from(airports: DataFrame, dense_over: int = 15) -> DataFrame:
    per_state = (airports.filter("state IS NOT NULL").groupBy("state")
                 .agg(F.count(F.lit(1)).alias("airport_count"), F.avg("latitude").alias("avg_latitude")))
    return per_state.withColumn(
        "high_risk", (F.col("airport_count") > dense_over) | F.col("state").isin(*HIGH_RISK_STATES))


def city_hub_spread_from(airports: DataFrame, city_keys: list[str] | None = None) -> DataFrame:
    """Cities (grouped by name alone by default) with more than one hub airport."""
    keys = city_keys or ["city"]
    hubs = airports.filter(airport_class("airport").isin(*HUB_CLASSES))
    return (hubs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("hub_count"),
                 (F.max("latitude") - F.min("latitude")).alias("lat_range"))
            .filter("hub_count > 1"))


def top_cities_by_spread_from(airports: DataFrame) -> DataFrame:
    spread = city_hub_spread_from(airports).filter("lat_range IS NOT NULL")
    return top_k(spread, [F.desc("lat_range"), F.asc("city")], 5).select("rank", "city", "hub_count", "lat_range")


def median_longitude_deviation_from(airports: DataFrame) -> DataFrame:
    per_class = (airports.filter("longitude IS NOT NULL")
                 .groupBy(airport_class("airport").alias("airport_class"))
                 .agg(F.bround(F.median(longitude_deviation("longitude")), 2).alias("median_deviation")))
    ranked = per_class.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.asc("median_deviation"), F.asc("airport_class"))).cast("int"))
    return ranked.select("rank", "airport_class", "median_deviation")


def top_states_by_airports_from(airports: DataFrame, k: int = 20) -> DataFrame:
    counts = airports.filter("state IS NOT NULL").groupBy("state").agg(F.count(F.lit(1)).alias("airport_count"))
    return top_k(counts, [F.desc("airport_count"), F.asc("state")], k).select("rank", "state", "airport_count")


def top_states_by_latitude_from(airports: DataFrame, k: int = 10) -> DataFrame:
    means = (airports.filter("state IS NOT NULL AND latitude IS NOT NULL").groupBy("state")
             .agg(F.avg("latitude").alias("avg_latitude")))
    return top_k(means, [F.desc("avg_latitude"), F.asc("state")], k).select("rank", "state", "avg_latitude")


def airport_state_counts_from(airports: DataFrame) -> DataFrame:
    """Every airport row with the number of rows sharing its state (NULL state gets NULL)."""
    counts = (airports.filter("state IS NOT NULL").groupBy("state")
              .agg(F.count(F.lit(1)).alias("state_airport_count")))
    return airports.join(counts, "state", "left").select(*T.AIRPORT_COLUMNS, "state_airport_count")


def airports_dedup_by_code_from(airports: DataFrame, keep: str = "first") -> DataFrame:
    """One row per code: first or last in name/city/state/position order, or none of a repeated code."""
    if keep == "none":
        return dedup_drop_all(airports, ["iata_code"]).select(*T.AIRPORT_COLUMNS)
    return dedup_keep(airports, ["iata_code"], DEDUP_ORDER, keep).select(*T.AIRPORT_COLUMNS)


def airport_profile_long(airports: DataFrame) -> DataFrame:
    """Latitude and longitude as (measure, value) rows, for shared-scan statistics."""
    return unpivot(airports, [("latitude", F.col("latitude")), ("longitude", F.col("longitude"))],
                   "measure", "value")


# ---------------------------------------------------------------- registered jobs

def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.airport_list(spark, data_dir)


def airport_class_counts(spark, data_dir):
    return airport_class_counts_from(_airports(spark, data_dir))


def state_stress_index(spark, data_dir):
    return state_stress_index_from(_airports(spark, data_dir))


def state_network_profile(spark, data_dir):
    return state_network_profile_from(_airports(spark, data_dir))


def top_states_by_stress(spark, data_dir):
    return top_states_by_stress_from(_airports(spark, data_dir))


def state_density_risk(spark, data_dir):
    return state_density_risk_from(_airports(spark, data_dir))


def city_hub_spread(spark, data_dir):
    return city_hub_spread_from(_airports(spark, data_dir))


def top_cities_by_spread(spark, data_dir):
    return top_cities_by_spread_from(_airports(spark, data_dir))


def median_longitude_deviation(spark, data_dir):
    return median_longitude_deviation_from(_airports(spark, data_dir))


def top_states_by_airports(spark, data_dir):
    return top_states_by_airports_from(_airports(spark, data_dir))


def top_states_by_latitude(spark, data_dir):
    return top_states_by_latitude_from(_airports(spark, data_dir))


def airport_state_counts(spark, data_dir):
    return airport_state_counts_from(_airports(spark, data_dir))


def airports_dedup_by_code(spark, data_dir):
    return airports_dedup_by_code_from(_airports(spark, data_dir), "first")


# ---------------------------------------------------------------- reference statements

AIRPORT_CLASS_SQL = ("CASE WHEN contains(airport, 'International Airport') THEN 'Major_International' "
                     "WHEN contains(airport, 'Regional Airport') OR contains(airport, 'Municipal Airport') "
                     "THEN 'Regional_Spoke' ELSE 'Other_Major_Hub' END")

AIRPORT_CLASS_COUNTS_SQL = f"""
SELECT {AIRPORT_CLASS_SQL} AS airport_class, CAST(count(*) AS BIGINT) AS airport_count
FROM airport_list GROUP BY 1
"""

STATE_STRESS_INDEX_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS airport_count, min(latitude) AS lat_min, max(latitude) AS lat_max,
       max(latitude) - min(latitude) AS lat_range,
       CAST(count(*) * (max(latitude) - min(latitude)) AS DOUBLE) AS stress_index
FROM airport_list WHERE state IS NOT NULL GROUP BY state
"""

STATE_NETWORK_PROFILE_SQL = """
SELECT state, coalesce(avg(latitude), 0.0) AS avg_latitude,
       coalesce(CASE WHEN count(latitude) = 1 THEN 0.0 ELSE stddev_samp(latitude) END, 0.0) AS lat_stddev,
       coalesce(max(latitude) - min(latitude), 0.0) AS lat_range,
       CAST(count(*) AS BIGINT) AS airport_count,
       coalesce(abs(avg(latitude) - 39.8), 0.0) AS centrality,
       coalesce(CAST(count(*) * (max(latitude) - min(latitude)) AS DOUBLE), 0.0) AS network_index
FROM airport_list WHERE state IS NOT NULL GROUP BY state
"""

TOP_STATES_BY_STRESS_SQL = f"""
SELECT 'stress' AS ranking, CAST(row_number() OVER (ORDER BY stress_index DESC, state) AS INTEGER) AS rank,
       state, stress_index AS value
FROM ({STATE_STRESS_INDEX_SQL}) WHERE stress_index IS NOT NULL
QUALIFY rank <= 10
UNION ALL
SELECT 'network', CAST(row_number() OVER (ORDER BY network_index DESC, state) AS INTEGER) AS rank,
       state, network_index
FROM ({STATE_NETWORK_PROFILE_SQL})
QUALIFY rank <= 5
"""

STATE_DENSITY_RISK_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS airport_count, avg(latitude) AS avg_latitude,
       count(*) > 15 OR state IN ('CA','TX','NY','FL','IL','AK','MN','MA','NJ','ME','ND') AS high_risk
FROM airport_list WHERE state IS NOT NULL GROUP BY state
"""

CITY_HUB_SPREAD_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS hub_count, max(latitude) - min(latitude) AS lat_range
FROM airport_list WHERE ({AIRPORT_CLASS_SQL}) IN ('Major_International', 'Other_Major_Hub')
GROUP BY city HAVING count(*) > 1
"""

TOP_CITIES_BY_SPREAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lat_range DESC, city) AS INTEGER) AS rank, city, hub_count, lat_range
FROM ({CITY_HUB_SPREAD_SQL}) WHERE lat_range IS NOT NULL QUALIFY rank <= 5
"""

MEDIAN_LONGITUDE_DEVIATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY median_deviation, airport_class) AS INTEGER) AS rank,
       airport_class, median_deviation
FROM (SELECT {AIRPORT_CLASS_SQL} AS airport_class,
             round_even(CAST(median(abs(longitude + 95.0)) AS DOUBLE), 2) AS median_deviation
      FROM airport_list WHERE longitude IS NOT NULL GROUP BY 1)
"""

TOP_STATES_BY_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY airport_count DESC, state) AS INTEGER) AS rank, state, airport_count
FROM (SELECT state, CAST(count(*) AS BIGINT) AS airport_count FROM airport_list
      WHERE state IS NOT NULL GROUP BY state) QUALIFY rank <= 20
"""

TOP_STATES_BY_LATITUDE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_latitude DESC, state) AS INTEGER) AS rank, state, avg_latitude
FROM (SELECT state, avg(latitude) AS avg_latitude FROM airport_list
      WHERE state IS NOT NULL AND latitude IS NOT NULL GROUP BY state) QUALIFY rank <= 10
"""

AIRPORT_STATE_COUNTS_SQL = """
SELECT a.iata_code, a.airport, a.city, a.state, a.country, a.latitude, a.longitude,
       c.state_airport_count
FROM airport_list a LEFT JOIN (SELECT state, CAST(count(*) AS BIGINT) AS state_airport_count
                               FROM airport_list WHERE state IS NOT NULL GROUP BY state) c
ON a.state = c.state
"""

AIRPORTS_DEDUP_BY_CODE_SQL = """
SELECT iata_code, airport, city, state, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY airport NULLS FIRST, city NULLS FIRST,
                                 state NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                                 country NULLS FIRST) AS rn
    FROM airport_list) WHERE rn = 1
"""
