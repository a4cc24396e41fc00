"""Raw input tables of the flight-delay warehouse and their column lists.

Every input is one Parquet table in a data folder (``<data_dir>/<name>.parquet``). Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
CANCELLED_FLIGHTS = "cancelled_flights"
AIRPORT_LIST = "airport_list"
WEATHER_DAILY = "weather_daily"
DELAY_SCORES = "delay_scores"
AIRLINE_REGISTRY = "airline_registry"
PLANE_REGISTRY = "plane_registry"

# The 24 flight columns of an export, in stored order (source_file is delivery metadata).
FLIGHT_COLUMNS = [
    "flight_date", "day_of_week", "airline", "tail_number", "dep_airport", "dep_city_name",
    "dep_time_label", "dep_delay", "dep_delay_tag", "dep_delay_type", "arr_airport",
    "arr_city_name", "arr_delay", "arr_delay_type", "flight_duration", "distance_type",
    "delay_carrier", "delay_weather", "delay_nas", "delay_security", "delay_last_aircraft",
    "manufacturer", "model", "aircraft_age",
]

# Arrival-delay minutes by cause, and the short cause names reports use for them.
DELAY_CAUSES = [
    ("carrier", "delay_carrier"),
    ("weather", "delay_weather"),
    ("nas", "delay_nas"),
    ("security", "delay_security"),
    ("last_aircraft", "delay_last_aircraft"),
]
CAUSE_COLUMNS = [column for _, column in DELAY_CAUSES]

AIRPORT_COLUMNS = ["iata_code", "airport", "city", "state", "country", "latitude", "longitude"]

WEATHER_MEASURES = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "pres"]
WEATHER_COLUMNS = ["time"] + WEATHER_MEASURES + ["airport_id"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Declare a scan of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANCELLED_FLIGHTS)


def airport_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRPORT_LIST)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_DAILY)


def delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELAY_SCORES)


def airline_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AIRLINE_REGISTRY)


def plane_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLANE_REGISTRY)
