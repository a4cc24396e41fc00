"""Weather reports and the weather silver table, plus delay by precipitation band.

Weather is one row per airport and day. Joining it to flights is done after the flights are
pre-aggregated per (airport, day), so the join sees at most one row per weather row on each
side and a hub airport's flights never meet the weather table one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.flights import precipitation_band
from runway.plans.airports import top_k
from runway.sources import tables as T


def check_measure(measure: str) -> str:
    if measure not in T.WEATHER_MEASURES:
        raise ValueError(f"measure must be one of {T.WEATHER_MEASURES}, not {measure!r}")
    return measure


def clean_weather(weather: DataFrame) -> DataFrame:
    """Weather without exact repeated rows; missing measures are kept."""
    return weather.select(*T.WEATHER_COLUMNS).dropDuplicates()


def airport_monthly_weather_from(weather: DataFrame, airport: str, measure: str = "tavg") -> DataFrame:
    """Monthly mean of one measure at one airport (exact code); months without rows are absent."""
    check_measure(measure)
    return (weather.filter(F.col("airport_id") == F.lit(airport))
            .groupBy(F.month("time").alias("month")).agg(F.avg(measure).alias("avg_value")))


def airport_climate_from(weather: DataFrame, airport: str) -> DataFrame:
    return (weather.filter(F.col("airport_id") == F.lit(airport))
            .groupBy(F.month("time").alias("month"))
            .agg(F.avg("tavg").alias("avg_tavg"), F.avg("prcp").alias("avg_prcp")))


def monthly_weather_from(weather: DataFrame) -> DataFrame:
    return (weather.groupBy(F.month("time").alias("month"))
            .agg(*[F.avg(m).alias(f"avg_{m}") for m in ("snow", "prcp", "wspd", "pres")]))


def top_weather_airports_from(weather: DataFrame, measure: str, top: str = "high", k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest (or, for ``top='low'`` in any case, lowest) mean."""
    check_measure(measure)
    means = weather.groupBy("airport_id").agg(F.avg(measure).alias("avg_value"))
    low = str(top).lower() == "low"
    first = F.col("avg_value").asc_nulls_last() if low else F.col("avg_value").desc_nulls_last()
    return top_k(means, [first, F.asc("airport_id")], k).select("rank", "airport_id", "avg_value")


def delay_by_weather_band_from(silver: DataFrame, weather: DataFrame) -> DataFrame:
    """Departure delay per precipitation band at the departure airport on the flight's day."""
    per_day = (silver.filter("flight_date IS NOT NULL")
               .groupBy("dep_airport", "flight_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("dep_sum"),
                    F.count("dep_delay").alias("dep_n"),
                    F.count_if(F.col("dep_delay_tag") == F.lit("1")).alias("delayed")))
    wx = weather.select(F.col("airport_id").alias("dep_airport"), F.col("time").alias("flight_date"), "prcp")
    joined = per_day.join(wx, ["dep_airport", "flight_date"], "left")
    return (joined.groupBy(precipitation_band("prcp").alias("band"))
            .agg(F.sum("n").cast("long").alias("flight_count"),
                 (F.sum("dep_sum") / F.sum("dep_n")).cast("double").alias("avg_dep_delay"),
                 (F.sum("delayed") / F.sum("n")).cast("double").alias("delayed_share")))


def default_airport(weather: DataFrame) -> str:
    """The smallest airport code with weather: the airport a report shows when none is named."""
    return weather.agg(F.min("airport_id")).first()[0]


# ---------------------------------------------------------------- registered jobs

def airport_climate(spark: SparkSession, data_dir: str, airport: str | None = None) -> DataFrame:
    wx = T.weather_daily(spark, data_dir)
    return airport_climate_from(wx, airport or default_airport(wx))


def airport_monthly_weather(spark: SparkSession, data_dir: str, airport: str | None = None,
                            measure: str = "tavg") -> DataFrame:
    wx = T.weather_daily(spark, data_dir)
    return airport_monthly_weather_from(wx, airport or default_airport(wx), measure)


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_weather_from(T.weather_daily(spark, data_dir))


def top_weather_airports(spark: SparkSession, data_dir: str, measure: str = "snow", top: str = "high") -> DataFrame:
    return top_weather_airports_from(T.weather_daily(spark, data_dir), measure, top)


def weather_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weather(T.weather_daily(spark, data_dir))


def delay_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    from runway.plans.warehouse import silver_from_sources

    return delay_by_weather_band_from(silver_from_sources(spark, data_dir), weather_silver(spark, data_dir))


# ---------------------------------------------------------------- reference statements

DEFAULT_AIRPORT_SQL = "(SELECT min(airport_id) FROM weather_daily)"

AIRPORT_CLIMATE_SQL = f"""
SELECT CAST(month(time) AS INTEGER) AS month, avg(tavg) AS avg_tavg, avg(prcp) AS avg_prcp
FROM weather_daily WHERE airport_id = {DEFAULT_AIRPORT_SQL} GROUP BY 1
"""

AIRPORT_MONTHLY_WEATHER_SQL = f"""
SELECT CAST(month(time) AS INTEGER) AS month, avg(tavg) AS avg_value
FROM weather_daily WHERE airport_id = {DEFAULT_AIRPORT_SQL} GROUP BY 1
"""

MONTHLY_WEATHER_SQL = """
SELECT CAST(month(time) AS INTEGER) AS month, avg(snow) AS avg_snow, avg(prcp) AS avg_prcp,
       avg(wspd) AS avg_wspd, avg(pres) AS avg_pres
FROM weather_daily GROUP BY 1
"""

TOP_WEATHER_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC NULLS LAST, airport_id) AS INTEGER) AS rank,
       airport_id, avg_value
FROM (SELECT airport_id, avg(snow) AS avg_value FROM weather_daily GROUP BY airport_id)
QUALIFY rank <= 10
"""

WEATHER_SILVER_SQL = "SELECT DISTINCT time, tavg, tmin, tmax, prcp, snow, wdir, wspd, pres, airport_id FROM weather_daily"


def delay_by_weather_band_sql() -> str:
    from runway.plans.warehouse_sql import SILVER_FLIGHTS_CTES

    return "WITH " + SILVER_FLIGHTS_CTES + f""",
wx AS ({WEATHER_SILVER_SQL})
SELECT band, CAST(count(*) AS BIGINT) AS flight_count, avg(dep_delay) AS avg_dep_delay,
       avg(CASE WHEN dep_delay_tag = '1' THEN 1.0 ELSE 0.0 END) AS delayed_share
FROM (SELECT s.dep_delay, s.dep_delay_tag,
             CASE WHEN w.prcp IS NULL THEN 'unknown' WHEN w.prcp = 0 THEN 'dry' WHEN w.prcp <= 5 THEN 'light'
                  WHEN w.prcp <= 20 THEN 'moderate' ELSE 'heavy' END AS band
      FROM silver_flights s LEFT JOIN wx w ON w.airport_id = s.dep_airport AND w.time = s.flight_date
      WHERE s.flight_date IS NOT NULL)
GROUP BY band
"""


DELAY_BY_WEATHER_BAND_SQL = delay_by_weather_band_sql()
