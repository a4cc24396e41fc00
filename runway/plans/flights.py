"""Exploratory reports over raw flight exports, repeats included.

Each report is one scan of ``flight_records`` (only the needed columns are read) followed by
hash aggregation that Spark combines inside every map task. Reports over several columns
unpivot them into (name, value) rows first, so all columns share one scan and one shuffle.
Nothing is ordered in a single task: ranks and rolling windows use the range-bucketed
helpers of ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.dates import parse_iso_date
from runway.functions.flights import delay_band
from runway.operators.ordering import row_positions
from runway.operators.cleaning import distinct_rows
from runway.sources import tables as T

CATEGORY_COLUMNS = ["dep_time_label", "distance_type", "dep_delay_type", "arr_delay_type",
                    "manufacturer", "dep_delay_tag", "aircraft_age"]
CROSSTAB_COLUMNS = ["day_of_week", "manufacturer", "month", "distance_type", "dep_time_label"]
ROLLING_ROWS = 7


def _pairs(pairs: list[tuple[str, Column]], name: str, value: str) -> Column:
    """An array of (name, value) structs, to be exploded into one row per pair."""
    return F.array(*[F.struct(F.lit(n).alias(name), v.alias(value)) for n, v in pairs])


def unpivot(df: DataFrame, pairs: list[tuple[str, Column]], name: str = "name", value: str = "value",
            keep: list[str] | None = None) -> DataFrame:
    """One row per input row and pair: ``keep`` columns, the pair's name and its value."""
    keep = keep or []
    return (df.select(*keep, F.explode(_pairs(pairs, name, value)).alias("_p"))
            .select(*keep, F.col(f"_p.{name}").alias(name), F.col(f"_p.{value}").alias(value)))


# ---------------------------------------------------------------- daily series

def daily_mean_delay_from(flights: DataFrame) -> DataFrame:
    """Per valid flight date: mean departure and arrival delay and the number of rows."""
    dated = flights.select(parse_iso_date("flight_date").alias("flight_date"), "dep_delay", "arr_delay")
    return (dated.filter("flight_date IS NOT NULL").groupBy("flight_date")
            .agg(F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay"),
                 F.count(F.lit(1)).alias("flight_count")))


def rolling_mean_from(daily: DataFrame, date_col: str, value_cols: dict[str, str],
                      rows: int = ROLLING_ROWS) -> DataFrame:
    """Mean of each value over the current row and the ``rows - 1`` rows before it in date order.

    The window counts rows, not calendar days, and is NULL unless all ``rows`` rows exist and
    hold a value. Each row is sent to the ``rows`` windows it belongs to (an explode of offsets)
    and the windows are summed by a grouped aggregate, so no task ever holds the whole series.
    """
    numbered = row_positions(daily, [F.col(date_col).asc()], "_pos")
    spread = (numbered.select("_pos", *value_cols, F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_off"))
              .select((F.col("_pos") + F.col("_off")).alias("_end"), *value_cols))
    windows = spread.groupBy("_end").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(c).alias(f"_s_{c}") for c in value_cols],
        *[F.count(c).alias(f"_n_{c}") for c in value_cols])
    rolled = numbered.join(windows, numbered["_pos"] == windows["_end"], "left")
    return rolled.select(
        *[F.col(c) for c in daily.columns],
        *[F.when((F.col("_rows") == rows) & (F.col(f"_n_{c}") == rows), F.col(f"_s_{c}") / rows)
          .cast("double").alias(out) for c, out in value_cols.items()])


def rolling_mean_delay_from(flights: DataFrame) -> DataFrame:
    daily = daily_mean_delay_from(flights).select("flight_date", "avg_dep_delay", "avg_arr_delay")
    return rolling_mean_from(daily, "flight_date", {"avg_dep_delay": "rolling_dep_delay_7",
                                                    "avg_arr_delay": "rolling_arr_delay_7"})


# ---------------------------------------------------------------- counts

def delay_band_counts_from(flights: DataFrame) -> DataFrame:
    pairs = [("departure", delay_band("dep_delay")), ("arrival", delay_band("arr_delay"))]
    return (unpivot(flights, pairs, "delay_kind", "band").filter("band IS NOT NULL")
            .groupBy("delay_kind", "band").agg(F.count(F.lit(1)).alias("flight_count")))


def category_counts_from(flights: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    pairs = [(c, F.col(c).cast("string")) for c in columns]
    return (unpivot(flights, pairs, "column_name", "value").filter("value IS NOT NULL")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("flight_count")))


def calendar_counts_from(flights: DataFrame) -> DataFrame:
    d = parse_iso_date("flight_date")
    pairs = [("weekday", F.col("day_of_week").cast("int")), ("month", F.month(d)),
             ("day", F.dayofmonth(d)), ("quarter", F.quarter(d))]
    return (unpivot(flights, pairs, "part", "value").filter("value IS NOT NULL")
            .groupBy("part", "value").agg(F.count(F.lit(1)).alias("flight_count")))


def delay_crosstab_from(flights: DataFrame) -> DataFrame:
    d = parse_iso_date("flight_date")
    sources = {"day_of_week": F.col("day_of_week").cast("string"), "manufacturer": F.col("manufacturer"),
               "month": F.month(d).cast("string"), "distance_type": F.col("distance_type"),
               "dep_time_label": F.col("dep_time_label")}
    pairs = [(c, sources[c]) for c in CROSSTAB_COLUMNS]
    tagged = flights.filter("dep_delay_tag IS NOT NULL")
    return (unpivot(tagged, pairs, "category_column", "category", keep=["dep_delay_tag"])
            .filter("category IS NOT NULL")
            .groupBy("category_column", "category")
            .agg(F.count_if(F.col("dep_delay_tag") == 0).alias("not_delayed"),
                 F.count_if(F.col("dep_delay_tag") == 1).alias("delayed")))


def delay_cause_counts_from(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Flights with strictly more than ``threshold`` minutes from each cause; all causes listed."""
    counts = flights.agg(*[F.count_if(F.col(c) > threshold).alias(name) for name, c in T.DELAY_CAUSES])
    return unpivot(counts, [(name, F.col(name)) for name, _ in T.DELAY_CAUSES], "cause", "flight_count")


def delay_cause_means_from(flights: DataFrame) -> DataFrame:
    means = flights.agg(*[F.avg(c).alias(name) for name, c in T.DELAY_CAUSES])
    return unpivot(means, [(name, F.col(name).cast("double")) for name, _ in T.DELAY_CAUSES],
                   "cause", "avg_minutes")


def flight_date_parts_from(flights: DataFrame) -> DataFrame:
    dated = flights.select(parse_iso_date("flight_date").alias("flight_date")).filter("flight_date IS NOT NULL")
    per_date = dated.groupBy("flight_date").agg(F.count(F.lit(1)).alias("flight_count"))
    return per_date.select(
        "flight_date", F.dayofmonth("flight_date").alias("day"), F.month("flight_date").alias("month"),
        F.year("flight_date").alias("year"), F.quarter("flight_date").alias("quarter"),
        F.weekday("flight_date").alias("weekday"), (F.weekday("flight_date") >= 5).alias("is_weekend"),
        "flight_count")


def airline_delay_ranking_from(flights: DataFrame) -> DataFrame:
    """Airlines (exact spelling) ranked by mean departure delay, highest first."""
    per_airline = (flights.filter("airline IS NOT NULL").groupBy("airline")
                   .agg(F.avg("dep_delay").alias("avg_dep_delay")).filter("avg_dep_delay IS NOT NULL"))
    ranked = row_positions(per_airline, [F.desc("avg_dep_delay"), F.asc("airline")], "rank")
    return ranked.select(F.col("rank").cast("int"), "airline", "avg_dep_delay")


def bad_date_rows_from(flights: DataFrame) -> DataFrame:
    """Rows whose flight date is NULL, empty or not a valid ``yyyy-MM-dd`` date, with their export."""
    bad = flights.filter(parse_iso_date("flight_date").isNull())
    rest = [c for c in T.FLIGHT_COLUMNS if c != "flight_date"]
    return bad.select("source_file", F.col("flight_date").alias("raw_flight_date"), *rest)


# ---------------------------------------------------------------- registered jobs

def daily_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mean_delay_from(T.flight_records(spark, data_dir))


def rolling_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean_delay_from(T.flight_records(spark, data_dir))


def delay_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_band_counts_from(T.flight_records(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts_from(T.flight_records(spark, data_dir))


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_counts_from(T.flight_records(spark, data_dir))


def delay_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_crosstab_from(T.flight_records(spark, data_dir))


def delay_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_cause_counts_from(T.flight_records(spark, data_dir))


def delay_cause_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_cause_means_from(T.flight_records(spark, data_dir))


def flight_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_date_parts_from(T.flight_records(spark, data_dir))


def airline_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return airline_delay_ranking_from(T.flight_records(spark, data_dir))


# ---------------------------------------------------------------- reference statements

VALID_DATE_SQL = ("CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN TRY_CAST(flight_date AS DATE) END")

DAILY_MEAN_DELAY_SQL = f"""
SELECT d AS flight_date, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       CAST(count(*) AS BIGINT) AS flight_count
FROM (SELECT {VALID_DATE_SQL} AS d, dep_delay, arr_delay FROM flight_records)
WHERE d IS NOT NULL GROUP BY d
"""

ROLLING_MEAN_DELAY_SQL = f"""
WITH daily AS ({DAILY_MEAN_DELAY_SQL})
SELECT flight_date, avg_dep_delay, avg_arr_delay,
       CASE WHEN count(*) OVER w = 7 AND count(avg_dep_delay) OVER w = 7 THEN avg(avg_dep_delay) OVER w END
           AS rolling_dep_delay_7,
       CASE WHEN count(*) OVER w = 7 AND count(avg_arr_delay) OVER w = 7 THEN avg(avg_arr_delay) OVER w END
           AS rolling_arr_delay_7
FROM daily WINDOW w AS (ORDER BY flight_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DELAY_BAND_COUNTS_SQL = """
WITH bands AS (
    SELECT 'departure' AS delay_kind, dep_delay AS x FROM flight_records
    UNION ALL SELECT 'arrival', arr_delay FROM flight_records
)
SELECT delay_kind, band, CAST(count(*) AS BIGINT) AS flight_count FROM (
    SELECT delay_kind, CASE WHEN x < 0 THEN 'early' WHEN x = 0 THEN 'on_time'
                            WHEN x < 15 THEN 'late' WHEN x >= 15 THEN 'extreme_late' END AS band
    FROM bands) WHERE band IS NOT NULL GROUP BY delay_kind, band
"""

CATEGORY_COUNTS_SQL = "SELECT column_name, value, CAST(count(*) AS BIGINT) AS flight_count FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM flight_records" for c in CATEGORY_COLUMNS
) + ") WHERE value IS NOT NULL GROUP BY column_name, value"

CALENDAR_COUNTS_SQL = f"""
WITH d AS (SELECT day_of_week, {VALID_DATE_SQL} AS dt FROM flight_records)
SELECT part, value, CAST(count(*) AS BIGINT) AS flight_count FROM (
    SELECT 'weekday' AS part, CAST(day_of_week AS INTEGER) AS value FROM d
    UNION ALL SELECT 'month', CAST(month(dt) AS INTEGER) FROM d
    UNION ALL SELECT 'day', CAST(day(dt) AS INTEGER) FROM d
    UNION ALL SELECT 'quarter', CAST(quarter(dt) AS INTEGER) FROM d
) WHERE value IS NOT NULL GROUP BY part, value
"""

DELAY_CROSSTAB_SQL = f"""
WITH t AS (SELECT *, {VALID_DATE_SQL} AS dt FROM flight_records WHERE dep_delay_tag IS NOT NULL),
c AS (
    SELECT 'day_of_week' AS category_column, CAST(day_of_week AS VARCHAR) AS category, dep_delay_tag FROM t
    UNION ALL SELECT 'manufacturer', manufacturer, dep_delay_tag FROM t
    UNION ALL SELECT 'month', CAST(month(dt) AS VARCHAR), dep_delay_tag FROM t
    UNION ALL SELECT 'distance_type', distance_type, dep_delay_tag FROM t
    UNION ALL SELECT 'dep_time_label', dep_time_label, dep_delay_tag FROM t
)
SELECT category_column, category,
       CAST(count(*) FILTER (WHERE dep_delay_tag = 0) AS BIGINT) AS not_delayed,
       CAST(count(*) FILTER (WHERE dep_delay_tag = 1) AS BIGINT) AS delayed
FROM c WHERE category IS NOT NULL GROUP BY category_column, category
"""

DELAY_CAUSE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS cause, CAST(count(*) FILTER (WHERE {c} > 15) AS BIGINT) AS flight_count FROM flight_records"
    for name, c in T.DELAY_CAUSES)

DELAY_CAUSE_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS cause, CAST(avg({c}) AS DOUBLE) AS avg_minutes FROM flight_records"
    for name, c in T.DELAY_CAUSES)

FLIGHT_DATE_PARTS_SQL = f"""
SELECT d AS flight_date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(isodow(d) - 1 AS INTEGER) AS weekday, isodow(d) >= 6 AS is_weekend,
       CAST(count(*) AS BIGINT) AS flight_count
FROM (SELECT {VALID_DATE_SQL} AS d FROM flight_records) WHERE d IS NOT NULL GROUP BY d
"""

AIRLINE_DELAY_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC, airline) AS INTEGER) AS rank, airline, avg_dep_delay
FROM (SELECT airline, avg(dep_delay) AS avg_dep_delay FROM flight_records
      WHERE airline IS NOT NULL GROUP BY airline HAVING avg(dep_delay) IS NOT NULL)
"""

BAD_DATE_ROWS_SQL = f"""
SELECT source_file, flight_date AS raw_flight_date, {', '.join(c for c in T.FLIGHT_COLUMNS if c != 'flight_date')}
FROM flight_records WHERE ({VALID_DATE_SQL}) IS NULL
"""


def cancellation_rates_from(flights: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per airline and flight month: flown, cancelled and diverted flights and their shares.

    Rows repeated within or across exports count once; only valid ``yyyy-MM-dd`` dates and named
    airlines count. Both sides are reduced to (airline, month) counts before they meet, so the
    join is between two small aggregates.
    """
    def monthly(df: DataFrame, cols: list[str]) -> DataFrame:
        distinct = distinct_rows(df.select(*cols))
        dated = distinct.withColumn("_d", parse_iso_date("flight_date")).filter("_d IS NOT NULL AND airline IS NOT NULL")
        return dated.withColumn("month", F.date_format("_d", "yyyy-MM"))

    flown = (monthly(flights, T.FLIGHT_COLUMNS).groupBy("airline", "month")
             .agg(F.count(F.lit(1)).alias("flown")))
    cols = [c for c in cancelled.columns]
    off = (monthly(cancelled, cols).groupBy("airline", "month")
           .agg(F.count_if(F.col("cancelled")).alias("cancelled"), F.count_if(F.col("diverted")).alias("diverted")))
    both = flown.join(off, ["airline", "month"], "full").fillna(0, ["flown", "cancelled", "diverted"])
    total = F.col("flown") + F.col("cancelled") + F.col("diverted")
    return both.select("airline", "month", F.col("flown").cast("long"), F.col("cancelled").cast("long"),
                       F.col("diverted").cast("long"),
                       F.try_divide("cancelled", total).cast("double").alias("cancel_rate"),
                       F.try_divide("diverted", total).cast("double").alias("divert_rate"))


def cancellation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_rates_from(T.flight_records(spark, data_dir), T.cancelled_flights(spark, data_dir))


CANCELLATION_RATE_BY_CARRIER_SQL = f"""
WITH f AS (
    SELECT airline, strftime(d, '%Y-%m') AS month, count(*) AS flown FROM (
        SELECT DISTINCT {', '.join(T.FLIGHT_COLUMNS)} FROM flight_records) x,
        LATERAL (SELECT {VALID_DATE_SQL} AS d)
    WHERE d IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2
),
c AS (
    SELECT airline, strftime(d, '%Y-%m') AS month, count(*) FILTER (WHERE cancelled) AS cancelled,
           count(*) FILTER (WHERE diverted) AS diverted FROM (
        SELECT DISTINCT * FROM cancelled_flights) x,
        LATERAL (SELECT {VALID_DATE_SQL} AS d)
    WHERE d IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(f.airline, c.airline) AS airline, coalesce(f.month, c.month) AS month,
       CAST(coalesce(flown, 0) AS BIGINT) AS flown, CAST(coalesce(cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(diverted, 0) AS BIGINT) AS diverted,
       coalesce(cancelled, 0) / (coalesce(flown, 0) + coalesce(cancelled, 0) + coalesce(diverted, 0)) AS cancel_rate,
       coalesce(diverted, 0) / (coalesce(flown, 0) + coalesce(cancelled, 0) + coalesce(diverted, 0)) AS divert_rate
FROM f FULL JOIN c ON f.airline = c.airline AND f.month = c.month
"""
