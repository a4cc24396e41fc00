"""Column profiles and distribution summaries of the flight table.

Several columns are profiled in one scan by unpivoting them into (column, value) rows and
grouping by column. Distributions that need a second look at the data (histogram bins, whisker
positions, density grids) first compute a few numbers per measure (min, max, quartiles,
bandwidth), which form a table of one row per measure; it is joined back with a broadcast, its
size being bounded by the number of measures.

Exact quartiles use Spark's ``percentile``, which keeps one counter per distinct value and group:
delays, durations and ages are whole minutes or years, so that stays small at any row count. The
``approx_*`` reports are the choice for continuous columns at very large scale.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.flights import airport_class, longitude_deviation
from runway.plans.flights import unpivot
from runway.session import cut_lineage
from runway.sources import tables as T

NUMERIC_COLUMNS = ["day_of_week", "dep_delay", "dep_delay_tag", "arr_delay", "flight_duration",
                   "delay_carrier", "delay_weather", "delay_nas", "delay_security",
                   "delay_last_aircraft", "aircraft_age"]
DOMAIN_LIMIT = 30
# Relative standard deviation of the distinct-count sketch, and the estimate under which a
# column is recounted exactly (small columns must be exact).
SKETCH_RSD = 0.01
EXACT_BELOW = 200
APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
APPROX_ACCURACY = 10_000
HISTOGRAM_BINS = 50
DELAY_WINDOW = (-60, 300)
SQRT_2PI = math.sqrt(2 * math.pi)


# ---------------------------------------------------------------- column profiles

def profile_schema_from(flights: DataFrame) -> DataFrame:
    """Per column: position, stored type name and non-NULL count (empty strings count)."""
    counts = flights.agg(*[F.count(F.col(c)).alias(c) for c in flights.columns])
    pairs = [(c, F.struct(F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                          F.col(c).alias("non_null_count")))
             for i, (c, f) in enumerate(zip(flights.columns, flights.schema.fields))]
    return (unpivot(counts, pairs, "column_name", "_v")
            .select("_v.position", "column_name", "_v.data_type", F.col("_v.non_null_count").cast("long").alias("non_null_count")))


def profile_describe_from(flights: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample deviation, min, quartiles (linear interpolation) and max per column."""
    long = unpivot(flights, [(c, F.col(c).cast("double")) for c in columns], "column_name", "value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"), F.max("value").alias("max"))
    return stats.select("column_name", "count", "mean", "stddev", "min",
                        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("q75"), "max")


def profile_cardinality_from(flights: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column (strings compare exactly)."""
    counts = flights.agg(*[F.count_distinct(F.col(c)).alias(c) for c in flights.columns])
    return unpivot(counts, [(c, F.col(c).cast("long")) for c in flights.columns], "column_name", "distinct_count")


def profile_domains_from(flights: DataFrame, limit: int = DOMAIN_LIMIT) -> DataFrame:
    """Distinct values of every column with fewer than ``limit`` distinct non-NULL values.

    The per-column distinct counts (one number per column) are computed first; only qualifying
    columns are then unpivoted, so high-cardinality columns are never listed or shuffled.
    """
    counts = profile_cardinality_from(flights).collect()
    small = [r.column_name for r in counts if r.distinct_count < limit]
    if not small:
        return flights.sparkSession.createDataFrame([], "column_name string, value string")
    long = unpivot(flights, [(c, F.col(c).cast("string")) for c in small], "column_name", "value")
    return long.filter("value IS NOT NULL").distinct()


def approx_cardinality_profile_from(flights: DataFrame, rsd: float = SKETCH_RSD,
                                    exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct counts from a HyperLogLog++ sketch per column (one pass, fixed memory).

    Columns whose estimate is below ``exact_below`` are recounted exactly in a second pass; their
    few values collapse inside each map task, so the recount costs a scan and a tiny shuffle.
    """
    spark = flights.sparkSession
    est = flights.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in flights.columns]).first()
    small = [c for c in flights.columns if est[c] < exact_below]
    exact = {}
    if small:
        row = flights.agg(*[F.count_distinct(F.col(c)).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(exact.get(c, est[c]))) for c in flights.columns]
    return spark.createDataFrame(rows, "column_name string, approx_distinct bigint")


def approx_delay_percentiles_from(flights: DataFrame, quantiles: list[float] = APPROX_QUANTILES,
                                  accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per airline and measure: n and approximate percentiles (values taken from the data)."""
    long = unpivot(flights.filter("airline IS NOT NULL"),
                   [(m, F.col(m).cast("double")) for m in ("dep_delay", "arr_delay", "flight_duration")],
                   "measure", "value", keep=["airline"]).filter("value IS NOT NULL")
    stats = long.groupBy("airline", "measure").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", quantiles, accuracy).alias("_p"))
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    return stats.select("airline", "measure", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------- distributions

def histogram_measures(flights: DataFrame) -> DataFrame:
    """(measure, value) rows for the histogram: delays within the delay window, the rest whole."""
    lo, hi = DELAY_WINDOW
    pairs = [("dep_delay", F.when(F.col("dep_delay").between(lo, hi), F.col("dep_delay"))),
             ("arr_delay", F.when(F.col("arr_delay").between(lo, hi), F.col("arr_delay"))),
             ("flight_duration", F.col("flight_duration").cast("double"))]
    pairs += [(c, F.col(c).cast("double")) for c in T.CAUSE_COLUMNS]
    return unpivot(flights, pairs, "measure", "value").filter("value IS NOT NULL")


def histogram_from(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over [min, max] per measure; every bin emitted, the maximum in the last."""
    stats = values.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                          F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = values.join(F.broadcast(stats), "measure").select(
        "measure",
        F.when(F.col("w") == 0, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")))
        .alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("flight_count"))
    grid = stats.select("measure", "lo", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", "bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("flight_count", F.lit(0)).cast("long").alias("flight_count"),
                    F.when(F.col("w") > 0, F.coalesce("flight_count", F.lit(0)) / (F.col("n") * F.col("w")))
                    .cast("double").alias("density")))


def kernel_density_from(values: DataFrame, key: str, adjust: dict | float = 1.0, points: int = 200,
                        cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per ``key`` on ``points`` evenly spaced points.

    Bandwidth h = adjust x sample deviation x n^(-1/5); the grid runs from min - cut h to
    max + cut h. Values are first counted per distinct value (whole minutes, coordinates), so the
    density sums run over distinct values with weights; each (value, point) term is produced
    by an explode and summed by a grouped aggregate combined map-side.
    """
    if isinstance(adjust, dict):
        adj = F.create_map(*[x for k, v in adjust.items() for x in (F.lit(k), F.lit(float(v)))])[F.col(key)]
    else:
        adj = F.lit(float(adjust))
    stats = (values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                     F.min("value").alias("vmin"), F.max("value").alias("vmax"))
             .filter("n >= 2 AND s > 0")
             .withColumn("h", adj * F.col("s") * F.pow(F.col("n"), F.lit(-0.2))))
    stats = (stats.withColumn("x0", F.col("vmin") - cut * F.col("h"))
             .withColumn("x1", F.col("vmax") + cut * F.col("h"))
             .withColumn("step", (F.col("x1") - F.col("x0")) / (points - 1)))
    weighted = values.groupBy(key, "value").agg(F.count(F.lit(1)).alias("c"))
    terms = (weighted.join(F.broadcast(stats), key)
             .select(key, "value", "c", "h", "n", "x0", "x1", "step",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")))
    x = F.when(F.col("point_index") == points - 1, F.col("x1")).otherwise(
        F.col("x0") + F.col("point_index") * F.col("step"))
    terms = terms.withColumn("x", x)
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.pow(F.col("h"), 2)))
    return (terms.groupBy(key, "point_index", "x", "n", "h")
            .agg(F.sum(kernel).alias("_k"))
            .select(key, "point_index", "x", (F.col("_k") / (F.col("n") * F.col("h") * SQRT_2PI)).alias("density")))


def delay_kernel_density_from(flights: DataFrame, airports: DataFrame) -> DataFrame:
    lo, hi = DELAY_WINDOW
    delays = (flights.filter(F.col("dep_delay").isNotNull() & F.col("dep_delay").between(lo, hi))
              .select(F.lit("dep_delay").alias("measure"), F.col("dep_delay").cast("double").alias("value")))
    lons = airports.filter("longitude IS NOT NULL").select(F.lit("longitude").alias("measure"),
                                                           F.col("longitude").alias("value"))
    return kernel_density_from(delays.unionByName(lons), "measure", {"dep_delay": 1.0, "longitude": 0.5}, 200, 3.0)


def box_stats_from(series: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at data values, and outlier counts per (measure, grp).

    Equal values are counted once, in a single pass over the rows; quartiles, whiskers and outliers
    are then read off the counts.
    """
    keys = ["measure", "grp"]
    counted = cut_lineage(series.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")))
    q = counted.groupBy(*keys).agg(F.sum("c").alias("n"), F.percentile("value", [0.25, 0.5, 0.75], F.col("c")).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    spread, v = F.col("q3") - F.col("q1"), F.col("value")
    w = counted.join(q, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("q1") - 1.5 * spread, v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("q3") + 1.5 * spread, v)).alias("upper_whisker"))
    outside = F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), F.col("c")).otherwise(0)
    return (counted.join(w, keys).groupBy(*w.columns).agg(F.sum(outside).alias("outlier_count"))
            .select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"))


def box_series(flights: DataFrame, airports: DataFrame) -> DataFrame:
    delay = flights.filter("dep_delay IS NOT NULL").select(
        F.lit("dep_delay").alias("measure"), F.lit("all").alias("grp"), F.col("dep_delay").cast("double").alias("value"))
    duration = flights.filter("dep_delay_tag IS NOT NULL AND flight_duration IS NOT NULL").select(
        F.lit("flight_duration").alias("measure"), F.col("dep_delay_tag").cast("string").alias("grp"),
        F.col("flight_duration").cast("double").alias("value"))
    lon = airports.filter("longitude IS NOT NULL").select(
        F.lit("longitude_deviation").alias("measure"), airport_class("airport").alias("grp"),
        longitude_deviation("longitude").alias("value"))
    return delay.unionByName(duration).unionByName(lon)


def duration_violin_stats_from(flights: DataFrame) -> DataFrame:
    rows = flights.filter("dep_delay_tag IS NOT NULL AND flight_duration IS NOT NULL").select(
        F.col("dep_delay_tag").cast("int").alias("dep_delay_tag"), F.col("flight_duration").cast("double").alias("value"))
    dens = kernel_density_from(rows, "dep_delay_tag", 1.0, 100, 2.0)
    quart = rows.groupBy("dep_delay_tag").agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
    quart = quart.select("dep_delay_tag", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return dens.join(F.broadcast(quart), "dep_delay_tag").select(
        "dep_delay_tag", "point_index", "x", "density", "q1", "median", "q3")


# ---------------------------------------------------------------- registered jobs

def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_schema_from(T.flight_records(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_describe_from(T.flight_records(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_cardinality_from(T.flight_records(spark, data_dir))


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_domains_from(T.flight_records(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cardinality_profile_from(T.flight_records(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_delay_percentiles_from(T.flight_records(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram_from(histogram_measures(T.flight_records(spark, data_dir)))


def delay_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_kernel_density_from(T.flight_records(spark, data_dir), T.airport_list(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats_from(box_series(T.flight_records(spark, data_dir), T.airport_list(spark, data_dir)))


def duration_violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_violin_stats_from(T.flight_records(spark, data_dir))


# ---------------------------------------------------------------- reference statements

# Stored type names of the flight table's columns, as Spark reports them.
_STORED_TYPES = {c: "string" for c in T.FLIGHT_COLUMNS + ["source_file"]}
_STORED_TYPES.update({c: "int" for c in ["day_of_week", "dep_delay_tag", "flight_duration", "aircraft_age"]
                      + T.CAUSE_COLUMNS})
_STORED_TYPES.update({"dep_delay": "double", "arr_delay": "double"})
_ALL_COLUMNS = T.FLIGHT_COLUMNS + ["source_file"]

PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{_STORED_TYPES[c]}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null_count FROM flight_records"
    for i, c in enumerate(_ALL_COLUMNS))

PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM flight_records"
    for c in NUMERIC_COLUMNS)

PROFILE_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM flight_records"
    for c in _ALL_COLUMNS)

PROFILE_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM flight_records "
    f"WHERE {c} IS NOT NULL AND (SELECT count(DISTINCT {c}) FROM flight_records) < 30"
    for c in _ALL_COLUMNS)

_HIST_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM flight_records WHERE {m} BETWEEN -60 AND 300"
     for m in ("dep_delay", "arr_delay")]
    + [f"SELECT '{m}', CAST({m} AS DOUBLE) FROM flight_records WHERE {m} IS NOT NULL"
       for m in ["flight_duration"] + T.CAUSE_COLUMNS])

DELAY_HISTOGRAM_SQL = f"""
WITH v AS ({_HIST_VALUES_SQL}),
s AS (SELECT measure, min(value) AS lo, max(value) AS hi, count(*) AS n, (max(value) - min(value)) / 50 AS w
      FROM v GROUP BY measure),
b AS (SELECT v.measure, CASE WHEN s.w = 0 THEN 0 ELSE least(49, CAST(floor((v.value - s.lo) / s.w) AS INTEGER)) END AS bin
      FROM v JOIN s USING (measure)),
c AS (SELECT measure, bin, count(*) AS cnt FROM b GROUP BY measure, bin),
g AS (SELECT s.*, r.bin FROM s, (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 50)) r)
SELECT g.measure, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS flight_count,
       CASE WHEN g.w > 0 THEN coalesce(c.cnt, 0) / (g.n * g.w) END AS density
FROM g LEFT JOIN c USING (measure, bin)
"""


def _kde_sql(values_sql: str, key: str, key_type: str, adjust_sql: str, points: int, cut: float) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT {key}, count(*) AS n, stddev_samp(value) AS sd, min(value) AS vmin, max(value) AS vmax
      FROM v GROUP BY {key} HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT *, ({adjust_sql}) * sd * power(n, -0.2) AS h FROM s),
g AS (SELECT h.*, vmin - {cut} * h AS x0, vmax + {cut} * h AS x1, r.i AS point_index
      FROM h, (SELECT CAST(range AS INTEGER) AS i FROM range(0, {points})) r),
x AS (SELECT *, CASE WHEN point_index = {points - 1} THEN x1
                     ELSE x0 + point_index * ((x1 - x0) / {points - 1}) END AS x FROM g)
SELECT CAST(x.{key} AS {key_type}) AS {key}, x.point_index, x.x,
       sum(exp(-power(x.x - v.value, 2) / (2 * power(x.h, 2)))) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN v USING ({key})
GROUP BY x.{key}, x.point_index, x.x, x.n, x.h
"""


DELAY_KERNEL_DENSITY_SQL = _kde_sql(
    "SELECT 'dep_delay' AS measure, dep_delay AS value FROM flight_records WHERE dep_delay BETWEEN -60 AND 300 "
    "UNION ALL SELECT 'longitude', longitude FROM airport_list WHERE longitude IS NOT NULL",
    "measure", "VARCHAR", "CASE WHEN measure = 'longitude' THEN 0.5 ELSE 1.0 END", 200, 3.0)

_BOX_SERIES_SQL = """
SELECT 'dep_delay' AS measure, 'all' AS grp, dep_delay AS value FROM flight_records WHERE dep_delay IS NOT NULL
UNION ALL
SELECT 'flight_duration', CAST(dep_delay_tag AS VARCHAR), CAST(flight_duration AS DOUBLE) FROM flight_records
WHERE dep_delay_tag IS NOT NULL AND flight_duration IS NOT NULL
UNION ALL
SELECT 'longitude_deviation',
       CASE WHEN contains(airport, 'International Airport') THEN 'Major_International'
            WHEN contains(airport, 'Regional Airport') OR contains(airport, 'Municipal Airport') THEN 'Regional_Spoke'
            ELSE 'Other_Major_Hub' END,
       abs(longitude + 95.0) FROM airport_list WHERE longitude IS NOT NULL
"""

BOX_STATS_SQL = f"""
WITH v AS ({_BOX_SERIES_SQL}),
q AS (SELECT measure, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY measure, grp),
w AS (SELECT q.measure, q.grp, min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q JOIN v USING (measure, grp) GROUP BY q.measure, q.grp)
SELECT q.measure, q.grp, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v.measure = q.measure AND v.grp = q.grp
             AND (v.value < w.lower_whisker OR v.value > w.upper_whisker)) AS BIGINT) AS outlier_count
FROM q JOIN w USING (measure, grp)
"""

_VIOLIN_VALUES_SQL = ("SELECT CAST(dep_delay_tag AS INTEGER) AS dep_delay_tag, CAST(flight_duration AS DOUBLE) AS value "
                      "FROM flight_records WHERE dep_delay_tag IS NOT NULL AND flight_duration IS NOT NULL")

DURATION_VIOLIN_STATS_SQL = f"""
WITH d AS ({_kde_sql(_VIOLIN_VALUES_SQL, "dep_delay_tag", "INTEGER", "1.0", 100, 2.0)}),
q AS (SELECT dep_delay_tag, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM ({_VIOLIN_VALUES_SQL}) GROUP BY dep_delay_tag)
SELECT d.dep_delay_tag, d.point_index, d.x, d.density, q.q1, q.median, q.q3 FROM d JOIN q USING (dep_delay_tag)
"""
