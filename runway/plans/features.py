"""Model input: the modelling table and its train / dev / test splits.

The modelling table is silver flights with same-day weather at both airports. Weather is one row
per airport and day; it is broadcast after a row-count check (its size is bounded by airports x
days, not by flights), so the flight side is never shuffled for the two weather lookups.

Splits are exact (a fixed number of rows per class goes to each part) without ordering all rows.
Rows are first counted in coarse groups, such as days. A group that lies within one part goes there
as it is. Only in the few groups that a cut runs through are rows ordered: identical rows are
counted, each distinct row's position range comes from ``running_totals`` (range buckets), the cut
points split those ranges, and the copies are expanded again with ``expand_counts``.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.operators.joins import with_size_checked
from runway.operators.ordering import expand_counts, running_totals
from runway.plans.warehouse import silver_from_sources
from runway.plans.weather import clean_weather
from runway.session import cut_lineage, written
from runway.sources import tables as T

STRING_FEATURES = ["airline", "dep_airport", "arr_airport", "dep_time_label", "distance_type", "manufacturer"]
INTEGER_FEATURES = ["day_of_week", "flight_duration", "aircraft_age", "month", "day"]
WEATHER_FEATURES = [f"{m}_{end}" for end in ("dep", "arr") for m in T.WEATHER_MEASURES]
NUMERIC_FEATURES = INTEGER_FEATURES + WEATHER_FEATURES
MODEL_COLUMNS = STRING_FEATURES + NUMERIC_FEATURES + ["label"]
LABEL = "label"
SPLIT = "split"


def modelling_table_from(silver: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per silver flight with a date: attributes, date parts, weather at both ends, label."""
    flights = silver.filter("flight_date IS NOT NULL")
    out = flights
    for end, key in (("dep", "dep_airport"), ("arr", "arr_airport")):
        side = weather.select(F.col("airport_id").alias(f"_a_{end}"), F.col("time").alias(f"_t_{end}"),
                         *[F.col(m).alias(f"{m}_{end}") for m in T.WEATHER_MEASURES])
        out = out.join(side, (out[key] == side[f"_a_{end}"]) & (out["flight_date"] == side[f"_t_{end}"]), "left")
    return out.select(
        *STRING_FEATURES,
        F.col("day_of_week").cast("int"), F.col("flight_duration").cast("int"), F.col("aircraft_age").cast("int"),
        F.month("flight_date").alias("month"), F.dayofmonth("flight_date").alias("day"),
        *[F.col(c).cast("double") for c in WEATHER_FEATURES],
        F.col("dep_delay_tag").cast("int").alias("label"))


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_table_from(silver_from_sources(spark, data_dir),
                                with_size_checked(clean_weather(T.weather_daily(spark, data_dir)), 1_000_000))


def stored_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written once for jobs that read it several times."""
    return written(modelling_table(spark, data_dir), "modelling-table")


def _ceil_frac(n, frac: Fraction):
    """ceil(n * frac) in exact integer arithmetic on a long column."""
    return ((n * frac.numerator + frac.denominator - 1) / F.lit(frac.denominator)).cast("long") if frac else F.lit(0)


def _portion(start, count, lo, hi):
    """How many of the positions [start, start + count) fall in [lo, hi)."""
    return F.greatest(F.lit(0), F.least(start + count, hi) - F.greatest(start, lo))


def split_by_position(df: DataFrame, order: list, test_size: float = 0.2, dev_size: float | None = 0.2,
                      stratify: bool = True, tail: bool = True, coarse: list[str] | None = None) -> DataFrame:
    """Assign each row to train / dev / test by its position in ``order`` within its class.

    The last (``tail``) or first ``ceil(test_size n)`` rows of a class are test; of the ``r``
    rows left, ``ceil(r dev_size / (1 - test_size))`` next to them are dev; the rest train.
    Shares are exact fractions of the given decimals. Rows equal in every column are
    interchangeable, so they are counted once and expanded after the cut.

    ``coarse`` names columns that ``order`` sorts by first. Only rows of their groups that a cut runs
    through are ordered; without them, that is every row. ``df`` is read several times.
    """
    cols = df.columns
    test = Fraction(str(test_size))
    dev = Fraction(str(dev_size)) / (1 - test) if dev_size else Fraction(0)
    classes = [LABEL] if stratify else []
    keys = classes + list(coarse or [])
    n = F.col("_n")
    n_test = _ceil_frac(n, test)
    r = n - n_test
    n_dev = _ceil_frac(r, dev)
    if tail:
        parts = {"train": (F.lit(0), r - n_dev), "dev": (r - n_dev, r), "test": (r, n)}
    else:
        parts = {"test": (F.lit(0), n_test), "dev": (n_test, n_test + n_dev), "train": (n_test + n_dev, n)}

    # Where each group starts in its class, and the part that holds all of it (none if a cut runs through).
    in_class = Window.partitionBy(*classes)
    earlier = in_class.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).rowsBetween(Window.unboundedPreceding, -1)
    first, size = F.col("_first"), F.col("_size")
    sizes = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
             .withColumn("_n", F.sum("_size").over(in_class)))
    whole = F.coalesce(*[F.when((first >= lo) & (first + size <= hi), F.lit(name)) for name, (lo, hi) in parts.items()])
    sizes = F.broadcast(cut_lineage(sizes.select(*[F.col(c).alias(f"_g_{c}") for c in keys], "_first", "_n", whole.alias("_whole"))))
    rows = df.join(sizes, reduce(and_, [df[c].eqNullSafe(sizes[f"_g_{c}"]) for c in keys], F.lit(True)))

    counted = rows.filter("_whole IS NULL").groupBy(*cols, "_first", "_n").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_totals(counted, order, {"_start": F.col("_c")}, keys, inclusive=False)
    start, count = first + F.col("_start"), F.col("_c")
    pieces = F.array(*[F.struct(F.lit(name).alias(SPLIT), _portion(start, count, lo, hi).alias("_n"))
                       for name, (lo, hi) in parts.items()])
    exploded = (placed.select(*cols, F.explode(pieces).alias("_p"))
                .select(F.col(f"_p.{SPLIT}").alias(SPLIT), *cols, F.col("_p._n").alias("_n")))
    return rows.filter("_whole IS NOT NULL").select(F.col("_whole").alias(SPLIT), *cols).unionByName(expand_counts(exploded, "_n"))


def split_ordered_from(table: DataFrame, test_size: float = 0.2, dev_size: float | None = 0.2,
                       stratify: bool = True) -> DataFrame:
    """Unshuffled split: rows ordered by month, day, then every other column (NULLs first)."""
    rest = [c for c in table.columns if c not in ("month", "day")]
    order = [F.col(c).asc_nulls_first() for c in ["month", "day"] + rest]
    return split_by_position(table, order, test_size, dev_size, stratify, tail=True, coarse=["month", "day"])


def split_stratified_from(table: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded shuffled train/test split keeping class shares exactly (ceil of the test share).

    The shuffle order is a 64-bit hash of the seed and the row, so the same input and seed give
    the same assignment on any partitioning.
    """
    cols = table.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = table.withColumn("_h", key).withColumn("_range", F.shiftright("_h", 52))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_first() for c in cols]
    out = split_by_position(keyed, order, test_size, None, True, tail=False, coarse=["_range"])
    return out.select(SPLIT, *cols)


def split_class_counts_from(splits: DataFrame) -> DataFrame:
    per = splits.groupBy(SPLIT, LABEL).agg(F.count(F.lit(1)).alias("row_count"))
    totals = splits.groupBy(SPLIT).agg(F.count(F.lit(1)).alias("_n"))
    return per.join(totals, SPLIT).select(SPLIT, LABEL, "row_count",
                                          (F.col("row_count") / F.col("_n")).cast("double").alias("class_share"))


def class_weights_from(splits: DataFrame, mode: str = "balanced", weights: dict | None = None) -> DataFrame:
    """Training weight per label: balanced n / (2 n_c), an explicit map, or negatives/positives."""
    train = splits.filter(F.col(SPLIT) == "train")
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("row_count"))
    if mode == "balanced":
        n = F.sum("row_count").over(Window.partitionBy())
        return counts.select(LABEL, "row_count", (n / (2 * F.col("row_count"))).cast("double").alias("weight"))
    if mode == "positive_ratio":
        rows = {r[LABEL]: r.row_count for r in counts.collect()}
        ratio = rows.get(0, 0) / rows[1] if rows.get(1) else None
        return counts.select(LABEL, "row_count",
                             F.when(F.col(LABEL) == 1, F.lit(ratio)).otherwise(F.lit(1.0)).cast("double").alias("weight"))
    if mode == "map":
        if not weights:
            raise ValueError("mode 'map' needs weights per label")
        lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(int(k)), F.lit(float(v)))])
        return counts.select(LABEL, "row_count", lookup[F.col(LABEL)].cast("double").alias("weight"))
    raise ValueError("mode must be 'balanced', 'map' or 'positive_ratio'")


# ---------------------------------------------------------------- registered jobs

def modelling_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_table(spark, data_dir)


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ordered_from(stored_modelling_table(spark, data_dir))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_stratified_from(stored_modelling_table(spark, data_dir))


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_class_counts_from(split_ordered(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_weights_from(split_ordered(spark, data_dir))


# ---------------------------------------------------------------- reference statements

def _modelling_sql() -> str:
    from runway.plans.warehouse_sql import SILVER_FLIGHTS_CTES
    from runway.plans.weather import WEATHER_SILVER_SQL

    dep = ", ".join(f"d.{m} AS {m}_dep" for m in T.WEATHER_MEASURES)
    arr = ", ".join(f"a.{m} AS {m}_arr" for m in T.WEATHER_MEASURES)
    return "WITH " + SILVER_FLIGHTS_CTES + f""",
wx AS ({WEATHER_SILVER_SQL}),
modelling_table AS (
    SELECT s.airline, s.dep_airport, s.arr_airport, s.dep_time_label, s.distance_type, s.manufacturer,
           s.day_of_week, s.flight_duration, s.aircraft_age, CAST(month(s.flight_date) AS INTEGER) AS month,
           CAST(day(s.flight_date) AS INTEGER) AS day, {dep}, {arr}, CAST(s.dep_delay_tag AS INTEGER) AS label
    FROM silver_flights s
    LEFT JOIN wx d ON d.airport_id = s.dep_airport AND d.time = s.flight_date
    LEFT JOIN wx a ON a.airport_id = s.arr_airport AND a.time = s.flight_date
    WHERE s.flight_date IS NOT NULL
)"""


MODELLING_CTES = _modelling_sql()
MODELLING_TABLE_SQL = MODELLING_CTES + "\nSELECT * FROM modelling_table"

_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in ["month", "day"] + [c for c in MODEL_COLUMNS if c not in ("month", "day")])

SPLIT_ORDERED_CTES = MODELLING_CTES + f""",
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY {_ORDER_SQL}) - 1 AS pos,
           count(*) OVER (PARTITION BY label) AS n FROM modelling_table
),
cuts AS (SELECT *, n - CAST(ceil(n / 5.0) AS BIGINT) AS r FROM positioned),
split_ordered AS (
    SELECT CASE WHEN pos >= r THEN 'test' WHEN pos >= r - CAST(ceil(r / 4.0) AS BIGINT) THEN 'dev' ELSE 'train' END
               AS split, {', '.join(MODEL_COLUMNS)}
    FROM cuts
)"""

SPLIT_ORDERED_SQL = SPLIT_ORDERED_CTES + "\nSELECT * FROM split_ordered"

SPLIT_CLASS_COUNTS_SQL = SPLIT_ORDERED_CTES + """
SELECT split, label, CAST(count(*) AS BIGINT) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS class_share
FROM split_ordered GROUP BY split, label
"""

CLASS_WEIGHTS_SQL = SPLIT_ORDERED_CTES + """
SELECT label, CAST(count(*) AS BIGINT) AS row_count,
       sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM split_ordered WHERE split = 'train' GROUP BY label
"""
