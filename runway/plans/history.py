"""What was known about a flight's surroundings before it left, and how aircraft changed over time.

Both jobs first reduce flights to one row per key and day. Histories are windows over these few
rows, so a hub airport or a busy carrier costs one row a day there, however many flights it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.functions.dates import parse_iso_date
from runway.operators.cleaning import distinct_rows
from runway.plans.loads import _fresh_warehouse
from runway.session import cut_lineage
from runway.sources import tables as T
from runway.sources.store import Warehouse

HISTORY_DAYS = 7
# Whose past flights count, by the prefix of the columns that tell of them.
HISTORY_KEYS = {
    "airport": ["dep_airport"],
    "airline": ["airline"],
    "plane": ["tail_number"],
    "route": ["dep_airport", "arr_airport"],
}
HISTORY_FLIGHT = ["flight_date", "airline", "tail_number", "dep_airport", "arr_airport"]


def daily_record(flights: DataFrame, keys: list[str], prefix: str, days: int) -> DataFrame:
    """Per key and flight day: number and mean delay of the key's flights on the ``days`` days before it."""
    daily = (flights.na.drop("any", subset=keys).groupBy(*keys, "flight_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("total"), F.count("dep_delay").alias("known")))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    return daily.select(*keys, "flight_date", F.sum("n").over(before).alias(f"{prefix}_flights"),
                        F.try_divide(F.sum("total").over(before), F.sum("known").over(before)).alias(f"{prefix}_avg_delay"))


def delay_history_from(flights: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Each distinct flight with the delay record of its airport, airline, aircraft and route.

    Only earlier days count, so no feature knows of the flight's own delay or of those that day.
    A flight delivered several times counts once. Without a value to look up there is no history.
    """
    rows = (flights.select(*T.FLIGHT_COLUMNS).withColumn("flight_date", parse_iso_date("flight_date"))
            .filter("flight_date IS NOT NULL"))
    rows = distinct_rows(rows)
    rows = cut_lineage(rows.select(*HISTORY_FLIGHT, F.col("dep_delay_tag").cast("int").alias("label"),
                                   F.col("dep_delay").cast("double").alias("dep_delay")))
    out = rows
    for prefix, keys in HISTORY_KEYS.items():
        out = out.join(daily_record(rows, keys, prefix, days), [*keys, "flight_date"], "left")
    features = [column for prefix in HISTORY_KEYS for column in (
        F.coalesce(f"{prefix}_flights", F.lit(0)).cast("long").alias(f"{prefix}_flights"), F.col(f"{prefix}_avg_delay"))]
    return out.select(*HISTORY_FLIGHT, "label", *features)


def plane_history_from(flights: DataFrame) -> DataFrame:
    """Dated versions of every aircraft's attributes.

    An aircraft has one set of attributes a day, the smallest of those flown with. A version lasts
    until the day before other attributes appear; the last one is open.
    """
    attributes = ["manufacturer", "model", "aircraft_age"]
    known = (flights.select(parse_iso_date("flight_date").alias("day"), "tail_number", "manufacturer", "model",
                            F.col("aircraft_age").cast("int").alias("aircraft_age"))
             .na.drop("any").filter("tail_number <> '' AND manufacturer <> '' AND model <> ''"))
    daily = known.groupBy("tail_number", "day").agg(F.min(F.struct(*attributes)).alias("now"))
    in_order = Window.partitionBy("tail_number").orderBy("day")
    changes = (daily.withColumn("before", F.lag("now").over(in_order))
               .filter("before IS NULL OR before <> now"))
    return changes.select(
        "tail_number", F.row_number().over(in_order).alias("version"), *[f"now.{name}" for name in attributes],
        F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"))


def store_plane_history(flights: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the history of all aircraft to gold and return the stored table."""
    wh.write(plane_history_from(flights), "gold", "plane_history", "overwrite")
    return wh.read("gold", "plane_history")


# ---------------------------------------------------------------- registered jobs

def delay_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_history_from(T.flight_records(spark, data_dir))


def plane_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_plane_history(T.flight_records(spark, data_dir), _fresh_warehouse(spark, "aircraft"))


# ---------------------------------------------------------------- reference SQL

_DATED = """CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(flight_date AS DATE) END"""


def delay_history_sql() -> str:
    """Each feature as a join of flights with the flights of the days before them."""
    parts, joins, columns = [], [], []
    for prefix, keys in HISTORY_KEYS.items():
        same = " AND ".join(f"h.{k} = f.{k}" for k in keys)
        parts.append(f"""{prefix}_past AS (
    SELECT f.id, count(*) AS n, avg(h.dep_delay) AS delay
    FROM flights f JOIN flights h ON {same} AND h.day BETWEEN f.day - {HISTORY_DAYS} AND f.day - 1
    GROUP BY f.id)""")
        joins.append(f"LEFT JOIN {prefix}_past ON {prefix}_past.id = f.id")
        columns.append(f"coalesce({prefix}_past.n, 0) AS {prefix}_flights, {prefix}_past.delay AS {prefix}_avg_delay")
    return f"""WITH flights AS (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT DISTINCT * EXCLUDE (source_file), {_DATED} AS day FROM flight_records) WHERE day IS NOT NULL),
{", ".join(parts)}
SELECT f.day AS flight_date, f.airline, f.tail_number, f.dep_airport, f.arr_airport, f.dep_delay_tag AS label,
       {", ".join(columns)}
FROM flights f {" ".join(joins)}"""


DELAY_HISTORY_FEATURES_SQL = delay_history_sql()

PLANE_HISTORY_SQL = f"""WITH daily AS (
    SELECT tail_number, day, min(struct_pack(manufacturer := manufacturer, model := model, aircraft_age := aircraft_age)) AS a
    FROM (SELECT *, {_DATED} AS day FROM flight_records)
    WHERE day IS NOT NULL AND tail_number <> '' AND manufacturer <> '' AND model <> '' AND aircraft_age IS NOT NULL
    GROUP BY tail_number, day),
marked AS (
    SELECT *, CASE WHEN a = lag(a) OVER (PARTITION BY tail_number ORDER BY day) THEN 0 ELSE 1 END AS fresh FROM daily),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY tail_number ORDER BY day) AS version FROM marked),
versions AS (
    SELECT tail_number, version, any_value(a) AS a, min(day) AS valid_from FROM numbered GROUP BY tail_number, version)
SELECT tail_number, CAST(version AS INTEGER) AS version, a.manufacturer AS manufacturer, a.model AS model,
       CAST(a.aircraft_age AS INTEGER) AS aircraft_age, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY tail_number ORDER BY version) - 1 AS DATE) AS valid_to
FROM versions"""
