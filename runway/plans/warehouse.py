"""Warehouse load: raw flight exports -> silver wide table -> gold star schema.

Every step is one lazy plan; tables are materialised only at layer boundaries. The heavy
shuffles are the global deduplication of flights (combined map-side) and the ordering that
gives fact rows stable ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.functions.dates import iso_week, parse_iso_date, weekday_abbreviation
from runway.functions.flights import round_half_even_int, tag_to_boolean
from runway.operators.cleaning import blanks_to_null, distinct_rows
from runway.operators.joins import insert_if_absent
from runway.operators.ordering import row_positions
from runway.session import cut_lineage
from runway.sources import tables as T

AIRPORT_ATTRIBUTES = ["iata_code", "airport", "city", "state", "latitude", "longitude"]

SILVER_FLIGHT_COLUMNS = [c for c in T.FLIGHT_COLUMNS if c not in T.CAUSE_COLUMNS]

# Silver table: 19 flight columns, then the airport attributes of both ends, with their types.
SILVER_SCHEMA = (
    [("flight_date", "date"), ("day_of_week", "int"), ("airline", "string"),
     ("tail_number", "string"), ("dep_airport", "string"), ("dep_city_name", "string"),
     ("dep_time_label", "string"), ("dep_delay", "double"), ("dep_delay_tag", "string"),
     ("dep_delay_type", "string"), ("arr_airport", "string"), ("arr_city_name", "string"),
     ("arr_delay", "double"), ("arr_delay_type", "string"), ("flight_duration", "int"),
     ("distance_type", "string"), ("manufacturer", "string"), ("model", "string"),
     ("aircraft_age", "int")]
    + [(f"{a}_{end}", "double" if a in ("latitude", "longitude") else "string")
       for end in ("dep", "arr") for a in AIRPORT_ATTRIBUTES]
)
SILVER_COLUMNS = [name for name, _ in SILVER_SCHEMA]

SILVER_TABLE = "flights_clean"

# Gold tables: each column with its type.
GOLD_SCHEMAS = {
    "dim_date": [("date", "date"), ("quarter", "int"), ("month", "int"), ("week", "int"), ("day", "int"),
                 ("day_of_week", "string"), ("is_holiday", "int")],
    "dim_airline": [("airline_id", "bigint"), ("name", "string")],
    "dim_airport": [("airport_id", "string"), ("airport_name", "string"), ("city", "string"), ("state", "string"),
                    ("latitude", "double"), ("longitude", "double")],
    "dim_plane": [("tail_number", "string"), ("manufacturer", "string"), ("model", "string"), ("aircraft_age", "int")],
    "fact_flights": [("fact_id", "bigint"), ("flight_date_id", "date"), ("airline_id", "bigint"), ("tail_number", "string"),
                     ("dep_airport_id", "string"), ("arr_airport_id", "string"), ("dep_delay", "int"), ("dep_delay_tag", "boolean"),
                     ("dep_delay_type", "string"), ("arr_delay", "int"), ("arr_delay_type", "string"), ("flight_duration", "int"),
                     ("distance_type", "string")],
}
GOLD_TABLES = list(GOLD_SCHEMAS)
FACT_COLUMNS = [name for name, _ in GOLD_SCHEMAS["fact_flights"]]

# A silver flight becomes a fact if it has a date, a tail number and both airports.
IS_FACT = "flight_date IS NOT NULL AND tail_number IS NOT NULL AND iata_code_dep IS NOT NULL AND iata_code_arr IS NOT NULL"


# ---------------------------------------------------------------- silver

def clean_flights(flights: DataFrame) -> DataFrame:
    """Flights ready for enrichment, in the order the cleaning rules require.

    Delivery metadata (``source_file``) is ignored; empty strings count as missing; a row with
    any missing flight column is dropped; the date is parsed (a bad date becomes NULL and the
    row stays); rows repeated in all 24 columns are removed across all exports; then the five
    delay-cause columns are dropped, so flights differing only in a cause stay two rows.
    """
    rows = blanks_to_null(flights.select(*T.FLIGHT_COLUMNS))
    rows = rows.na.drop("any")
    rows = rows.withColumn("flight_date", parse_iso_date("flight_date"))
    rows = distinct_rows(rows)
    return rows.drop(*T.CAUSE_COLUMNS)


def clean_airports(airports: DataFrame) -> DataFrame:
    """Airports without any missing attribute, whole-row repeats removed, country dropped."""
    return airports.select(*T.AIRPORT_COLUMNS).na.drop("any").dropDuplicates().select(*AIRPORT_ATTRIBUTES)


def enrich_with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left-join airport attributes at the departure (``_dep``) and arrival (``_arr``) end.

    Codes match exactly. A code listed with two attribute sets yields a row per match; an
    unknown code yields NULL attributes.
    """
    out = flights
    for end, key in (("dep", "dep_airport"), ("arr", "arr_airport")):
        side = airports.select(*[F.col(a).alias(f"{a}_{end}") for a in AIRPORT_ATTRIBUTES])
        out = out.join(side, out[key] == side[f"iata_code_{end}"], "left")
    return out


def to_silver_schema(df: DataFrame) -> DataFrame:
    """Select the silver columns by name, cast to the silver types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in SILVER_SCHEMA])


def build_silver_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The 31-column silver flight table."""
    return to_silver_schema(enrich_with_airports(clean_flights(flights), clean_airports(airports)))


def silver_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver_flights(T.flight_records(spark, data_dir), T.airport_list(spark, data_dir))


# ---------------------------------------------------------------- dimensions

def build_dim_date(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Date dimension rows for distinct flight dates; with ``stored``, only the dates it lacks."""
    dates = silver.select(F.col("flight_date").alias("date")).filter("date IS NOT NULL").distinct()
    rows = dates.select(
        "date",
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        iso_week("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        weekday_abbreviation("date").alias("day_of_week"),
        F.lit(0).alias("is_holiday"),
    )
    return rows if stored is None else insert_if_absent(stored, rows, ["date"])


def new_airlines(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Airline names in silver that the stored dimension lacks, with fresh ids.

    Names compare exactly; new ids continue after the stored maximum in ascending codepoint
    order of name, so stored ids never change and a rerun adds nothing.
    """
    names = silver.select(F.col("airline").alias("name")).filter("name IS NOT NULL").distinct()
    fresh = names.join(stored.select("name"), "name", "left_anti")
    base = max_id(stored, "airline_id")
    numbered = row_positions(fresh, [F.col("name").asc()], "_pos")
    return numbered.select((F.lit(base) + F.col("_pos")).cast("long").alias("airline_id"), "name")


def build_dim_airline(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored airline row unchanged plus the new names."""
    return stored.select(F.col("airline_id").cast("long"), "name").unionByName(new_airlines(silver, stored))


def airport_attributes(airports: DataFrame) -> DataFrame:
    """One row per code, with the smallest of its attribute sets."""
    best = airports.groupBy(F.col("iata_code").alias("airport_id")).agg(
        F.min(F.struct(F.col("airport").alias("airport_name"), "city", "state", "latitude", "longitude")).alias("_a"))
    return best.select("airport_id", "_a.airport_name", "_a.city", "_a.state", "_a.latitude", "_a.longitude")


def build_dim_airport(silver: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per airport code seen at either end of a silver flight.

    A code carrying several attribute sets keeps the smallest (name, city, state, latitude,
    longitude). Chosen with a ``min`` aggregate, so a hub's many rows combine map-side.
    """
    ends = [
        silver.select(*[F.col(f"{a}_{end}").alias(a) for a in AIRPORT_ATTRIBUTES])
        for end in ("dep", "arr")
    ]
    rows = airport_attributes(ends[0].unionByName(ends[1]).filter("iata_code IS NOT NULL"))
    return rows if stored is None else insert_if_absent(stored, rows, ["airport_id"])


def new_planes(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Tail numbers in silver that the stored dimension lacks, with their smallest attributes."""
    best = (silver.filter("tail_number IS NOT NULL").groupBy("tail_number")
            .agg(F.min(F.struct("manufacturer", "model", "aircraft_age")).alias("_p"))
            .select("tail_number", "_p.manufacturer", "_p.model", F.col("_p.aircraft_age").cast("int").alias("aircraft_age")))
    return insert_if_absent(stored, best, ["tail_number"])


def build_dim_plane(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored plane row unchanged plus new tail numbers; stored attributes win."""
    keep = stored.select("tail_number", "manufacturer", "model", F.col("aircraft_age").cast("int").alias("aircraft_age"))
    return keep.unionByName(new_planes(silver, stored))


# ---------------------------------------------------------------- fact

def max_id(stored: DataFrame | None, column: str) -> int:
    """Largest stored id (0 for an empty or absent table): the one number new ids start after."""
    if stored is None:
        return 0
    value = stored.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def fact_rows(silver: DataFrame, dim_airline: DataFrame | None) -> DataFrame:
    """Fact columns (all but ``fact_id``) for silver flights with a date, a tail number and both
    airports matched; repeats kept.

    ``airline_id`` is looked up by exact name (NULL when absent). Without a dimension the ids are
    left NULL (for reports that never read them). Facts whose silver column is absent are left out. Delays are rounded half to even; the tag becomes boolean.
    """
    rows = silver.filter(IS_FACT)
    if dim_airline is None:
        rows = rows.withColumn("airline_id", F.lit(None).cast("long"))
    else:
        airlines = (
            dim_airline.select(F.col("name").alias("_airline_name"), F.col("airline_id").cast("long")))
        rows = rows.join(airlines, rows["airline"] == airlines["_airline_name"], "left")
    facts = {"flight_date": F.col("flight_date").alias("flight_date_id"), "airline": F.col("airline_id"), "tail_number": F.col("tail_number"),
             "iata_code_dep": F.col("iata_code_dep").alias("dep_airport_id"), "iata_code_arr": F.col("iata_code_arr").alias("arr_airport_id"),
             "dep_delay": round_half_even_int("dep_delay").alias("dep_delay"), "dep_delay_tag": tag_to_boolean("dep_delay_tag").alias("dep_delay_tag"),
             "dep_delay_type": F.col("dep_delay_type"), "arr_delay": round_half_even_int("arr_delay").alias("arr_delay"),
             "arr_delay_type": F.col("arr_delay_type"), "flight_duration": F.col("flight_duration").cast("int"), "distance_type": F.col("distance_type")}
    return rows.select(*[column for source, column in facts.items() if source in silver.columns])


def number_fact_rows(rows: DataFrame, id_base: int = 0) -> DataFrame:
    """Give fact rows ids ``id_base + 1 ...`` in the order of all fact columns.

    Ids are unique, contiguous and the same on every rerun over the same rows (identical rows
    are interchangeable), and the range partitioning behind them leaves the table clustered by
    date. No window ever spans more than one range bucket.
    """
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    numbered = row_positions(rows, order, "_pos")
    return numbered.select((F.lit(int(id_base)) + F.col("_pos")).cast("long").alias("fact_id"),
                           *FACT_COLUMNS[1:])


def build_fact_flights(silver: DataFrame, dim_airline: DataFrame, id_base: int = 0) -> DataFrame:
    """The fact table: ``fact_rows`` numbered by ``number_fact_rows``."""
    return number_fact_rows(fact_rows(silver, dim_airline), id_base)


class GoldPlans:
    """Lazy plans of the gold tables over the raw inputs; each table is built on first use.

    Silver is pinned once (checkpoint) because every gold table reads it. A report asks only for
    the tables and silver ``columns`` it needs, so the weekday reports never build fact ids.
    """

    def __init__(self, spark: SparkSession, data_dir: str, columns: list[str] | None = None):
        self.spark, self.data_dir = spark, data_dir
        needed = ["flight_date", "tail_number", "iata_code_dep", "iata_code_arr"]
        self.columns = SILVER_COLUMNS if columns is None else [c for c in SILVER_COLUMNS if c in (*needed, *columns)]
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def silver(self) -> DataFrame:
        return self._get("silver", lambda: cut_lineage(silver_from_sources(self.spark, self.data_dir).select(*self.columns)))

    @property
    def airports(self) -> DataFrame:
        """Attributes of every listed airport, as ``dim_airport`` has them for those with flights."""
        return airport_attributes(clean_airports(T.airport_list(self.spark, self.data_dir)))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.silver))

    @property
    def dim_airline(self) -> DataFrame:
        return self._get("dim_airline", lambda: build_dim_airline(
            self.silver, T.airline_registry(self.spark, self.data_dir)))

    @property
    def dim_airport(self) -> DataFrame:
        return self._get("dim_airport", lambda: build_dim_airport(self.silver))

    @property
    def dim_plane(self) -> DataFrame:
        return self._get("dim_plane", lambda: build_dim_plane(self.silver, T.plane_registry(self.spark, self.data_dir)))

    @property
    def fact_rows(self) -> DataFrame:
        """Fact rows without ``fact_id`` (airline ids looked up)."""
        return self._get("fact_rows", lambda: fact_rows(self.silver, self.dim_airline))

    @property
    def fact_airports(self) -> DataFrame:
        """Fact rows for airport and delay reports: no airline lookup and no ids."""
        return self._get("fact_airports", lambda: fact_rows(self.silver, None))

    @property
    def fact_flights(self) -> DataFrame:
        return self._get("fact_flights", lambda: number_fact_rows(self.fact_rows))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}


def gold_from_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five gold tables as plans over the raw inputs (nothing is written), plus
    ``fact_rows``, the fact without ids."""
    gold = GoldPlans(spark, data_dir)
    out = gold.tables()
    out["fact_rows"] = gold.fact_rows
    return out
