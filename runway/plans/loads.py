"""Warehouse jobs that store tables: bronze landing, silver and gold loads, quality reports.

Writes go through ``sources.store.Warehouse``. Every job is safe to rerun: bronze tables are
replaced per export, silver and fact are overwritten (fact ids are a deterministic function of the
rows), and dimensions only ever append keys they lack.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from runway.functions.dates import WEEKDAY_ABBREVIATIONS
from runway.plans import warehouse as W
from runway.session import cut_lineage, work_dir
from runway.sources import tables as T
from runway.sources.store import Warehouse

EXPORT_COLUMN = "source_file"
STATUS_SCHEMA = "table_name string, row_count bigint, status string"
OPEN_FILES = 36

def export_stem(file_name: str) -> str:
    """Table name of an export: its file name without folder and extension."""
    base = file_name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[0] if "." in base else base


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, an empty string stored as NULL, booleans as 'true'/'false'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        text = F.when(c, F.lit("true")).when(~c, F.lit("false")) if isinstance(f.dataType, BooleanType) else c.cast("string")
        cols.append(F.when(text != "", text).alias(f.name))
    return df.select(*cols)


def _write_exports(rows: DataFrame, folder: str) -> dict[str, tuple[str, int]]:
    """Write rows in one pass, partitioned by export: the folder and row count of each export.

    Each task keeps a file open for every export it meets, up to ``OPEN_FILES``, and sorts rows by
    export only beyond that.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_FILES)
    try:
        rows.write.mode("error").partitionBy(EXPORT_COLUMN).parquet(folder)
    finally:
        conf.set(key, before)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    found = (stored.select(EXPORT_COLUMN, F.input_file_name().alias("file")).groupBy(EXPORT_COLUMN)
             .agg(F.min("file").alias("file"), F.count("*").alias("n")).collect())
    return {r[EXPORT_COLUMN]: (unquote(r["file"].rsplit("/", 1)[0]), r["n"]) for r in found}


def _land_exports(rows: DataFrame, folder: str) -> dict[str, tuple[str, int] | None]:
    """All exports in one pass; if that fails, one by one, with None for those that cannot be written."""
    try:
        return dict(_write_exports(rows, f"{folder}/all"))
    except Exception:
        names = sorted(r[0] for r in rows.select(EXPORT_COLUMN).distinct().collect())
    landed: dict[str, tuple[str, int] | None] = {}
    for i, name in enumerate(names):
        try:
            landed[name] = _write_exports(rows.filter(F.col(EXPORT_COLUMN) == name), f"{folder}/{i}")[name]
        except Exception:
            landed[name] = None
    return landed


def ingest_flight_exports(flights: DataFrame, wh: Warehouse) -> DataFrame:
    """Land each export (distinct ``source_file``) as its own all-text bronze table.

    The exports are written under a fresh folder of the bronze layer; each export's table is then
    pointed at its folder, replacing the previous table. A failing export is reported as 'failed'
    and the others still load; so are exports from different folders that would share a table name.
    """
    wh.create_namespaces(("bronze",))
    landed = _land_exports(as_text(flights), f"{wh.location('bronze')}/_exports/{uuid.uuid4().hex}")
    statuses, stems = [], Counter(map(export_stem, landed))
    for name in sorted(landed):
        table = export_stem(name)
        if landed[name] is None or stems[table] > 1:
            statuses.append((table, 0, "failed"))
            continue
        folder, count = landed[name]
        try:
            wh.register_location("bronze", table, folder)
            statuses.append((table, count, "ok"))
        except Exception:
            statuses.append((table, 0, "failed"))
    return flights.sparkSession.createDataFrame(statuses, STATUS_SCHEMA)


def ingest_table(df: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Land one whole table as an all-text bronze table, replacing it; one status row."""
    spark = df.sparkSession
    try:
        wh.write(as_text(df), "bronze", table, "overwrite")
        row = (table, wh.read("bronze", table).count(), "ok")
    except Exception:
        row = (table, 0, "failed")
    return spark.createDataFrame([row], STATUS_SCHEMA)


def ingest_csv_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Land every ``*.csv`` file of a folder (case-sensitive, not recursive) as an all-text table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(st.getPath().getName() for st in fs.listStatus(path)
                   if st.isFile() and st.getPath().getName().endswith(".csv"))
    rows = []
    for name in names:
        table = export_stem(name)
        try:
            df = spark.read.csv(f"{folder.rstrip('/')}/{name}", header=True, escape='"', multiLine=True)
            wh.write(as_text(df), "bronze", table, "overwrite")
            rows.append((table, wh.read("bronze", table).count(), "ok"))
        except Exception:
            rows.append((table, 0, "failed"))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


# ---------------------------------------------------------------- gold quality

def _pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key or a key held by more than one row (each such row counts)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0))
                       .cast("long").alias("violations"))


def _length_violations(df: DataFrame, column: str, limit: int) -> Column:
    return F.count_if(F.length(column) > limit)


def constraint_report_from(gold: dict[str, DataFrame]) -> DataFrame:
    """Violations of the gold schema's keys, uniqueness, domains and text lengths, per rule."""
    spark = gold["fact_flights"].sparkSession
    keys = {"dim_date": ("pk_date", "date"), "dim_airline": ("pk_airline_id", "airline_id"),
            "dim_airport": ("pk_airport_id", "airport_id"), "dim_plane": ("pk_tail_number", "tail_number"),
            "fact_flights": ("pk_fact_id", "fact_id")}
    lengths = {
        "dim_airline": [("len_name", "name", 50)],
        "dim_airport": [("len_airport_id", "airport_id", 3), ("len_airport_name", "airport_name", 100),
                        ("len_city", "city", 100), ("len_state", "state", 2)],
        "dim_plane": [("len_tail_number", "tail_number", 10), ("len_manufacturer", "manufacturer", 50),
                      ("len_model", "model", 10)],
        "fact_flights": [("len_tail_number", "tail_number", 6), ("len_dep_airport_id", "dep_airport_id", 3),
                         ("len_arr_airport_id", "arr_airport_id", 3)],
    }
    parts = []
    for table, (rule, key) in keys.items():
        parts.append(_pk_violations(gold[table], key).select(F.lit(table).alias("table_name"),
                                                            F.lit(rule).alias("rule"), "violations"))
    parts.append(_pk_violations(gold["dim_airline"], "name").select(
        F.lit("dim_airline").alias("table_name"), F.lit("unique_name").alias("rule"), "violations"))
    parts.append(gold["dim_date"].agg(
        F.count_if(~F.col("day_of_week").isin(*WEEKDAY_ABBREVIATIONS)).cast("long").alias("violations"))
        .select(F.lit("dim_date").alias("table_name"), F.lit("weekday_domain").alias("rule"), "violations"))
    for table, rules in lengths.items():
        counts = gold[table].agg(*[_length_violations(gold[table], c, n).alias(r) for r, c, n in rules])
        for r, _, _ in rules:
            parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                                       F.col(r).cast("long").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def fact_orphan_keys_from(gold: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no dimension row, per foreign key.

    The fact is first reduced to its distinct keys with row counts (combined map-side); only
    that small table meets each dimension in an anti-join.
    """
    fact = gold["fact_flights"]
    links = [("fk_flight_date", "flight_date_id", "dim_date", "date"),
             ("fk_airline", "airline_id", "dim_airline", "airline_id"),
             ("fk_plane", "tail_number", "dim_plane", "tail_number"),
             ("fk_dep_airport", "dep_airport_id", "dim_airport", "airport_id"),
             ("fk_arr_airport", "arr_airport_id", "dim_airport", "airport_id")]
    parts = []
    for name, fk, dim, pk in links:
        per_key = fact.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        keys = gold[dim].select(F.col(pk).alias("_k")).distinct()
        orphans = per_key.join(keys, "_k", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphans"))
        parts.append(orphans.select(F.lit(name).alias("foreign_key"), "orphans"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- full refresh

def refresh_gold(flights: DataFrame, airports: DataFrame, airline_registry: DataFrame,
                 plane_registry: DataFrame, wh: Warehouse, fact_mode: str = "overwrite") -> DataFrame:
    """Raw exports -> bronze -> silver -> four dimensions -> fact, with row counts per table.

    Fails when an export failed to land or when the gold tables about to be written break a key
    rule; then no gold table is touched. A rerun on the same input changes no stored row or id: dimensions append only new keys
    and the overwritten fact gets the same ids for the same rows.
    """
    spark = flights.sparkSession
    wh.create_namespaces()
    status = ingest_flight_exports(flights, wh).collect()
    failed = [r.table_name for r in status if r.status != "ok"]
    if failed:
        raise RuntimeError(f"exports failed to land in bronze: {failed}")
    bronze_rows = sum(r.row_count for r in status)

    # Silver is built from the typed exports; bronze is the untouched landing copy of them.
    silver = W.build_silver_flights(flights, airports)
    wh.write(silver, "silver", W.SILVER_TABLE, "overwrite")
    silver = wh.read("silver", W.SILVER_TABLE)

    seeds = {"dim_airline": airline_registry.select(F.col("airline_id").cast("long"), "name"),
             "dim_plane": plane_registry.select("tail_number", "manufacturer", "model",
                                                F.col("aircraft_age").cast("int").alias("aircraft_age"))}
    old = {t: wh.read("gold", t) if wh.exists("gold", t) else seeds.get(t) for t in W.GOLD_TABLES[:4]}
    new = {"dim_date": W.build_dim_date(silver, old["dim_date"]),
           "dim_airline": W.new_airlines(silver, old["dim_airline"]),
           "dim_airport": W.build_dim_airport(silver, old["dim_airport"]),
           "dim_plane": W.new_planes(silver, old["dim_plane"])}
    # What is checked is what gets written.
    new = {t: cut_lineage(rows) for t, rows in new.items()}
    gold = {t: rows if old[t] is None else old[t].unionByName(rows) for t, rows in new.items()}
    base = W.max_id(wh.read("gold", "fact_flights"), "fact_id") if (
        fact_mode == "append" and wh.exists("gold", "fact_flights")) else 0
    gold["fact_flights"] = cut_lineage(W.build_fact_flights(silver, gold["dim_airline"], base))
    broken = [r for r in constraint_report_from(gold).filter(F.col("rule").startswith("pk_")).collect()
              if r.violations]
    if broken:
        raise RuntimeError(f"gold key rules broken, nothing written to the gold tables: {broken}")

    for table, rows in new.items():
        if wh.exists("gold", table):
            wh.write(rows, "gold", table, "append")
        else:
            wh.write(gold[table], "gold", table, "overwrite")
    wh.write(gold["fact_flights"], "gold", "fact_flights", fact_mode)

    counts = [("bronze.flight_records", bronze_rows), ("silver.flights_clean", wh.read("silver", W.SILVER_TABLE).count())]
    counts += [(f"gold.{t}", wh.read("gold", t).count()) for t in W.GOLD_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- registered jobs

def _fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    root = work_dir(spark, name)
    return Warehouse(spark, root, prefix=f"{name}_{root.rsplit('-', 1)[-1]}_")


def bronze_ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "bronze")
    return ingest_flight_exports(T.flight_records(spark, data_dir), wh)


def cancelled_flights_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "bronze")
    return ingest_table(T.cancelled_flights(spark, data_dir), wh, "cancelled_flights")


def list_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "bronze")
    ingest_flight_exports(T.flight_records(spark, data_dir), wh)
    names = wh.list_tables("bronze")
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, table_name string")


def silver_flights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table, store it (overwrite) and return the stored rows."""
    wh = _fresh_warehouse(spark, "silver")
    wh.write(W.silver_from_sources(spark, data_dir), "silver", W.SILVER_TABLE, "overwrite")
    return wh.read("silver", W.SILVER_TABLE)


def weather_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from runway.plans.weather import clean_weather

    wh = _fresh_warehouse(spark, "silver")
    wh.write(clean_weather(T.weather_daily(spark, data_dir)), "silver", "weather_daily", "overwrite")
    return wh.read("silver", "weather_daily")


def bad_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from runway.plans.flights import bad_date_rows_from

    wh = _fresh_warehouse(spark, "silver")
    wh.write(bad_date_rows_from(T.flight_records(spark, data_dir)), "silver", "flights_bad_date", "overwrite")
    return wh.read("silver", "flights_bad_date")


def _stored(wh: Warehouse, table: str, stored: DataFrame | None, new) -> DataFrame:
    """Keep the stored rows, append what ``new`` makes of them, and return the table."""
    wh.define("gold", table, W.GOLD_SCHEMAS[table])
    if stored is not None:
        wh.fill(stored, "gold", table)
    wh.write(cut_lineage(new(wh.read("gold", table))), "gold", table, "append")
    return wh.read("gold", table)


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = W.silver_from_sources(spark, data_dir)
    return _stored(_fresh_warehouse(spark, "dates"), "dim_date", None, lambda old: W.build_dim_date(silver, old))


def dim_airline_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = W.silver_from_sources(spark, data_dir)
    return _stored(_fresh_warehouse(spark, "airlines"), "dim_airline", T.airline_registry(spark, data_dir),
                   lambda old: W.new_airlines(silver, old))


def dim_airport_build(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = W.silver_from_sources(spark, data_dir)
    return _stored(_fresh_warehouse(spark, "airports"), "dim_airport", None, lambda old: W.build_dim_airport(silver, old))


def dim_plane_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = W.silver_from_sources(spark, data_dir)
    return _stored(_fresh_warehouse(spark, "planes"), "dim_plane", T.plane_registry(spark, data_dir), lambda old: W.new_planes(silver, old))


def fact_flights_build(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store the fact table and return it; ``append`` adds to the rows it has, with ids that go on from theirs."""
    wh, gold = _fresh_warehouse(spark, "facts"), W.GoldPlans(spark, data_dir)
    return store_facts(wh, gold.silver, gold.dim_airline, mode)


def store_facts(wh: Warehouse, silver: DataFrame, dim_airline: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Write the facts of some silver rows to the fact table, replacing or following what it holds."""
    wh.define("gold", "fact_flights", W.GOLD_SCHEMAS["fact_flights"])
    base = W.max_id(wh.read("gold", "fact_flights"), "fact_id") if mode == "append" else 0
    facts = W.build_fact_flights(silver, dim_airline, base)
    if mode == "append":
        wh.write(facts, "gold", "fact_flights", "append")
    else:
        wh.fill(facts, "gold", "fact_flights")
    return wh.read("gold", "fact_flights")


def gold_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "gold")
    return refresh_gold(T.flight_records(spark, data_dir), T.airport_list(spark, data_dir),
                        T.airline_registry(spark, data_dir), T.plane_registry(spark, data_dir), wh)


def gold_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_report_from(W.gold_from_sources(spark, data_dir))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_orphan_keys_from(W.gold_from_sources(spark, data_dir))


# ---------------------------------------------------------------- reference statements

def _gold_sql(body: str) -> str:
    from runway.plans.warehouse_sql import GOLD_CTES

    return "WITH " + GOLD_CTES + "\n" + body


BRONZE_INGEST_FLIGHTS_SQL = """
SELECT regexp_replace(source_file, '\\.[^.]*$', '') AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       'ok' AS status
FROM flight_records GROUP BY source_file
"""

CANCELLED_FLIGHTS_BRONZE_SQL = """
SELECT 'cancelled_flights' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM cancelled_flights
"""

LIST_BRONZE_TABLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position, table_name
FROM (SELECT DISTINCT regexp_replace(source_file, '\\.[^.]*$', '') AS table_name FROM flight_records)
"""

GOLD_STAR_REFRESH_SQL = _gold_sql("""
SELECT 'bronze.flight_records' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM flight_records
UNION ALL SELECT 'silver.flights_clean', count(*) FROM silver_flights
UNION ALL SELECT 'gold.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold.dim_airline', count(*) FROM dim_airline
UNION ALL SELECT 'gold.dim_airport', count(*) FROM dim_airport
UNION ALL SELECT 'gold.dim_plane', count(*) FROM dim_plane
UNION ALL SELECT 'gold.fact_flights', count(*) FROM fact_flights
""")


def _pk_sql(table: str, rule: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) "
            f"AS BIGINT) AS violations FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})")


def _len_sql(table: str, rule: str, col: str, n: int) -> str:
    return (f"SELECT '{table}', '{rule}', CAST(count(*) FILTER (WHERE length({col}) > {n}) AS BIGINT) FROM {table}")


GOLD_CONSTRAINT_REPORT_SQL = _gold_sql(" UNION ALL ".join([
    _pk_sql("dim_date", "pk_date", "date"),
    "SELECT 'dim_date', 'weekday_domain', CAST(count(*) FILTER (WHERE day_of_week NOT IN "
    "('Mon','Tue','Wed','Thu','Fri','Sat','Sun')) AS BIGINT) FROM dim_date",
    _pk_sql("dim_airline", "pk_airline_id", "airline_id"),
    _pk_sql("dim_airline", "unique_name", "name"),
    _len_sql("dim_airline", "len_name", "name", 50),
    _pk_sql("dim_airport", "pk_airport_id", "airport_id"),
    _len_sql("dim_airport", "len_airport_id", "airport_id", 3),
    _len_sql("dim_airport", "len_airport_name", "airport_name", 100),
    _len_sql("dim_airport", "len_city", "city", 100),
    _len_sql("dim_airport", "len_state", "state", 2),
    _pk_sql("dim_plane", "pk_tail_number", "tail_number"),
    _len_sql("dim_plane", "len_tail_number", "tail_number", 10),
    _len_sql("dim_plane", "len_manufacturer", "manufacturer", 50),
    _len_sql("dim_plane", "len_model", "model", 10),
    _pk_sql("fact_flights", "pk_fact_id", "fact_id"),
    _len_sql("fact_flights", "len_tail_number", "tail_number", 6),
    _len_sql("fact_flights", "len_dep_airport_id", "dep_airport_id", 3),
    _len_sql("fact_flights", "len_arr_airport_id", "arr_airport_id", 3),
]))

FACT_ORPHAN_KEYS_SQL = _gold_sql(" UNION ALL ".join(
    f"SELECT '{name}' AS foreign_key, CAST(count(*) AS BIGINT) AS orphans FROM fact_flights f "
    f"WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {pk} FROM {dim} WHERE {pk} IS NOT NULL)"
    for name, fk, dim, pk in [("fk_flight_date", "flight_date_id", "dim_date", "date"),
                              ("fk_airline", "airline_id", "dim_airline", "airline_id"),
                              ("fk_plane", "tail_number", "dim_plane", "tail_number"),
                              ("fk_dep_airport", "dep_airport_id", "dim_airport", "airport_id"),
                              ("fk_arr_airport", "arr_airport_id", "dim_airport", "airport_id")]))


def _bad_date_sql() -> str:
    from runway.plans.flights import BAD_DATE_ROWS_SQL

    return BAD_DATE_ROWS_SQL


BAD_DATE_QUARANTINE_SQL = _bad_date_sql()
