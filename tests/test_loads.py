import tempfile

import pytest
from comparing import assert_same_rows
from pyspark.sql import functions as F

from runway.plans import loads as L
from runway.plans import warehouse as W
from runway.plans import warehouse_sql as WS
from runway.sources import tables as T
from runway.sources.store import Warehouse

CASES = [
    ("bronze_ingest_flights", L.BRONZE_INGEST_FLIGHTS_SQL),
    ("cancelled_flights_bronze", L.CANCELLED_FLIGHTS_BRONZE_SQL),
    ("list_bronze_tables", L.LIST_BRONZE_TABLES_SQL),
    ("silver_flights_load", WS.SILVER_FLIGHTS_SQL),
    ("bad_date_quarantine", L.BAD_DATE_QUARANTINE_SQL),
    ("dim_date_build", WS.DIM_DATE_SQL),
    ("dim_airline_upsert", WS.DIM_AIRLINE_SQL),
    ("dim_airport_build", WS.DIM_AIRPORT_SQL),
    ("dim_plane_upsert", WS.DIM_PLANE_SQL),
    ("fact_flights_build", WS.FACT_FLIGHTS_SQL),
    ("gold_constraint_report", L.GOLD_CONSTRAINT_REPORT_SQL),
    ("fact_orphan_keys", L.FACT_ORPHAN_KEYS_SQL),
    ("gold_star_refresh", L.GOLD_STAR_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_load_job_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(L, name)(spark, odd_dir), odd_dir, sql)


def test_bronze_tables_are_text_with_nulls_for_blanks(spark, odd_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="textcheck_")
    status = L.ingest_flight_exports(T.flight_records(spark, odd_dir), wh).collect()
    table = status[0].table_name
    df = wh.read("bronze", table)
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert "source_file" not in df.columns
    assert df.filter("flight_date = ''").count() == 0


def test_refresh_is_idempotent_and_keeps_ids(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="rerun_")
    args = [T.flight_records(spark, small_dir), T.airport_list(spark, small_dir),
            T.airline_registry(spark, small_dir), T.plane_registry(spark, small_dir)]
    first = {r.table_name: r.row_count for r in L.refresh_gold(*args, wh).collect()}
    facts1 = sorted(tuple(r) for r in wh.read("gold", "fact_flights").collect())
    airlines1 = sorted(tuple(r) for r in wh.read("gold", "dim_airline").collect())
    second = {r.table_name: r.row_count for r in L.refresh_gold(*args, wh).collect()}
    assert first == second
    assert sorted(tuple(r) for r in wh.read("gold", "fact_flights").collect()) == facts1
    assert sorted(tuple(r) for r in wh.read("gold", "dim_airline").collect()) == airlines1
    # A new airline gets the next id and old ids stay.
    extra = args[0].limit(1).withColumn("airline", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("Zz New Air"))
    L.refresh_gold(args[0].unionByName(extra), *args[1:], wh)
    airlines3 = {r.name: r.airline_id for r in wh.read("gold", "dim_airline").collect()}
    assert all(airlines3[n] == i for i, n in airlines1)
    assert airlines3["Zz New Air"] == max(i for i, _ in airlines1) + 1


def test_constraint_report_flags_long_tail_number(spark):
    # A seven-character tail number breaks the fact rule but not the plane rule.
    import datetime as dt
    fact = spark.createDataFrame([(1, dt.date(2023, 1, 1), 1, "N12345X", "AAA", "BBB", 1, True, "Low", 1, "Low", 60, "Short")],
                                "fact_id long, flight_date_id date, airline_id long, tail_number string, "
                                "dep_airport_id string, arr_airport_id string, dep_delay int, dep_delay_tag boolean, "
                                "dep_delay_type string, arr_delay int, arr_delay_type string, flight_duration int, "
                                "distance_type string")
    gold = {
        "fact_flights": fact,
        "dim_plane": spark.createDataFrame([("N12345X", "M", "X1", 3)], "tail_number string, manufacturer string, model string, aircraft_age int"),
        "dim_date": spark.createDataFrame([(dt.date(2023, 1, 1), 1, 1, 52, 1, "Sun", 0)],
                                          "date date, quarter int, month int, week int, day int, day_of_week string, is_holiday int"),
        "dim_airline": spark.createDataFrame([(1, "A")], "airline_id long, name string"),
        "dim_airport": spark.createDataFrame([("AAA", "x", "c", "ST", 1.0, 2.0)],
                                             "airport_id string, airport_name string, city string, state string, latitude double, longitude double"),
    }
    rep = {(r.table_name, r.rule): r.violations for r in L.constraint_report_from(gold).collect()}
    assert rep[("fact_flights", "len_tail_number")] == 1
    assert rep[("dim_plane", "len_tail_number")] == 0
    orphans = {r.foreign_key: r.orphans for r in L.fact_orphan_keys_from(gold).collect()}
    assert orphans["fk_arr_airport"] == 1 and orphans["fk_dep_airport"] == 0


def test_dim_date_edge(spark):
    import datetime as dt
    silver = spark.createDataFrame([(dt.date(2023, 1, 1),)], "flight_date date")
    r = W.build_dim_date(silver).first()
    assert (r.quarter, r.week, r.day_of_week, r.is_holiday) == (1, 52, "Sun", 0)


def test_dim_plane_keeps_smallest_attributes(spark):
    silver = spark.createDataFrame([("N1", "M", "X", 8), ("N1", "M", "X", 7)],
                                   "tail_number string, manufacturer string, model string, aircraft_age int")
    stored = spark.createDataFrame([], "tail_number string, manufacturer string, model string, aircraft_age int")
    assert [tuple(r) for r in W.build_dim_plane(silver, stored).collect()] == [("N1", "M", "X", 7)]


def test_fact_rounds_half_to_even(spark):
    from runway.functions.flights import round_half_even_int
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (2.7,)], "x double")
    assert [r[0] for r in df.select(round_half_even_int("x")).collect()] == [2, 4, -2, 3]


def test_exports_sharing_a_table_name_fail(spark, tmp_path):
    flights = spark.createDataFrame([("jan/flights.csv", "a"), ("feb/flights.csv", "b"), ("dec:2/mar.csv", "c")], "source_file string, airline string")
    report = L.ingest_flight_exports(flights, Warehouse(spark, str(tmp_path), prefix="clash_")).collect()
    assert sorted(map(tuple, report)) == [("flights", 0, "failed"), ("flights", 0, "failed"), ("mar", 1, "ok")]


def test_failing_export_leaves_the_others(spark, tmp_path):
    # Made up for the test: one export whose rows cannot be read.
    unreadable = F.when(F.col("source_file") == "feb.csv", F.raise_error(F.lit("unreadable"))).otherwise(F.col("airline"))
    flights = spark.createDataFrame([("jan.csv", "a"), ("feb.csv", "b"), ("mar.csv", "c")], "source_file string, airline string")
    wh = Warehouse(spark, str(tmp_path), prefix="unreadable_")
    report = L.ingest_flight_exports(flights.withColumn("airline", unreadable), wh).collect()
    assert sorted(map(tuple, report)) == [("feb", 0, "failed"), ("jan", 1, "ok"), ("mar", 1, "ok")]
    assert [tuple(r) for r in wh.read("bronze", "mar").collect()] == [("c",)]


def test_broken_key_leaves_gold_untouched(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="broken_")
    planes = T.plane_registry(spark, small_dir)
    with pytest.raises(RuntimeError, match="pk_tail_number"):
        L.refresh_gold(T.flight_records(spark, small_dir), T.airport_list(spark, small_dir),
                       T.airline_registry(spark, small_dir), planes.unionByName(planes), wh)
    assert wh.list_tables("gold") == []
