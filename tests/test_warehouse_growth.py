"""Defined tables, the export-by-export gold load and the cube over its facts."""

import tempfile

import pytest
from comparing import duckdb_rows
from pyspark.sql import functions as F

from runway.plans import definitions as D
from runway.plans import loads as L
from runway.plans import warehouse as W
from runway.plans import warehouse_sql as WS
from runway.sources import tables as T
from runway.sources.store import Warehouse


def test_definitions_are_stable_and_match_the_loads(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="defined-"), prefix="defined_twice_")
    tables = D.declared_tables(["in/flights_1.csv"], {"airport_list": T.AIRPORT_COLUMNS})
    first = D.define_warehouse(wh, tables).collect()
    wh.write(spark.createDataFrame([(7, "Made-up Air")], "airline_id bigint, name string"), "gold", "dim_airline", "append")
    changed = tables | {("gold", "dim_airline"): [("other", "int")]}
    assert D.define_warehouse(wh, changed).collect() == first
    assert [tuple(r) for r in wh.read("gold", "dim_airline").collect()] == [(7, "Made-up Air")]
    assert ("bronze.flights_1", 1, "flight_date", "string") in [tuple(r) for r in first]
    with pytest.raises(ValueError):
        wh.fill(spark.range(1), "gold", "dim_airline")
    built = W.gold_from_sources(spark, small_dir)
    for name, columns in W.GOLD_SCHEMAS.items():
        assert [(f.name, f.dataType.simpleString()) for f in built[name].schema] == columns


def test_defined_tables_of_the_inputs(spark, odd_dir):
    got = D.warehouse_definitions(spark, odd_dir)
    exports = {L.export_stem(r[0]) for r in T.flight_records(spark, odd_dir).select("source_file").distinct().collect()}
    assert {r.table_name for r in got.select("table_name").distinct().collect()} == (
        {f"bronze.{t}" for t in exports | {"cancelled_flights", "airport_list", "weather_daily"}}
        | {"silver.flights_clean"} | {f"gold.{t}" for t in W.GOLD_TABLES})


class Stop(Exception):
    """Stands for a lost driver."""


def test_stored_facts_are_replaced_or_followed(spark, odd_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="facts-"), prefix="facts_twice_")
    silver = W.silver_from_sources(spark, odd_dir)
    airlines = W.build_dim_airline(silver, T.airline_registry(spark, odd_dir))
    n = L.store_facts(wh, silver, airlines).count()
    assert L.store_facts(wh, silver, airlines).count() == n == len(duckdb_rows(odd_dir, WS.FACT_FLIGHTS_SQL)[1])
    both = L.store_facts(wh, silver, airlines, "append").agg(F.count("*"), F.countDistinct("fact_id"), F.max("fact_id")).first()
    assert tuple(both) == (2 * n, 2 * n, 2 * n)
