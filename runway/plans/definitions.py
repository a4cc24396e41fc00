"""Declared tables of the warehouse, created empty before any load.

Loads that write with ``Warehouse.fill`` keep to the declared columns and types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from runway.plans import warehouse as W
from runway.plans.loads import EXPORT_COLUMN, _fresh_warehouse, export_stem
from runway.sources import tables as T
from runway.sources.store import Warehouse

DEFINITIONS = "table_name string, position int, column_name string, data_type string"


def declared_tables(exports: Iterable[str], inputs: dict[str, list[str]]) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Columns and types of every table, by layer and name.

    Bronze keeps inputs as text: one table for each flight export and one for each of ``inputs``, which
    names their columns. Silver and gold are typed.
    """
    bronze = {export_stem(name): T.FLIGHT_COLUMNS for name in exports} | inputs
    tables = {("bronze", name): [(c, "string") for c in columns] for name, columns in bronze.items()}
    tables["silver", W.SILVER_TABLE] = W.SILVER_SCHEMA
    return tables | {("gold", name): columns for name, columns in W.GOLD_SCHEMAS.items()}


def define_warehouse(wh: Warehouse, tables: dict[tuple[str, str], list[tuple[str, str]]]) -> DataFrame:
    """Create the tables that are missing and list the columns of all of them as they are stored."""
    wh.create_namespaces()
    rows = []
    for (layer, table), columns in tables.items():
        wh.define(layer, table, columns)
        rows += [(f"{layer}.{table}", k, f.name, f.dataType.simpleString()) for k, f in enumerate(wh.read(layer, table).schema, 1)]
    return wh.spark.createDataFrame(rows, DEFINITIONS)


def warehouse_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a new warehouse for the exports and inputs found in ``data_dir``."""
    exports = [r[0] for r in T.flight_records(spark, data_dir).select(EXPORT_COLUMN).distinct().collect()]
    inputs = {name: read(spark, data_dir).columns for name, read in (
        ("cancelled_flights", T.cancelled_flights), ("airport_list", T.airport_list), ("weather_daily", T.weather_daily))}
    return define_warehouse(_fresh_warehouse(spark, "defined"), declared_tables(sorted(exports), inputs))
