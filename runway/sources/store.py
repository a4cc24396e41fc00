"""Layered table storage: bronze, silver and gold namespaces over Parquet.

A ``Warehouse`` is a root folder plus catalog namespaces (databases) for its layers. Tables are
Parquet data-source tables in the session catalog, so ``spark.table`` and SQL see them, and they
are written with Spark's parallel writers. Plain Parquet has no transactions; the load assumes one
writer per warehouse and validates gold keys before writing (see ``plans.warehouse``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Namespaces ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold`` stored under ``root``.

    ``prefix`` lets several warehouses live in one catalog (for example one per test).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}")
        return f"{self.prefix}{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}.db"

    def create_namespaces(self, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layer namespaces if absent (idempotent)."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` "
                           f"LOCATION '{self.location(layer)}'")

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.namespace(layer))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> None:
        """Store ``df`` as a managed Parquet table. ``append`` matches columns by name."""
        if mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
            raise ValueError(f"unsupported write mode {mode!r}")
        self.create_namespaces((layer,))
        df.write.mode(mode).format("parquet").saveAsTable(self.qualified(layer, table))

    def define(self, layer: str, table: str, columns: list[tuple[str, str]], partitioned_by: list[str] | None = None) -> None:
        """Create an empty table with declared column types; a table that exists stays as it is."""
        self.create_namespaces((layer,))
        names = ", ".join(f"`{name}` {kind}" for name, kind in columns)
        parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, table)} ({names}) USING parquet{parts}")

    def fill(self, df: DataFrame, layer: str, table: str, partition: dict[str, str] | None = None) -> None:
        """Replace the rows of a defined table, or of one of its partitions; the definition stays.

        Columns are matched by name. One that is missing, unknown or of a type that cannot be stored
        as declared is an error, and nothing is written then.
        """
        columns = [c for c in self.read(layer, table).columns if c not in (partition or {})]
        if set(columns) != set(df.columns):
            raise ValueError(f"{layer}.{table} has columns {columns}, the rows have {df.columns}")
        quoted = [f"`{name}` = '{value}'" for name, value in ((n, v.replace("\\", "\\\\").replace("'", "\\'")) for n, v in (partition or {}).items())]
        where = f" PARTITION ({', '.join(quoted)})" if quoted else ""
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(layer, table)}{where} SELECT * FROM {{rows}}", rows=df.select(*columns))

    def register_location(self, layer: str, table: str, path: str) -> None:
        """Point ``layer.table`` at Parquet files already written under ``path``, replacing it."""
        self.create_namespaces((layer,))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(layer, table)} USING parquet LOCATION '{path}'")

    def list_tables(self, layer: str) -> list[str]:
        """Base tables (no views) of a layer, sorted by name; empty when the layer is unreadable."""
        try:
            tables = self.spark.catalog.listTables(self.namespace(layer))
        except Exception:
            return []
        return sorted(t.name for t in tables if not t.isTemporary and (t.tableType or "").upper() != "VIEW")
