"""Cleaning operators: null handling, type coercion and deduplication.

Deduplication is a hash aggregate: Spark combines copies inside each map task before the
shuffle, so even a group of copies holding a third of all rows leaves each task as one row.
Large tables with few copies are better served by ``distinct_rows``, which shuffles little else
than a hash of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from runway.session import cut_lineage


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}; frame has {df.columns}")


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns; an unknown name raises instead of being ignored."""
    require_columns(df, columns)
    return df.drop(*columns)


def blanks_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Empty strings in string columns become NULL."""
    targets = set(columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    return df.select(*[
        F.when(F.col(c) != "", F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns
    ])


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop a row when any listed column (by default any column) is NULL."""
    if subset is not None:
        require_columns(df, subset)
    return df.na.drop("any", subset=subset)


def time_like_columns(columns: list[str]) -> list[str]:
    """Columns treated as timestamps: ``flightdate``, or a name containing ``time`` but not ``label``."""
    out = []
    for c in columns:
        low = c.lower()
        if low == "flightdate" or ("time" in low and "label" not in low):
            out.append(c)
    return out


def coerce_time_columns(df: DataFrame) -> DataFrame:
    """Parse every time-like column to a zone-less timestamp; unparsable values become NULL."""
    targets = set(time_like_columns(df.columns))
    return df.select(*[
        F.try_to_timestamp(F.col(c).cast("string")).cast("timestamp_ntz").alias(c)
        if c in targets else F.col(c) for c in df.columns
    ])


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Whole-row (or subset) deduplication across the whole frame."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def apart_from_copies(df: DataFrame, columns: list[str], most: int = 5_000_000) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``columns``, and the others, among them every row with copies.

    Told apart by a hash of each row, so only hashes are shuffled. If more than ``most`` hashes are
    repeated, all rows are among the others. ``df`` is read several times and must give the same rows.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    if repeated.count() > most:
        return df.filter(F.lit(False)), df
    repeated = F.broadcast(repeated)
    return (hashed.join(repeated, "_hash", "left_anti").drop("_hash"),
            hashed.join(repeated, "_hash", "left_semi").drop("_hash"))


def distinct_rows(df: DataFrame, most: int = 5_000_000) -> DataFrame:
    """Whole-row deduplication that compares only rows that may have copies (``apart_from_copies``)."""
    single, others = apart_from_copies(df, df.columns, most)
    # Comparing turns a negative zero into zero; rows that are not compared follow suit.
    zeros = {f.name: F.when(F.col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return single.withColumns(zeros).unionByName(others.dropDuplicates())


def dedup_keep(df: DataFrame, subset: list[str], order_by: list[str], keep: str = "first") -> DataFrame:
    """One row per ``subset`` key: the first or last in ascending ``order_by`` order, NULLs first.

    The order stands in for file position, which a distributed table does not have, so it must be
    given. The choice is an aggregate (``min`` or ``max`` of a struct led by the order columns), so
    Spark combines each key inside every map task and a hot key never gathers in one task. Rows
    tied on the order are told apart by their remaining columns.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    require_columns(df, subset + order_by)
    rest = [c for c in df.columns if c not in subset and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in rest])
    pick = F.min(packed) if keep == "first" else F.max(packed)
    chosen = df.groupBy(*subset).agg(pick.alias("_row"))
    fields = {c: F.col(f"_row._o{i}") for i, c in enumerate(order_by)}
    fields.update({c: F.col(f"_row.{c}") for c in rest})
    fields.update({c: F.col(c) for c in subset})
    return chosen.select(*[fields[c].alias(c) for c in df.columns])


def dedup_drop_all(df: DataFrame, subset: list[str]) -> DataFrame:
    """Remove every row whose ``subset`` key occurs more than once (copies included).

    Counts per key are aggregated (combined map-side) and joined back, instead of a window that
    would hold a hot key's rows in one task.
    """
    singles = df.groupBy(*subset).count().filter("count = 1").drop("count")
    return df.join(singles, [df[c].eqNullSafe(singles[c]) for c in subset], "left_semi")


def split_by_type(df: DataFrame, exclude: list[str] | None = None) -> tuple[list[str], list[str]]:
    """(numeric columns, string columns) in table order."""
    ex = set(exclude or [])
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in ex]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in ex]
    return numeric, strings
