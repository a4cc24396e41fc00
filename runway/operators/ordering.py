"""Running totals and positions over a global order, without a single-task window.

A window with ``orderBy`` but no (or a coarse) ``partitionBy`` moves every row into one task.
``running_totals`` instead range-partitions the rows on the order, totals each range bucket,
adds each bucket's offset (the totals of the buckets before it, a table of at most
``buckets x groups`` rows) and runs the window only inside a bucket. Range buckets are balanced
by sampling, so no task holds more than about ``rows / buckets`` rows, as long as no single order
key is hot; callers aggregate identical keys first (``count`` them) and expand afterwards with
``expand_counts``. The bucketed rows are checkpointed once, so every reader sees the same buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.session import cut_lineage

# Copies of one row expanded by a single task before the work is spread over the cluster.
EXPAND_CHUNK = 1_000_000


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(df: DataFrame, order_by: list[Column], sums: dict[str, Column],
                   partition_by: list[str] | None = None, inclusive: bool = True,
                   buckets: int | None = None, with_totals: bool = False) -> DataFrame:
    """Add, for each name in ``sums``, the running sum of its expression in ``order_by`` order.

    The sum restarts for every ``partition_by`` group. ``inclusive`` counts the current row;
    otherwise the sum covers only the rows before it. ``order_by`` should be a total order within
    a group (rows tied on it get an arbitrary but complete sequence of sums). ``with_totals`` also
    adds ``<name>_total``, the group's total, taken from the same bucket table.

    Without groups the offset table has one row per bucket and is broadcast; with groups it has
    at most ``groups + buckets`` rows and adaptive execution picks the join.
    """
    groups = list(partition_by or [])
    n = _buckets(df, buckets)
    base_cols = df.columns
    keyed = (df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], *order_by)
             .withColumn("_bucket", F.spark_partition_id()))
    for name, expr in sums.items():
        keyed = keyed.withColumn(f"_v_{name}", expr)
    # Range boundaries come from sampling, and the two readers below may be planned with different
    # column pruning, so each could sample its own boundaries. Pinning the bucketed rows once in the
    # shared checkpoint folder makes both see the same buckets (and cuts lineage for recovery).
    keyed = cut_lineage(keyed)
    totals = keyed.groupBy(*groups, "_bucket").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_bucket").alias("_b"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
        *[F.sum(f"_t_{name}").over(whole).alias(f"{name}_total") for name in sums])
    if not groups:
        offsets = F.broadcast(offsets)
    conds = [keyed["_bucket"] == offsets["_b"]] + [keyed[g].eqNullSafe(offsets[f"_g_{g}"]) for g in groups]
    joined = keyed.join(offsets, reduce(lambda a, b: a & b, conds), "inner")
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    return joined.select(
        *[F.col(c) for c in base_cols],
        *[(F.col(f"_off_{name}") + F.coalesce(F.sum(f"_v_{name}").over(inside), F.lit(0))).alias(name)
          for name in sums],
        *[F.col(f"{name}_total") for name in sums if with_totals])


def row_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                  partition_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """1-based position of each row in ``order_by`` order (restarting per ``partition_by`` group)."""
    return running_totals(df, order_by, {name: F.lit(1).cast("long")}, partition_by, True, buckets)


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK,
                  buckets: int | None = None) -> DataFrame:
    """Turn each row into ``count_col`` identical rows (the column is dropped).

    Rows with up to ``chunk`` copies are expanded where they are. Larger counts are first cut
    into chunks that are spread over ``buckets`` tasks, so a row standing for a third of the data
    is not regenerated by one task.
    """
    cols = [c for c in df.columns if c != count_col]
    live = df.filter(F.col(count_col) > 0)
    small = live.filter(F.col(count_col) <= chunk)
    large = live.filter(F.col(count_col) > chunk)
    pieces = (large
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         ((F.col(count_col) - 1) / chunk).cast("long"))))
              .withColumn(count_col, F.least(F.lit(chunk).cast("long"),
                                             F.col(count_col) - F.col("_chunk") * chunk))
              .drop("_chunk")
              .repartition(_buckets(df, buckets)))
    both = small.unionByName(pieces)
    return (both.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col(count_col).cast("long"))))
            .select(*cols))
