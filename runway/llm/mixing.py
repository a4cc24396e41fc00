"""Interleaving sources at target weights by Pfair scheduling.

The rows of each source are numbered and cut into blocks. Were all sources served at once, each at
the rate of its weight, a block would be served over some stretch of the mixed order; it must get
a place within that stretch. Always placing the block with the earliest deadline among those
already released keeps every source less than one block away from its weight at every point. When
a source runs out, the others share its places in proportion to their weights.

Small sources are too many to be scheduled one by one. They share blocks, within which their rows
follow each other in the order in which the same steady service would reach them.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.columns import free_name
from runway.operators.joins import with_size_checked
from runway.operators.ordering import running_totals
from runway.session import cut_lineage

BLOCK_ROWS = 100
OTHER = "(other)"
# Weight of a source by its size: size ** POWER, between its own size (1) and equal shares (0).
POWER = 0.5


def pfair_places(weights: dict[str, float], blocks: dict[str, int],
                 edges: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Place of each source's blocks, by earliest deadline among the released.

    Time runs so that a source of weight w is served w blocks in a unit of it. ``edges`` gives the
    times between which the blocks of a source are served, where its rate is not steady.
    """
    edges = edges or {}
    spans = {name: edges.get(name, np.arange(count + 1) / weights[name]) for name, count in blocks.items() if count}
    # All blocks served by a time: a line between the times at which a rate changes.
    times = np.unique(np.concatenate([[0.0], *[span if name in edges else span[-1:] for name, span in spans.items()]]))
    served = np.zeros(len(times))
    for name, span in spans.items():
        served += np.interp(times, span, np.arange(len(span))) if name in edges else np.minimum(times * weights[name], blocks[name])
    at = {name: np.interp(span, times, served) for name, span in spans.items()}
    if not at:
        return {}
    released = np.concatenate([np.floor(a[:-1] + 1e-6) for a in at.values()])
    due = np.concatenate([np.ceil(a[1:] - 1e-6) for a in at.values()]).tolist()
    order, places, ready, taken = np.argsort(released, kind="stable").tolist(), np.zeros(len(due), dtype=np.int64), [], 0
    released = released.tolist()
    for place in range(len(due)):
        while taken < len(order) and (not ready or released[order[taken]] <= place):
            heappush(ready, (due[order[taken]], order[taken]))
            taken += 1
        places[heappop(ready)[1]] = place
    return dict(zip(at, np.split(places, np.cumsum([len(a) - 1 for a in at.values()])[:-1])))


def mix_sources(documents: DataFrame, weights: dict[str, float], block_rows: int = BLOCK_ROWS, power: float = POWER,
                id_column: str = "doc_id", source_column: str = "source", place: str = "place") -> DataFrame:
    """Every row with its block's ``place`` in the mixed order, a new column at the end.

    ``weights`` gives the target share of each source; the name ``(other)`` stands for all sources
    not named, nulls included, and weighs as little as the lightest named source unless it is
    given. Each of them has a part of that weight by its size to the ``power``. A source's rows are
    dealt to its blocks in the order of a hash of their id, ``block_rows`` to each block but the
    last; rows that repeat both id and source share a place. All rows are kept. If ``place`` is
    already a column, underscores are added.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every source needs a weight above zero")
    weights = {OTHER: min(weights.values())} | weights
    place = free_name(documents, place)
    keys = documents.groupBy(F.col(id_column).alias("id"), F.col(source_column).alias("source")).agg(F.count("*").alias("copies"))
    named = F.when(F.col("source").isin(*[n for n in weights if n != OTHER]), F.col("source")).otherwise(F.lit(OTHER))
    rows = cut_lineage(running_totals(keys, [F.xxhash64("id"), F.col("id")], {"row": F.col("copies")}, ["source"],
                                      inclusive=False, with_totals=True).withColumn("name", named))
    # At most one row for each named weight.
    sizes = {r["name"]: r["size"] for r in rows.groupBy("name").agg(F.sum("copies").alias("size")).collect()}
    if not sizes:
        return documents.withColumn(place, F.lit(0).cast("bigint"))
    blocks, edges = {name: -(-size // block_rows) for name, size in sizes.items()}, {}
    if OTHER in sizes:
        rest, edges[OTHER] = _share_blocks(rows.filter(F.col("name") == OTHER), weights[OTHER], blocks[OTHER], block_rows, power)
        rows = rows.filter(F.col("name") != OTHER).select(*rest.columns).unionByName(rest)
    places = pfair_places(weights, blocks, edges)
    table = documents.sparkSession.createDataFrame(pa.table({
        "name": pa.array([name for name, own in places.items() for _ in own], pa.string()),
        "block": np.concatenate([np.arange(len(own)) for own in places.values()]),
        "place": np.concatenate(list(places.values()))}))
    row_id, row_source = free_name(documents, "_mix_id"), free_name(documents, "_mix_source")
    found = with_size_checked(rows.withColumn("block", F.floor(F.col("row") / block_rows)).join(table, ["name", "block"]).select(
        F.col("id").alias(row_id), F.col("source").alias(row_source), F.col("place").alias(place)))
    same = F.col(id_column).eqNullSafe(F.col(row_id)) & F.col(source_column).eqNullSafe(F.col(row_source))
    return documents.join(found, same).drop(row_id, row_source)


def _share_blocks(rows: DataFrame, weight: float, blocks: int, block_rows: int, power: float) -> tuple[DataFrame, np.ndarray]:
    """Rows of several sources numbered in the order of steady service, and the times between their blocks."""
    own = F.pow(F.col("row_total").cast("double"), F.lit(power))
    # Each source's first row stands for the source.
    total = rows.filter(F.col("row") == 0).agg(F.sum(own)).first()[0]
    # Sources start at different points of their first row, or all would come at once.
    start = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    timed = rows.withColumn("time", (F.col("row") + start) / (own * (weight * block_rows / total))).drop("row", "row_total")
    ordered = cut_lineage(running_totals(timed, [F.col("time"), F.xxhash64("id"), F.col("id")], {"row": F.col("copies")}, inclusive=False))
    firsts = ordered.groupBy(F.floor(F.col("row") / block_rows).alias("block")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    found = sorted((r["block"], r["first"], r["last"]) for r in firsts.collect())
    edges = np.interp(np.arange(blocks + 1), [b for b, _, _ in found] + [blocks], [t for _, t, _ in found] + [found[-1][2]])
    edges[0] = 0.0
    return ordered.select("id", "source", "name", "row"), edges


def in_mixed_order(mixed: DataFrame, place: str = "place", id_column: str = "doc_id") -> DataFrame:
    """Rows range-partitioned and sorted by place, so that files written from it are in mixed order."""
    order = [F.col(place), F.xxhash64(F.col(id_column))]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def tempered_weights(documents: DataFrame, power: float = POWER, most: int = 500, source_column: str = "source") -> dict[str, float]:
    """Target weights that lie between the sources' own sizes (``power`` 1) and equal shares (0).

    The ``most`` largest sources are named; the weights of all others, nulls included, are added up.
    """
    sizes = documents.groupBy(F.col(source_column).alias("name")).agg(F.count("*").alias("count"))
    sizes = cut_lineage(sizes.withColumn("weight", F.pow(F.col("count").cast("double"), F.lit(power))))
    total = sizes.agg(F.count("*").alias("sources"), F.sum("weight").alias("weight")).first()
    named = sizes.filter("name is not null").orderBy(F.desc("count"), "name").limit(most).collect()
    weights = {row["name"]: row["weight"] for row in named}
    if total["sources"] > len(named) or not weights:
        weights[OTHER] = max((total["weight"] or 0.0) - sum(weights.values()), 1.0 if power >= 0 else 1e-9)
    return weights
