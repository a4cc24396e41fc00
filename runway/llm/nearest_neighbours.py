"""Nearest neighbours by inner product, from shifted space-filling curves.

Vectors are projected to a few dimensions and placed on Hilbert curves, each over a grid shifted
by another random amount, so that close vectors split by one grid lie together on another. Each
curve is range-partitioned; every query is compared with the keys beside its own, and the windows
of all curves are merged and reranked on the original vectors.

That gives each query a floor: the score of its k-th best row so far. Stretches of the first curve
form blocks with a centre and a radius, which bound any inner product with their rows. A last pass
searches the blocks whose bound reaches a query's floor, so the result is exact. Clustered vectors
leave few such blocks; vectors without any structure leave nearly all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.session import cut_lineage

CURVES = 3
PROJECTED = 8
BITS = 7
WINDOW = 64
BLOCK_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (Skilling's transformation)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = (keys << 1) | ((row >> bit) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors on one curve; the projection is shared, the shift is the curve's own."""
    size = vectors.shape[1]
    project = np.random.Generator(np.random.PCG64(3)).normal(size=(size, min(PROJECTED, size)))
    shift = np.random.Generator(np.random.PCG64(100 + curve)).uniform(size=project.shape[1])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    # Directions projected on a normal direction lie within 3 deviations almost always.
    spread = (vectors / length) @ project / np.linalg.norm(project, axis=0) * np.sqrt(size) / 6 + 0.5
    cells = np.clip((spread + shift) / 2, 0, 1 - 1e-9) * (1 << BITS)
    return hilbert_keys(cells.astype(np.int64))


def _keys(vectors: Column, curves: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(data: pa.Array) -> pa.Array:
        out: list = [None] * len(data)
        sizes: dict[int, list[int]] = {}
        for i, value in enumerate(data):
            sizes.setdefault(len(value), []).append(i)
        for size, rows in sizes.items():
            some = np.array(data.take(pa.array(rows)).flatten()).reshape(len(rows), size)
            found = np.stack([curve_keys(some, c) for c in range(curves)], axis=1)
            for i, row in zip(rows, found.tolist()):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))

    return keys(vectors)


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v.values, dtype=np.float64) for v in column]) if len(column) else np.zeros((0, 0))


def _near_on_curve(rows: DataFrame, window: int, k: int, id_type: str) -> DataFrame:
    """For the queries in each partition of sorted keys, their best rows within the window."""
    def search(batches):
        table = pa.Table.from_batches(list(batches))
        if not len(table):
            return
        ids, vectors = np.array(table["id"]), _matrix(table["vector"])
        query, vector, score = [], [], []
        for at in np.flatnonzero(np.array(table["is_query"])):
            near = np.arange(max(0, at - window), min(len(ids), at + window + 1))
            near = near[ids[near] != ids[at]]
            scores = vectors[near] @ vectors[at]
            best = np.argsort(-scores)[:k]
            query += [ids[at]] * len(best)
            vector += list(ids[near][best])
            score += list(scores[best])
        yield pa.RecordBatch.from_pydict({"query": query, "id": vector, "score": score},
                                         schema=pa.schema([("query", table["id"].type), ("id", table["id"].type), ("score", pa.float64())]))

    return rows.mapInArrow(search, f"query {id_type}, id {id_type}, score double")


def _blocks(rows: DataFrame, id_type: str, per_block: int) -> DataFrame:
    """Consecutive rows of each partition, packed with their centre and radius."""
    def pack(batches):
        table = pa.Table.from_batches(list(batches))
        for lo in range(0, len(table), per_block):
            part = table.slice(lo, per_block)
            vectors = _matrix(part["vector"])
            centre = vectors.mean(axis=0)
            yield pa.RecordBatch.from_pylist([{
                "ids": part["id"].to_pylist(), "floors": part["floor"].to_pylist(), "vectors": vectors.tobytes(),
                "centre": centre.tolist(), "radius": float(np.linalg.norm(vectors - centre, axis=1).max())}],
                pa.schema([("ids", pa.list_(part["id"].type)), ("floors", pa.list_(pa.float64())), ("vectors", pa.binary()),
                           ("centre", pa.list_(pa.float64())), ("radius", pa.float64())]))

    return rows.mapInArrow(pack, f"ids array<{id_type}>, floors array<double>, vectors binary, centre array<double>, radius double")


def _search_blocks(k: int, id_type: str):
    @F.arrow_udf(f"array<struct<query:{id_type},id:{id_type},score:double>>")
    def search(q_ids: pa.Array, floors: pa.Array, q_vectors: pa.Array, ids: pa.Array, vectors: pa.Array,
               centre: pa.Array, radius: pa.Array) -> pa.Array:
        out = []
        for row in range(len(ids)):
            queries, rows = np.array(q_ids[row].values), np.array(ids[row].values)
            left = np.frombuffer(q_vectors[row].as_buffer()).reshape(len(queries), -1)
            right = np.frombuffer(vectors[row].as_buffer()).reshape(len(rows), -1)
            floor = np.array(floors[row].values, dtype=np.float64)
            # Rounding must not hide a row that ties with the floor.
            floor = floor - 1e-9 * np.maximum(1, np.abs(floor))
            bound = left @ np.array(centre[row].values) + np.linalg.norm(left, axis=1) * radius[row].as_py()
            open_ = np.flatnonzero(bound >= floor)
            found = []
            for lo in range(0, len(open_), 256):
                some = open_[lo:lo + 256]
                scores = left[some] @ right.T
                scores[queries[some][:, None] == rows[None, :]] = -np.inf
                # Keep ties with the k-th best of the block, so that the smaller id can win later.
                least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(some), -np.inf)
                q, r = np.nonzero((scores >= np.maximum(least, floor[some])[:, None]) & (scores > -np.inf))
                order = np.lexsort((rows[r], -scores[q, r], q))
                q, r = q[order], r[order]
                rank = np.arange(len(q)) - np.searchsorted(q, q)
                q, r = q[rank < k], r[rank < k]
                found += [{"query": a, "id": b, "score": s} for a, b, s in zip(queries[some][q].tolist(), rows[r].tolist(), scores[q, r].tolist())]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("query", ids.type.value_type), ("id", ids.type.value_type), ("score", pa.float64())])))

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    return (vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
            & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, curves: int = CURVES, window: int = WINDOW,
                       exact: bool = True, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: (query_id, rank, id, score).

    Queries are the rows where ``is_query`` is true; a row is never its own neighbour. Ties go to
    the smaller id, and a query with fewer than ``k`` other rows gets them all. Vectors that are
    null, zero or hold null or non-finite components take no part. With ``exact=False`` only the
    windows of the curves are searched. All vectors must have the same length, and unique ids.
    """
    spark = vectors.sparkSession
    id_type = vectors.select(id_column).schema[0].dataType.simpleString()
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.filter(usable(vector)).select(F.col(id_column).alias("id"), vector.alias("vector"),
                                                 F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = cut_lineage(rows.withColumn("keys", _keys(F.col("vector"), curves)))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    near = None
    for curve in range(curves):
        laid = rows.select("id", "vector", "is_query", F.col("keys")[curve].alias("key"))
        laid = laid.repartitionByRange(parts, "key", "id").sortWithinPartitions("key", "id").drop("key")
        found = _near_on_curve(laid, window, k, id_type)
        near = found if near is None else near.unionByName(found)
    near = cut_lineage(near.distinct())
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    if exact:
        floors = (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k)
                  .select(F.col("query").alias("id"), F.col("score").alias("floor")))
        laid = rows.select("id", "vector", "is_query", F.col("keys")[0].alias("key"))
        queries = (laid.filter("is_query").join(floors, "id", "left")
                   .select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), "key"))
        everything = laid.select("id", "vector", F.lit(0.0).alias("floor"), "key")

        def packed(side: DataFrame, size: int) -> DataFrame:
            blocks = -(-size // BLOCK_ROWS) or 1
            ordered = side.repartitionByRange(blocks, "key", "id").sortWithinPartitions("key", "id").drop("key")
            # Few full blocks: each one adds up to k rows for every query.
            return cut_lineage(_blocks(ordered.coalesce(blocks), id_type, BLOCK_ROWS))

        asked = packed(queries, counts["queries"]).select(
            F.col("ids").alias("q_ids"), F.col("floors").alias("q_floors"), F.col("vectors").alias("q_vectors"))
        searched = packed(everything, counts["rows"]).crossJoin(asked).select(F.explode(_search_blocks(k, id_type)(
            "q_ids", "q_floors", "q_vectors", "ids", "vectors", "centre", "radius")).alias("found"))
        near = searched.select("found.*")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_column), "score"))
