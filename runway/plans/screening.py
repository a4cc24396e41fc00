"""Feature screening for the delay model: quantile bins, weight of evidence, information value
and Spearman rank correlations.

Rows are counted once per feature, value and label. Exact quantile edges (at most ``bins + 1`` numbers
per feature, the only values sent to the driver), bins and totals are all read from these counts.

Spearman correlations use each pair's complete rows only, as a pairwise-deletion rank
correlation must, without producing a row per pair and flight: ranks come from per-column value
counts, and one pass over the rows sums the rank products of every pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.ml.models import summed
from runway.operators.ordering import running_totals
from runway.plans import features as FE
from runway.plans.flights import unpivot
from runway.session import cut_lineage

BINS = 10
ALPHA = 1.0
# Size up to which the rank tables of all columns are sent to every task.
RANK_TABLE_BYTES = 8 << 20
STRONG_IV = 0.3
TOP_FEATURES = 10
SPEARMAN_COLUMNS = FE.NUMERIC_FEATURES + [FE.LABEL]


def _numeric_columns(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields
            if f.dataType.typeName() in ("integer", "long", "double", "float", "short") and f.name != FE.LABEL]


def value_counts(table: DataFrame, numeric: list[str], strings: list[str] = ()) -> DataFrame:
    """Rows per feature and value, pinned: ``row_count``, and those of label 0 (``good``) and 1 (``bad``).

    This is the only pass that expands the rows; edges, bins and totals all read its result. Numbers
    are in ``value``, texts in ``category``.
    """
    none = {"value": F.lit(None).cast("double"), "category": F.lit(None).cast("string")}
    entries = [F.struct(*[c.alias(n) for n, c in ({"feature": F.lit(name)} | none | {kind: F.col(name).cast(to)}).items()])
               for names, kind, to in ((numeric, "value", "double"), (strings, "category", "string")) for name in names]
    label = F.col(FE.LABEL) if FE.LABEL in table.columns else F.lit(None).cast("int")
    long = table.select(label.alias("_label"), F.explode(F.array(*entries)).alias("e")).select("_label", "e.*")
    return cut_lineage(long.filter("value IS NOT NULL OR category IS NOT NULL").groupBy("feature", "value", "category").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("_label") == 0).alias("good"), F.count_if(F.col("_label") == 1).alias("bad")))


def bin_definitions(counts: DataFrame, bins: int = BINS, shrink_small: bool = False) -> dict[str, list[tuple[float, float]]]:
    """(lower, upper) of each bin per numeric column, from exact quantiles of its ``value_counts``.

    A column with more distinct values than bins gets quantile edges (linear interpolation,
    repeated edges merged); otherwise one bin per distinct value. With ``shrink_small`` a column
    with fewer than ``2 bins`` values uses ``max(2, n // 2)`` bins.
    """
    counts = counts.filter("value IS NOT NULL").select("feature", "value", F.col("row_count").alias("c"))
    stats = counts.groupBy("feature").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).collect()
    wanted = {r.feature: max(2, r.n // 2) if shrink_small and r.n < 2 * bins else bins for r in stats}
    quantiles = _exact_quantiles(counts, {r.feature: (r.n, wanted[r.feature]) for r in stats if r.d > wanted[r.feature]})
    out: dict[str, list[tuple[float, float]]] = {}
    for feature, edges in quantiles.items():
        edges = sorted(set(edges))
        out[feature] = [(edges[i], edges[i + 1]) for i in range(len(edges) - 1)] or [(edges[0], edges[0])]
    few = [r.feature for r in stats if r.feature not in quantiles]
    for r in sorted(counts.filter(F.col("feature").isin(*few)).select("feature", "value").collect()) if few else []:
        out.setdefault(r.feature, []).append((r.value, r.value))
    return out


def _exact_quantiles(counts: DataFrame, wanted: dict[str, tuple[int, int]]) -> dict[str, list[float]]:
    """Quantile edges per column from its value counts; ``wanted`` gives its rows and bins.

    Edge k lies at position k (n - 1) / bins of the sorted values, between the two values around
    it. Positions are whole numbers and a remainder, so no edge is off by a rounding error.
    """
    if not wanted:
        return {}
    places = [(c, at) for c, (n, k) in wanted.items() for i in range(k + 1)
              for at in {i * (n - 1) // k, min(n - 1, i * (n - 1) // k + 1)}]
    spark = counts.sparkSession
    upto = running_totals(counts.filter(F.col("feature").isin(*wanted)), [F.col("value").asc()], {"upto": F.col("c")}, ["feature"])
    sought = F.broadcast(spark.createDataFrame(sorted(set(places)), "column string, at long"))
    found = upto.join(sought, (upto["feature"] == sought["column"]) & (F.col("at") < F.col("upto")) & (F.col("at") >= F.col("upto") - F.col("c")))
    value = {(r["column"], r["at"]): r["value"] for r in found.select("column", "at", "value").collect()}
    out = {}
    for c, (n, k) in wanted.items():
        out[c] = []
        for i in range(k + 1):
            at, rest = divmod(i * (n - 1), k)
            low, high = value[c, at], value[c, min(n - 1, at + 1)]
            out[c].append(low + (high - low) * rest / k if rest else low)
    return out


def bin_index(value: Column, bounds: list[tuple[float, float]]) -> Column:
    """Bin of a value: bin 0 is [e0, e1], bin i is (e_i, e_(i+1)]; one-value bins match exactly."""
    if all(lo == hi for lo, hi in bounds):
        expr = F.lit(0)
        for i, (lo, _) in enumerate(bounds[1:], start=1):
            expr = expr + F.when(value >= F.lit(lo), 1).otherwise(0)
        return expr
    expr = F.lit(0)
    for lo, _ in bounds[1:]:
        expr = expr + F.when(value > F.lit(lo), 1).otherwise(0)
    return expr


def _binned(counts: DataFrame, defs: dict) -> DataFrame:
    """Numeric value counts with the bin of each value."""
    bin_expr = None
    for c, bounds in defs.items():
        branch = bin_index(F.col("value"), bounds)
        bin_expr = F.when(F.col("feature") == c, branch) if bin_expr is None else bin_expr.when(F.col("feature") == c, branch)
    return counts.filter("value IS NOT NULL").withColumn("bin", bin_expr.cast("int"))


def _bins_frame(spark: SparkSession, defs: dict) -> DataFrame:
    rows = [(c, i, float(lo), float(hi)) for c, bounds in defs.items() for i, (lo, hi) in enumerate(bounds)]
    return spark.createDataFrame(rows, "feature string, bin int, lower double, upper double")


def quantile_bins_from(table: DataFrame, bins: int = BINS) -> DataFrame:
    values = value_counts(table, _numeric_columns(table))
    defs = bin_definitions(values, bins)
    counts = _binned(values, defs).groupBy("feature", "bin").agg(F.sum("row_count").alias("row_count"))
    return (_bins_frame(table.sparkSession, defs).join(counts, ["feature", "bin"], "left")
            .select(F.col("feature").alias("column_name"), "bin", "lower", "upper",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def _woe_numeric(values: DataFrame, defs: dict) -> DataFrame:
    counts = _binned(values, defs).groupBy("feature", "bin").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return (_bins_frame(values.sparkSession, defs).join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", F.lit(None).cast("string").alias("category"), "lower", "upper",
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad")))


def _woe_categories(values: DataFrame) -> DataFrame:
    number = F.row_number().over(Window.partitionBy("feature").orderBy("category")) - 1
    edge = F.lit(None).cast("double")
    return values.filter("category IS NOT NULL").select("feature", number.cast("int").alias("bin"), "category", edge.alias("lower"),
                                                        edge.alias("upper"), "good", "bad")


def weight_of_evidence_from(table: DataFrame, bins: int = BINS, alpha: float = ALPHA,
                            shrink_small: bool = False) -> DataFrame:
    """WoE and IV per bin of every feature; label 1 is 'bad', 0 'good'.

    ``shrink_small`` uses fewer bins for columns with few values, as the ranking of features does.
    """
    labelled = table.filter(F.col(FE.LABEL).isNotNull())
    numeric = _numeric_columns(table)
    strings = [f.name for f in table.schema.fields if f.dataType.typeName() == "string" and f.name != FE.SPLIT]
    values = value_counts(labelled, numeric, strings)
    parts = []
    defs = bin_definitions(values, bins, shrink_small) if numeric else {}
    if defs:
        parts.append(_woe_numeric(values, defs))
    if strings:
        parts.append(_woe_categories(values))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    per_feature = Window.partitionBy("feature")
    g = (F.col("good") + alpha) / (F.sum("good").over(per_feature) + alpha * F.count(F.lit(1)).over(per_feature))
    b = (F.col("bad") + alpha) / (F.sum("bad").over(per_feature) + alpha * F.count(F.lit(1)).over(per_feature))
    out = rows.withColumn("_g", g).withColumn("_b", b)
    return out.select("feature", "bin", "category", "lower", "upper", F.col("good").cast("long").alias("good"),
                      F.col("bad").cast("long").alias("bad"), F.log(F.col("_g") / F.col("_b")).alias("woe"),
                      ((F.col("_g") - F.col("_b")) * F.log(F.col("_g") / F.col("_b"))).alias("iv"))


def information_value_ranking_from(woe: DataFrame, threshold: float = STRONG_IV, top: int = TOP_FEATURES) -> DataFrame:
    per = woe.groupBy("feature").agg(F.sum("iv").alias("iv"))
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("feature"))).cast("int"))
    total = F.sum("iv").over(Window.partitionBy())
    return ranked.select("rank", "feature", "iv", (F.col("iv") >= threshold).alias("strong"),
                         F.when(F.col("rank") <= top, F.col("iv") / total).alias("top_share"))


@dataclass
class RankSums:
    """For columns a and b over the rows that have both: rows, sum and square sum of a's ranks, distinct
    values of a, and the sum of rank products."""

    n: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    distinct: np.ndarray
    products: np.ndarray


def _rank_sums_by_lookup(rows: DataFrame, values: list[np.ndarray]) -> RankSums:
    """Two passes over Arrow batches: count each value per partner column, then look ranks up.

    The ranks of a batch form a matrix per column, whose products give the sums of all pairs.
    """
    k, starts = len(values), np.cumsum([0] + [len(v) for v in values])

    def placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        there = np.stack([column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns]).astype(float)
        found = [np.searchsorted(v, column.fill_null(0.0).to_numpy()) for v, column in zip(values, batch.columns)]
        return there, np.stack([np.minimum(at, max(len(v) - 1, 0)) for v, at in zip(values, found)])

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        there, at = placed(batch)
        out = np.zeros((starts[-1], k))
        for a in range(k):
            for b in range(k):
                if len(values[a]):
                    out[starts[a]:starts[a + 1], b] = np.bincount(at[a], there[a] * there[b], len(values[a]))
        return out.ravel()

    counts = summed(rows, counted).reshape(-1, k)
    ranks, sums = np.zeros_like(counts), np.zeros((4, k, k))
    for a in range(k):
        part = slice(starts[a], starts[a + 1])
        c = counts[part]
        r = ranks[part] = np.where(c > 0, c.cumsum(axis=0) - c + (c + 1) / 2, 0.0)
        sums[:, a] = c.sum(axis=0), (c * r).sum(axis=0), (c * r * r).sum(axis=0), (c > 0).sum(axis=0)

    def multiplied(batch: pa.RecordBatch) -> np.ndarray:
        there, at = placed(batch)
        of = np.stack([ranks[starts[a] + at[a]] * there[a][:, None] if len(values[a]) else np.zeros((batch.num_rows, k)) for a in range(k)])
        return np.einsum("anb,bna->ab", of, of).ravel()

    return RankSums(*sums, summed(rows, multiplied).reshape(k, k))


def _rank_sums_by_join(rows: DataFrame) -> RankSums:
    """The same for columns with very many values: their rank tables are joined back to the rows by value.

    Running sums over each column's distinct values turn counts into average ranks for every partner.
    """
    columns = rows.columns
    k = len(columns)
    flags = [F.col(c).isNotNull().cast("long").alias(f"_nn{j}") for j, c in enumerate(columns)]
    long = unpivot(rows.select(*columns, *flags), [(c, F.col(c)) for c in columns], "a", "x",
                   keep=[f"_nn{j}" for j in range(k)]).filter("x IS NOT NULL")
    counts = long.groupBy("a", "x").agg(*[F.sum(f"_nn{j}").alias(f"m{j}") for j in range(k)])
    below = running_totals(counts, [F.col("x").asc()], {f"b{j}": F.col(f"m{j}") for j in range(k)},
                           ["a"], inclusive=False)
    ranks = cut_lineage(below.select(
        "a", "x", *[F.col(f"m{j}") for j in range(k)],
        *[F.when(F.col(f"m{j}") > 0, F.col(f"b{j}") + (F.col(f"m{j}") + 1) / 2).alias(f"r{j}") for j in range(k)]))
    per_pair = ranks.select("a", F.explode(F.array(*[
        F.struct(F.lit(j).alias("jb"), F.col(f"m{j}").alias("m"), F.col(f"r{j}").alias("r")) for j in range(k)
    ])).alias("e")).groupBy("a", F.col("e.jb").alias("jb")).agg(
        F.sum("e.m").alias("n"), F.sum(F.col("e.m") * F.col("e.r")).alias("s"),
        F.sum(F.col("e.m") * F.col("e.r") * F.col("e.r")).alias("ss"), F.count_if(F.col("e.m") > 0).alias("d"))
    sums = np.zeros((4, k, k))
    for r in per_pair.collect():
        sums[:, columns.index(r.a), r.jb] = r.n, r.s or 0, r.ss or 0, r.d

    attached = rows
    for j, c in enumerate(columns):
        side = ranks.filter(F.col("a") == c).select(F.col("x").alias(f"_x{j}"), F.array(*[F.col(f"r{i}") for i in range(k)]).alias(f"_r{j}"))
        attached = attached.join(side, attached[c] == side[f"_x{j}"], "left").drop(f"_x{j}")
    cross = attached.agg(*[F.sum(F.col(f"_r{a}")[b] * F.col(f"_r{b}")[a]).alias(f"x{a}_{b}") for a in range(k) for b in range(a)]).first()
    products = np.zeros((k, k))
    for a in range(k):
        for b in range(a):
            products[a, b] = cross[f"x{a}_{b}"] or 0
    return RankSums(*sums, products)


def spearman_matrix_from(table: DataFrame, columns: list[str] = SPEARMAN_COLUMNS, lookup_bytes: int = RANK_TABLE_BYTES) -> DataFrame:
    """Pairwise-complete Spearman correlations, lower triangle with diagonal.

    For a pair (a, b) only rows where both are non-NULL count, and ranks are taken within those
    rows. The rank of a value only needs counts of the values of its column, so no rows are sorted.
    If all columns' rank tables (a number per distinct value and partner) fit ``lookup_bytes``, each
    task looks ranks up in them; otherwise they are joined to the rows.
    """
    rows = table.select(*[F.col(c).cast("double").alias(c) for c in columns])
    distinct = cut_lineage(unpivot(rows, [(c, F.col(c)) for c in columns], "a", "x").filter("x IS NOT NULL").distinct())
    size = distinct.count()
    if 0 < size * len(columns) * 8 <= lookup_bytes:
        found = distinct.toPandas()
        sums = _rank_sums_by_lookup(rows, [np.sort(found["x"][found["a"] == c].to_numpy()) for c in columns])
    else:
        sums = _rank_sums_by_join(rows)
    out = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[:i + 1]):
            n, rho = sums.n[i, j], None
            if n >= 2 and min(sums.distinct[i, j], sums.distinct[j, i]) > 1:
                spread = [n * sums.squares[p] - sums.total[p] ** 2 for p in ((i, j), (j, i))]
                rho = 1.0 if i == j else float((n * sums.products[i, j] - sums.total[i, j] * sums.total[j, i]) / (spread[0] * spread[1]) ** 0.5)
            out.append((a, b, rho))
    return table.sparkSession.createDataFrame(out, "col_a string, col_b string, rho double")


# ---------------------------------------------------------------- registered jobs

def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_bins_from(cut_lineage(FE.modelling_table(spark, data_dir)))


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return weight_of_evidence_from(cut_lineage(FE.modelling_table(spark, data_dir)))


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    table = cut_lineage(FE.modelling_table(spark, data_dir))
    return information_value_ranking_from(weight_of_evidence_from(table, shrink_small=True))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spearman_matrix_from(cut_lineage(FE.modelling_table(spark, data_dir)))
