"""Feature preparation fitted on training rows and applied unchanged to every split.

Fitting is a handful of Spark aggregates over the training rows (means, deviations, minima,
modes, category lists, a covariance matrix); only those numbers reach the driver. Each fitted
step becomes a native ``pyspark.ml`` stage: a ``SQLTransformer`` holding the fitted numbers as
literals, ``StringIndexer`` / ``OneHotEncoder`` for categories and ``VectorAssembler`` for the
vector. The result is one ``PipelineModel`` that runs inside whole-stage code generation and
saves and loads with the standard ML persistence.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YJ_BOUNDS = (-5.0, 5.0)
YJ_TOLERANCE = 1e-4
YJ_GRID = 41


def sql_double(x: float | None) -> str:
    """A double literal that round-trips exactly (NULL for None)."""
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(x)!r} AS DOUBLE)" if np.isfinite(x) else f"CAST('{float(x)}' AS DOUBLE)"


def sql_string(s: str | None) -> str:
    if s is None:
        return "CAST(NULL AS STRING)"
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    return f"`{name}`"


# ---------------------------------------------------------------- numeric statistics

def fit_fill_values(train: DataFrame, cols: list[str], strategy: str = "mean") -> dict[str, float | None]:
    """Mean (or median, the mean of the two middle values) of the non-NULL training values."""
    if strategy not in ("mean", "median"):
        raise ValueError("fill must be 'mean' or 'median'")
    agg = F.avg if strategy == "mean" else F.median
    row = train.agg(*[agg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_standardize(train: DataFrame, cols: list[str], fills: dict) -> tuple[dict, dict]:
    """Population mean and deviation of the filled training values."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(fills[c])) for c in cols]
    row = train.agg(*[F.avg(x).alias(f"m_{c}") for x, c in zip(filled, cols)],
                    *[F.stddev_pop(x).alias(f"s_{c}") for x, c in zip(filled, cols)]).first()
    return {c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols}


def fit_minmax(train: DataFrame, cols: list[str]) -> tuple[dict, dict]:
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: row[f"lo_{c}"] for c in cols}, {c: row[f"hi_{c}"] for c in cols}


def _yj_psi(x, lam):
    """Yeo-Johnson transform as a Spark expression of column ``x`` and column ``lam``."""
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def _yj_centred(x, lam, centre):
    """The transform up to a shift, divided by exp(lam * centre) where a centre is given.

    ``centre`` is the mean of log(1 + x) of a column without negative values. Around it the
    transform of narrow columns far from zero, such as air pressure, keeps all its digits.
    """
    away = F.log1p(x) - centre
    near = F.when(F.abs(lam) < 1e-12, away).otherwise(F.expm1(lam * away) / lam)
    return F.when(centre.isNotNull(), near).otherwise(_yj_psi(x, lam))


def fit_yeo_johnson(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float, float]]:
    """(lambda, mean, std) per column, lambda maximising the Yeo-Johnson log-likelihood.

    Values are first counted per distinct value (weather in tenths, integers), so each search
    round evaluates a grid of lambdas over distinct values with weights: one grouped aggregate
    per round, the grid narrowing around the best lambda until it is finer than the tolerance.
    A constant column gets lambda 1.
    """
    from runway.plans.flights import unpivot

    long = unpivot(train, [(c, F.col(c).cast("double")) for c in cols], "feature", "x").filter("x IS NOT NULL")
    counts = long.groupBy("feature", "x").agg(F.count(F.lit(1)).cast("double").alias("w")).cache()
    try:
        base = {r.feature: (r.n, r.sl, r.var, r.centre) for r in counts.groupBy("feature").agg(
            F.sum("w").alias("n"), F.sum(F.col("w") * F.signum("x") * F.log1p(F.abs("x"))).alias("sl"),
            (F.max("x") - F.min("x")).alias("var"),
            F.when(F.min("x") >= 0, F.sum(F.col("w") * F.log1p("x")) / F.sum("w")).alias("centre")).collect()}
        spark = train.sparkSession
        lo, hi = YJ_BOUNDS
        centre = {c: 0.0 for c in cols}
        width = {c: (hi - lo) / 2 for c in cols}
        live = [c for c in cols if c in base]
        while live and max(width[c] for c in live) * 2 / (YJ_GRID - 1) > YJ_TOLERANCE / 4:
            grid_rows = []
            for c in live:
                step = 2 * width[c] / (YJ_GRID - 1)
                for i in range(YJ_GRID):
                    lam = centre[c] - width[c] + i * step
                    if lo - 1e-12 <= lam <= hi + 1e-12:
                        grid_rows.append((c, float(min(max(lam, lo), hi)), base[c][3]))
            grid = F.broadcast(spark.createDataFrame(grid_rows, "feature string, lam double, centre double"))
            psi = _yj_centred(F.col("x"), F.col("lam"), F.col("centre"))
            stats = (counts.join(grid, "feature")
                     .groupBy("feature", "lam")
                     .agg(F.sum("w").alias("n"), F.sum(F.col("w") * psi).alias("s1"),
                          F.sum(F.col("w") * psi * psi).alias("s2")))
            best: dict[str, tuple[float, float]] = {}
            for r in stats.collect():
                n, sl, _, centre_log = base[r.feature]
                var = r.s2 / n - (r.s1 / n) ** 2
                ll = -np.inf if var <= 0 else -(n / 2) * (np.log(var) + 2 * r.lam * (centre_log or 0)) + (r.lam - 1) * sl
                cur = best.get(r.feature)
                if cur is None or ll > cur[1] or (ll == cur[1] and r.lam < cur[0]):
                    best[r.feature] = (r.lam, ll)
            for c in live:
                centre[c] = best[c][0]
                width[c] = 2 * width[c] / (YJ_GRID - 1)
        lambdas = {c: (1.0 if base.get(c, (0, 0, 0, 0))[2] <= 0 else centre[c]) for c in cols}
        lam_rows = spark.createDataFrame([(c, float(lambdas[c])) for c in cols], "feature string, lam double")
        final = (counts.join(F.broadcast(lam_rows), "feature").withColumn("psi", _yj_psi(F.col("x"), F.col("lam")))
                 .groupBy("feature").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("psi")).alias("s1")))
        means = {r.feature: r.s1 / r.n for r in final.collect()}
        centred = (counts.join(F.broadcast(lam_rows), "feature").withColumn("psi", _yj_psi(F.col("x"), F.col("lam")))
                   .join(F.broadcast(spark.createDataFrame([(k, float(v)) for k, v in means.items()],
                                                           "feature string, m double")), "feature")
                   .groupBy("feature").agg((F.sum(F.col("w") * F.pow(F.col("psi") - F.col("m"), 2)) / F.sum("w")).alias("v")))
        stds = {r.feature: float(np.sqrt(max(r.v, 0.0))) for r in centred.collect()}
    finally:
        counts.unpersist()
    return {c: (lambdas[c], means.get(c), stds.get(c)) for c in cols}


def fit_modes(train: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties go to the smallest value."""
    row = train.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_pca(train: DataFrame, cols: list[str], k: int | None) -> dict:
    """Principal components of the population covariance of ``cols`` (rows with NULLs skipped).

    One aggregate computes every mean and mean product; the d x d matrix is decomposed on the
    driver. Each component's sign makes its largest-magnitude loading positive.
    """
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    prods = [F.avg(x[i] * x[j]).alias(f"p_{i}_{j}") for i in range(d) for j in range(i, d)]
    row = train.na.drop(subset=cols).agg(*[F.avg(x[i]).alias(f"m_{i}") for i in range(d)], *prods).first()
    mean = np.array([row[f"m_{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p_{i}_{j}"] - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(d):
        lead = int(np.argmax(np.abs(vecs[:, j]) >= np.max(np.abs(vecs[:, j])) - 1e-15))
        if vecs[lead, j] < 0:
            vecs[:, j] = -vecs[:, j]
    k = d if k is None else int(k)
    total = float(vals.sum())
    return {"columns": cols, "mean": mean.tolist(), "loadings": vecs[:, :k].tolist(),
            "variances": vals[:k].tolist(), "ratios": [float(v / total) if total else None for v in vals[:k]]}


# ---------------------------------------------------------------- fitted preparation

@dataclass
class Preparation:
    """A fitted preparation: the pipeline, its vector layout and the fitted numbers."""

    model: PipelineModel
    layout: list[tuple[str, str | None]]
    stats: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


NUMERIC_TYPES = ("standard", "minmax", "yeo_johnson", None)
CATEGORICAL_TYPES = ("onehot", "ordinal", None)


def fit_preparation(train: DataFrame, numeric: list[str], categorical: list[str],
                    numeric_type: str | None = "standard", categorical_type: str | None = "onehot",
                    fill: str | None = "mean", use_pca: bool = False, n_components: int | None = None,
                    passthrough: list[str] | None = None, output_col: str = "features") -> Preparation:
    """Fit imputation, scaling, encoding (and optionally principal components) on ``train``.

    The vector holds the numeric block first (or its components), then the categorical block
    (one-hot slots or ordinal codes) feature by feature, then ``passthrough`` columns. Unknown
    options raise ``ValueError``. With ``fill=None`` nothing is imputed: a missing number stays
    missing (NaN in the vector), a missing category gets no one-hot slot or the code -1.
    """
    if numeric_type not in NUMERIC_TYPES:
        raise ValueError(f"numeric_type must be one of {NUMERIC_TYPES}")
    if categorical_type not in CATEGORICAL_TYPES:
        raise ValueError(f"categorical_type must be one of {CATEGORICAL_TYPES}")
    stages: list[Transformer] = []
    stats: dict = {}
    layout: list[tuple[str, str | None]] = []
    exprs: list[str] = []
    num_out = [f"__num_{c}" for c in numeric]

    if numeric:
        fills = fit_fill_values(train, numeric, fill) if fill else dict.fromkeys(numeric)
        if fill:
            fills = {c: (0.0 if v is None else v) for c, v in fills.items()}
        stats["fill"] = fills
        filled = {c: f"coalesce(CAST({quoted(c)} AS DOUBLE), {sql_double(fills[c])})" for c in numeric}
        if numeric_type == "standard":
            centers, scales = fit_standardize(train, numeric, fills)
            stats["center"], stats["scale"] = centers, scales
            for c, o in zip(numeric, num_out):
                s = scales[c] or 0.0
                exprs.append(f"CASE WHEN {filled[c]} IS NULL THEN NULL WHEN {sql_double(s)} = 0 THEN 0.0D ELSE ({filled[c]} - {sql_double(centers[c])}) "
                             f"/ {sql_double(s)} END AS {quoted(o)}")
        elif numeric_type == "minmax":
            lows, highs = fit_minmax(train, numeric)
            stats["min"], stats["max"] = lows, highs
            for c, o in zip(numeric, num_out):
                lo, hi = lows[c] or 0.0, highs[c] or 0.0
                exprs.append(f"CASE WHEN {filled[c]} IS NULL THEN NULL WHEN {sql_double(hi)} = {sql_double(lo)} THEN 0.0D ELSE ({filled[c]} - {sql_double(lo)}) "
                             f"/ ({sql_double(hi)} - {sql_double(lo)}) END AS {quoted(o)}")
        elif numeric_type == "yeo_johnson":
            imputed = train.select(*[F.expr(filled[c]).alias(c) for c in numeric])
            yj = fit_yeo_johnson(imputed, numeric)
            stats["yeo_johnson"] = yj
            for c, o in zip(numeric, num_out):
                lam, m, s = yj[c]
                exprs.append(f"CASE WHEN {filled[c]} IS NULL THEN NULL WHEN {sql_double(s)} = 0 THEN 0.0D ELSE ({yeo_johnson_sql(filled[c], lam)} - "
                             f"{sql_double(m)}) / {sql_double(s)} END AS {quoted(o)}")
        else:
            for c, o in zip(numeric, num_out):
                exprs.append(f"{filled[c]} AS {quoted(o)}")

    cat_filled = [f"__cat_{c}" for c in categorical]
    if categorical:
        modes = fit_modes(train, categorical) if fill else dict.fromkeys(categorical)
        stats["mode"] = modes
        for c, o in zip(categorical, cat_filled):
            exprs.append(f"coalesce({quoted(c)}, {sql_string(modes[c])}) AS {quoted(o)}")
    if exprs:
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))

    vector_inputs: list[str] = []
    if numeric:
        if use_pca:
            prepared = stages[0].transform(train) if stages else train
            pca = fit_pca(prepared, num_out, n_components)
            stats["pca"] = pca
            pcs = []
            for j in range(len(pca["loadings"][0])):
                terms = " + ".join(f"({quoted(o)} - {sql_double(pca['mean'][i])}) * {sql_double(pca['loadings'][i][j])}"
                                   for i, o in enumerate(num_out))
                pcs.append(f"{terms} AS `__pc_{j + 1}`")
            stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(pcs)} FROM __THIS__"))
            vector_inputs += [f"__pc_{j + 1}" for j in range(len(pcs))]
            layout += [(f"pc_{j + 1}", None) for j in range(len(pcs))]
        else:
            vector_inputs += num_out
            layout += [(c, None) for c in numeric]

    if categorical and categorical_type is not None:
        idx = [f"__idx_{c}" for c in categorical]
        indexer = StringIndexer(inputCols=cat_filled, outputCols=idx, stringOrderType="alphabetAsc",
                                handleInvalid="keep").fit(stages[0].transform(train) if stages else train)
        stages.append(indexer)
        labels = indexer.labelsArray
        stats["categories"] = {c: list(l) for c, l in zip(categorical, labels)}
        if categorical_type == "onehot":
            oh = [f"__oh_{c}" for c in categorical]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True)
                          .fit(indexer.transform(stages[0].transform(train))))
            vector_inputs += oh
            for c, l in zip(categorical, labels):
                layout += [(c, v) for v in l]
        else:
            codes = [f"CASE WHEN {quoted(i)} >= {len(l)} THEN -1.0D ELSE {quoted(i)} END AS `__ord_{c}`"
                     for i, c, l in zip(idx, categorical, labels)]
            stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(codes)} FROM __THIS__"))
            vector_inputs += [f"__ord_{c}" for c in categorical]
            layout += [(c, None) for c in categorical]

    for c in passthrough or []:
        vector_inputs.append(c)
        layout.append((c, None))
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol=output_col, handleInvalid="keep"))
    return Preparation(PipelineModel(stages=stages), layout, stats)


def yeo_johnson_sql(x: str, lam: float) -> str:
    """The Yeo-Johnson transform of SQL expression ``x`` at a fixed lambda."""
    L = sql_double(lam)
    if abs(lam) < 1e-12:
        pos = f"ln(1 + ({x}))"
    else:
        pos = f"(power(({x}) + 1, {L}) - 1) / {L}"
    if abs(lam - 2) < 1e-12:
        neg = f"-ln(1 - ({x}))"
    else:
        neg = f"-(power(1 - ({x}), 2 - {L}) - 1) / (2 - {L})"
    return f"(CASE WHEN ({x}) >= 0 THEN {pos} ELSE {neg} END)"
