import pytest
from comparing import assert_same_rows

from runway.plans import model_prep as MP

CASES = [
    ("impute_and_standardize", MP.IMPUTE_AND_STANDARDIZE_SQL),
    ("minmax_scale", MP.MINMAX_SCALE_SQL),
    ("mode_impute", MP.MODE_IMPUTE_SQL),
    ("onehot_encode", MP.ONEHOT_ENCODE_SQL),
    ("ordinal_encode", MP.ORDINAL_ENCODE_SQL),
    ("preprocess_auto", MP.PREPROCESS_AUTO_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_prep_matches_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(MP, name)(spark, odd_dir), odd_dir, sql, digits=8)


def test_fitting_stores_the_rows_only_once(spark, small_dir, tmp_path):
    spark.conf.set("runway.work.dir", str(tmp_path))
    try:
        assert MP.minmax_scale(spark, small_dir).count() == 21
    finally:
        spark.conf.unset("runway.work.dir")
    assert [path.name.rsplit("-", 1)[0] for path in tmp_path.iterdir()] == ["modelling-table"]


def _splits(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_standardize_and_minmax_examples(spark):
    from runway.ml.preparation import fit_preparation
    df = spark.createDataFrame([("train", 1.0, 5.0, 0), ("train", 2.0, 5.0, 0), ("train", 3.0, 5.0, 1),
                                ("test", 4.0, 5.0, 1), ("test", None, 5.0, 0)],
                               "split string, a double, k double, label int")
    train = df.filter("split = 'train'")
    std = fit_preparation(train, ["a", "k"], [], "standard", None)
    got = [r["__num_a"] for r in std.transform(train).orderBy("a").collect()]
    assert got == pytest.approx([-1.2247449, 0.0, 1.2247449])
    assert {r["__num_k"] for r in std.transform(df).collect()} == {0.0}
    mm = fit_preparation(train, ["a"], [], "minmax", None)
    vals = {r.a: r["__num_a"] for r in mm.transform(df).collect()}
    assert vals[1.0] == 0.0 and vals[2.0] == 0.5 and vals[3.0] == 1.0 and vals[4.0] == 1.5
    # Median fill of 1, 2, 3, 4 and a NULL is 2.5.
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "a double")
    from runway.ml.preparation import fit_fill_values
    assert fit_fill_values(four, ["a"], "median")["a"] == 2.5


def test_onehot_and_ordinal_unseen_values(spark):
    from pyspark.ml.functions import vector_to_array
    from runway.ml.preparation import fit_preparation
    train = spark.createDataFrame([("b", 0), ("a", 1)], "c string, label int")
    test = spark.createDataFrame([("a", 0), ("z", 1)], "c string, label int")
    oh = fit_preparation(train, [], ["c"], None, "onehot")
    got = [list(r[0]) for r in oh.transform(test).select(vector_to_array("features")).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0]]
    od = fit_preparation(train, [], ["c"], None, "ordinal")
    assert [r["__ord_c"] for r in od.transform(test).collect()] == [0.0, -1.0]


def test_yeo_johnson_matches_brute_force(spark):
    import numpy as np
    from runway.ml.preparation import fit_yeo_johnson
    rng = np.random.default_rng(3)
    x = np.round(np.concatenate([rng.exponential(3.0, 400), -rng.exponential(1.0, 100)]), 1)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam, mean, std = fit_yeo_johnson(df, ["x"])["x"]

    def psi(v, l):
        out = np.empty_like(v)
        p = v >= 0
        out[p] = np.log1p(v[p]) if abs(l) < 1e-12 else ((v[p] + 1) ** l - 1) / l
        out[~p] = -np.log1p(-v[~p]) if abs(l - 2) < 1e-12 else -((1 - v[~p]) ** (2 - l) - 1) / (2 - l)
        return out

    def ll(l):
        return -(len(x) / 2) * np.log(np.var(psi(x, l))) + (l - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    grid = np.linspace(-5, 5, 200001)
    best = grid[np.argmax([ll(l) for l in grid])]
    assert abs(lam - best) < 1e-4
    assert mean == pytest.approx(np.mean(psi(x, lam)), rel=1e-9)
    assert std == pytest.approx(np.std(psi(x, lam)), rel=1e-9)


def test_pca_matches_numpy(spark):
    import numpy as np
    from runway.ml.preparation import fit_pca
    rng = np.random.default_rng(0)
    m = rng.normal(size=(300, 4)) @ np.array([[2, 0, 0, 0], [1, 1, 0, 0], [0, 0, 0.5, 0], [0, 0, 0, 0.1]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in m], "a double, b double, c double, d double")
    pca = fit_pca(df, ["a", "b", "c", "d"], 2)
    vals, vecs = np.linalg.eigh(np.cov(m.T, bias=True))
    order = np.argsort(-vals)
    assert pca["variances"] == pytest.approx(vals[order][:2].tolist(), rel=1e-9)
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.array(pca["loadings"])[:, j] == pytest.approx(v, abs=1e-9)


def test_feature_set_export_roundtrip(spark, small_dir):
    out = {r.split: r for r in MP.feature_set_export(spark, small_dir).collect()}
    layout = MP.preprocess_auto(spark, small_dir).count()
    assert set(out) == {"train", "dev", "test"}
    assert all(r.width == layout for r in out.values())


def test_missing_values_can_stay_missing(spark):
    import math

    from pyspark.ml.functions import vector_to_array

    from runway.ml.preparation import fit_preparation
    train = spark.createDataFrame([(1.0, 5.0, "a"), (3.0, 5.0, "b"), (None, None, None)], "x double, same double, c string")
    seen = {}
    for kind in ("onehot", "ordinal"):
        prep = fit_preparation(train, ["x", "same"], ["c"], "minmax", kind, fill=None)
        rows = prep.transform(train).select(vector_to_array("features").alias("v")).collect()
        seen[kind] = [[None if math.isnan(v) else v for v in r.v] for r in rows]
    assert seen["onehot"] == [[0, 0, 1, 0], [1, 0, 0, 1], [None, None, 0, 0]]
    assert seen["ordinal"] == [[0, 0, 0], [1, 0, 1], [None, None, -1]]
