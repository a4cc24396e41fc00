import math

import pytest

from runway.plans import features as FE
from runway.plans import screening as SC


def test_quantile_bins_example(spark):
    # Twenty zeros and 1..11 with ten bins: edges 0, 2, 5, 8, 11 and counts 22, 3, 3, 3.
    vals = [0.0] * 20 + [float(i) for i in range(1, 12)]
    df = spark.createDataFrame([(v, 0) for v in vals], "x double, label int")
    rows = sorted(SC.quantile_bins_from(df).collect(), key=lambda r: r.bin)
    assert [(r.lower, r.upper) for r in rows] == [(0.0, 2.0), (2.0, 5.0), (5.0, 8.0), (8.0, 11.0)]
    assert [r.row_count for r in rows] == [22, 3, 3, 3]


def test_quantile_bins_few_values(spark):
    df = spark.createDataFrame([(1,), (3,), (3,), (None,)], "x int")
    rows = sorted(SC.quantile_bins_from(df).collect(), key=lambda r: r.bin)
    assert [(r.bin, r.lower, r.upper, r.row_count) for r in rows] == [(0, 1.0, 1.0, 1), (1, 3.0, 3.0, 2)]


def test_weight_of_evidence_example(spark):
    # Bin a: 3 good, 1 bad. Bin b: 1 good, 3 bad. WoE = +-ln 2, IV = (2/3) ln 2.
    rows = [("a", 0)] * 3 + [("a", 1)] + [("b", 0)] + [("b", 1)] * 3
    df = spark.createDataFrame(rows, "c string, label int")
    woe = {r.category: r for r in SC.weight_of_evidence_from(df).collect()}
    assert woe["a"].woe == pytest.approx(math.log(2))
    assert woe["b"].woe == pytest.approx(-math.log(2))
    assert woe["a"].iv + woe["b"].iv == pytest.approx(2 / 3 * math.log(2))
    rank = SC.information_value_ranking_from(SC.weight_of_evidence_from(df)).first()
    assert rank.rank == 1 and rank.iv == pytest.approx(2 / 3 * math.log(2)) and rank.strong
    assert rank.top_share == pytest.approx(1.0)


def test_weight_of_evidence_matches_brute_force(spark, odd_dir):
    import numpy as np
    table = FE.modelling_table(spark, odd_dir)
    pdf = table.toPandas()
    got = {(r.feature, r.bin): r for r in SC.weight_of_evidence_from(table).collect()}
    for feat in ["flight_duration", "tavg_dep", "airline"]:
        sub = pdf[[feat, "label"]].dropna()
        if feat == "airline":
            cats = sorted(sub[feat].unique())
            idx = sub[feat].map({c: i for i, c in enumerate(cats)})
            k = len(cats)
        else:
            edges = sorted(set(np.quantile(sub[feat].astype(float), np.linspace(0, 1, 11))))
            idx = sum((sub[feat].astype(float) > e).astype(int) for e in edges[1:-1])
            k = len(edges) - 1
        good = np.bincount(idx[sub.label == 0], minlength=k)
        bad = np.bincount(idx[sub.label == 1], minlength=k)
        g = (good + 1) / (good.sum() + k)
        b = (bad + 1) / (bad.sum() + k)
        for i in range(k):
            r = got[(feat, i)]
            assert (r.good, r.bad) == (good[i], bad[i])
            assert r.woe == pytest.approx(np.log(g[i] / b[i]))


def test_spearman_matches_pandas(spark, odd_dir):
    table = FE.modelling_table(spark, odd_dir)
    pdf = table.select(*SC.SPEARMAN_COLUMNS).toPandas().astype(float)
    expected = pdf.corr(method="spearman")
    rows = SC.spearman_matrix_from(table).collect()
    joined = SC.spearman_matrix_from(table, lookup_bytes=0).collect()
    assert [r.rho for r in joined] == [r.rho if r.rho is None else pytest.approx(r.rho, abs=1e-9) for r in rows]
    assert len(rows) == len(SC.SPEARMAN_COLUMNS) * (len(SC.SPEARMAN_COLUMNS) + 1) // 2
    for r in rows:
        e = expected.loc[r.col_a, r.col_b]
        if math.isnan(e):
            assert r.rho is None
        else:
            assert r.rho == pytest.approx(e, abs=1e-9), (r.col_a, r.col_b)


def test_spearman_without_complete_rows(spark):
    df = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, 1.0), (None, 3.0, 1.0)], "a double, b double, c double")
    assert [r.rho for r in SC.spearman_matrix_from(df, ["a", "b", "c"]).collect()] == [1.0, None, None, None, None, None]
    assert all(r.rho is None for r in SC.spearman_matrix_from(df.limit(0), ["a", "b"]).collect())
