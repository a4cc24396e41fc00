"""Fitted numbers on small tables where rounding or an absent class once gave wrong results."""

import math

import numpy as np

from runway.ml.preparation import fit_yeo_johnson
from runway.plans import evaluation, screening


def test_quantile_edges_fall_on_whole_positions(spark):
    table = spark.createDataFrame([(float(i),) for i in range(91)], "x double")
    bins = screening.bin_definitions(screening.value_counts(table, ["x"]), 10)["x"]
    assert bins == [(9.0 * i, 9.0 * (i + 1)) for i in range(10)]


def test_quantile_edges_interpolate_between_values(spark):
    values = [0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144]
    table = spark.createDataFrame([(float(v),) for v in values], "x double")
    edges = [lo for lo, _ in screening.bin_definitions(screening.value_counts(table, ["x"]), 10)["x"]]
    assert np.allclose(edges, np.quantile(values, np.arange(10) / 10))


def test_average_precision_without_positives_is_null(spark):
    rows = [("m", "test", 0, 0, 0.2), ("m", "test", 0, 1, 0.7)]
    scores = spark.createDataFrame(rows, "model_name string, split string, label int, prediction int, probability double")
    assert evaluation.average_precision_from(scores).first()["average_precision"] is None
    assert evaluation.evaluation_summary_from(scores).first()["pr_auc"] is None


def test_yeo_johnson_of_air_pressure(spark):
    x = np.round(np.random.default_rng(1).normal(1013, 9, 2000), 1)
    lam = fit_yeo_johnson(spark.createDataFrame([(float(v),) for v in x], "pres double"), ["pres"])["pres"][0]

    def likelihood(power):
        moved = np.log1p(x) - np.log1p(x).mean()
        around = moved if power == 0 else np.expm1(power * moved) / power
        return -len(x) / 2 * (math.log(around.var()) + 2 * power * np.log1p(x).mean()) + (power - 1) * np.log1p(x).sum()

    grid = np.linspace(-5, 5, 100_001)
    assert abs(lam - grid[np.argmax([likelihood(p) for p in grid])]) < 2e-4
