from collections import defaultdict

import numpy as np
import pytest

from runway.plans import calibration as C
from runway.sources import tables as T


def _rising_fit(points):
    """Least-squares rising values by the min-max formula: (probabilities, values)."""
    at = defaultdict(list)
    for p, label in points:
        at[p].append(label)
    x = sorted(at)
    total = np.concatenate([[0], np.cumsum([sum(at[p]) for p in x])])
    count = np.concatenate([[0], np.cumsum([len(at[p]) for p in x])])
    out = []
    for i in range(len(x)):
        starts, ends = np.arange(i + 1)[:, None], np.arange(i + 1, len(x) + 1)[None, :]
        out.append(((total[ends] - total[starts]) / (count[ends] - count[starts])).min(axis=1).max())
    return x, out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_calibration_equals_brute_force(spark, request, folder):
    d = request.getfixturevalue(folder)
    scores, dev = T.delay_scores(spark, d).collect(), defaultdict(list)
    for r in scores:
        if r.split == "dev":
            dev[r.model_name].append((r.probability, r.label))
    fits = {name: _rising_fit(points) for name, points in dev.items()}
    got = {r.score_id: r for r in C.calibrate_scores(spark, d).collect()}
    test = [r for r in scores if r.split == "test"]
    assert len(got) == len(test) > 0
    for r in test:
        assert got[r.score_id].calibrated == pytest.approx(np.interp(r.probability, *fits[r.model_name]), abs=1e-9)


def test_values_between_and_beyond_learned_probabilities(spark):
    rows = [("dev", "a", p, label) for p, label in [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]]
    rows += [("test", "a", p, 0) for p in (0.1, 0.3, 0.5, 0.7, 0.9)] + [("test", "b", 0.3, 1), ("other", "a", 0.3, 1)]
    scores = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "score_id bigint, split string, model_name string, probability double, label int")
    got = sorted((r.model_name, r.probability, r.calibrated) for r in C.calibrate(scores).collect())
    assert [v for name, _, v in got if name == "a"] == pytest.approx([0, 0.25, 0.5, 0.75, 1])
    assert [v for name, _, v in got if name == "b"] == [None]
