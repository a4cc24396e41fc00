import pytest
from comparing import assert_same_rows

from runway.plans import evaluation as EV

CASES = [
    ("binary_metrics", EV.BINARY_METRICS_SQL),
    ("confusion_matrix", EV.CONFUSION_MATRIX_SQL),
    ("classification_report", EV.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", EV.ROC_CURVE_SQL),
    ("roc_auc", EV.ROC_AUC_SQL),
    ("pr_curve", EV.PR_CURVE_SQL),
    ("average_precision", EV.AVERAGE_PRECISION_SQL),
    ("brier_score", EV.BRIER_SCORE_SQL),
    ("log_loss", EV.LOG_LOSS_SQL),
    ("best_f1_threshold", EV.BEST_F1_THRESHOLD_SQL),
    ("evaluation_summary", EV.EVALUATION_SUMMARY_SQL),
    ("model_leaderboard", EV.MODEL_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_evaluation_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(EV, name)(spark, d), d, sql, digits=9)


def _scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, split string, label int, prediction int, probability double")


def test_auc_and_average_precision_small_example(spark):
    # Labels 0, 0, 1, 1 with scores 0.1, 0.4, 0.35, 0.8: ROC-AUC 0.75, average precision 5/6.
    s = _scores(spark, [("m", "test", 0, 0, 0.1), ("m", "test", 0, 0, 0.4),
                        ("m", "test", 1, 0, 0.35), ("m", "test", 1, 1, 0.8)])
    assert EV.roc_auc_from(s).first().roc_auc == pytest.approx(0.75)
    assert EV.average_precision_from(s).first().average_precision == pytest.approx(5 / 6)


def test_no_positive_prediction_gives_zero_metrics(spark):
    s = _scores(spark, [("m", "dev", 1, 0, 0.2), ("m", "dev", 0, 0, 0.1)])
    r = EV.binary_metrics_from(s).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert r.accuracy == 0.5


def test_single_class_group_gives_null_auc(spark):
    s = _scores(spark, [("m", "dev", 1, 1, 0.9), ("m", "dev", 1, 0, 0.3)])
    assert EV.roc_auc_from(s).first().roc_auc is None
    rows = EV.roc_curve_from(s).collect()
    assert all(r.fpr is None and r.tpr is None for r in rows)


def test_threshold_grid_is_exact(spark):
    # A score equal to a grid value counts as positive at that cut-off.
    s = _scores(spark, [("m", "t", 1, 1, 0.29), ("m", "t", 0, 0, 0.28)])
    rows = {round(r.threshold, 2): r for r in EV.best_f1_threshold_from(s).collect()}
    assert len(rows) == 90
    assert rows[0.29].precision == 1.0 and rows[0.29].recall == 1.0
    assert rows[0.30].recall == 0.0
    assert sum(r.is_best for r in rows.values()) == 1
