"""Evaluation of delay classifiers from exported scores (label, prediction, probability).

Everything is grouped by (model_name, split). Count-based metrics are one aggregate. Curve
metrics first collapse rows to one per distinct score (positives and negatives per score, combined
map-side), then take running sums in descending score order with ``running_totals``: range
buckets over (model, split, score), so one model's billions of scores are spread over many tasks
instead of one window partition per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.operators.ordering import row_positions, running_totals
from runway.sources import tables as T

GROUP = ["model_name", "split"]
EPS = 1e-16
# Cut-off grid of the threshold sweep: k / 100 for k = 5 .. 94.
SWEEP_FIRST, SWEEP_LAST = 5, 94


def _safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(scores: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """TP, FP, FN, TN and n per group, from label and prediction."""
    y, p = F.col("label"), F.col("prediction")
    return scores.groupBy(*group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"), F.count_if((y != 1) & (p != 1)).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def _metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    return {
        "accuracy": _safe_div(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": _safe_div(2 * precision * recall, precision + recall),
    }


def binary_metrics_from(scores: DataFrame) -> DataFrame:
    c = confusion_counts(scores)
    m = _metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(*GROUP, *[v.alias(k) for k, v in m.items()])


def confusion_matrix_from(scores: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells per group, zero counts included."""
    c = confusion_counts(scores)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("row_count"))
                      for a, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return (c.select(*GROUP, F.explode(cells).alias("_c"))
            .select(*GROUP, "_c.actual", "_c.predicted", F.col("_c.row_count").cast("long").alias("row_count")))


def classification_report_from(scores: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    c = confusion_counts(scores)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    one = _metric_columns(tp, fp, fn, tn)
    zero = _metric_columns(tn, fn, fp, tp)
    s1, s0 = tp + fn, tn + fp

    def row(name: str, precision, recall, f1, support) -> Column:
        return F.struct(F.lit(name).alias("row_name"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", zero["precision"], zero["recall"], zero["f1"], s0),
        row("1", one["precision"], one["recall"], one["f1"], s1),
        row("accuracy", F.lit(None), F.lit(None), one["accuracy"], n),
        row("macro avg", (zero["precision"] + one["precision"]) / 2, (zero["recall"] + one["recall"]) / 2,
            (zero["f1"] + one["f1"]) / 2, n),
        row("weighted avg", _safe_div(zero["precision"] * s0 + one["precision"] * s1, n),
            _safe_div(zero["recall"] * s0 + one["recall"] * s1, n),
            _safe_div(zero["f1"] * s0 + one["f1"] * s1, n), n),
    )
    return c.select(*GROUP, F.explode(rows).alias("_r")).select(*GROUP, "_r.*")


def score_steps(scores: DataFrame) -> DataFrame:
    """One row per (group, distinct probability): positives and negatives at exactly that score,
    running sums of both at this score or above, and the group totals P and N."""
    per_score = scores.groupBy(*GROUP, F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    return (running_totals(per_score, [F.col("threshold").desc()],
                           {"tp": F.col("pos"), "fp": F.col("neg")}, GROUP, True, with_totals=True)
            .withColumnRenamed("tp_total", "p_total").withColumnRenamed("fp_total", "n_total"))


def roc_curve_from(scores: DataFrame) -> DataFrame:
    steps = score_steps(scores)
    ok = (F.col("p_total") > 0) & (F.col("n_total") > 0)
    curve = steps.select(*GROUP, "threshold",
                         F.when(ok, F.col("fp") / F.col("n_total")).alias("fpr"),
                         F.when(ok, F.col("tp") / F.col("p_total")).alias("tpr"))
    starts = (steps.select(*GROUP, "p_total", "n_total").dropDuplicates(GROUP)
              .select(*GROUP, F.lit(None).cast("double").alias("threshold"),
                      F.when((F.col("p_total") > 0) & (F.col("n_total") > 0), F.lit(0.0)).alias("fpr"),
                      F.when((F.col("p_total") > 0) & (F.col("n_total") > 0), F.lit(0.0)).alias("tpr")))
    return starts.unionByName(curve)


def roc_auc_from(scores: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    steps = score_steps(scores)
    wins = F.col("pos") * (F.col("n_total") - F.col("fp") + 0.5 * F.col("neg"))
    per_group = steps.groupBy(*GROUP).agg(F.sum(wins).alias("_w"), F.first("p_total").alias("_p"),
                                          F.first("n_total").alias("_n"))
    return per_group.select(*GROUP, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                           F.col("_w") / (F.col("_p") * F.col("_n"))).cast("double").alias("roc_auc"))


def pr_curve_from(scores: DataFrame) -> DataFrame:
    steps = score_steps(scores)
    return steps.select(*GROUP, "threshold",
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
                        F.when(F.col("p_total") > 0, F.col("tp") / F.col("p_total")).cast("double").alias("recall"))


def average_precision_from(scores: DataFrame) -> DataFrame:
    """Sum over scores of (recall gain) x precision, descending; no interpolation."""
    steps = score_steps(scores)
    gain = F.try_divide("pos", "p_total") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    per_group = steps.groupBy(*GROUP).agg(F.sum(gain).alias("_ap"), F.first("p_total").alias("_p"))
    return per_group.select(*GROUP, F.when(F.col("_p") > 0, F.col("_ap")).cast("double").alias("average_precision"))


def brier_score_from(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*GROUP).agg(
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("brier"))


def log_loss_from(scores: DataFrame, pos_weight: float = 1.0) -> DataFrame:
    y, p = F.col("label"), F.col("probability")
    term = F.lit(pos_weight) * y * F.log(p + EPS) + (1 - y) * F.log(1 - p + EPS)
    return scores.groupBy(*GROUP).agg((-F.avg(term)).alias("log_loss"))


def sweep_index(probability: Column) -> Column:
    """Largest k with k / 100 <= probability (comparisons against the exact grid values)."""
    k = F.floor(probability * 100).cast("int")
    k = F.when((k + 1) / F.lit(100.0) <= probability, k + 1).otherwise(k)
    return F.when(k / F.lit(100.0) > probability, k - 1).otherwise(k)


def best_f1_threshold_from(scores: DataFrame) -> DataFrame:
    """Precision, recall and F1 at every cut-off k/100 (k = 5..94), best F1 flagged per group.

    Each score is bucketed once by the highest cut-off it reaches, so the sweep reads the data
    once; the per-group grid then has 90 rows at most.
    """
    bucketed = scores.select(*GROUP, "label",
                             F.greatest(F.lit(SWEEP_FIRST - 1),
                                        F.least(F.lit(SWEEP_LAST), sweep_index(F.col("probability")))).alias("k"))
    counts = bucketed.groupBy(*GROUP, "k").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    grid = (counts.select(*GROUP).distinct()
            .select(*GROUP, F.explode(F.sequence(F.lit(SWEEP_FIRST - 1), F.lit(SWEEP_LAST))).alias("k")))
    filled = grid.join(counts, GROUP + ["k"], "left").fillna(0, ["pos", "neg"])
    at_or_above = Window.partitionBy(*GROUP).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*GROUP)
    sums = filled.select(*GROUP, "k", F.sum("pos").over(at_or_above).alias("tp"),
                         F.sum("neg").over(at_or_above).alias("fp"), F.sum("pos").over(whole).alias("p"))
    sweep = sums.filter(F.col("k") >= SWEEP_FIRST)
    m_precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    m_recall = _safe_div(F.col("tp"), F.col("p"))
    scored = sweep.select(*GROUP, (F.col("k") / F.lit(100.0)).alias("threshold"),
                          m_precision.alias("precision"), m_recall.alias("recall"))
    scored = scored.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                               F.col("precision") + F.col("recall")))
    best = Window.partitionBy(*GROUP).orderBy(F.desc("f1"), F.asc("threshold"))
    return scored.withColumn("is_best", F.row_number().over(best) == 1)


def evaluation_summary_from(scores: DataFrame) -> DataFrame:
    counts = confusion_counts(scores)
    m = _metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    base = counts.select(*GROUP, F.col("n").cast("long"), *[v.alias(k) for k, v in m.items()])
    steps = score_steps(scores)
    curve = steps.groupBy(*GROUP).agg(
        F.sum(F.col("pos") * (F.col("n_total") - F.col("fp") + 0.5 * F.col("neg"))).alias("_w"),
        F.sum(F.try_divide("pos", "p_total") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
        F.first("p_total").alias("_p"), F.first("n_total").alias("_n"))
    curve = curve.select(
        *GROUP,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_w") / (F.col("_p") * F.col("_n"))).cast("double").alias("roc_auc"),
        F.when(F.col("_p") > 0, F.col("_ap")).cast("double").alias("pr_auc"))
    return (base.join(curve, GROUP, "left").join(brier_score_from(scores), GROUP, "left")
            .select(*GROUP, "n", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "brier"))


def model_leaderboard_from(summary: DataFrame, split: str = "test") -> DataFrame:
    """Models on one split ranked by F1, then ROC-AUC (missing last), then name."""
    rows = summary.filter(F.col("split") == split).select("model_name", "accuracy", "f1", "roc_auc")
    ranked = row_positions(rows, [F.desc("f1"), F.desc_nulls_last("roc_auc"), F.asc("model_name")], "rank")
    return ranked.select(F.col("rank").cast("int"), "model_name", "accuracy", "f1", "roc_auc")


# ---------------------------------------------------------------- registered jobs

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.delay_scores(spark, data_dir)


def binary_metrics(spark, data_dir):
    return binary_metrics_from(_scores(spark, data_dir))


def confusion_matrix(spark, data_dir):
    return confusion_matrix_from(_scores(spark, data_dir))


def classification_report(spark, data_dir):
    return classification_report_from(_scores(spark, data_dir))


def roc_curve(spark, data_dir):
    return roc_curve_from(_scores(spark, data_dir))


def roc_auc(spark, data_dir):
    return roc_auc_from(_scores(spark, data_dir))


def pr_curve(spark, data_dir):
    return pr_curve_from(_scores(spark, data_dir))


def average_precision(spark, data_dir):
    return average_precision_from(_scores(spark, data_dir))


def brier_score(spark, data_dir):
    return brier_score_from(_scores(spark, data_dir))


def log_loss(spark, data_dir):
    return log_loss_from(_scores(spark, data_dir))


def best_f1_threshold(spark, data_dir):
    return best_f1_threshold_from(_scores(spark, data_dir))


def evaluation_summary(spark, data_dir):
    return evaluation_summary_from(_scores(spark, data_dir))


def model_leaderboard(spark, data_dir):
    return model_leaderboard_from(evaluation_summary_from(_scores(spark, data_dir)))


# ---------------------------------------------------------------- reference statements

CONFUSION_COUNTS_SQL = """
SELECT model_name, split,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
       count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn,
       count(*) AS n
FROM delay_scores GROUP BY model_name, split
"""


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END)"


BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT model_name, split, {_div('tp + tn', 'n')} AS accuracy, precision, recall,
       {_div('2 * precision * recall', 'precision + recall')} AS f1
FROM m
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT model_name, split, 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS row_count FROM c
UNION ALL SELECT model_name, split, 0, 1, CAST(fp AS BIGINT) FROM c
UNION ALL SELECT model_name, split, 1, 0, CAST(fn AS BIGINT) FROM c
UNION ALL SELECT model_name, split, 1, 1, CAST(tp AS BIGINT) FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT *, {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
             tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, {_div('2 * p1 * r1', 'p1 + r1')} AS f1, {_div('2 * p0 * r0', 'p0 + r0')} AS f0 FROM m)
SELECT model_name, split, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, split, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, split, 'accuracy', NULL, NULL, {_div('tp + tn', 'n')}, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, split, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM f
"""

SCORE_STEPS_SQL = """
SELECT *,
       sum(pos) OVER (PARTITION BY model_name, split ORDER BY threshold DESC) AS tp,
       sum(neg) OVER (PARTITION BY model_name, split ORDER BY threshold DESC) AS fp,
       sum(pos) OVER (PARTITION BY model_name, split) AS p_total,
       sum(neg) OVER (PARTITION BY model_name, split) AS n_total
FROM (SELECT model_name, split, probability AS threshold,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM delay_scores GROUP BY model_name, split, probability)
"""

ROC_CURVE_SQL = f"""
WITH s AS ({SCORE_STEPS_SQL})
SELECT model_name, split, threshold,
       CASE WHEN p_total > 0 AND n_total > 0 THEN CAST(fp AS DOUBLE) / n_total END AS fpr,
       CASE WHEN p_total > 0 AND n_total > 0 THEN CAST(tp AS DOUBLE) / p_total END AS tpr
FROM s
UNION ALL
SELECT DISTINCT model_name, split, CAST(NULL AS DOUBLE),
       CASE WHEN p_total > 0 AND n_total > 0 THEN 0.0 END, CASE WHEN p_total > 0 AND n_total > 0 THEN 0.0 END
FROM s
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORE_STEPS_SQL}),
pts AS (SELECT model_name, split, CAST(fp AS DOUBLE) / n_total AS x, CAST(tp AS DOUBLE) / p_total AS y,
               p_total, n_total FROM s WHERE p_total > 0 AND n_total > 0),
seg AS (SELECT model_name, split,
               (x - coalesce(lag(x) OVER w, 0)) * (y + coalesce(lag(y) OVER w, 0)) / 2 AS area
        FROM pts WINDOW w AS (PARTITION BY model_name, split ORDER BY x, y))
SELECT g.model_name, g.split, a.roc_auc FROM (SELECT DISTINCT model_name, split FROM delay_scores) g
LEFT JOIN (SELECT model_name, split, sum(area) AS roc_auc FROM seg GROUP BY model_name, split) a
USING (model_name, split)
"""

PR_CURVE_SQL = f"""
WITH s AS ({SCORE_STEPS_SQL})
SELECT model_name, split, threshold, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN p_total > 0 THEN CAST(tp AS DOUBLE) / p_total END AS recall
FROM s
"""

AVERAGE_PRECISION_SQL = f"""
WITH s AS ({SCORE_STEPS_SQL}),
r AS (SELECT model_name, split, p_total, CAST(tp AS DOUBLE) / p_total AS recall,
             CAST(tp AS DOUBLE) / (tp + fp) AS precision, threshold FROM s),
d AS (SELECT model_name, split, p_total,
             (recall - coalesce(lag(recall) OVER (PARTITION BY model_name, split ORDER BY threshold DESC), 0))
                 * precision AS part FROM r)
SELECT model_name, split, CASE WHEN max(p_total) > 0 THEN sum(part) END AS average_precision
FROM d GROUP BY model_name, split
"""

BRIER_SCORE_SQL = """
SELECT model_name, split, avg(power(probability - label, 2)) AS brier FROM delay_scores GROUP BY model_name, split
"""

LOG_LOSS_SQL = """
SELECT model_name, split,
       -avg(1.0 * label * ln(probability + 1e-16) + (1 - label) * ln(1 - probability + 1e-16)) AS log_loss
FROM delay_scores GROUP BY model_name, split
"""

BEST_F1_THRESHOLD_SQL = """
WITH grid AS (SELECT k, k / 100.0 AS t FROM range(5, 95) r(k)),
g AS (SELECT DISTINCT model_name, split FROM delay_scores),
c AS (SELECT g.model_name, g.split, grid.t,
             (SELECT count(*) FROM delay_scores s WHERE s.model_name = g.model_name AND s.split = g.split
                 AND s.label = 1 AND s.probability >= grid.t) AS tp,
             (SELECT count(*) FROM delay_scores s WHERE s.model_name = g.model_name AND s.split = g.split
                 AND s.label <> 1 AND s.probability >= grid.t) AS fp,
             (SELECT count(*) FROM delay_scores s WHERE s.model_name = g.model_name AND s.split = g.split
                 AND s.label = 1) AS p
      FROM g, grid),
m AS (SELECT model_name, split, t AS threshold,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
             CASE WHEN p = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / p END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT model_name, split, threshold, precision, recall, f1,
       row_number() OVER (PARTITION BY model_name, split ORDER BY f1 DESC, threshold) = 1 AS is_best
FROM f
"""

EVALUATION_SUMMARY_SQL = f"""
SELECT b.model_name, b.split, CAST(c.n AS BIGINT) AS n, b.accuracy, b.precision, b.recall, b.f1,
       a.roc_auc, p.average_precision AS pr_auc, r.brier
FROM ({BINARY_METRICS_SQL}) b
JOIN ({CONFUSION_COUNTS_SQL}) c USING (model_name, split)
JOIN ({ROC_AUC_SQL}) a USING (model_name, split)
JOIN ({AVERAGE_PRECISION_SQL}) p USING (model_name, split)
JOIN ({BRIER_SCORE_SQL}) r USING (model_name, split)
"""

MODEL_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY f1 DESC, roc_auc DESC NULLS LAST, model_name) AS INTEGER) AS rank,
       model_name, accuracy, f1, roc_auc
FROM ({EVALUATION_SUMMARY_SQL}) WHERE split = 'test'
"""
