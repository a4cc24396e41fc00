"""Documents that are unlike the rest of their language and source.

A text becomes a vector of shares: symbols, capitals, digits, repeated lines and words. For each
language and source, the minimum covariance determinant says what is usual: starting from medians
and quartiles, the three quarters of the documents nearest to the centre give a new mean and
covariance, until these settle. So junk cannot widen the picture it is judged by. Documents whose
Mahalanobis distance no usual document would reach are rejected.

Each step is one aggregate over all documents, whose sums are kept per band of distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from runway.llm.words import run_hashes, word_hashes
from runway.session import cut_lineage, written

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Each statistic with the spread below which differences never count.
SPREADS = {"word_length": 0.04, "symbols": 0.02, "repeated_lines": 0.1, "repeated_words": 0.1, "capitals": 0.03,
           "punctuation": 0.03, "digits": 0.02}
# Share of the documents that the estimates rest on, and the factor that makes the covariance of
# this nearest part fit all of a normal distribution with seven dimensions.
CORE, WIDEN = 0.75, 1.33
# Squared distance that one in 10,000 of such a distribution exceeds (chi-squared, 7 degrees of freedom).
CUTOFF = 29.88
STEPS = 12
# Smaller sources are judged together with the others of their language, small languages together.
LEAST_DOCUMENTS = 50
# Up to this many groups, their estimates (about 300 bytes each) are sent to every task.
SENT_GROUPS = 50_000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_TYPES = pa.struct([*[(c, pa.int64()) for c in _COUNTS], ("x", pa.list_(pa.float64()))])


def text_statistics(text: str | None) -> dict:
    """Counts of a text and its vector of statistics; a null text has no words."""
    text = text or ""
    words = word_hashes(text, keep_case=True)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    runs = run_hashes(words, 3)
    _, kind, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[kind] > 1)
    repeated = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeated[starts + k] = True
    chars = len(text) - sum(map(text.count, SPACES))
    of = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    capitals, digits = of[65:91].sum(), of[48:58].sum()
    punctuation = of[33:127].sum() - capitals - digits - of[97:123].sum()
    counts = [len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum())]
    n, dup = max(len(words), 1), counts[3] / max(len(lines), 1)
    x = [np.log(max(chars, 1) / n), *np.array([counts[2], capitals, punctuation, digits]) / max(chars, 1)]
    return dict(zip(_COUNTS, counts)) | {"x": [x[0], x[1], dup, counts[4] / n, *x[2:]]}


@F.arrow_udf(StructType([*[StructField(c, LongType()) for c in _COUNTS], StructField("x", ArrayType(DoubleType()))]))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([text_statistics(text.as_py()) for text in texts], _TYPES)


def _with_groups(rows: DataFrame) -> DataFrame:
    """Name the group that each row is judged in: its source, else its language, else all that is left."""
    names = [F.concat(F.lit(f"{k}:"), F.to_json(F.struct(*columns))) for k, columns in ((0, ["lang", "source"]), (1, ["lang"]))]
    sources = cut_lineage(rows.filter("usable").groupBy("lang", "source").agg(F.count("*").alias("n")))
    small = sources.filter(F.col("n") < LEAST_DOCUMENTS).groupBy("lang").agg(F.sum("n").alias("together"))
    languages = small.select(F.col("lang").alias("of"), "together")
    groups = sources.join(languages, sources["lang"].eqNullSafe(languages["of"]), "left").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        F.when(F.col("n") >= LEAST_DOCUMENTS, names[0]).when(F.col("together") >= LEAST_DOCUMENTS, names[1]).otherwise("2:").alias("group"))
    same = rows["lang"].eqNullSafe(groups["_lang"]) & rows["source"].eqNullSafe(groups["_source"])
    return rows.join(groups, same, "left").drop("_lang", "_source")


def _squared_distance(x: Column, center: Column, scale: Column) -> Column:
    """Squared length of ``scale`` (a lower triangle, row by row) times the difference from the centre."""
    total, at = F.lit(0.0), 0
    for i in range(len(SPREADS)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + scale[at] * (x[j] - center[j])
            at += 1
        total = total + part * part
    return total


def _estimate(group: str, center: np.ndarray, covariance: np.ndarray) -> pd.DataFrame:
    floor = np.diag(np.array(list(SPREADS.values())) ** 2)
    inverse = np.linalg.inv(np.linalg.cholesky(covariance + floor))
    return pd.DataFrame({"group": [group], "center": [center.tolist()], "scale": [inverse[np.tril_indices(len(center))].tolist()]})


_ESTIMATE = "group string, center array<double>, scale array<double>"


def _start(quartiles: pd.DataFrame) -> pd.DataFrame:
    """Median and quartile distance of each statistic, as a first estimate."""
    low, middle, high = np.array([list(q) for q in quartiles.iloc[0, 1:]]).T
    return _estimate(quartiles["group"].iloc[0], middle, np.diag(((high - low) / 1.349) ** 2))


def _concentrate(bands: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of the nearest bands that together hold the core of a group."""
    bands = bands.sort_values("band")
    counts = bands["n"].to_numpy()
    core = slice(0, int(np.searchsorted(counts.cumsum(), CORE * counts.sum())) + 1)
    sums, n, d = np.array(bands["sums"].tolist())[core].sum(axis=0), counts[core].sum(), len(SPREADS)
    center, products = sums[:d] / n, np.zeros((d, d))
    products[np.triu_indices(d)] = sums[d:] / n
    products = np.triu(products) + np.triu(products, 1).T
    return _estimate(bands["group"].iloc[0], center, WIDEN * (products - np.outer(center, center)))


def _sent_if_few(estimates: DataFrame) -> DataFrame:
    """Estimates marked for sending to every task, so that a large group's documents stay spread out."""
    return F.broadcast(estimates) if estimates.count() <= SENT_GROUPS else estimates


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Robust centre and inverse root of the covariance of ``x`` for each ``group``."""
    d = range(len(SPREADS))
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in d])
    estimates = cut_lineage(quartiles.groupBy("group").applyInPandas(_start, _ESTIMATE))
    x = F.col("x")
    terms = [x[i] for i in d] + [x[i] * x[j] for i in d for j in d if i <= j]
    for _ in range(STEPS):
        distance = _squared_distance(x, F.col("center"), F.col("scale"))
        bands = (rows.join(_sent_if_few(estimates), "group").withColumn("band", F.floor(8 * F.log2(1 + distance))).groupBy("group", "band")
                 .agg(F.count("*").alias("n"), *[F.sum(term).alias(f"s{k}") for k, term in enumerate(terms)])
                 .select("group", "band", "n", F.array(*[f"s{k}" for k in range(len(terms))]).alias("sums")))
        estimates = cut_lineage(bands.groupBy("group").applyInPandas(_concentrate, _ESTIMATE))
    return estimates


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts their characters,
    ``n_symbols`` those of ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an earlier one,
    ``n_repeat_words`` the words inside runs of three that occur twice or more in the text.
    ``base_failed`` marks texts with too few words or too many repeated ones. The others are judged by
    ``distance``, their squared Mahalanobis distance from what is usual, and ``kept`` if it is small.

    A null text has no words. A null language or source is one of its own. Repeated rows are judged
    alike. Where fewer than ``LEAST_DOCUMENTS`` are left to learn from, only the fixed rules decide.
    """
    found = documents.select("doc_id", "lang", "source", _statistics("text").alias("found")).select("doc_id", "lang", "source", "found.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = written(found.withColumn("usable", ~failed), "statistics")
    rows = written(_with_groups(rows), "statistics")
    estimates = robust_estimates(rows.filter("usable"))
    enough = rows.filter("usable").groupBy("group").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_DOCUMENTS)
    judged = rows.join(_sent_if_few(cut_lineage(estimates.join(enough, "group"))), "group", "left")
    distance = _squared_distance(F.col("x"), F.col("center"), F.col("scale"))
    return judged.withColumn("distance", distance).select(
        "doc_id", *_COUNTS, (~F.col("usable")).alias("base_failed"),
        (F.col("usable") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).alias("kept"), "distance")
