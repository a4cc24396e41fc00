"""Fitted preparation steps of the delay model, reported as tables of their fitted values.

All steps are fitted on the training rows of the ordered split and applied unchanged to the
dev and test rows (``ml.preparation``). These jobs return what was fitted, so the numbers can be
inspected and compared between data sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runway.ml.preparation import (fit_fill_values, fit_minmax, fit_modes, fit_pca, fit_preparation,
                                   fit_standardize, fit_yeo_johnson)
from runway.plans import features as FE
from runway.plans.flights import unpivot
from runway.session import work_dir

PCA_COMPONENTS = 5


def train_rows(splits: DataFrame) -> DataFrame:
    return splits.filter(F.col(FE.SPLIT) == "train")


def ordered_splits(spark: SparkSession, data_dir: str, test_size: float = 0.2, dev_size: float = 0.2) -> DataFrame:
    """The ordered split over the stored modelling table.

    Every fitted step reads it several times. It is not stored itself: reading it again only looks up
    the part that each day belongs to, while a second copy of all rows would double the disk needed.
    """
    return FE.split_ordered_from(FE.stored_modelling_table(spark, data_dir), test_size, dev_size)


def impute_and_standardize_from(splits: DataFrame, fill: str = "mean") -> DataFrame:
    train = train_rows(splits)
    cols = FE.NUMERIC_FEATURES
    fills = fit_fill_values(train, cols, fill)
    centers, scales = fit_standardize(train, cols, fills)
    rows = [(c, fills[c], centers[c], scales[c]) for c in cols]
    return splits.sparkSession.createDataFrame(rows, "feature string, fill_value double, center double, scale double")


def minmax_scale_from(splits: DataFrame) -> DataFrame:
    lows, highs = fit_minmax(train_rows(splits), FE.NUMERIC_FEATURES)
    rows = [(c, lows[c], highs[c]) for c in FE.NUMERIC_FEATURES]
    return splits.sparkSession.createDataFrame(rows, "feature string, min double, max double")


def mode_impute_from(splits: DataFrame) -> DataFrame:
    modes = fit_modes(train_rows(splits), FE.STRING_FEATURES)
    return splits.sparkSession.createDataFrame([(c, modes[c]) for c in FE.STRING_FEATURES],
                                               "feature string, fill_value string")


def category_codes_from(splits: DataFrame, name: str = "slot") -> DataFrame:
    """Distinct non-NULL training values of each string feature, numbered in codepoint order.

    Distinct categories are bounded by each feature's domain (airlines, airports, labels), so
    numbering them in a window per feature stays small.
    """
    long = unpivot(train_rows(splits), [(c, F.col(c)) for c in FE.STRING_FEATURES], "feature", "category")
    cats = long.filter("category IS NOT NULL").distinct()
    w = Window.partitionBy("feature").orderBy("category")
    return cats.select("feature", "category", (F.row_number().over(w) - 1).cast("int").alias(name))


def yeo_johnson_from(splits: DataFrame) -> DataFrame:
    fitted = fit_yeo_johnson(train_rows(splits), FE.NUMERIC_FEATURES)
    rows = [(c, *fitted[c]) for c in FE.NUMERIC_FEATURES]
    return splits.sparkSession.createDataFrame(rows, "feature string, lambda double, mean double, std double")


def pca_components_from(splits: DataFrame, n_components: int | None = PCA_COMPONENTS) -> DataFrame:
    prep = fit_preparation(train_rows(splits), FE.NUMERIC_FEATURES, [], "standard", None)
    scaled = prep.transform(train_rows(splits))
    pca = fit_pca(scaled, [f"__num_{c}" for c in FE.NUMERIC_FEATURES], n_components)
    rows = []
    for j, (var, ratio) in enumerate(zip(pca["variances"], pca["ratios"])):
        for i, c in enumerate(FE.NUMERIC_FEATURES):
            rows.append((j + 1, c, float(pca["loadings"][i][j]), float(var), ratio))
    return splits.sparkSession.createDataFrame(
        rows, "component int, feature string, loading double, explained_variance double, explained_ratio double")


def fit_auto_preparation(splits: DataFrame):
    """The default preparation: mean fill and standard scaling, mode fill and one-hot."""
    train = train_rows(splits)
    numeric = [f.name for f in splits.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short")
               and f.name not in (FE.LABEL,)]
    strings = [f.name for f in splits.schema.fields if f.dataType.typeName() == "string" and f.name != FE.SPLIT]
    return fit_preparation(train, numeric, strings, "standard", "onehot", fill="mean")


def layout_frame(spark: SparkSession, layout) -> DataFrame:
    return spark.createDataFrame([(i, src, cat) for i, (src, cat) in enumerate(layout)],
                                 "position int, source_column string, category string")


def preprocess_auto_from(splits: DataFrame) -> DataFrame:
    return layout_frame(splits.sparkSession, fit_auto_preparation(splits).layout)


def preprocess_features_from(splits: DataFrame, numeric_type: str | None = "minmax",
                             categorical_type: str | None = "ordinal", use_pca: bool = True,
                             n_components: int | None = PCA_COMPONENTS, fill: str = "median") -> DataFrame:
    """Vector layout of a configured preparation (fitted on train)."""
    prep = fit_preparation(train_rows(splits), FE.NUMERIC_FEATURES, FE.STRING_FEATURES, numeric_type,
                           categorical_type, fill=fill, use_pca=use_pca, n_components=n_components)
    return layout_frame(splits.sparkSession, prep.layout)


def export_feature_sets(splits: DataFrame, path: str) -> DataFrame:
    """Write prepared rows (features, label) partitioned by split, then report what was stored."""
    prep = fit_auto_preparation(splits)
    prep.transform(splits).select(FE.SPLIT, "features", FE.LABEL).write.mode("overwrite") \
        .partitionBy(FE.SPLIT).parquet(path)
    from pyspark.ml.functions import vector_to_array

    back = splits.sparkSession.read.parquet(path)
    return (back.groupBy(FE.SPLIT)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(FE.LABEL) == 1).alias("positive_count"),
                 F.max(F.size(vector_to_array("features"))).cast("int").alias("width")))


# ---------------------------------------------------------------- registered jobs

def impute_and_standardize(spark, data_dir):
    return impute_and_standardize_from(ordered_splits(spark, data_dir))


def minmax_scale(spark, data_dir):
    return minmax_scale_from(ordered_splits(spark, data_dir))


def mode_impute(spark, data_dir):
    return mode_impute_from(ordered_splits(spark, data_dir))


def onehot_encode(spark, data_dir):
    return category_codes_from(ordered_splits(spark, data_dir), "slot")


def ordinal_encode(spark, data_dir):
    return category_codes_from(ordered_splits(spark, data_dir), "code")


def yeo_johnson_transform(spark, data_dir):
    return yeo_johnson_from(ordered_splits(spark, data_dir))


def pca_components(spark, data_dir):
    return pca_components_from(ordered_splits(spark, data_dir))


def preprocess_auto(spark, data_dir):
    return preprocess_auto_from(ordered_splits(spark, data_dir))


def preprocess_features(spark, data_dir):
    return preprocess_features_from(ordered_splits(spark, data_dir))


def feature_set_export(spark, data_dir):
    return export_feature_sets(ordered_splits(spark, data_dir), work_dir(spark, "feature-sets"))


# ---------------------------------------------------------------- reference statements

_NUM = FE.NUMERIC_FEATURES
_TRAIN = FE.SPLIT_ORDERED_CTES + ",\ntrain AS (SELECT * FROM split_ordered WHERE split = 'train')\n"

IMPUTE_AND_STANDARDIZE_SQL = _TRAIN + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, f AS fill_value, avg(coalesce(CAST({c} AS DOUBLE), f)) AS center, "
    f"stddev_pop(coalesce(CAST({c} AS DOUBLE), f)) AS scale "
    f"FROM train, (SELECT avg(CAST({c} AS DOUBLE)) AS f FROM train) GROUP BY f" for c in _NUM)

MINMAX_SCALE_SQL = _TRAIN + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM train" for c in _NUM)

MODE_IMPUTE_SQL = _TRAIN + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (SELECT {c} FROM train WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS fill_value" for c in FE.STRING_FEATURES)


def _codes_sql(name: str) -> str:
    cats = " UNION ".join(f"SELECT '{c}' AS feature, {c} AS category FROM train WHERE {c} IS NOT NULL"
                          for c in FE.STRING_FEATURES)
    return (_TRAIN + f"SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 "
            f"AS INTEGER) AS {name} FROM ({cats})")


ONEHOT_ENCODE_SQL = _codes_sql("slot")
ORDINAL_ENCODE_SQL = _codes_sql("code")

PREPROCESS_AUTO_SQL = _TRAIN + f"""
SELECT CAST(row_number() OVER (ORDER BY grp, sub, category) - 1 AS INTEGER) AS position, source_column, category FROM (
    {" UNION ALL ".join(f"SELECT 0 AS grp, {i} AS sub, '{c}' AS source_column, CAST(NULL AS VARCHAR) AS category"
                        for i, c in enumerate(_NUM))}
    UNION ALL
    {" UNION ALL ".join(f"SELECT DISTINCT 1, {i}, '{c}', {c} FROM train WHERE {c} IS NOT NULL"
                        for i, c in enumerate(FE.STRING_FEATURES))}
)
"""
