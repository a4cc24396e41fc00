import pytest
from comparing import assert_same_rows, duckdb_rows

from runway.plans import features as FE

CASES = [
    ("modelling_table_build", FE.MODELLING_TABLE_SQL),
    ("split_ordered", FE.SPLIT_ORDERED_SQL),
    ("split_class_counts", FE.SPLIT_CLASS_COUNTS_SQL),
    ("class_weights", FE.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_feature_table_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(FE, name)(spark, d), d, sql)


def test_split_ordered_example(spark):
    # Ten rows, unstratified, test 0.2 and dev 0.2: train 1-6, dev 7-8, test 9-10.
    df = spark.createDataFrame([(i, 0) for i in range(1, 11)], "v int, label int")
    out = FE.split_by_position(df, [__import__("pyspark.sql.functions", fromlist=["col"]).col("v").asc()],
                               0.2, 0.2, stratify=False)
    got = {r.v: r.split for r in out.collect()}
    assert [got[i] for i in range(1, 11)] == ["train"] * 6 + ["dev"] * 2 + ["test"] * 2


def test_split_keeps_copies_and_cuts_inside_a_group(spark):
    # Seven identical rows and three others in one class: the cut falls inside the copies.
    rows = [(1, 0)] * 7 + [(2, 0), (3, 0), (4, 0)]
    df = spark.createDataFrame(rows, "v int, label int")
    from pyspark.sql import functions as F
    out = FE.split_by_position(df, [F.col("v").asc()], 0.2, 0.2, stratify=True)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 6, "dev": 2, "test": 2}
    assert out.count() == 10


def test_split_stratified_properties(spark, small_dir):
    table = FE.modelling_table(spark, small_dir)
    a = FE.split_stratified_from(table, 0.2, seed=7)
    b = FE.split_stratified_from(table.repartition(5), 0.2, seed=7)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(a) == key(b)
    per = {(r.label): r["count"] for r in table.groupBy("label").count().collect()}
    test = {(r.label): r["count"] for r in a.filter("split = 'test'").groupBy("label").count().collect()}
    import math
    assert all(test[k] == math.ceil(0.2 * n) for k, n in per.items())
    assert sorted(tuple(r)[1:] for r in a.collect()) == sorted(tuple(r) for r in table.collect())
    c = FE.split_stratified_from(table, 0.2, seed=8)
    assert key(c) != key(a)


def test_split_orders_only_the_days_a_cut_runs_through(spark, monkeypatch):
    # 1003 different rows spread over the days of a year: each of the two cuts runs through one day at most.
    from pyspark.sql import functions as F

    table = spark.range(1003).select((F.col("id") / 10 % 12).cast("int").alias("month"), (F.col("id") % 28).cast("int").alias("day"),
                                     F.col("id").alias("v"), F.lit(1).alias("label"))
    ordered, totals = [], FE.running_totals

    def counting(df, *args, **kwargs):
        ordered.append(df.count())
        return totals(df, *args, **kwargs)

    monkeypatch.setattr(FE, "running_totals", counting)
    got = [(r.month, r.day, r.v, r.split) for r in FE.split_ordered_from(table).collect()]
    assert sum(ordered) < 50
    names = [name for *_, name in sorted(got)]
    assert names == ["train"] * 601 + ["dev"] * 201 + ["test"] * 201
