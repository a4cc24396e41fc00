import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from runway.operators.cleaning import (apart_from_copies, coerce_time_columns, distinct_rows, drop_columns,
                                       split_by_type)
from runway.operators.joins import merge_frames
from runway.operators.ordering import expand_counts, row_positions


def test_merge_frames_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, w int")
    out = merge_frames(left, right, on="k", how="inner", suffix="_r")
    assert sorted(out.columns) == ["k", "k_r", "v", "w_r"]
    assert sorted((r.v, r.w_r) for r in out.collect()) == [(1, 10), (2, 20)]
    with pytest.raises(KeyError):
        merge_frames(left, right, on="k", right_drop=["missing"])
    with pytest.raises(ValueError):
        merge_frames(left, right, on="k", how="cross")


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(KeyError):
        drop_columns(df, ["c"])
    assert split_by_type(df) == (["a"], ["b"])


def test_coerce_time_columns(spark):
    df = spark.createDataFrame([("2023-01-05", "2023-01-05 10:00:00", "Morning"), ("x", "x", "Night")],
                               "FlightDate string, time string, DepTime_label string")
    out = coerce_time_columns(df).collect()
    assert out[0].FlightDate == dt.datetime(2023, 1, 5) and out[0].time == dt.datetime(2023, 1, 5, 10)
    assert out[1].FlightDate is None and out[1].time is None
    assert out[1].DepTime_label == "Night"


def test_row_positions_with_ties_and_groups(spark):
    df = spark.createDataFrame([("g", i % 7) for i in range(200)] + [("h", i) for i in range(50)], "g string, v int")
    rows = row_positions(df, [F.col("v").asc()], "pos", ["g"]).collect()
    for g, n in (("g", 200), ("h", 50)):
        assert sorted(r.pos for r in rows if r.g == g) == list(range(1, n + 1))


def test_expand_counts_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 23)], "k string, n long")
    out = expand_counts(df, "n", chunk=4)
    got = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 5, "c": 23}


def test_ingest_csv_folder_only_reads_csv_files(spark):
    from runway.plans.loads import ingest_csv_folder
    from runway.sources.store import Warehouse
    folder = tempfile.mkdtemp(prefix="csvs-")
    # Made-up export files: one proper CSV, one with an upper-case extension, one text file.
    for name in ("a.csv", "b.CSV", "c.txt"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write('id,name\n1,"x ""q"", y"\n2,\n')
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), prefix="csvfolder_")
    status = ingest_csv_folder(spark, folder, wh).collect()
    assert [(r.table_name, r.row_count, r.status) for r in status] == [("a", 2, "ok")]
    rows = sorted(tuple(r) for r in wh.read("bronze", "a").collect())
    assert rows == [("1", 'x "q", y'), ("2", None)]
    assert wh.list_tables("bronze") == ["a"]


@pytest.mark.parametrize("most", [100, 0])
def test_distinct_rows_shuffles_only_possible_copies(spark, most):
    rows = [(i, float(i), "x") for i in range(50)] + [(1, 1.0, "x"), (None, -0.0, None), (None, 0.0, None), (7, -0.0, "y")]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    out = distinct_rows(df, most)
    assert sorted(map(str, out.collect())) == sorted(map(str, df.dropDuplicates().collect()))
    single, others = apart_from_copies(df, df.columns, most)
    assert (single.count(), others.count()) == ((50, 4) if most else (0, 54))
