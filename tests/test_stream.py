"""The airport/day stream over small exports that the tests write."""

import os

from pyspark.sql import functions as F

from runway.sources import tables as T
from runway.streaming.airport_daily import airport_daily_delay, run_airport_daily_delay


def batches(state):
    return len([f for f in os.listdir(f"{state}/_stream_checkpoint/commits") if f.isdigit()])


def test_an_export_of_many_files_is_one_batch(spark, small_dir, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    flights = T.flight_records(spark, small_dir).limit(400).repartition(5)
    flights.write.parquet(f"{landing}/first")
    first = sorted(map(tuple, run_airport_daily_delay(spark, landing, state).collect()), key=str)
    assert first and batches(state) == 1
    # The same rows delivered again change nothing.
    flights.write.parquet(f"{landing}/second")
    assert sorted(map(tuple, run_airport_daily_delay(spark, landing, state).collect()), key=str) == first
    assert batches(state) == 2


def test_no_valid_date_gives_an_empty_result(spark, small_dir, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    T.flight_records(spark, small_dir).limit(5).withColumn("flight_date", F.lit("not a date")).write.parquet(landing)
    assert run_airport_daily_delay(spark, landing, state).count() == 0
    assert "avg_dep_delay" in airport_daily_delay(spark, state).columns
