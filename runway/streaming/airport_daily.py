"""Per departure airport and flight day: flights, delayed flights and mean departure delay, kept
up to date as flight export files arrive.

A Structured Streaming file source reads new export files; all that arrived since the last trigger
make one micro-batch, however many files an export is written as. Progress lives in the stream's checkpoint, so a stopped job resumes where it left off. Each micro-batch is
handled with ``foreachBatch`` in an idempotent way, because a batch may be replayed after a
failure:

- rows with an invalid flight date are ignored; rows equal in all flight columns (the export
  they came in aside) count once, across all batches, so a re-delivered row adds nothing;
- the batch's new rows are stored under its batch id (a replay overwrites the same folder) and
  are checked only against rows of earlier batches;
- the daily aggregates of every month the batch touches are recomputed from the stored rows of
  those months and overwrite just those month partitions, so late rows update earlier days.

Stored rows are partitioned by flight month, so both the repeat check and the recomputation
read only the months a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runway.functions.dates import parse_iso_date
from runway.session import cut_lineage
from runway.sources import tables as T

MONTH = "flight_month"
BATCH = "batch_id"
DAILY_COLUMNS = "flight_date date, dep_airport string, flight_count bigint, delayed_count bigint, avg_dep_delay double"


def _layout(state_dir: str) -> dict[str, str]:
    base = state_dir.rstrip("/")
    return {"seen": f"{base}/seen_rows", "daily": f"{base}/daily", "checkpoint": f"{base}/_stream_checkpoint"}


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set(key, before)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def daily_from_rows(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(MONTH, "flight_date", "dep_airport")
            .agg(F.count(F.lit(1)).alias("flight_count"),
                 F.count_if(F.col("dep_delay_tag") == 1).alias("delayed_count"),
                 F.avg("dep_delay").alias("avg_dep_delay")))


def make_batch_handler(state_dir: str):
    paths = _layout(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select(*T.FLIGHT_COLUMNS)
                .withColumn("_day", parse_iso_date("flight_date"))
                .filter("_day IS NOT NULL")
                .dropDuplicates(T.FLIGHT_COLUMNS)
                .withColumn(MONTH, F.date_format("_day", "yyyy-MM")))
        months = [r[MONTH] for r in rows.select(MONTH).distinct().collect()]
        if not months:
            return
        if _path_exists(spark, paths["seen"]):
            earlier = spark.read.parquet(paths["seen"]).filter(F.col(MONTH).isin(*months) & (F.col(BATCH) < batch_id))
            cond = [rows[c].eqNullSafe(earlier[c]) for c in T.FLIGHT_COLUMNS] + [rows[MONTH] == earlier[MONTH]]
            rows = rows.join(earlier, cond, "left_anti")
        fresh = cut_lineage(rows.withColumn(BATCH, F.lit(batch_id)))
        _overwrite_partitions(fresh.drop("_day"), paths["seen"], [MONTH, BATCH])
        stored = (spark.read.parquet(paths["seen"]).filter(F.col(MONTH).isin(*months))
                  .filter(F.col(BATCH) <= batch_id)
                  .withColumn("flight_date", parse_iso_date("flight_date")))
        _overwrite_partitions(daily_from_rows(stored), paths["daily"], [MONTH])

    return handle


def start_airport_daily_delay(spark: SparkSession, landing_dir: str, state_dir: str,
                              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over export files under ``landing_dir``; state goes under ``state_dir``.

    ``files_per_batch`` cuts a large backlog into several batches.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(landing_dir).schema
    reader = spark.readStream.format("parquet").schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_dir)
    writer = (stream.writeStream.foreachBatch(make_batch_handler(state_dir))
              .option("checkpointLocation", _layout(state_dir)["checkpoint"]))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def airport_daily_delay(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current result: one row per (flight_date, dep_airport), none before the first valid date."""
    path = _layout(state_dir)["daily"]
    if not _path_exists(spark, path):
        return spark.createDataFrame([], DAILY_COLUMNS)
    return spark.read.parquet(path).select(
        F.col("flight_date").cast("date"), "dep_airport", F.col("flight_count").cast("long"),
        F.col("delayed_count").cast("long"), F.col("avg_dep_delay").cast("double"))


def run_airport_daily_delay(spark: SparkSession, landing_dir: str, state_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Process every export file now in ``landing_dir`` (resuming from the checkpoint), then
    return the result."""
    query = start_airport_daily_delay(spark, landing_dir, state_dir, files_per_batch, available_now=True)
    query.awaitTermination()
    return airport_daily_delay(spark, state_dir)


# The result stated in plain SQL over the flight table (DuckDB dialect).
AIRPORT_DAILY_DELAY_SQL = """
WITH r AS (
    SELECT DISTINCT flight_date, day_of_week, airline, tail_number, dep_airport, dep_city_name, dep_time_label,
           dep_delay, dep_delay_tag, dep_delay_type, arr_airport, arr_city_name, arr_delay, arr_delay_type,
           flight_duration, distance_type, delay_carrier, delay_weather, delay_nas, delay_security,
           delay_last_aircraft, manufacturer, model, aircraft_age
    FROM flight_records
    WHERE regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(flight_date AS DATE) IS NOT NULL
)
SELECT CAST(flight_date AS DATE) AS flight_date, dep_airport, CAST(count(*) AS BIGINT) AS flight_count,
       CAST(count(*) FILTER (WHERE dep_delay_tag = 1) AS BIGINT) AS delayed_count,
       avg(dep_delay) AS avg_dep_delay
FROM r GROUP BY 1, 2
"""
