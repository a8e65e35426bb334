"""Tables of many files, later files with new columns, loads that span batches, and other session time zones.

The rows are copies of given ones or made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, exact_cast, hour_start, surrogate_key
from tripforge.plans.gold import yellow_daily_summary
from tripforge.sources.tables import new_run_dir, read_table
from tripforge.streaming.ingest import ingest_yellow_bronze
from tripforge.streaming.summaries import stream_daily_summary


def test_ingest_of_a_table_in_many_files(spark, sf0001):
    root = new_run_dir(spark, "t_parts")
    trips = read_table(spark, sf0001, "yellow_trips")
    trips.repartition(5).write.parquet(f"{root}/yellow_trips.parquet")
    trips.limit(20).withColumn("hail_note", F.lit("whistled")).write.mode("append").parquet(f"{root}/yellow_trips.parquet")
    bronze = ingest_yellow_bronze(spark, root)
    assert bronze.count() == trips.count() + 20
    assert bronze.where(F.col("_rescued_data").contains("whistled")).count() == 20


def test_summary_of_a_load_that_spans_batches(spark, sf0001):
    root = new_run_dir(spark, "t_batches")
    stamp = F.lit("2025-07-03 00:00:00").cast("timestamp")
    read_table(spark, sf0001, "yellow_trips").withColumn("ingestion_at", stamp).repartition(3).write.parquet(f"{root}/yellow_trips.parquet")
    streamed = stream_daily_summary(spark, f"{root}/yellow_trips.parquet", None, f"{root}/run", max_files_per_trigger=1)
    full = yellow_daily_summary(spark, root)
    key = ["pickup_date", "pickup_location_id", "vendor_id"]
    counts = [c for c in full.columns if c in ("trip_count", "total_trips", "trips")]
    assert counts and streamed.count() == full.count()
    assert streamed.select(*key, *counts).exceptAll(full.select(*key, *counts)).count() == 0


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_ignores_the_session_zone(new_york):
    row = new_york.sql("select timestamp_ntz'2025-03-09 01:50:00' a, timestamp_ntz'2025-03-09 02:10:00.7' b").select(
        elapsed_seconds("a", "b").alias("up"), elapsed_seconds("b", "a").alias("down"), hour_start("b").alias("hour")).first()
    assert (row.up, row.down, row.hour) == (1200, -1200, dt.datetime(2025, 3, 9, 2))


def test_numbers_at_the_edge(spark):
    df = spark.createDataFrame([(0.0, -0.0, 2.0 ** 63, -(2.0 ** 63))], "a double, b double, c double, d double")
    row = df.select(surrogate_key("a") == surrogate_key("b"), exact_cast("c", "bigint"), exact_cast("d", "bigint")).first()
    assert tuple(row) == (True, None, -(2 ** 63))
