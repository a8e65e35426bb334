"""Stream summaries equal their batch definitions whatever the batch boundaries, and restart safely."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import DuckResult, assert_close_by_key
from tripforge.plans import gold, silver
from tripforge.sources.tables import read_table
from tripforge.streaming.summaries import hourly_windows, stream_daily_summary, stream_hourly_windows

KEY = ["pickup_date", "pickup_location_id", "vendor_id"]


def _land_by_stamp(spark, table, landing, stamps):
    _land_by_stamp_from(spark, table, landing, stamps, start=0)


def _land_by_stamp_from(spark, table, landing, stamps, start):
    """Write the rows of each group of load stamps as one file, oldest first."""
    for i, group in enumerate(stamps, start=start):
        staging = tempfile.mkdtemp(prefix="staging-")
        table.where(F.col("ingestion_at").isin(group)).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.rename(os.path.join(staging, part), os.path.join(landing, f"trips_{i:03d}.parquet"))


def test_stream_summary_any_batches_and_restart(spark, sf0001):
    raw = read_table(spark, sf0001, "yellow_trips")
    stamps = [r[0] for r in raw.select("ingestion_at").distinct().orderBy("ingestion_at").collect()]
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-")
    # First delivery: the first half of the loads in uneven files.
    half = len(stamps) // 2
    _land_by_stamp(spark, raw, landing, [stamps[:1], stamps[1:half]])
    stream_daily_summary(spark, landing, "trips_*.parquet", run_dir, max_files_per_trigger=1)
    # Restart after a stop: the rest arrives, one file per load.
    _land_by_stamp_from(spark, raw, landing, [[s] for s in stamps[half:]], start=2)
    result = stream_daily_summary(spark, landing, "trips_*.parquet", run_dir, max_files_per_trigger=2)
    full = gold.daily_summary(silver.clean_trips(spark, sf0001, "yellow"))
    expected = DuckResult(full.columns, full.collect())
    assert_close_by_key(result, expected, KEY, [c for c in full.columns if c not in KEY], abs_tol=1e-9)


def test_stream_hourly_windows_equal_batch(spark, sf0001):
    raw = read_table(spark, sf0001, "fhvhv_trips")
    stamps = [r[0] for r in raw.select("ingestion_at").distinct().orderBy("ingestion_at").collect()]
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_by_stamp(spark, raw, landing, [[s] for s in stamps])
    result = stream_hourly_windows(spark, landing, "trips_*.parquet", tempfile.mkdtemp(prefix="stream-"),
                                   max_files_per_trigger=3)
    full = hourly_windows(silver.clean_trips(spark, sf0001, "fhvhv"))
    expected = DuckResult(full.columns, full.collect())
    key = ["window_start", "hvfhs_license_num", "PULocationID"]
    assert_close_by_key(result, expected, key, ["trips", "fare_total"], abs_tol=1e-6)
