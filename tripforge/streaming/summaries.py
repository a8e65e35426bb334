"""Summaries maintained continuously from the trip streams.

Each micro-batch is cleaned with the silver rules and upserted into a clean
state table (so a re-delivered trip replaces its earlier delivery instead of
counting twice); then only the groups the batch touched are recomputed from
that state table and upserted into the summary.  No event-time watermark is
needed: a trip arriving months late just touches an old group.  Progress is
in the stream checkpoint and state in the Parquet tables, so a restart
resumes where it stopped, and a replayed batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import hour_start, month_start, surrogate_key
from tripforge.operators.cleaning import clean
from tripforge.operators.merge import semi_join_null_safe, upsert
from tripforge.plans.gold import SUMMARY_SCHEMA, read_summary, refresh_daily
from tripforge.plans.silver import PARTITION, with_partition
from tripforge.sources.feeds import FEEDS, Feed
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, table_path
from tripforge.streaming.ingest import new_files, start_drain

WINDOW_COLUMNS = ("window_start", "hvfhs_license_num", "PULocationID", "trips", "fare_total")


def apply_clean_batch(spark: SparkSession, feed: Feed, batch: DataFrame, silver_path: str) -> DataFrame:
    """Clean one batch and upsert it into the clean state table; returns the cleaned rows."""
    cleaned = with_partition(feed, clean(feed, batch)).cache()
    upsert(spark, silver_path, cleaned, feed.id_column, PARTITION, feed.output)
    return cleaned


def stream_daily_summary(spark: SparkSession, source_dir: str, file_glob: str | None, run_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the yellow daily summary from a stream of yellow trip files."""
    feed = FEEDS["yellow"]
    silver_path = layer_path(run_dir, "silver", feed.table)
    summary_path = layer_path(run_dir, "gold", "fact_yellow_daily")

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = apply_clean_batch(spark, feed, batch, silver_path)
        # A load may span batches, and a batch may be replayed, so the batch itself says what it touches.
        refresh_daily(spark, silver_path, summary_path, arrived=cleaned)
        cleaned.unpersist()

    files = new_files(spark, source_dir, file_glob, max_files_per_trigger)
    start_drain(spark, feed, files, process, layer_path(run_dir, "_checkpoints", "yellow_daily_summary")).awaitTermination()
    out = read_summary(spark, summary_path)
    return out if out is not None else spark.createDataFrame([], SUMMARY_SCHEMA)


def hourly_windows(trips: DataFrame) -> DataFrame:
    """Clean fhvhv trips per one-hour pickup window, platform and pickup zone."""
    return trips.groupBy(
        hour_start("pickup_datetime").alias("window_start"), "hvfhs_license_num", "PULocationID",
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("base_passenger_fare").alias("fare_total"))


def refresh_windows(spark: SparkSession, silver_path: str, windows_path: str, cleaned: DataFrame) -> int:
    """Recompute the windows touched by ``cleaned`` from all current clean rows."""
    groups = cleaned.select(hour_start("pickup_datetime").alias("window_start"), "hvfhs_license_num",
                            "PULocationID", PARTITION).distinct()
    months = [r[0] for r in groups.select(PARTITION).distinct().collect()]
    if not months:
        return 0
    silver = spark.read.parquet(silver_path).where(F.col(PARTITION).isin(months))
    candidates = silver.withColumn("window_start", hour_start("pickup_datetime"))
    affected = semi_join_null_safe(candidates, groups, ["window_start", "hvfhs_license_num", "PULocationID"])
    recomputed = hourly_windows(affected).withColumns({
        "window_key": surrogate_key("window_start", "hvfhs_license_num", "PULocationID"),
        PARTITION: month_start("window_start"),
    })
    return upsert(spark, windows_path, recomputed, "window_key", PARTITION, ("window_key",) + WINDOW_COLUMNS)


def stream_hourly_windows(spark: SparkSession, source_dir: str, file_glob: str | None, run_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-hour fhvhv trip windows from a stream of fhvhv trip files."""
    feed = FEEDS["fhvhv"]
    silver_path = layer_path(run_dir, "silver", feed.table)
    windows_path = layer_path(run_dir, "gold", "fhvhv_hourly_windows")

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = apply_clean_batch(spark, feed, batch, silver_path)
        refresh_windows(spark, silver_path, windows_path, cleaned)
        cleaned.unpersist()

    files = new_files(spark, source_dir, file_glob, max_files_per_trigger)
    start_drain(spark, feed, files, process, layer_path(run_dir, "_checkpoints", "fhvhv_hourly_windows")).awaitTermination()
    table = read_if_exists(spark, windows_path)
    if table is None:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, hvfhs_license_num string, PULocationID int, "
                "trips bigint, fare_total double")
    return table.select(*WINDOW_COLUMNS)


def stream_yellow_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yellow daily summary maintained from the bronze stream, late trips included."""
    return stream_daily_summary(spark, table_path(root, "yellow_trips"), None,
                                new_run_dir(spark, "stream_yellow_daily_summary"))


def stream_fhvhv_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Clean fhvhv trips in one-hour pickup windows, maintained from the stream."""
    return stream_hourly_windows(spark, table_path(root, "fhvhv_trips"), None,
                                 new_run_dir(spark, "stream_fhvhv_hourly_windows"))
