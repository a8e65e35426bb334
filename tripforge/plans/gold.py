"""Gold tables: the daily yellow summary, atomic trip facts and static dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, month_start, pickup_date, surrogate_key
from tripforge.operators.merge import FEW, count_by, high_watermark, newer_than, partition_filter, semi_join_null_safe, upsert
from tripforge.plans.silver import (
    PARTITION,
    clean_trips,
    incremental_run,
    load_stamps,
    read_silver,
    with_partition,
)
from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.lookups import LOOKUPS, load_lookup
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, read_table, write_table

SUMMARY_COLUMNS = (
    "daily_zone_vendor_key", "pickup_date", "pickup_location_id", "vendor_id", "total_trips",
    "total_passengers", "total_trip_distance", "total_fare_amount", "total_tip_amount",
    "total_revenue", "avg_fare_per_trip", "avg_trip_distance", "max_ingestion_at",
)
SUMMARY_GROUP = ("pickup_date", "pickup_location_id", "vendor_id")
SUMMARY_SCHEMA = (
    "daily_zone_vendor_key string, pickup_date date, pickup_location_id int, vendor_id int, "
    "total_trips bigint, total_passengers bigint, total_trip_distance double, "
    "total_fare_amount double, total_tip_amount double, total_revenue double, "
    "avg_fare_per_trip double, avg_trip_distance double, max_ingestion_at timestamp"
)


def daily_summary(yellow: DataFrame) -> DataFrame:
    """Trips, passengers, distance, fares, tips and revenue per day, pickup zone and vendor.

    A hash aggregate: each task pre-aggregates its rows, so a hot pickup zone
    costs one partial row per task in the shuffle.
    """
    grouped = yellow.groupBy(
        pickup_date("tpep_pickup_datetime").alias("pickup_date"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("VendorID").alias("vendor_id"),
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
        F.round(F.sum("trip_distance"), 2).alias("total_trip_distance"),
        F.round(F.sum("fare_amount"), 2).alias("total_fare_amount"),
        F.round(F.sum("tip_amount"), 2).alias("total_tip_amount"),
        F.round(F.sum("total_amount"), 2).alias("total_revenue"),
        F.round(F.avg("fare_amount"), 2).alias("avg_fare_per_trip"),
        F.round(F.avg("trip_distance"), 2).alias("avg_trip_distance"),
        F.max(INGESTION_AT).alias("max_ingestion_at"),
    )
    keyed = grouped.withColumn("daily_zone_vendor_key", surrogate_key(*SUMMARY_GROUP))
    return keyed.select(*SUMMARY_COLUMNS)


def read_summary(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_if_exists(spark, path)
    return None if table is None else table.select(*SUMMARY_COLUMNS)


def refresh_daily(spark: SparkSession, silver_path: str, summary_path: str, arrived: DataFrame | None = None) -> int:
    """Bring the summary up to date for the groups that received new clean trips.

    Touched groups are recomputed from all current silver rows, never from
    the new rows alone, so a late or re-delivered trip cannot replace or
    double its group's totals.  ``arrived`` names the new clean trips; without
    it they are those stamped after the summary's watermark, which needs every
    load to be complete before the summary follows.  Returns the number of
    partitions rewritten.
    """
    yellow = FEEDS["yellow"]
    silver = read_silver(spark, yellow, silver_path)
    if silver is None:
        return 0
    fresh = arrived
    if fresh is None:
        watermark = high_watermark(read_summary(spark, summary_path), "max_ingestion_at")
        fresh = newer_than(spark.read.parquet(silver_path), watermark, INGESTION_AT)
    # The touched groups are used twice (months to prune, then the semi join).
    groups = fresh.select(
        pickup_date("tpep_pickup_datetime").alias("_day"),
        F.col("PULocationID").alias("_zone"),
        F.col("VendorID").alias("_vendor"),
        F.col(PARTITION),
    ).distinct().persist()
    try:
        return _recompute_groups(spark, silver_path, summary_path, groups)
    finally:
        groups.unpersist()


def _recompute_groups(spark: SparkSession, silver_path: str, summary_path: str, groups: DataFrame) -> int:
    # Calendar months touched: a short list, used to prune the silver scan.
    months = count_by(groups, PARTITION)
    if not months:
        return 0
    candidates = spark.read.parquet(silver_path).where(partition_filter(PARTITION, list(months))).withColumns({
        "_day": pickup_date("tpep_pickup_datetime"),
        "_zone": F.col("PULocationID"),
        "_vendor": F.col("VendorID"),
    })
    # Groups are bounded by days, zones and vendors: sending them to the trips spares a shuffle of whole months.
    sent = F.broadcast(groups) if sum(months.values()) <= FEW else groups
    affected = semi_join_null_safe(candidates, sent, ["_day", "_zone", "_vendor"])
    recomputed = daily_summary(affected).withColumn(PARTITION, month_start("pickup_date")).persist()
    try:
        return upsert(spark, summary_path, recomputed, "daily_zone_vendor_key", PARTITION, SUMMARY_COLUMNS)
    finally:
        recomputed.unpersist()


def copy_to_fact(spark: SparkSession, feed: Feed, silver_path: str, fact_path: str) -> int:
    """Copy silver rows stamped after the fact's own watermark and upsert them by trip id."""
    silver = read_if_exists(spark, silver_path)
    if silver is None:
        return 0
    fact = read_silver(spark, feed, fact_path)
    watermark = high_watermark(fact, INGESTION_AT)
    batch = newer_than(silver, watermark, INGESTION_AT)
    return upsert(spark, fact_path, batch, feed.id_column, PARTITION, feed.output, balance=False)


def fact_trips(spark: SparkSession, root: str, name: str, run_dir: str) -> DataFrame:
    """Replay the loads through silver and the atomic fact; returns the fact."""
    feed = FEEDS[name]
    src = read_table(spark, root, feed.table)
    silver_path = layer_path(run_dir, "silver", feed.table)
    fact_path = layer_path(run_dir, "gold", f"fact_{feed.table}")
    for stamp in load_stamps(spark, src):
        incremental_run(spark, feed, src, silver_path, upto=stamp)
        copy_to_fact(spark, feed, silver_path, fact_path)
    out = read_silver(spark, feed, fact_path)
    return out if out is not None else spark.createDataFrame([], clean_trips(spark, root, name).schema)


#: Distance, fare, tips and tolls of a trip, by feed.
COMMON_MEASURES = {
    "yellow": ("trip_distance", "fare_amount", "tip_amount", "tolls_amount"),
    "green": ("trip_distance", "fare_amount", "tip_amount", "tolls_amount"),
    "fhv": None,
    "fhvhv": ("trip_miles", "base_passenger_fare", "tips", "tolls"),
}


def common_trips(trips: DataFrame, name: str) -> DataFrame:
    """Clean trips of one feed in the columns that all feeds share."""
    feed, names = FEEDS[name], COMMON_MEASURES["yellow"]
    measures = [F.col(c).alias(to) for c, to in zip(COMMON_MEASURES[name] or (), names)] or [
        F.lit(None).cast("double").alias(to) for to in names]
    return trips.select(
        F.lit(name).alias("feed"), F.col(feed.id_column).alias("trip_id"), F.col(feed.pickup).alias("pickup_datetime"),
        F.col(feed.dropoff).alias("dropoff_datetime"), F.col(feed.pickup_zone).cast("long").alias("pickup_location_id"),
        F.col(feed.dropoff_zone).cast("long").alias("dropoff_location_id"),
        elapsed_seconds(feed.pickup, feed.dropoff).alias("duration_seconds"), *measures, INGESTION_AT)


# ------------------------------------------------------------- query entry points

def fact_all_trips(spark: SparkSession, root: str) -> DataFrame:
    """One fact over the clean trips of all four feeds, written by feed and pickup month."""
    path = layer_path(new_run_dir(spark, "fact_all_trips"), "gold", "fact_all_trips")
    trips = reduce(DataFrame.unionByName, [common_trips(clean_trips(spark, root, name), name) for name in COMMON_MEASURES])
    trips.withColumn(PARTITION, month_start("pickup_datetime")).write.partitionBy("feed", PARTITION).parquet(path)
    return spark.read.parquet(path).select(*trips.columns)


def yellow_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gold daily summary of clean yellow trips, rebuilt in full."""
    path = layer_path(new_run_dir(spark, "yellow_daily_summary"), "gold", "fact_yellow_daily")
    summary = daily_summary(clean_trips(spark, root, "yellow"))
    write_table(summary.withColumn(PARTITION, month_start("pickup_date")), path, partition_by=PARTITION)
    return read_summary(spark, path)


def yellow_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary kept current load by load, recomputing only touched groups."""
    feed = FEEDS["yellow"]
    run_dir = new_run_dir(spark, "yellow_daily_refresh")
    src = read_table(spark, root, feed.table)
    silver_path = layer_path(run_dir, "silver", feed.table)
    summary_path = layer_path(run_dir, "gold", "fact_yellow_daily")
    for stamp in load_stamps(spark, src):
        incremental_run(spark, feed, src, silver_path, upto=stamp)
        refresh_daily(spark, silver_path, summary_path)
    out = read_summary(spark, summary_path)
    return out if out is not None else spark.createDataFrame([], SUMMARY_SCHEMA)


def fact_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Atomic yellow trip fact, an incremental copy of the clean yellow trips."""
    return fact_trips(spark, root, "yellow", new_run_dir(spark, "fact_yellow_trips"))


def fact_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Atomic green trip fact, an incremental copy of the clean green trips."""
    return fact_trips(spark, root, "green", new_run_dir(spark, "fact_green_trips"))


def fact_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Atomic for-hire trip fact, an incremental copy of the clean fhv trips."""
    return fact_trips(spark, root, "fhv", new_run_dir(spark, "fact_fhv_trips"))


def fact_fhvhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Atomic high-volume trip fact, an incremental copy of the clean fhvhv trips."""
    return fact_trips(spark, root, "fhvhv", new_run_dir(spark, "fact_fhvhv_trips"))


def publish_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    lookup = LOOKUPS[name]
    path = layer_path(new_run_dir(spark, lookup.dimension), "gold", lookup.dimension)
    write_table(load_lookup(spark, root, name), path)
    return spark.read.parquet(path).select(*lookup.schema.fieldNames())


def dim_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Payment type dimension: a typed copy of its lookup."""
    return publish_dimension(spark, root, "payment_types")


def dim_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Rate code dimension: a typed copy of its lookup."""
    return publish_dimension(spark, root, "rate_codes")


def dim_trip_type(spark: SparkSession, root: str) -> DataFrame:
    """Trip type dimension: a typed copy of its lookup."""
    return publish_dimension(spark, root, "trip_types")
