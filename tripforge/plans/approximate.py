"""Approximate and sampled reports: distinct counts, quantiles, heavy hitters, audit samples.

Sketch aggregates (HyperLogLog++ and Greenwald-Khanna quantile summaries)
merge partial sketches from every task, so a zone holding a large share of
the trips costs one sketch per task, never one task holding the zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, month_start, pickup_date
from tripforge.plans.reports import unified_trips
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS

# Relative standard deviation of the distinct-count sketch: well inside a 5% bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000
# Routes listed per month.
TOP_ROUTES = 20
# Share of clean trips drawn for the audit sample, and the default seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250101


def approx_distinct_bases_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day: exact clean fhv trips and estimated distinct dispatching bases."""
    trips = clean_trips(spark, root, "fhv").where(F.col("pickup_datetime").isNotNull())
    return trips.groupBy(pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dispatching_base_num", DISTINCT_RSD).cast("double").alias("approx_bases"),
    )


def approx_fare_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile yellow fare per pickup zone."""
    trips = clean_trips(spark, root, "yellow").where(
        F.col("PULocationID").isNotNull() & F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("PULocationID", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def fhvhv_wait_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile rider wait, request to pickup, per platform and zone."""
    trips = clean_trips(spark, root, "fhvhv").where(F.col("request_datetime").isNotNull())
    wait = elapsed_seconds("request_datetime", "pickup_datetime")
    q = F.percentile_approx(wait, [0.5, 0.9], QUANTILE_ACCURACY)
    out = trips.groupBy("hvfhs_license_num", "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("hvfhs_license_num", "PULocationID", "trips",
                      F.col("_q")[0].cast("double").alias("p50_wait_s"),
                      F.col("_q")[1].cast("double").alias("p90_wait_s"))


def heavy_hitter_routes(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest zone-to-zone routes of each month across all feeds.

    Routes are bounded by the zone code set (a few hundred squared per month),
    so the counts are exact: a partial-aggregated ``groupBy`` ships at most one
    row per route and task, and the per-month ranking runs on that small
    aggregate.  Exact counts meet any approximation bound.
    """
    trips = unified_trips(spark, root).where(
        F.col("pickup").isNotNull() & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    routes = trips.groupBy(month_start("pickup").alias("pickup_month"), "pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("pickup_month").orderBy(F.col("trips").desc(), "pickup_zone", "dropoff_zone")
    top = routes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= TOP_ROUTES)
    return top.select("pickup_month", "pickup_zone", "dropoff_zone", F.col("trips").cast("double").alias("est_trips"))


def bernoulli_pick(id_col: str, fraction: float, seed: int):
    """Deterministic independent draw per row from a hash of its id and the seed.

    Unlike ``rand()``, the choice does not depend on partitioning or task
    order, so a rerun with the same seed draws the same rows.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def sampled_trip_audit(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """A one-percent random sample of clean yellow trips, stratified by month and label.

    Every trip is drawn independently with the same probability, which is a
    proportional sample of every stratum.
    """
    feed = FEEDS["yellow"]
    trips = clean_trips(spark, root, "yellow")
    picked = trips.where(bernoulli_pick(feed.id_column, fraction, seed))
    return picked.select(*feed.key, month_start(feed.pickup).alias("pickup_month"), "row_quality_flag")
