"""The whole monthly refresh as one repeatable Spark job.

Order: route the landing listing, ingest new raw files into bronze (one
stream per feed), publish the static dimensions, apply the lookup snapshots,
bring each clean table up to date from bronze (watermark + upsert), copy the
new clean rows into the atomic facts, refresh the daily summary, and run the
assertions.  Every step is incremental, so a second run over the same inputs
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.quality import pass_gate, run_checks, with_gate
from tripforge.plans.dimensions import follow_lookup
from tripforge.plans.gold import copy_to_fact, refresh_daily
from tripforge.plans.silver import incremental_run, read_silver
from tripforge.sources.feeds import FEEDS
from tripforge.sources.landing import route_files
from tripforge.sources.lookups import LOOKUPS, load_lookup
from tripforge.sources.tables import layer_path, new_run_dir, read_table, table_path, write_table
from tripforge.streaming.ingest import ingest_feeds, read_bronze

FEED_ORDER = ("yellow", "green", "fhv", "fhvhv")


def refresh(spark: SparkSession, root: str, run_dir: str, gated: bool = False) -> DataFrame:
    """Run every step against the tables under ``run_dir``; returns the assertion report.

    ``root`` holds the raw inputs: the landing listing, one Parquet dataset
    per feed and the lookup loads.  A ``gated`` refresh fails when an
    error-severity assertion does, after the report is written, so nothing
    that follows publishes these tables.
    """
    routed = route_files(read_table(spark, root, "landed_files"))
    write_table(routed, layer_path(run_dir, "raw", "routing"))

    sources = {name: (table_path(root, FEEDS[name].table), None) for name in FEED_ORDER}
    bronze_paths = ingest_feeds(spark, sources, run_dir)

    for name in ("rate_codes", "payment_types", "trip_types"):
        lookup = LOOKUPS[name]
        write_table(load_lookup(spark, root, name), layer_path(run_dir, "gold", lookup.dimension))
    for name in ("zone_loads", "vendor_loads"):
        follow_lookup(spark, root, name, run_dir)

    reports = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        bronze = read_bronze(spark, feed, bronze_paths[name])
        silver_path = layer_path(run_dir, "silver", feed.table)
        incremental_run(spark, feed, bronze, silver_path)
        copy_to_fact(spark, feed, silver_path, layer_path(run_dir, "gold", f"fact_{feed.table}"))
        if name == "yellow":
            refresh_daily(spark, silver_path, layer_path(run_dir, "gold", "fact_yellow_daily"))
        silver = read_silver(spark, feed, silver_path)
        report = run_checks(spark, silver, feed.checks).withColumn("feed", F.lit(name))
        reports.append(report)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    report_path = layer_path(run_dir, "audit", "silver_checks")
    write_table(out, report_path)
    result = with_gate(spark.read.parquet(report_path))
    if gated:
        pass_gate(result)
    return result.select("feed", "check_name", "kind", "column_name", "severity", "violations", "status", "gate")


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """One full monthly refresh into a fresh run folder; returns the assertion report."""
    return refresh(spark, root, new_run_dir(spark, "refresh_all"))
