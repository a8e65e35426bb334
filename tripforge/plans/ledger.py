"""Silver runs that record what they changed, so that followers read only that.

Before a run merges its trips, it writes which of them are new to the table and
which replace a version, and which one.  After the merge it enters each pickup
month that it touched in the ledger.  The ledger also holds the watermark, so
no run needs to search the table for it.  A run that was stopped before its
entry is repeated and keeps the changes that it wrote the first time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.cleaning import clean
from tripforge.operators.merge import FEW, held_rows, newer_than, partition_filter, upsert
from tripforge.plans.gold import refresh_daily
from tripforge.plans.silver import PARTITION, load_stamps, write_arrivals
from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, read_table

LEDGER = ("feed string, run_at timestamp, pickup_month date, watermark_before timestamp, rows_read long, "
          "inserted_trips long, replaced_trips long")
REPLACED = "replaced_ingestion_at"


def recorded_run(spark: SparkSession, feed: Feed, bronze: DataFrame, run_dir: str, upto=None) -> DataFrame | None:
    """Merge the bronze rows after the ledger's watermark into the clean table; returns the run's ledger entries.

    ``upto`` leaves later rows to later runs.  A run that writes no trips makes
    no entry and returns None.
    """
    silver_path = layer_path(run_dir, "silver", feed.table)
    ledger_path = layer_path(run_dir, "audit", f"silver_runs/{feed.table}")
    ledger = read_if_exists(spark, ledger_path)
    watermark = None if ledger is None else ledger.agg(F.max("run_at")).first()[0]
    batch = newer_than(bronze, watermark, INGESTION_AT)
    if upto is not None:
        batch = batch.where(F.col(INGESTION_AT) <= F.lit(upto))
    arrived = write_arrivals(spark, feed, batch, silver_path)
    # The newest stamp that brought trips.
    run_at = arrived.agg(F.max(INGESTION_AT)).first()[0]
    if run_at is None:
        return None
    changes_path = f"{changes_root(feed, run_dir)}/_run={round(run_at.timestamp() * 1_000_000)}"
    replaced = None
    try:
        if read_if_exists(spark, changes_path) is None:
            changes = arrived.select(feed.id_column, *feed.key, INGESTION_AT, PARTITION)
            target = read_if_exists(spark, silver_path)
            if target is None:
                changes = changes.withColumn(REPLACED, F.lit(None).cast("timestamp"))
            else:
                versions = target.withColumnRenamed(INGESTION_AT, REPLACED)
                replaced = held_rows(versions, arrived, feed.id_column, PARTITION, [REPLACED]).persist()
                found = replaced.select(feed.id_column, REPLACED)
                changes = changes.join(F.broadcast(found) if replaced.count() <= FEW else found, on=feed.id_column, how="left")
            changes.drop(feed.id_column).write.parquet(changes_path)
        upsert(spark, silver_path, arrived, feed.id_column, PARTITION, feed.output, balance=False, replaced=replaced)
    finally:
        if replaced is not None:
            replaced.unpersist()
    changed = spark.read.parquet(changes_path).groupBy(F.col(PARTITION).cast("date")).agg(
        F.count_if(F.col(REPLACED).isNull()), F.count(REPLACED)).collect()  # one row for each month touched
    rows_read = batch.count()
    entries = spark.createDataFrame([(feed.name, run_at, month, watermark, rows_read, *counts) for month, *counts in changed], LEDGER)
    entries.coalesce(1).write.mode("append").parquet(ledger_path)
    return entries


def changes_root(feed: Feed, run_dir: str) -> str:
    return layer_path(run_dir, "audit", f"silver_changes/{feed.table}")


def written_trips(spark: SparkSession, feed: Feed, run_dir: str, entries: DataFrame) -> DataFrame:
    """The clean trips that a run wrote, read from the months in its ledger entries only."""
    runs = entries.select("pickup_month", "run_at", "watermark_before").collect()
    silver = spark.read.parquet(layer_path(run_dir, "silver", feed.table))
    months = silver.where(partition_filter(PARTITION, [row.pickup_month for row in runs]))
    return newer_than(months, runs[0].watermark_before, INGESTION_AT).where(F.col(INGESTION_AT) <= F.lit(runs[0].run_at))


def follow_run(spark: SparkSession, feed: Feed, run_dir: str, entries: DataFrame) -> None:
    """Bring the feed's gold fact, and for yellow trips the daily summary, up to date with one run."""
    written = written_trips(spark, feed, run_dir, entries).persist()
    try:
        upsert(spark, layer_path(run_dir, "gold", f"fact_{feed.table}"), written, feed.id_column, PARTITION, feed.output,
               balance=False)
        if feed.name == "yellow":
            refresh_daily(spark, layer_path(run_dir, "silver", feed.table), layer_path(run_dir, "gold", "fact_yellow_daily"), arrived=written)
    finally:
        written.unpersist()


def replay(spark: SparkSession, root: str, name: str, run_dir: str, followed: bool) -> None:
    """One recorded run for each load of a feed, oldest first."""
    feed = FEEDS[name]
    bronze = read_table(spark, root, feed.table)
    for stamp in load_stamps(spark, bronze):
        entries = recorded_run(spark, feed, bronze, run_dir, upto=stamp)
        if followed and entries is not None:
            follow_run(spark, feed, run_dir, entries)


def silver_run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What every silver run read and changed, by pickup month, with the gold tables following it."""
    run_dir = new_run_dir(spark, "silver_run_ledger")
    with ThreadPoolExecutor(len(FEEDS)) as pool:  # feeds don't depend on each other
        list(pool.map(lambda name: replay(spark, root, name, run_dir, followed=True), FEEDS))
    found = spark.createDataFrame([], LEDGER)
    for feed in FEEDS.values():
        entries = read_if_exists(spark, layer_path(run_dir, "audit", f"silver_runs/{feed.table}"))
        found = found if entries is None else found.unionByName(entries)
    return found


def change_feed(spark: SparkSession, feed: Feed, run_dir: str) -> DataFrame | None:
    """Every trip that a run inserted or replaced, with the stamp of the version that it replaced."""
    changes = read_if_exists(spark, changes_root(feed, run_dir))
    return None if changes is None else changes.select(
        INGESTION_AT, *feed.key, F.when(F.col(REPLACED).isNull(), "insert").otherwise("update").alias("change_type"), REPLACED)


def silver_yellow_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Which clean yellow trips each load inserted and which it replaced."""
    run_dir, feed = new_run_dir(spark, "silver_yellow_change_feed"), FEEDS["yellow"]
    replay(spark, root, feed.name, run_dir, followed=False)
    found = change_feed(spark, feed, run_dir)
    if found is None:
        empty = clean(feed, read_table(spark, root, feed.table)).limit(0)
        found = empty.select(INGESTION_AT, *feed.key, F.lit("").alias("change_type"), F.col(INGESTION_AT).alias(REPLACED))
    return found
