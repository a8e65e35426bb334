"""Clean (silver) trip tables: full builds and load-by-load maintenance.

Silver tables are Parquet partitioned by ``pickup_month`` (the first day of
the pickup's month; NULL pickups have their own partition), so incremental
runs rewrite only the months a load touches and month filters prune files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import month_start
from tripforge.operators.cleaning import clean
from tripforge.operators.merge import high_watermark, newer_than, upsert
from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, read_table, write_partitions, write_table

PARTITION = "pickup_month"


def bronze(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """The feed's bronze rows as delivered."""
    return read_table(spark, root, feed.table)


def clean_trips(spark: SparkSession, root: str, name: str, silver_root: str | None = None) -> DataFrame:
    """The clean trips of feed ``name``.

    They are planned from the bronze table under ``root``.  With ``silver_root``,
    a run folder that holds the maintained clean table, that table is read: a
    partition-pruned scan instead of a scan plus a deduplication shuffle of the
    whole feed.  It fails if the folder lacks the table.
    """
    feed = FEEDS[name]
    if silver_root is not None:
        return spark.read.parquet(layer_path(silver_root, "silver", feed.table)).select(*feed.output)
    return clean(feed, bronze(spark, root, feed))


def with_partition(feed: Feed, df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, month_start(feed.pickup))


def write_silver(feed: Feed, df: DataFrame, path: str) -> None:
    """Write clean trips by pickup month, straight from the tasks that deduplicated them.

    Dealing them out by month first would shuffle every trip a second time.
    """
    write_partitions(with_partition(feed, df), path, PARTITION)


def read_silver(spark: SparkSession, feed: Feed, path: str) -> DataFrame | None:
    table = read_if_exists(spark, path)
    return None if table is None else table.select(*feed.output)


def build_silver(spark: SparkSession, root: str, name: str, run_dir: str) -> DataFrame:
    """Full rebuild of one clean table; returns the written table."""
    feed = FEEDS[name]
    path = layer_path(run_dir, "silver", feed.table)
    write_silver(feed, clean(feed, bronze(spark, root, feed)), path)
    return read_silver(spark, feed, path)


def write_arrivals(spark: SparkSession, feed: Feed, batch: DataFrame, path: str) -> DataFrame:
    """Clean a batch and write it by pickup month into a new folder beside the table at ``path``; returns what was written.

    Later steps read the columns and months that they need from there, and copy
    trips into tables from file to file.  Nothing reads the folder after the run.
    """
    cleaned = with_partition(feed, clean(feed, batch))
    arrivals = f"{path}_arrivals/{uuid.uuid4().hex[:12]}"
    write_table(cleaned, arrivals, partition_by=PARTITION)
    return spark.read.schema(cleaned.schema).parquet(arrivals)


def load_stamps(spark: SparkSession, bronze_df: DataFrame) -> list:
    """Distinct load stamps in increasing order: one per monthly load or catch-up file.

    Loads are few (a handful per month) whatever the row count.
    """
    return [r[0] for r in bronze_df.select(INGESTION_AT).distinct().orderBy(INGESTION_AT).collect()]


def incremental_run(spark: SparkSession, feed: Feed, bronze_df: DataFrame, path: str, upto=None) -> int:
    """One incremental run of a clean table.

    Reads the bronze rows stamped after the table's watermark (and at most
    ``upto``), cleans them alone and upserts them by trip id.  A run without
    new rows writes nothing.  Returns the number of partitions rewritten.
    """
    target = read_silver(spark, feed, path)
    watermark = high_watermark(target, INGESTION_AT)
    batch = newer_than(bronze_df, watermark, INGESTION_AT)
    if upto is not None:
        batch = batch.where(F.col(INGESTION_AT) <= F.lit(upto))
    if target is None:
        write_silver(feed, clean(feed, batch), path)
        written = read_if_exists(spark, path)
        return 0 if written is None else written.select(PARTITION).distinct().count()
    return upsert(spark, path, write_arrivals(spark, feed, batch, path), feed.id_column, PARTITION, feed.output, balance=False)


def silver_incremental(spark: SparkSession, root: str, name: str, run_dir: str) -> DataFrame:
    """Replay every load in order into a clean table; returns the final table."""
    feed = FEEDS[name]
    src = bronze(spark, root, feed)
    path = layer_path(run_dir, "silver", feed.table)
    for stamp in load_stamps(spark, src):
        incremental_run(spark, feed, src, path, upto=stamp)
    out = read_silver(spark, feed, path)
    if out is None:
        out = spark.createDataFrame([], clean(feed, src).schema)
    return out


# ------------------------------------------------------------- query entry points

def silver_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow trips: validated, deduplicated, labelled and keyed."""
    return build_silver(spark, root, "yellow", new_run_dir(spark, "silver_yellow"))


def silver_green(spark: SparkSession, root: str) -> DataFrame:
    """Clean green trips: validated, deduplicated, labelled and keyed."""
    return build_silver(spark, root, "green", new_run_dir(spark, "silver_green"))


def silver_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Clean for-hire trips: validated, deduplicated, labelled and keyed."""
    return build_silver(spark, root, "fhv", new_run_dir(spark, "silver_fhv"))


def silver_fhvhv(spark: SparkSession, root: str) -> DataFrame:
    """Clean high-volume for-hire trips: validated, deduplicated, labelled and keyed."""
    return build_silver(spark, root, "fhvhv", new_run_dir(spark, "silver_fhvhv"))


def silver_yellow_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow table kept current load by load; ends equal to a rebuild."""
    return silver_incremental(spark, root, "yellow", new_run_dir(spark, "silver_yellow_inc"))


def silver_green_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Clean green table kept current load by load; ends equal to a rebuild."""
    return silver_incremental(spark, root, "green", new_run_dir(spark, "silver_green_inc"))


def silver_fhv_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Clean for-hire table kept current load by load; ends equal to a rebuild."""
    return silver_incremental(spark, root, "fhv", new_run_dir(spark, "silver_fhv_inc"))


def silver_fhvhv_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Clean high-volume table kept current load by load; ends equal to a rebuild."""
    return silver_incremental(spark, root, "fhvhv", new_run_dir(spark, "silver_fhvhv_inc"))
