"""Routing files in the raw landing area to their feed directories.

A listing (one row per object, ``file_path`` relative to the landing root)
is routed as a DataFrame, so a listing of millions of objects is just a scan.
Only top-level files ending in ``.parquet`` (exactly that case) are routed;
the feed is the first of the prefixes below that the file name starts with,
ignoring case, so ``fhvhv`` is tried before ``fhv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripforge.sources.tables import layer_path, new_run_dir, read_table, write_table

# Feed name prefixes in the order they are tried.
FEED_PREFIXES = ("yellow", "green", "fhvhv", "fhv")
MISC = "misc"


def feed_of(file_name: Column) -> Column:
    lowered = F.lower(file_name)
    expr = None
    for prefix in FEED_PREFIXES:
        cond = lowered.startswith(prefix)
        expr = F.when(cond, F.lit(prefix)) if expr is None else expr.when(cond, F.lit(prefix))
    return expr.otherwise(F.lit(MISC))


def target_dir(feed: Column) -> Column:
    return F.when(feed == MISC, F.lit("raw_data/misc/")).otherwise(
        F.concat(F.lit("raw_data/"), feed, F.lit("_trip/")))


def route_files(listing: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Every routable top-level file with its ``feed`` and ``target_dir``; other columns stay."""
    path = F.col(path_col)
    routable = listing.where(~path.contains("/") & path.endswith(".parquet"))
    return routable.withColumn("feed", feed_of(path)).withColumn("target_dir", target_dir(F.col("feed")))


def place_files(routed: DataFrame, path: str, *parts: str) -> dict[str, int]:
    """Write routed files to ``path``, each in the partition of its feed; returns the files placed in each directory.

    Within a feed they are divided further by the columns ``parts``.

    The files are counted while they are written, not in a second pass.
    """
    feeds = (*FEED_PREFIXES, MISC)
    placed = Observation()
    observed = routed.observe(placed, *(F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds))
    observed.write.mode("overwrite").partitionBy("feed", *parts).parquet(path)
    return {f"raw_data/{feed}_trip/" if feed != MISC else "raw_data/misc/": placed.get[feed] for feed in feeds}


def route_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Route every top-level Parquet file of the landing listing to its feed directory."""
    run_dir = new_run_dir(spark, "route_landed_files")
    routed = route_files(read_table(spark, root, "landed_files"))
    counts = place_files(routed, layer_path(run_dir, "raw", "routing"))
    report = spark.createDataFrame(list(counts.items()), "target_dir string, files long")
    write_table(report, layer_path(run_dir, "audit", "routing_counts"))
    return spark.read.parquet(layer_path(run_dir, "raw", "routing")).select("file_path", "feed", "target_dir")
