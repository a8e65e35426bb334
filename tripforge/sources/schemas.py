"""Reading Parquet files whose columns differ.

Spark reads many files under one schema, and refuses to merge schemas in which
a column has two types.  So files are read in groups that do have a common
schema, each group is held to the declared schema, and the results are united.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripforge.sources.feeds import INGESTION_AT, Feed
from tripforge.sources.rescue import conform


def common_schema_groups(spark: SparkSession, paths: Sequence[str]) -> tuple[list[DataFrame], list[str]]:
    """Read files in as few groups as have a common schema; also returns the paths that can't be read.

    Spark merges the schemas of a whole group in one job over the files'
    footers.  Only a group that can't be merged is cut in half and tried again.
    """
    if not paths:
        return [], []
    try:
        return [spark.read.option("mergeSchema", True).parquet(*paths)], []
    except PySparkException:
        if len(paths) == 1:
            return [], list(paths)
    half = len(paths) // 2
    (first, broken), (second, more) = common_schema_groups(spark, paths[:half]), common_schema_groups(spark, paths[half:])
    return first + second, broken + more


def read_drifting(spark: SparkSession, feed: Feed, paths: Sequence[str], stamp) -> tuple[DataFrame, list[str]]:
    """Rows of a feed's files under its declared schema, with ``_rescued_data``, and the files that can't be read.

    ``stamp`` adds the load's stamp where a file has none.
    """
    groups, broken = common_schema_groups(spark, sorted(paths))
    empty = spark.createDataFrame([], feed.schema)
    rows = [conform(stamp(group), feed.schema, carry=(INGESTION_AT,)) for group in groups or [empty]]
    return reduce(DataFrame.unionByName, rows), broken
