"""Turning a bronze feed into its clean (silver) table.

The steps, all column expressions except one window:

1. conform the delivered columns to the declared schema (exact conversions);
2. label every row with the feed's ordered rules;
3. keep the labels the clean table accepts (labelling comes first, so a bad
   copy of a trip can never knock out its good copy);
4. keep one row per trip key, the newest delivery first;
5. hash the key into the trip id, format the duration, fix the column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, format_duration, surrogate_key
from tripforge.sources.feeds import INGESTION_AT, Feed
from tripforge.sources.rescue import conform


def label_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Every delivered row, converted to the declared types and labelled.

    Rejected rows are still here; :meth:`Feed.kept` tells them apart.
    Columns carry their clean-table names (``payment_type_id``, ...).
    """
    conformed = conform(bronze, feed.schema, carry=(INGESTION_AT,), rescue=False)
    labelled = feed.label(conformed)
    for old, new in feed.renames:
        labelled = labelled.withColumnRenamed(old, new)
    return labelled


def deduplicate(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key, the first under ``order_by``; NULL key parts match.

    ``row_number() == 1`` over a key window is planned with a partial
    group limit before the shuffle, so repeated keys, even a very hot one, are
    cut down to one row per task before any data moves.
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def newest_first(columns: Sequence[str], key: Sequence[str]) -> list[Column]:
    """Newest delivery first; the remaining columns break ties deterministically."""
    rest = [c for c in columns if c not in key and c != INGESTION_AT]
    return [F.col(INGESTION_AT).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def finish(feed: Feed, deduped: DataFrame) -> DataFrame:
    """Add the trip id and duration and select the clean table's columns."""
    extra = {feed.id_column: surrogate_key(*feed.key)}
    if "trip_duration" not in deduped.columns:
        extra["trip_duration"] = format_duration(elapsed_seconds(feed.pickup, feed.dropoff))
    return deduped.withColumns(extra).select(*feed.output)


def clean(feed: Feed, bronze: DataFrame) -> DataFrame:
    """The clean table of ``feed`` built from bronze rows."""
    labelled = label_rows(feed, bronze)
    kept = labelled.where(feed.kept())
    present = [c for c in feed.output if c in kept.columns]
    # Rows are sorted by the key, so its most selective part comes first: few comparisons need the others.
    key = sorted(feed.key, key=lambda c: c != feed.pickup)
    deduped = deduplicate(kept, key, newest_first(present, key))
    return finish(feed, deduped)
