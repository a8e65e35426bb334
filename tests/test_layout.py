"""Clean tables are written with one shuffle, and the summary follows without shuffling trips."""

import contextlib
import datetime as dt
import io

from tripforge.plans import gold, silver
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import layer_path, new_run_dir

FEED = FEEDS["yellow"]


def _plan(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def _trips(spark, feed, hours):
    """Trips made up for the test, one for each hour, every one delivered twice."""
    start = dt.datetime(2025, 1, 31, 12)
    rows = [tuple({feed.pickup: start + dt.timedelta(hours=h), feed.dropoff: start + dt.timedelta(hours=h, minutes=9)}.get(f.name)
                  for f in feed.schema) for h in range(hours)]
    return spark.createDataFrame(rows * 2, feed.schema).selectExpr("*", "timestamp'2025-03-03 05:00:00' AS ingestion_at")


def test_clean_trips_are_shuffled_once_and_sorted_by_pickup_first(spark, monkeypatch):
    written, write = [], silver.write_partitions
    monkeypatch.setattr(silver, "write_partitions", lambda df, *rest: (written.append(df), write(df, *rest)))
    path = layer_path(new_run_dir(spark, "t_layout"), "silver", FEED.table)
    silver.write_silver(FEED, silver.clean(FEED, _trips(spark, FEED, 24)), path)
    arrived = spark.read.parquet(path)
    plan = _plan(written[0])
    assert plan.count("Exchange") == 1 and f"Sort [{FEED.pickup}#" in plan
    assert arrived.count() == 24
    assert {str(row[0]) for row in arrived.select(silver.PARTITION).distinct().collect()} == {"2025-01-01", "2025-02-01"}


def test_touched_groups_are_sent_to_the_trips(spark, monkeypatch):
    recomputed, upsert = [], gold.upsert
    monkeypatch.setattr(gold, "upsert", lambda s, path, batch, *rest: (recomputed.append(_plan(batch)), upsert(s, path, batch, *rest))[1])
    run_dir = new_run_dir(spark, "t_groups")
    path, summary = (layer_path(run_dir, layer, "yellow") for layer in ("silver", "gold"))
    silver.incremental_run(spark, FEED, _trips(spark, FEED, 24), path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that only a given hint sends them
    try:
        assert gold.refresh_daily(spark, path, summary) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in recomputed[0] and "SortMergeJoin" not in recomputed[0]
    assert sorted(row.total_trips for row in gold.read_summary(spark, summary).collect()) == [12, 12]


def test_partitioned_tables_are_written_with_zstandard(spark):
    path = layer_path(new_run_dir(spark, "t_codec"), "silver", FEED.table)
    silver.write_silver(FEED, silver.clean(FEED, _trips(spark, FEED, 24)), path)
    files = spark.read.parquet(path).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
