"""Reports against independent DuckDB statements at one test scale."""

import re

import pytest
from pyspark.sql import functions as F
from tripforge.plans import audits, silver
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import layer_path, new_run_dir


@pytest.fixture(scope="module")
def clean_views(spark, sf001):
    """Folders of the four clean tables, whose rules have tests of their own with written-out answers."""
    run_dir = new_run_dir(spark, "t_clean")
    for name in FEEDS:
        silver.build_silver(spark, sf001, name, run_dir)
    return {f"silver_{name}": layer_path(run_dir, "silver", feed.table) for name, feed in FEEDS.items()}


def test_quality_audit_counts_every_row(spark, sf001):
    totals = audits.quality_audit(spark, sf001).groupBy("feed").agg(F.sum("raw_rows")).collect()
    counts = {r[0]: r[1] for r in totals}
    for feed in ("yellow", "green", "fhv", "fhvhv"):
        assert counts[feed] == spark.read.parquet(f"{sf001}/{feed}_trips.parquet").count()


def test_clean_tables_have_unique_ids(clean_views, spark):
    for name, path in clean_views.items():
        feed = FEEDS[name.removeprefix("silver_")]
        table = silver.read_silver(spark, feed, path)
        ids = [r[0] for r in table.select(feed.id_column).collect()]
        assert tuple(table.columns) == feed.output and ids and len(ids) == len(set(ids))
        assert all(re.fullmatch(r"[0-9a-f]{32}", i) for i in ids)
