"""Load-by-load maintenance ends equal to a full rebuild, and reruns change nothing."""

import contextlib
import io

import pytest
from pyspark.errors import AnalysisException

from compare import assert_close_by_key
from tripforge.plans import gold, silver
from tripforge.plans.silver import incremental_run, read_silver
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import layer_path, new_run_dir, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["yellow", "fhvhv"])
def test_incremental_equals_rebuild(spark, sf0001, name):
    feed = FEEDS[name]
    full = silver.clean_trips(spark, sf0001, name).select(*feed.output)
    replayed = silver.silver_incremental(spark, sf0001, name, new_run_dir(spark, f"t_{name}"))
    assert _rows(replayed) == _rows(full)


def test_rerun_without_new_rows_is_a_no_op(spark, sf0001):
    feed = FEEDS["green"]
    run_dir = new_run_dir(spark, "t_rerun")
    path = layer_path(run_dir, "silver", feed.table)
    src = read_table(spark, sf0001, feed.table)
    assert incremental_run(spark, feed, src, path) > 0
    before = _rows(read_silver(spark, feed, path))
    assert incremental_run(spark, feed, src, path) == 0
    assert _rows(read_silver(spark, feed, path)) == before


def test_a_later_run_merges_trips_from_where_it_wrote_them(spark, sf0001):
    feed = FEEDS["fhv"]
    path = layer_path(new_run_dir(spark, "t_arrivals"), "silver", feed.table)
    src = read_table(spark, sf0001, feed.table)
    first, second = silver.load_stamps(spark, src)[:2]
    for stamp in (first, second):
        assert incremental_run(spark, feed, src, path, upto=stamp) > 0
    arrived = spark.read.parquet(f"{path}_arrivals/*").select(*feed.output)
    assert _rows(arrived) == _rows(silver.clean(feed, src.where(src.ingestion_at == second)))


def test_daily_refresh_equals_full_summary(spark, sf0001):
    refreshed = gold.yellow_daily_refresh(spark, sf0001)
    full = gold.daily_summary(silver.clean_trips(spark, sf0001, "yellow"))
    from compare import DuckResult

    expected = DuckResult(full.columns, full.collect())
    key = ["pickup_date", "pickup_location_id", "vendor_id"]
    rest = [c for c in full.columns if c not in key]
    assert_close_by_key(refreshed, expected, key, rest, abs_tol=1e-9)


def test_fact_follows_silver(spark, sf0001):
    fact = gold.fact_fhv_trips(spark, sf0001)
    feed = FEEDS["fhv"]
    assert _rows(fact) == _rows(silver.clean_trips(spark, sf0001, "fhv").select(*feed.output))


def test_clean_trips_can_come_from_the_maintained_silver_table(spark, sf0001):
    from tripforge.plans.silver import build_silver, clean_trips

    run_dir = new_run_dir(spark, "t_silver_root")
    build_silver(spark, sf0001, "fhvhv", run_dir)
    df = clean_trips(spark, sf0001, "fhvhv", silver_root=run_dir)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    assert "Window" not in buffer.getvalue()
    assert _rows(df) == _rows(clean_trips(spark, sf0001, "fhvhv").select(*df.columns))
    with pytest.raises(AnalysisException):
        clean_trips(spark, sf0001, "yellow", silver_root=run_dir)


def test_second_refresh_is_a_no_op(spark, sf0001):
    from tripforge.plans.refresh import refresh

    run_dir = new_run_dir(spark, "t_refresh")
    first = sorted(tuple(r) for r in refresh(spark, sf0001, run_dir).collect())
    tables = {name: _rows(read_silver(spark, FEEDS[name], layer_path(run_dir, "silver", FEEDS[name].table)))
              for name in ("yellow", "fhvhv")}
    second = sorted(tuple(r) for r in refresh(spark, sf0001, run_dir).collect())
    assert first == second
    for name, rows in tables.items():
        assert _rows(read_silver(spark, FEEDS[name], layer_path(run_dir, "silver", FEEDS[name].table))) == rows
    assert len(first) == 57
