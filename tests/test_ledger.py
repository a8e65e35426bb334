"""Recorded silver runs and what follows them, over the given yellow trips."""

from pyspark.sql import functions as F

from tripforge.operators.cleaning import clean
from tripforge.plans.gold import SUMMARY_GROUP, daily_summary, read_summary
from tripforge.plans.ledger import change_feed, follow_run, recorded_run, written_trips
from tripforge.plans.silver import load_stamps, read_silver
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import layer_path, new_run_dir, read_table


def test_runs_record_and_followers_read_what_changed(spark, sf0001):
    feed, run_dir = FEEDS["yellow"], new_run_dir(spark, "t_ledger")
    bronze = read_table(spark, sf0001, feed.table)
    stamps = load_stamps(spark, bronze)
    entries = []
    for upto in (stamps[0], stamps[3], None):
        found = recorded_run(spark, feed, bronze, run_dir, upto=upto)
        follow_run(spark, feed, run_dir, found)
        entries.append(found.collect())
    assert recorded_run(spark, feed, bronze, run_dir) is None  # nothing new, so no entry

    full = clean(feed, bronze)
    assert read_silver(spark, feed, layer_path(run_dir, "silver", feed.table)).exceptAll(full).isEmpty()
    assert read_silver(spark, feed, layer_path(run_dir, "gold", "fact_yellow_trips")).exceptAll(full).isEmpty()
    summary, expected = read_summary(spark, layer_path(run_dir, "gold", "fact_yellow_daily")), daily_summary(full)
    counts = [*SUMMARY_GROUP, "total_trips", "max_ingestion_at"]
    assert summary.count() == expected.count() and summary.select(counts).exceptAll(expected.select(counts)).isEmpty()

    assert sum(row.inserted_trips for run in entries for row in run) == full.count()
    assert [run[0].watermark_before for run in entries] == [None, entries[0][0].run_at, entries[1][0].run_at]
    assert sum(run[0].rows_read for run in entries) == bronze.count()
    changes = change_feed(spark, feed, run_dir)
    assert changes.where("change_type = 'insert'").count() == full.count()
    assert changes.where("change_type = 'update'").count() == sum(row.replaced_trips for run in entries for row in run) > 0
    assert changes.where("change_type = 'update' and not replaced_ingestion_at < ingestion_at").isEmpty()
    newest = changes.groupBy(*feed.key).agg(F.max("ingestion_at").alias("ingestion_at"))
    assert full.select(*feed.key, "ingestion_at").exceptAll(newest).isEmpty()


def test_followers_scan_only_touched_months(spark, sf0001, capsys):
    feed, run_dir = FEEDS["green"], new_run_dir(spark, "t_months")
    bronze = read_table(spark, sf0001, feed.table).where("lpep_pickup_datetime >= '2025-01-01'")
    recorded_run(spark, feed, bronze.where("lpep_pickup_datetime < '2025-03-01'"), run_dir)
    late = bronze.where("month(lpep_pickup_datetime) = 3 and year(lpep_pickup_datetime) = 2025")
    entries = recorded_run(spark, feed, late, run_dir)
    assert {str(row.pickup_month) for row in entries.collect()} == {"2025-03-01"}
    written_trips(spark, feed, run_dir, entries).explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 1 and "2025-03-01" in filters[0]
