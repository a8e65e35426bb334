"""Type-2 history across lookup loads, and lookups of the version valid at a time.

The zones and loads here are made up for the tests.
"""

import datetime as dt

import pytest

from tripforge.operators.history import (
    SnapshotError,
    apply_snapshot,
    as_of_lookup,
    history_from_loads,
    run_snapshot,
    stored_history,
)
from tripforge.sources.tables import new_run_dir

UTC = dt.timezone.utc
L1 = dt.datetime(2025, 1, 1, tzinfo=UTC)
L2 = dt.datetime(2025, 2, 1, tzinfo=UTC)
L3 = dt.datetime(2025, 3, 1, tzinfo=UTC)
SCHEMA = "LocationID int, Zone string, Borough string, service_zone string, loaded_at timestamp"
TRACKED = ("Zone", "Borough", "service_zone")


def loads(spark):
    rows = [
        (1, "A", "X", "Yellow", L1), (1, "A", "X", "Yellow", L2), (1, "A", "X", "Yellow", L3),  # unchanged
        (2, "B", "X", None, L1), (2, "B", "X", "Boro", L2), (2, "B", "X", "Boro", L3),          # NULL -> value
        (3, "C", "X", "Yellow", L1), (3, "C", "X", "Yellow", L3),                                # removed, returns
        (4, "D", "X", "Yellow", L1), (4, "D ", "X", "Yellow", L2),                               # trailing blank, then gone
        (5, "E", "X", "Yellow", L2), (5, "E", "X", "Yellow", L2),                                # new, exact repeat
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_history_versions(spark):
    h = history_from_loads(loads(spark), "LocationID", TRACKED).collect()
    got = sorted(((r["LocationID"], r["Zone"], r["service_zone"]) for r in h), key=str)
    assert got == sorted([
        (1, "A", "Yellow"), (2, "B", None), (2, "B", "Boro"), (3, "C", "Yellow"), (3, "C", "Yellow"),
        (4, "D", "Yellow"), (4, "D ", "Yellow"), (5, "E", "Yellow")], key=str)
    open_keys = sorted(r["LocationID"] for r in h if r["valid_to"] is None)
    assert open_keys == [1, 2, 3]  # 4 and 5 are absent from the last load
    closed = {(r["LocationID"], r["Zone"], r["service_zone"]): (r["valid_from"], r["valid_to"])
              for r in h if r["valid_to"] is not None}
    # Key 3 was absent from the second load: its first version closed then.
    assert closed[(3, "C", "Yellow")][1] == closed[(2, "B", None)][1]
    assert closed[(4, "D ", "Yellow")][1] == max(r["valid_from"] for r in h)
    ids = [r["scd_id"] for r in h]
    assert len(ids) == len(set(ids))


def test_conflicting_rows_in_one_load_fail(spark):
    bad = spark.createDataFrame([(1, "A", "X", "Y", L1), (1, "B", "X", "Y", L1)], SCHEMA)
    with pytest.raises(SnapshotError):
        history_from_loads(bad, "LocationID", TRACKED).collect()


def test_single_run_snapshot_matches_batch_history(spark):
    src = loads(spark)
    history = None
    for stamp in (L1, L2, L3):
        history = apply_snapshot(history, src.where(src.loaded_at == stamp), "LocationID", TRACKED, stamp)
        history = spark.createDataFrame(history.collect(), history.schema)
    batch = history_from_loads(src, "LocationID", TRACKED)
    cols = ["LocationID", *TRACKED, "scd_id", "valid_from", "valid_to"]
    assert sorted((tuple(r) for r in history.select(*cols).collect()), key=str) == \
        sorted((tuple(r) for r in batch.select(*cols).collect()), key=str)
    with pytest.raises(SnapshotError):
        apply_snapshot(history, src, "LocationID", TRACKED, L1, last_as_of=L3)


def test_as_of_lookup_no_fan_out(spark):
    h = history_from_loads(loads(spark), "LocationID", TRACKED)
    trips = spark.createDataFrame([
        (1, dt.datetime(2024, 6, 1)),             # before the first load: earliest version
        (2, dt.datetime(2025, 1, 15)),            # first version of 2
        (2, dt.datetime(2025, 2, 1)),             # exactly at valid_to: next version
        (3, dt.datetime(2025, 2, 15)),            # removed at that time
        (9, dt.datetime(2025, 2, 15)),            # unknown id
        (None, dt.datetime(2025, 2, 15)),
    ], "zone int, pickup timestamp_ntz")
    out = as_of_lookup(trips, h, "zone", "LocationID", "pickup", {"Zone": "z", "service_zone": "sz"}).collect()
    assert len(out) == 6
    got = [(r["zone"], r["z"], r["sz"]) for r in out]
    assert sorted(got, key=str) == sorted([(1, "A", "Yellow"), (2, "B", None), (2, "B", "Boro"),
                                           (3, None, None), (9, None, None), (None, None, None)], key=str)


def test_stored_history_follows_run_by_run(spark):
    path = f"{new_run_dir(spark, 't_history')}/snapshots"
    src = loads(spark)
    for stamp in (L1, L2, L2, L3):  # a repeated run changes nothing
        run_snapshot(spark, path, src.where(src.loaded_at == stamp), "LocationID", TRACKED, stamp)
    history = stored_history(spark, path)[0]
    assert history.exceptAll(history_from_loads(src, "LocationID", TRACKED).select(history.columns)).isEmpty()
    assert history.count() == 8
    with pytest.raises(SnapshotError):
        run_snapshot(spark, path, src.where(src.loaded_at == L2), "LocationID", TRACKED, L2)
    assert stored_history(spark, path)[0].exceptAll(history).isEmpty()
