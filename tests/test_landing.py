"""Files of differing columns land once each.  The files are made up for the test."""

import datetime as dt
import io
import json

import pyarrow as pa
import pyarrow.parquet as pq

from tripforge.sources.deliveries import land_files, landed_rows, schema_drift
from tripforge.sources.tables import layer_path, new_run_dir

LOAD = dt.datetime(2025, 2, 3, 5, tzinfo=dt.timezone.utc)


def file_of(**columns):
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def test_landing_restart_and_drift(spark):
    start = pa.array([dt.datetime(2025, 1, 5, 10)] * 2, pa.timestamp("us"))
    whole = file_of(pickup_datetime=start, PUlocationID=pa.array([1, None], pa.int32()), SR_Flag=["1", None])
    files = [
        ("fhv_a.parquet", whole),
        ("FHV_b.parquet", file_of(PICKUP_DATETIME=start, pulocationid=[3.0, 4.5], stand_id=[7, None])),
        ("fhv_broken.parquet", whole[:len(whole) // 2]), ("fhv_empty.parquet", b""),
        ("fhvhv_c.parquet", file_of(trip_miles=pa.array([2, 2]), driver_pay=["1.5", "x"], trip_time=pa.array([2**53 + 1, 5]))),
        ("notes.parquet", file_of(note=["n"])), ("old/fhv_d.parquet", whole), ("fhv_e.PARQUET", whole),
    ]
    schema = "file_path string, delivered_at timestamp, content binary"
    run_dir = new_run_dir(spark, "t_landing")
    first = spark.createDataFrame([(name, LOAD, content) for name, content in files], schema)
    land_files(spark, first.limit(1), run_dir)
    for _ in range(2):  # the second run finds nothing new
        land_files(spark, first, run_dir)
    landed = landed_rows(spark, run_dir)
    rows = sorted((r.file_path, r.pickup_location_id or 0, r._rescued_data and json.loads(r._rescued_data)) for r in landed.collect()
                  if r.feed == "fhv")
    assert rows == [("FHV_b.parquet", 0, {"pulocationid": 4.5}), ("FHV_b.parquet", 3, {"stand_id": 7}),
                    ("fhv_a.parquet", 0, None), ("fhv_a.parquet", 1, {"SR_Flag": "1"})]
    other = spark.read.parquet(layer_path(run_dir, "bronze", "fhvhv_trips")).orderBy("trip_time").collect()
    assert [(r.trip_miles, r.driver_pay, r.trip_time) for r in other] == [(2.0, None, 5), (2.0, None, 2**53 + 1)]
    ledger = spark.read.parquet(layer_path(run_dir, "audit", "landed")).collect()
    assert sorted(r.file_path for r in ledger if not r.readable) == ["fhv_broken.parquet", "fhv_empty.parquet"]
    assert len(ledger) == 6
    counts = spark.read.parquet(layer_path(run_dir, "audit", "placed_files")).groupBy("target_dir").sum("files").collect()
    assert dict(map(tuple, counts)) == {"raw_data/fhv_trip/": 4, "raw_data/fhvhv_trip/": 1, "raw_data/misc/": 1,
                                        "raw_data/yellow_trip/": 0, "raw_data/green_trip/": 0}
    drift = {(r.feed, r.column_name): (r.drift, r.rescued_rows, r.landed_rows) for r in schema_drift(landed).collect()}
    assert drift == {("fhv", "SR_Flag"): ("retyped", 1, 4), ("fhv", "pulocationid"): ("retyped", 1, 4),
                     ("fhv", "stand_id"): ("undeclared", 1, 4), ("fhvhv", "driver_pay"): ("retyped", 2, 2)}
