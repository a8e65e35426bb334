"""Routing of landed files, schema rescue and the bronze ingest stream.

File names and values here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tripforge.sources.feeds import FEEDS
from tripforge.sources.landing import route_files
from tripforge.sources.rescue import conform
from tripforge.streaming.ingest import ingest_feeds, read_bronze


def test_routing(spark):
    listing = spark.createDataFrame([(p,) for p in [
        "fhvhv_2025.parquet", "FHV_2025.parquet", "yellowstone_x.parquet", "Green_1.parquet",
        "other.parquet", "yellow_1.PARQUET", "yellow_1.csv", "archive/yellow_2.parquet",
        "fhvhv_1.parquet.crc", " yellow_lead_blank.parquet"]], "file_path string")
    got = {r["file_path"]: (r["feed"], r["target_dir"]) for r in route_files(listing).collect()}
    assert got == {
        "fhvhv_2025.parquet": ("fhvhv", "raw_data/fhvhv_trip/"),
        "FHV_2025.parquet": ("fhv", "raw_data/fhv_trip/"),
        "yellowstone_x.parquet": ("yellow", "raw_data/yellow_trip/"),
        "Green_1.parquet": ("green", "raw_data/green_trip/"),
        "other.parquet": ("misc", "raw_data/misc/"),
        " yellow_lead_blank.parquet": ("misc", "raw_data/misc/"),
    }


def test_rescue_keeps_what_does_not_fit(spark):
    df = spark.createDataFrame(
        [("B01", 1.5, "x"), ("B02", 2.0, None), ("B03", None, None)],
        "DISPATCHING_BASE_NUM string, PUlocationID double, surprise string")
    out = conform(df, FEEDS["fhv"].schema, carry=(), rescue=True).collect()
    assert [r["dispatching_base_num"] for r in out] == ["B01", "B02", "B03"]
    assert [r["PUlocationID"] for r in out] == [None, 2, None]
    assert json.loads(out[0]["_rescued_data"]) == {"PUlocationID": 1.5, "surprise": "x"}
    assert out[1]["_rescued_data"] is None and out[2]["_rescued_data"] is None


def _write_batch(spark, folder, name, rows):
    schema = ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
              "PUlocationID long, DOlocationID long, SR_Flag long, Affiliated_base_number string, "
              "ingestion_at timestamp")
    tmp = tempfile.mkdtemp(dir=folder, prefix=".staging-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_ingest_restart_appends_nothing_twice(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="run-")
    t = dt.datetime(2025, 1, 1, 8, 0)
    stamp = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    row = ("B01", t, t + dt.timedelta(minutes=5), 1, 2, None, "B01", stamp)
    _write_batch(spark, landing, "fhv_a.parquet", [row, row])
    paths = ingest_feeds(spark, {"fhv": (landing, "fhv_*.parquet")}, run_dir)
    assert read_bronze(spark, FEEDS["fhv"], paths["fhv"]).count() == 2          # exact repeats stay
    ingest_feeds(spark, {"fhv": (landing, "fhv_*.parquet")}, run_dir)
    assert read_bronze(spark, FEEDS["fhv"], paths["fhv"]).count() == 2          # restart: nothing new
    _write_batch(spark, landing, "fhv_b.parquet", [row])
    ingest_feeds(spark, {"fhv": (landing, "fhv_*.parquet")}, run_dir)
    bronze = read_bronze(spark, FEEDS["fhv"], paths["fhv"])
    assert bronze.count() == 3
    assert bronze.where(F.col("_rescued_data").isNotNull()).count() == 0
