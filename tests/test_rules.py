"""Hand-written rows for each cleaning rule, its boundary and its NULL case.

All trips here are made up for the tests.
"""

import datetime as dt
import math

from tripforge.functions import elapsed_seconds, exact_cast, format_duration
from tripforge.operators.cleaning import clean, label_rows
from tripforge.sources.feeds import FEEDS

T0 = dt.datetime(2025, 1, 5, 8, 0, 0)
STAMP1 = dt.datetime(2025, 2, 3, 5, 0, 0, tzinfo=dt.timezone.utc)
STAMP2 = dt.datetime(2025, 3, 3, 5, 0, 0, tzinfo=dt.timezone.utc)

YELLOW_RAW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, cbd_congestion_fee double, "
    "ingestion_at timestamp"
)


def yellow_row(**kw):
    base = dict(VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
                passenger_count=1.0, trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N",
                PULocationID=10, DOLocationID=20, payment_type=1, fare_amount=10.0, extra=0.0,
                mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=1.0,
                total_amount=12.5, congestion_surcharge=0.0, airport_fee=0.0, cbd_congestion_fee=0.0,
                ingestion_at=STAMP1)
    base.update(kw)
    return base


def yellow_df(spark, rows):
    names = [f.split()[0] for f in YELLOW_RAW.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], YELLOW_RAW)


def labels(spark, rows, feed="yellow"):
    df = label_rows(FEEDS[feed], yellow_df(spark, rows))
    return [r["row_quality_flag"] for r in df.collect()]


def test_yellow_bounds_are_strict(spark):
    rows = [
        yellow_row(trip_distance=0.0), yellow_row(trip_distance=100.0), yellow_row(trip_distance=100.25),
        yellow_row(passenger_count=6.0), yellow_row(passenger_count=7.0),
        yellow_row(fare_amount=500.0), yellow_row(fare_amount=500.25),
        yellow_row(trip_distance=float("nan")),
    ]
    assert labels(spark, rows) == [
        "valid", "valid", "invalid_distance", "valid", "invalid_passenger", "valid",
        "invalid_fare_amount", "invalid_distance"]


def test_green_fare_cap_and_refund_rule(spark):
    rows = [yellow_row(fare_amount=400.0), yellow_row(fare_amount=400.25),
            yellow_row(total_amount=-5.0, payment_type=6)]
    df = yellow_df(spark, rows).withColumnRenamed("tpep_pickup_datetime", "lpep_pickup_datetime") \
        .withColumnRenamed("tpep_dropoff_datetime", "lpep_dropoff_datetime")
    got = [r["row_quality_flag"] for r in label_rows(FEEDS["green"], df).collect()]
    assert got == ["valid", "invalid_fare_amount", "valid_refund"]


def test_yellow_rule_order_and_nulls(spark):
    rows = [
        # A refund that also negates the tax is rejected before the refund rule.
        yellow_row(fare_amount=-10.0, mta_tax=-0.5, payment_type=4),
        yellow_row(fare_amount=-10.0, payment_type=4),
        yellow_row(fare_amount=-10.0, payment_type=1),
        yellow_row(total_amount=-5.0, payment_type=2),
        # A negative fare with no payment type passes every test.
        yellow_row(fare_amount=-10.0, payment_type=None),
        yellow_row(tpep_dropoff_datetime=T0 + dt.timedelta(milliseconds=200)),
        yellow_row(trip_distance=None, fare_amount=None, tpep_dropoff_datetime=None),
        yellow_row(trip_distance=-1.0, passenger_count=9.0),
    ]
    assert labels(spark, rows) == [
        "invalid_tax", "valid_refund", "suspicious_negative_fare", "suspicious_negative_total",
        "valid", "invalid_pickup_and_drop_time", "valid", "invalid_distance"]


def test_completeness_flag(spark):
    rows = [yellow_row(passenger_count=0.0),
            yellow_row(passenger_count=None, RatecodeID=None, store_and_fwd_flag=None),
            yellow_row(passenger_count=None), yellow_row(passenger_count=1.5), yellow_row()]
    got = [r["data_completeness_flag"] for r in label_rows(FEEDS["yellow"], yellow_df(spark, rows)).collect()]
    assert got == ["Not_recorded", "Incomplete_vendor_feed", "Partial_null", "Partial_null", "Complete"]


def test_dedup_keeps_good_twin_and_newest_delivery(spark):
    good = yellow_row(tip_amount=1.0)
    bad_twin = yellow_row(mta_tax=-0.5)  # same key, rejected
    newer = yellow_row(tip_amount=3.0, ingestion_at=STAMP2)  # re-delivery with a corrected tip
    null_key_a = yellow_row(PULocationID=None, tip_amount=2.0)
    null_key_b = yellow_row(PULocationID=None, tip_amount=2.0)  # exact repeat
    out = clean(FEEDS["yellow"], yellow_df(spark, [good, bad_twin, newer, null_key_a, null_key_b])).collect()
    assert len(out) == 2
    by_zone = {r["PULocationID"]: r for r in out}
    assert by_zone[10]["tip_amount"] == 3.0
    assert by_zone[None]["tip_amount"] == 2.0
    assert len({r["yellow_taxi_trip_id"] for r in out}) == 2


def test_duration_format_and_elapsed_seconds(spark):
    df = spark.createDataFrame([(443045,), (59,), (None,)], "s long")
    assert [r[0] for r in df.select(format_duration("s")).collect()] == ["12:04:05", "00:00:59", None]
    t = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0, 900000), dt.datetime(2025, 1, 1, 0, 0, 1, 100000))],
                              "a timestamp_ntz, b timestamp_ntz")
    assert t.select(elapsed_seconds("a", "b")).first()[0] == 0


def test_elapsed_seconds_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = spark.createDataFrame([(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30))],
                                  "a timestamp_ntz, b timestamp_ntz")
        assert t.select(elapsed_seconds("a", "b")).first()[0] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exact_cast(spark):
    df = spark.createDataFrame([(1.5,), (2.0,), (float("nan"),), (float("inf"),), (None,), (-0.0,)], "x double")
    got = [r[0] for r in df.select(exact_cast("x", "bigint")).collect()]
    assert got == [None, 2, None, None, None, 0]


def test_fhvhv_defaults_and_platform_fee(spark):
    schema = ("hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
              "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
              "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, trip_miles double, "
              "trip_time long, base_passenger_fare double, tolls double, bcf double, sales_tax double, "
              "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
              "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
              "wav_request_flag string, wav_match_flag string, cbd_congestion_fee double, ingestion_at timestamp")
    end = T0 + dt.timedelta(seconds=600)
    rows = [
        ("HV0003", "B01", None, T0, T0, T0, end, 1, 2, 150.0, 21600, 20.0, None, None, None, None, None, None,
         20.0, None, "Y", " ", None, None, None, STAMP1),
        ("HV0003", "B01", "B01", T0, T0, T0, end, 1, 2, 150.25, 600, 20.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0,
         15.0, "N", "N", "N", "N", "N", 0.0, STAMP1),
        ("HV0005", "B02", "B03", T0, T0, T0, end, 1, 2, 3.0, 600, 10.005, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
         0.0, "N", "N", "N", "N", "N", 0.0, STAMP1),
    ]
    out = label_rows(FEEDS["fhvhv"], spark.createDataFrame(rows, schema)).collect()
    assert [r["row_quality_flag"] for r in out] == ["valid", "invalid_trip_miles", "valid"]
    first = out[0]
    assert (first["tips"], first["tolls"], first["airport_fee"], first["bcf"]) == (0.0, 0.0, 0.0, None)
    assert (first["shared_request_flag"], first["access_a_ride_flag"]) == ("N", " ")
    assert first["dispatch_routing_flag"] == "direct_dispatch"
    assert out[1]["dispatch_routing_flag"] == "same_base_dispatch"
    assert out[2]["dispatch_routing_flag"] == "cross_base_dispatch"
    assert math.isclose(out[2]["platform_fee"], 10.01)
    assert first["trip_duration"] == "06:00:00"


def test_fhv_dispatch_and_location_flags(spark):
    schema = ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
              "PUlocationID long, DOlocationID long, SR_Flag long, Affiliated_base_number string, "
              "ingestion_at timestamp")
    end = T0 + dt.timedelta(minutes=5)
    rows = [("B01", T0, end, None, None, None, "B01", STAMP1),
            ("B01", T0, end, 5, None, None, "B01 ", STAMP1),
            ("B01", T0, end, None, 7, 1, None, STAMP1),
            (None, T0, end, 1, 2, None, "B02", STAMP1),
            ("B02", T0, T0, 1, 2, None, "B02", STAMP1),
            ("B03", T0, end, -1, 2, None, "b03", STAMP1)]
    out = clean(FEEDS["fhv"], spark.createDataFrame(rows, schema))
    got = sorted((r["location_flag"], r["dispatch_type_flag"]) for r in out.collect())
    assert got == [("unknown_dropoff_zone", "cross_base_dispatch"),
                   ("unknown_pickup_dropoff_zone", "self_dispatched"),
                   ("unknown_pickup_zone", "non_affiliated_or_independent")]
    assert out.columns[3] == "dropoff_datetime"
