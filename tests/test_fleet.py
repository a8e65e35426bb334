"""Trips under way and column profiles against brute force, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tripforge.plans.audits import column_profile
from tripforge.plans.fleet import daily_peaks, starts_and_ends

START = dt.datetime(2025, 1, 30)


def test_daily_peaks(spark):
    draw = random.Random(2)
    minutes = [(name, a := draw.randrange(60 * 24 * 4), a + draw.choice([0, 1, 30, 600, 1440])) for name in ("x", "y") for _ in range(60)]
    minutes += [("long", 100, 60 * 24 * 5), ("long", 60 * 24 * 2, 60 * 24 * 2 + 5), ("gone", None, 7), ("gone", 7, None)]
    trips = [(name, *(None if m is None else START + dt.timedelta(minutes=m) for m in pair)) for name, *pair in minutes]
    table = spark.createDataFrame(trips, "feed string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    expected = []
    for name in ("x", "y", "long"):
        for day in range(7):
            under_way = [sum(a <= m < b for feed, a, b in minutes if feed == name) for m in range(day * 1440, day * 1440 + 1440)]
            if max(under_way):
                at = START + dt.timedelta(minutes=day * 1440 + under_way.index(max(under_way)))
                expected.append((name, at.date(), max(under_way), at))
    assert sorted(map(tuple, daily_peaks(starts_and_ends(table)).collect())) == sorted(expected)


def test_column_profile(spark):
    nan = float("nan")
    rows = [(1, 0.0, "a"), (1, -0.0, "A"), (1, nan, "a "), (1, nan, None), (1, None, "a"), (2, 0.1, None), (2, 0.1 + 2**-56, None)]
    table = spark.createDataFrame(rows, "load long, number double, word string").withColumn("ingestion_at", F.timestamp_seconds("load"))
    found = {(row.ingestion_at.timestamp(), row.column_name): tuple(row)[2:] for row in column_profile(table).collect()}
    assert found == {(1, "load"): (5, 0, 1), (1, "number"): (5, 1, 2), (1, "word"): (5, 1, 3),
                     (2, "load"): (2, 0, 1), (2, "number"): (2, 0, 1 + (0.1 != 0.1 + 2**-56)), (2, "word"): (2, 2, 0)}
    assert column_profile(table.limit(0)).isEmpty()
