"""Reports over the clean trips: demand, flows, revenue, fees, platforms and bases.

Every report is a pre-aggregating ``groupBy`` (partial aggregation before the
shuffle, so a hot pickup zone costs one row per task), optionally followed by
a window over the already small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, hour_start, month_start, pickup_date, wall_clock_micros
from tripforge.operators.cleaning import label_rows
from tripforge.operators.history import as_of_lookup, current_rows
from tripforge.plans.dimensions import zone_history
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import read_table

ALL_FEEDS = ("yellow", "green", "fhv", "fhvhv")


def unified_trips(spark: SparkSession, root: str, names: Sequence[str] = ALL_FEEDS,
                  extra: dict[str, dict[str, Column]] | None = None) -> DataFrame:
    """Clean trips of several feeds under common names.

    Columns: ``feed``, ``pickup``, ``dropoff``, ``pickup_zone``, ``dropoff_zone``
    (BIGINT), ``fare`` (NULL for fhv) and any ``extra`` columns per feed.
    """
    frames = []
    for name in names:
        feed = FEEDS[name]
        trips = clean_trips(spark, root, name)
        cols = [
            F.lit(name).alias("feed"),
            F.col(feed.pickup).alias("pickup"),
            F.col(feed.dropoff).alias("dropoff"),
            F.col(feed.pickup_zone).cast("long").alias("pickup_zone"),
            F.col(feed.dropoff_zone).cast("long").alias("dropoff_zone"),
            (F.col(feed.fare) if feed.fare else F.lit(None).cast("double")).alias("fare"),
        ]
        for alias, expr in (extra or {}).get(name, {}).items():
            cols.append(expr.alias(alias))
        frames.append(trips.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ all feeds

def zone_pair_flows_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and mean duration between pickup and dropoff zones, per feed."""
    trips = unified_trips(spark, root).where(F.col("pickup").isNotNull())
    return trips.groupBy(
        "feed", month_start("pickup").alias("pickup_month"), "pickup_zone", "dropoff_zone",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(elapsed_seconds("pickup", "dropoff")).alias("avg_duration_s"),
    )


def hourly_pickups_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Clean pickups per feed, pickup zone and clock hour."""
    trips = unified_trips(spark, root).where(F.col("pickup").isNotNull())
    return trips.groupBy("feed", "pickup_zone", hour_start("pickup").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"))


def feed_daily_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips and fares per pickup date and feed."""
    trips = unified_trips(spark, root)
    return trips.groupBy(pickup_date("pickup").alias("pickup_date"), "feed").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"))


def airport_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids whose current version is an airport."""
    zones = current_rows(zone_history(spark, root))
    return zones.where(F.col("service_zone") == "Airports").select(
        F.col("LocationID").cast("long").alias("zone_id"))


def airport_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips to and from airport zones per feed, with airport fees."""
    fees = {"yellow": {"airport_fee": F.col("Airport_fee")},
            "green": {"airport_fee": F.lit(None).cast("double")},
            "fhv": {"airport_fee": F.lit(None).cast("double")},
            "fhvhv": {"airport_fee": F.col("airport_fee")}}
    trips = unified_trips(spark, root, extra=fees).where(F.col("pickup").isNotNull())
    ends = F.array(
        F.struct(F.col("pickup_zone").alias("zone_id"), F.lit("pickup").alias("direction")),
        F.struct(F.col("dropoff_zone").alias("zone_id"), F.lit("dropoff").alias("direction")),
    )
    sides = trips.select("feed", month_start("pickup").alias("pickup_month"), "airport_fee",
                         F.inline(ends))
    airports = airport_zones(spark, root)
    at_airport = sides.join(airports, on="zone_id", how="left_semi")
    return at_airport.groupBy("feed", "pickup_month", "zone_id", "direction").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("airport_fee").alias("airport_fee_total"))


def congestion_fee_daily(spark: SparkSession, root: str) -> DataFrame:
    """Congestion-zone fees and surcharges per pickup date and feed."""
    extra = {n: {"cbd": F.col("cbd_congestion_fee"), "surcharge": F.col("congestion_surcharge")}
             for n in ("yellow", "green", "fhvhv")}
    trips = unified_trips(spark, root, ("yellow", "green", "fhvhv"), extra)
    return trips.groupBy(pickup_date("pickup").alias("pickup_date"), "feed").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("cbd") > 0).alias("charged_trips"),
        F.sum("cbd").alias("cbd_fee_total"),
        F.sum("surcharge").alias("surcharge_total"),
    )


# -------------------------------------------------------------------- cabs

def _cab_trips(spark: SparkSession, root: str, extra_cols: dict[str, str]) -> DataFrame:
    extra = {n: {alias: F.col(c) for alias, c in extra_cols.items()} for n in ("yellow", "green")}
    return unified_trips(spark, root, ("yellow", "green"), extra)


def borough_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cab revenue, tips and trips per pickup borough valid at pickup time."""
    trips = _cab_trips(spark, root, {"total_amount": "total_amount", "tip_amount": "tip_amount"})
    trips = trips.where(F.col("pickup").isNotNull())
    located = as_of_lookup(trips, zone_history(spark, root), "pickup_zone", "LocationID", "pickup",
                           {"Borough": "borough"})
    return located.groupBy("feed", month_start("pickup").alias("pickup_month"), "borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"))


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Tip share of fares and share of tipped trips per cab feed, payment type and month."""
    trips = _cab_trips(spark, root, {"payment_type_id": "payment_type_id", "tip_amount": "tip_amount"})
    trips = trips.where((F.col("fare") > 0) & F.col("pickup").isNotNull())
    tip = F.coalesce(F.col("tip_amount"), F.lit(0.0))
    return trips.groupBy("feed", "payment_type_id", month_start("pickup").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum(tip) / F.sum("fare")).alias("tip_rate"),
        (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
    )


def completeness_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Missing-passenger-data pattern per cab feed and vendor, with shares per vendor."""
    trips = _cab_trips(spark, root, {"VendorID": "VendorID", "data_completeness_flag": "data_completeness_flag"})
    counts = trips.groupBy("feed", "VendorID", "data_completeness_flag").agg(F.count(F.lit(1)).alias("trips"))
    per_vendor = Window.partitionBy("feed", "VendorID")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(per_vendor))


# ------------------------------------------------------------------ yellow

def _yellow_daily_zone_trips(spark: SparkSession, root: str, value: Column | None = None) -> DataFrame:
    trips = clean_trips(spark, root, "yellow").where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    aggs = [F.count(F.lit(1)).alias("trips")]
    if value is not None:
        aggs.append(F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"))
    return trips.groupBy("PULocationID", pickup_date("tpep_pickup_datetime").alias("pickup_date")).agg(*aggs)


def top_pickup_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest yellow pickup zones of each day; ties go to the lower zone id."""
    daily = _yellow_daily_zone_trips(spark, root)
    w = Window.partitionBy("pickup_date").orderBy(F.col("trips").desc(), F.col("PULocationID").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 10).select("pickup_date", "rank", "PULocationID", "trips")


def zone_revenue_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Yellow revenue per pickup zone and day with a trailing seven-day total."""
    daily = _yellow_daily_zone_trips(spark, root, F.col("total_amount"))
    w = (Window.partitionBy("PULocationID").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-6, 0))
    return daily.select("PULocationID", "pickup_date", "revenue",
                        F.sum("revenue").over(w).alias("revenue_7d"))


def zone_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change in clean yellow pickups per zone."""
    daily = _yellow_daily_zone_trips(spark, root)
    prev = daily.select("PULocationID", F.date_add("pickup_date", 1).alias("pickup_date"),
                        F.col("trips").alias("prev_day_trips"))
    joined = daily.join(prev, on=["PULocationID", "pickup_date"], how="left")
    prev_trips = F.coalesce(F.col("prev_day_trips"), F.lit(0)).cast("long")
    return joined.select("PULocationID", "pickup_date", "trips", prev_trips.alias("prev_day_trips"),
                         (F.col("trips") - prev_trips).alias("change"))


def idle_zone_hours(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of at least 24 clock hours in which a yellow zone had no clean pickup.

    Pickups are first reduced to distinct (zone, hour) pairs, so the per-zone
    window sees at most one row per hour whatever the zone's volume.
    """
    trips = clean_trips(spark, root, "yellow").where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull())
    hours = trips.select("PULocationID", hour_start("tpep_pickup_datetime").alias("hour")).distinct()
    w = Window.partitionBy("PULocationID").orderBy("hour")
    with_prev = hours.withColumn("prev_hour", F.lag("hour").over(w))
    gap_hours = ((wall_clock_micros("hour") - wall_clock_micros("prev_hour")) / F.lit(3_600_000_000)
                 ).cast("long") - 1
    gaps = with_prev.where(F.col("prev_hour").isNotNull()).withColumn("hours", gap_hours)
    return gaps.where(F.col("hours") >= 24).select(
        "PULocationID",
        (F.col("prev_hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        "hours",
    )


def yellow_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow trips whose average speed is above 80 miles per hour."""
    feed = FEEDS["yellow"]
    trips = clean_trips(spark, root, "yellow").withColumn(
        "duration_s", elapsed_seconds(feed.pickup, feed.dropoff))
    candidates = trips.where((F.col("duration_s") >= 60) & (F.col("trip_distance") > 0))
    with_speed = candidates.withColumn("mph", F.col("trip_distance") / (F.col("duration_s") / F.lit(3600.0)))
    return with_speed.where(F.col("mph") > 80).select(*feed.key, "duration_s", "mph")


def vendor_feed_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per yellow vendor and pickup day: delivered rows, incomplete and rejected shares."""
    feed = FEEDS["yellow"]
    labelled = label_rows(feed, read_table(spark, root, feed.table))
    n = F.count(F.lit(1))
    return labelled.groupBy("VendorID", pickup_date(feed.pickup).alias("pickup_date")).agg(
        n.alias("raw_rows"),
        (F.count_if(F.col("data_completeness_flag") == "Incomplete_vendor_feed") / n).alias("incomplete_share"),
        (F.count_if(F.col("row_quality_flag").startswith("invalid_")) / n).alias("rejected_share"),
    )


# ---------------------------------------------------------------- for-hire

def _fhvhv(spark: SparkSession, root: str) -> DataFrame:
    return clean_trips(spark, root, "fhvhv")


def fhvhv_platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's day: trips, rider fares, driver pay, tips, platform fees, drivers' share."""
    trips = _fhvhv(spark, root)
    out = trips.groupBy("hvfhs_license_num", pickup_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("gross_fare"),
        F.sum("driver_pay").alias("driver_pay"),
        F.sum("tips").alias("tips"),
        F.sum("platform_fee").alias("platform_fee"),
    )
    return out.withColumn("driver_share", F.when(F.col("gross_fare") != 0,
                                                 F.col("driver_pay") / F.col("gross_fare")))


def fhvhv_shared_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Shared-ride requests and matches per platform and month."""
    trips = _fhvhv(spark, root)
    req = F.col("shared_request_flag") == "Y"
    out = trips.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(req).alias("shared_requests"),
        F.count_if(req & (F.col("shared_match_flag") == "Y")).alias("shared_matches"),
    )
    return out.withColumn("match_rate", F.when(F.col("shared_requests") > 0,
                                               F.col("shared_matches") / F.col("shared_requests")))


def fhvhv_wav_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Wheelchair-accessible requests served per platform and month."""
    trips = _fhvhv(spark, root)
    req, match = F.col("wav_request_flag") == "Y", F.col("wav_match_flag") == "Y"
    out = trips.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count_if(req).alias("wav_requests"),
        F.count_if(req & match).alias("wav_fulfilled"),
        F.count_if(match & ~req).alias("wav_unrequested"),
    )
    return out.select("hvfhs_license_num", "pickup_month", "wav_requests", "wav_fulfilled",
                      F.when(F.col("wav_requests") > 0, F.col("wav_fulfilled") / F.col("wav_requests"))
                      .alias("fulfilment_rate"), "wav_unrequested")


def duration_seconds(hh_mm_ss: str | Column) -> Column:
    """Seconds of an ``HH:MM:SS`` duration (exact for durations under 100 hours)."""
    parts = F.split(hh_mm_ss if isinstance(hh_mm_ss, Column) else F.col(hh_mm_ss), ":")
    return (parts.getItem(0).cast("long") * 3600 + parts.getItem(1).cast("long") * 60
            + parts.getItem(2).cast("long"))


def fhvhv_trip_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reported trip time against clock times, per platform and month.

    The clean table carries the reported time as ``trip_duration``; clean
    trips are at most six hours long, so it converts back exactly.
    """
    trips = _fhvhv(spark, root)
    gap = duration_seconds("trip_duration") - elapsed_seconds("pickup_datetime", "dropoff_datetime")
    with_gap = trips.withColumn("gap", gap)
    return with_gap.groupBy("hvfhs_license_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("gap") != 0).alias("mismatched"),
        F.coalesce(F.max(F.abs("gap")), F.lit(0)).cast("long").alias("max_abs_gap"),
    )


def fhv_dispatch_network(spark: SparkSession, root: str) -> DataFrame:
    """Bases dispatching for vehicles affiliated with other bases: volumes and active period."""
    trips = clean_trips(spark, root, "fhv").where(F.col("dispatch_type_flag") == "cross_base_dispatch")
    return trips.groupBy("dispatching_base_num", "Affiliated_base_number").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def fhv_missing_zone_share_by_base(spark: SparkSession, root: str) -> DataFrame:
    """Share of each base's monthly trips lacking a pickup or a dropoff zone."""
    trips = clean_trips(spark, root, "fhv").where(F.col("pickup_datetime").isNotNull())
    flag = F.col("location_flag")
    n = F.count(F.lit(1))
    return trips.groupBy("dispatching_base_num", month_start("pickup_datetime").alias("pickup_month")).agg(
        n.alias("trips"),
        (F.count_if(flag.isin("unknown_pickup_zone", "unknown_pickup_dropoff_zone")) / n)
        .alias("no_pickup_zone_share"),
        (F.count_if(flag.isin("unknown_dropoff_zone", "unknown_pickup_dropoff_zone")) / n)
        .alias("no_dropoff_zone_share"),
    )
