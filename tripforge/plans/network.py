"""Graph and demand-pattern analyses over the clean trips of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import hour_start, utc_date
from tripforge.operators.graph import connected_components, weighted_pagerank
from tripforge.plans.reports import unified_trips
from tripforge.plans.silver import clean_trips
from tripforge.sources.tables import work_root


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of zones in the city-wide trip flow graph.

    Edge weights are trip counts from pickup to dropoff zone, aggregated
    before the iterations so each iteration works on the small edge table.
    """
    work_root(spark)
    trips = unified_trips(spark, root).where(
        F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    edges = trips.groupBy(F.col("pickup_zone").alias("src"), F.col("dropoff_zone").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node").alias("zone_id"), "rank")


def base_affiliation_components(spark: SparkSession, root: str) -> DataFrame:
    """Networks of for-hire bases linked by dispatching for each other."""
    work_root(spark)
    trips = clean_trips(spark, root, "fhv").where(
        F.col("dispatching_base_num").isNotNull() & F.col("Affiliated_base_number").isNotNull())
    links = trips.select(F.col("dispatching_base_num").alias("a"),
                         F.col("Affiliated_base_number").alias("b")).distinct()
    comps = connected_components(links)
    return comps.select(F.col("node").alias("base"), "component", "component_size")


def weekly_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean pickups per zone, weekday and hour of day (0 = Monday 00:00 ... 167)."""
    trips = unified_trips(spark, root).where(
        F.col("pickup").isNotNull() & F.col("pickup_zone").isNotNull())
    slot = ((F.dayofweek("pickup") + 5) % 7) * 24 + F.hour("pickup")
    return trips.groupBy("pickup_zone", slot.alias("slot")).agg(F.count(F.lit(1)).alias("trips"))


def zone_demand_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by the shape of their weekly hourly demand.

    Each zone's 168 weekly-hour counts are scaled to shares, so zones group
    by when they are busy rather than by how busy.  K-means runs in Spark ML.
    Output: ``pickup_zone``, ``cluster``, ``trips``, ``peak_slot`` (busiest
    weekly hour) and ``distance`` to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    profile = weekly_hour_profile(spark, root)
    totals = profile.groupBy("pickup_zone").agg(F.sum("trips").alias("zone_trips"))
    shares = profile.join(totals, on="pickup_zone").withColumn("share", F.col("trips") / F.col("zone_trips"))
    # One vector per zone: 168 slots, zero where the zone had no pickups.
    vectors = (shares.groupBy("pickup_zone", "zone_trips")
               .agg(F.map_from_entries(F.collect_list(F.struct("slot", "share"))).alias("_m")))
    dense = vectors.select(
        "pickup_zone", "zone_trips",
        F.transform(F.sequence(F.lit(0), F.lit(167)),
                    lambda s: F.coalesce(F.element_at("_m", s), F.lit(0.0))).alias("_arr"))
    data = dense.select("pickup_zone", "zone_trips", array_to_vector("_arr").alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(data)
    scored = model.transform(data)
    centers = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center array<double>")
    with_center = scored.join(F.broadcast(centers), on="cluster")
    arr = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(arr, F.col("center"), lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    peak = F.array_position(arr, F.array_max(arr)) - 1
    return with_center.select("pickup_zone", F.col("cluster").cast("int"),
                              F.col("zone_trips").alias("trips"), peak.cast("int").alias("peak_slot"),
                              dist.alias("distance"))


def zone_demand_forecast(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Next-day hourly pickups per feed and zone from the history of clean trips.

    The day to forecast is, per feed, the day after its last pickup day
    (pickups dated after their own load are impossible and ignored).  The
    forecast for each hour of that day is the mean of the same weekday-hour
    over the preceding ``weeks`` weeks, or as many as the feed has, days without
    trips counting as zero:
    a seasonal average that follows the weekly cycle.  Output: ``feed``,
    ``pickup_zone``, ``forecast_hour``, ``predicted_trips``, ``weeks_observed``.
    """
    stamps = {n: {"ingestion_at": F.col("ingestion_at")} for n in ("yellow", "green", "fhv", "fhvhv")}
    trips = unified_trips(spark, root, extra=stamps).where(
        F.col("pickup").isNotNull() & (F.col("pickup").cast("date") <= utc_date("ingestion_at")))
    hourly = trips.groupBy("feed", "pickup_zone", hour_start("pickup").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    day = F.col("hour").cast("date")
    target = hourly.groupBy("feed").agg(F.date_add(F.max(day), 1).alias("target_day"), F.min(day).alias("first_day"))
    target = target.select("feed", "target_day", F.least(
        F.lit(weeks), F.floor(F.datediff("target_day", "first_day") / 7).cast("int")).alias("weeks_observed"))
    # One row per feed.
    joined = hourly.join(F.broadcast(target), on="feed")
    lag_days = F.datediff("target_day", F.col("hour").cast("date"))
    same_weekday = (lag_days > 0) & (lag_days % 7 == 0) & (lag_days <= 7 * weeks)
    agg = joined.where(same_weekday).groupBy("feed", "pickup_zone", "target_day", "weeks_observed",
                                             F.hour("hour").alias("hod")).agg(F.sum("trips").alias("_sum"))
    forecast_hour = F.make_timestamp_ntz(F.year("target_day"), F.month("target_day"),
                                         F.dayofmonth("target_day"), F.col("hod"), F.lit(0), F.lit(0))
    return agg.select("feed", "pickup_zone", forecast_hour.alias("forecast_hour"),
                      (F.col("_sum") / F.col("weeks_observed")).alias("predicted_trips"),
                      "weeks_observed")
