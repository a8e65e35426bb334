"""How many trips are under way at the same time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.plans.gold import common_trips
from tripforge.plans.silver import clean_trips
from tripforge.sources.tables import layer_path, new_run_dir

ALL_FEEDS = ("yellow", "green", "fhv", "fhvhv")


def daily_peaks(starts_and_ends: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first such moment.

    ``starts_and_ends`` has ``feed``, ``at`` and ``change``, the trips that
    start less those that end at that moment.  Only the daily totals are summed
    up over a whole feed; they say how many trips each day takes over, and from
    there every day is swept by itself.
    """
    feed = Window.partitionBy("feed").orderBy("trip_day")
    days = (starts_and_ends.groupBy("feed", F.col("at").cast("date").alias("trip_day")).agg(F.sum("change").alias("change"))
            .withColumn("after", F.sum("change").over(feed.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next", F.lead("trip_day").over(feed)))
    # Days on which no trip starts or ends still have those that go on.
    quiet = (days.where((F.col("after") > 0) & (F.date_diff("next", "trip_day") > 1))
             .select("feed", F.explode(F.sequence(F.date_add("trip_day", 1), F.date_sub("next", 1))).alias("trip_day"), "after"))
    midnight = F.col("trip_day").cast("timestamp_ntz").alias("at")
    taken_over = (days.select("feed", "trip_day", (F.col("after") - F.col("change")).alias("change"))
                  .unionByName(quiet.withColumnRenamed("after", "change")).select("feed", midnight, "change"))
    moments = starts_and_ends.unionByName(taken_over).groupBy("feed", "at").agg(F.sum("change").alias("change"))
    day = Window.partitionBy("feed", F.col("at").cast("date")).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("trips", F.sum("change").over(day)).groupBy("feed", F.col("at").cast("date").alias("trip_day"))
            .agg(F.min(F.struct((-F.col("trips")).alias("fewer"), "at")).alias("peak")).where("peak.fewer < 0")
            .select("feed", "trip_day", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def starts_and_ends(trips: DataFrame) -> DataFrame:
    """Changes in the number of trips under way, one row per feed and moment."""
    both = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))
    return (trips.where(F.col("pickup_datetime") < F.col("dropoff_datetime")).select("feed", F.explode(both).alias("x"))
            .groupBy("feed", "x.at").agg(F.sum("x.change").alias("change")))


def peak_trips_in_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's daily peak of clean trips under way at the same moment."""
    trips = reduce(DataFrame.unionByName, [common_trips(clean_trips(spark, root, name), name) for name in ALL_FEEDS])
    path = layer_path(new_run_dir(spark, "peak_trips"), "gold", "trip_starts_and_ends")
    starts_and_ends(trips).write.parquet(path)  # read twice below
    return daily_peaks(spark.read.parquet(path))
