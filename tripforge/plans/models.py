"""Supervised models trained and scored in Spark ML on the clean trips.

Training rows are the pickups before the held-out month; the held-out month
is scored.  Gradient-boosted trees with absolute-error loss are robust to
the fare and duration outliers that the clean tables keep on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS
from tripforge.sources.tables import layer_path, new_run_dir, write_table

HELD_OUT_FROM = dt.datetime(2025, 6, 1)
HELD_OUT_TO = dt.datetime(2025, 7, 1)


def _split(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime):
    t = F.col(ts)
    train = df.where(t < F.lit(start).cast("timestamp_ntz"))
    test = df.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))
    return train, test


def write_examples(spark: SparkSession, examples: DataFrame, job: str) -> DataFrame:
    """Write a model's examples once and return them as written.

    Fitting reads its input several times, and each time would clean all trips again.
    """
    path = layer_path(new_run_dir(spark, job), "models", "examples")
    write_table(examples, path)
    return spark.read.schema(examples.schema).parquet(path)


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str], label: str,
                 prediction: str, categorical_bins: int = 300, seed: int = 11) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    imputed = [f"{c}_f" for c in features]
    imputer = Imputer(inputCols=features, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol=prediction,
                       lossType="absolute", maxIter=40, maxDepth=6, maxBins=categorical_bins,
                       stepSize=0.2, seed=seed)
    model = Pipeline(stages=[imputer, assembler, gbt]).fit(train)
    return model.transform(test)


def _numeric_features(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns({k: v.cast("double") for k, v in exprs.items()})


def fare_amount_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict the metered yellow fare from trip facts known at dropoff.

    Features: distance, clock duration, pickup hour and weekday, rate code,
    zones, vendor and passengers.  Never the fare, total, tips or charges.
    """
    feed = FEEDS["yellow"]
    trips = clean_trips(spark, root, "yellow").where(
        (F.col("row_quality_flag") == "valid") & (F.col("fare_amount") > 0))
    feats = {
        "x_distance": F.col("trip_distance"),
        "x_duration": elapsed_seconds(feed.pickup, feed.dropoff),
        "x_hour": F.hour(feed.pickup),
        "x_weekday": F.dayofweek(feed.pickup),
        "x_rate": F.col("RatecodeID"),
        "x_pu": F.col("PULocationID"),
        "x_do": F.col("DOLocationID"),
        "x_vendor": F.col("VendorID"),
        "x_pax": F.col("passenger_count"),
    }
    data = _numeric_features(trips, feats)
    # NaN distances would poison the imputer; treat them as missing.
    data = data.withColumn("x_distance", F.when(~F.isnan("x_distance"), F.col("x_distance")))
    data = write_examples(spark, data.select(*feed.key, *feats), "fare_amount_model")
    train, test = _split(data, feed.pickup, HELD_OUT_FROM, HELD_OUT_TO)
    scored = _fit_predict(train, test, list(feats), "fare_amount", "predicted_fare")
    return scored.select(*feed.key, F.col("predicted_fare").cast("double"))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict high-volume trip durations (seconds) from facts known at pickup.

    Features: miles, platform, zones, pickup hour and weekday, and the wait
    from request to pickup.  Never the dropoff time, trip time or money.
    """
    feed = FEEDS["fhvhv"]
    trips = clean_trips(spark, root, "fhvhv")
    seconds = (F.split("trip_duration", ":").getItem(0).cast("long") * 3600
               + F.split("trip_duration", ":").getItem(1).cast("long") * 60
               + F.split("trip_duration", ":").getItem(2).cast("long"))
    platform = F.regexp_extract(F.col("hvfhs_license_num"), r"(\d+)$", 1)
    feats = {
        "x_miles": F.col("trip_miles"),
        "x_platform": F.when(platform != "", platform),
        "x_pu": F.col("PULocationID"),
        "x_do": F.col("DOLocationID"),
        "x_hour": F.hour("pickup_datetime"),
        "x_weekday": F.dayofweek("pickup_datetime"),
        "x_wait": elapsed_seconds("request_datetime", "pickup_datetime"),
    }
    data = _numeric_features(trips.withColumn("trip_time_s", seconds.cast("double")), feats)
    data = write_examples(spark, data.select(*feed.key, *feats, "trip_time_s"), "trip_duration_model")
    train, test = _split(data, "pickup_datetime", HELD_OUT_FROM, HELD_OUT_TO)
    scored = _fit_predict(train, test, list(feats), "trip_time_s", "predicted_seconds")
    return scored.select(*feed.key, F.col("predicted_seconds").cast("double"))
