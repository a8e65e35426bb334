"""Dimensions with history (zones, vendors) and trips joined to their dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.history import (
    as_of_lookup,
    check_unique_per_load,
    current_lookup,
    current_rows,
    history_from_loads,
    run_snapshot,
    stored_history,
)
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS
from tripforge.sources.lookups import LOOKUPS, load_lookup
from tripforge.sources.tables import layer_path, new_run_dir, write_table

ZONE_TRACKED = ("Zone", "Borough", "service_zone")
VENDOR_TRACKED = ("vendor_name", "vendor_full_name", "tpep_provider")
ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone", "scd_id", "valid_from", "valid_to")
VENDOR_COLUMNS = ("VendorId", "vendor_name", "vendor_full_name", "tpep_provider", "scd_id",
                  "valid_from", "valid_to")
HISTORIES = {"zone_loads": (ZONE_TRACKED, ZONE_COLUMNS), "vendor_loads": (VENDOR_TRACKED, VENDOR_COLUMNS)}
LOADED_AT = "loaded_at"


def _written_history(spark: SparkSession, root: str, name: str, tracked: Sequence[str], columns: Sequence[str]) -> DataFrame:
    # Written first, so that its size is known and Spark broadcasts it to the trips instead of shuffling them by key.
    path = layer_path(new_run_dir(spark, name), "snapshots", LOOKUPS[name].dimension)
    write_table(history_from_loads(load_lookup(spark, root, name), LOOKUPS[name].key, tracked).select(*columns).coalesce(1), path)
    return spark.read.parquet(path)


def zone_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every zone across the zone lookup loads."""
    return _written_history(spark, root, "zone_loads", ZONE_TRACKED, ZONE_COLUMNS)


def vendor_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every vendor across the vendor lookup loads."""
    return _written_history(spark, root, "vendor_loads", VENDOR_TRACKED, VENDOR_COLUMNS)


def follow_lookup(spark: SparkSession, root: str, name: str, run_dir: str) -> DataFrame:
    """Apply the lookup's loads since the last snapshot run, one run each, and copy the history to its gold dimension.

    Nothing is written if a load has two different rows for one key.
    """
    lookup, tracked, columns = LOOKUPS[name], *HISTORIES[name]
    loads = load_lookup(spark, root, name)
    check_unique_per_load(loads.distinct(), lookup.key, LOADED_AT)
    path = layer_path(run_dir, "snapshots", f"snap_{lookup.dimension}")
    last = stored_history(spark, path)[1]
    fresh = loads if last is None else loads.where(F.unix_micros(LOADED_AT) > last)
    for row in fresh.select(LOADED_AT).distinct().orderBy(LOADED_AT).collect():  # loads are few
        run_snapshot(spark, path, loads.where(F.col(LOADED_AT) == row[0]), lookup.key, tracked, row[0])
    history = stored_history(spark, path)[0]
    if history is None:
        history = history_from_loads(loads, lookup.key, tracked)
    write_table(history.select(*columns).coalesce(1), layer_path(run_dir, "gold", lookup.dimension))
    return spark.read.parquet(layer_path(run_dir, "gold", lookup.dimension))


def dim_taxi_zone_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the zone lookup, kept run by run and published as a gold dimension."""
    return follow_lookup(spark, root, "zone_loads", new_run_dir(spark, "dim_taxi_zone"))


def dim_vendor_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the vendor lookup, kept run by run and published as a gold dimension."""
    return follow_lookup(spark, root, "vendor_loads", new_run_dir(spark, "dim_vendor"))


def yellow_vendor_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow trips with the vendor's names and provider status valid at pickup time."""
    feed = FEEDS["yellow"]
    found = as_of_lookup(clean_trips(spark, root, "yellow").select(*feed.key), vendor_history(spark, root), "VendorID", "VendorId",
                         feed.pickup, {**{name: name for name in VENDOR_TRACKED}, "valid_from": "version_valid_from"})
    return found.select(*feed.key, *VENDOR_TRACKED, "version_valid_from")


def zones_as_of(trips: DataFrame, zones: DataFrame, pickup: str, prefix_columns: dict) -> DataFrame:
    """Attach the zone version valid at pickup for each (zone column -> output prefix)."""
    out = trips
    for zone_col, prefix in prefix_columns.items():
        out = as_of_lookup(out, zones, zone_col, "LocationID", pickup, {
            "Zone": f"{prefix}_zone", "Borough": f"{prefix}_borough",
            "service_zone": f"{prefix}_service_zone"})
    return out


def yellow_zone_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow trips with the pickup and dropoff zone versions valid at pickup time."""
    feed = FEEDS["yellow"]
    trips = clean_trips(spark, root, "yellow").select(*feed.key)
    enriched = zones_as_of(trips, zone_history(spark, root), feed.pickup,
                           {"PULocationID": "pickup", "DOLocationID": "dropoff"})
    return enriched.select(*feed.key, "pickup_zone", "pickup_borough", "pickup_service_zone",
                           "dropoff_zone", "dropoff_borough", "dropoff_service_zone")


def _current_zone_names(trips: DataFrame, zones_now: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    out = current_lookup(trips, zones_now, pickup_col, "LocationID",
                         {"Zone": "pickup_zone", "Borough": "pickup_borough"})
    return current_lookup(out, zones_now, dropoff_col, "LocationID",
                          {"Zone": "dropoff_zone", "Borough": "dropoff_borough"})


def star_enriched(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Clean cab trips with names from the current dimension rows; unmatched codes give NULL."""
    feed = FEEDS[name]
    trips = clean_trips(spark, root, name)
    zones_now = current_rows(zone_history(spark, root))
    vendors_now = current_rows(vendor_history(spark, root))
    out = current_lookup(trips, vendors_now, "VendorID", "VendorId", {"vendor_name": "vendor_name"})
    out = current_lookup(out, load_lookup(spark, root, "rate_codes"), "RatecodeID", "RatecodeId",
                         {"rate_code_name": "rate_code_name"})
    out = current_lookup(out, load_lookup(spark, root, "payment_types"), "payment_type_id",
                         "payment_type_id", {"payment_type_name": "payment_type_name"})
    names = ["vendor_name", "rate_code_name", "payment_type_name"]
    if name == "green":
        out = current_lookup(out, load_lookup(spark, root, "trip_types"), "trip_type", "trip_type_id",
                             {"trip_type_name": "trip_type_name"})
        names = ["trip_type_name"] + names
    out = _current_zone_names(out, zones_now, "PULocationID", "DOLocationID")
    return out.select(*feed.key, *names, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


def yellow_star_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean yellow trips resolved against the current dimensions."""
    return star_enriched(spark, root, "yellow")


def green_star_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean green trips resolved against the current dimensions."""
    return star_enriched(spark, root, "green")


def fhvhv_zone_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Clean high-volume trips with their current pickup and dropoff zone names."""
    feed = FEEDS["fhvhv"]
    trips = clean_trips(spark, root, "fhvhv").select(*feed.key)
    zones_now = current_rows(zone_history(spark, root))
    out = _current_zone_names(trips, zones_now, "PULocationID", "DOLocationID")
    return out.select(*feed.key, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")
