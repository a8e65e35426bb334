"""Assertions and audits: check reports, quarantine, reconciliation, late and re-sent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripforge.functions import is_unconvertible, month_start, utc_date
from tripforge.operators.cleaning import label_rows
from tripforge.operators.quality import run_checks, violating_rows, with_gate
from tripforge.plans.silver import clean_trips
from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.lookups import load_lookup
from tripforge.sources.rescue import conform
from tripforge.sources.tables import (
    layer_path,
    new_run_dir,
    read_table,
    write_table,
)

FEED_ORDER = ("yellow", "green", "fhv", "fhvhv")
RAW = "_raw"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled_raw(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Every delivered row, labelled, with the delivered values kept as a struct in ``_raw``."""
    bronze = read_table(spark, root, feed.table)
    raw_cols = [c for c in bronze.columns if c != INGESTION_AT]
    with_raw = bronze.withColumn(RAW, F.struct(*[F.col(f"`{c}`") for c in raw_cols]))
    conformed = conform(with_raw, feed.schema, carry=(INGESTION_AT, RAW), rescue=False)
    labelled = feed.label(conformed)
    for old, new in feed.renames:
        labelled = labelled.withColumnRenamed(old, new)
    return labelled


# ------------------------------------------------------------------ check reports

def silver_checks(spark: SparkSession, root: str, name: str) -> DataFrame:
    feed = FEEDS[name]
    return run_checks(spark, clean_trips(spark, root, name), feed.checks)


def yellow_silver_checks(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen yellow silver assertions in one pass."""
    return silver_checks(spark, root, "yellow")


def green_silver_checks(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen green silver assertions in one pass."""
    return silver_checks(spark, root, "green")


def fhv_silver_checks(spark: SparkSession, root: str) -> DataFrame:
    """The seven fhv silver assertions in one pass."""
    return silver_checks(spark, root, "fhv")


def fhvhv_silver_checks(spark: SparkSession, root: str) -> DataFrame:
    """The twelve fhvhv silver assertions in one pass."""
    return silver_checks(spark, root, "fhvhv")


def silver_checks_gate(spark: SparkSession, root: str) -> DataFrame:
    """All assertions of the four clean tables, and whether they let the refresh publish them."""
    path = layer_path(new_run_dir(spark, "silver_checks_gate"), "audit", "silver_checks")
    write_table(_union([silver_checks(spark, root, name).withColumn("feed", F.lit(name)) for name in FEED_ORDER]), path)
    return with_gate(spark.read.parquet(path)).select("feed", "check_name", "severity", "violations", "status", "gate")


def yellow_check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every clean yellow trip that breaks an assertion, one row per broken check."""
    feed = FEEDS["yellow"]
    return violating_rows(clean_trips(spark, root, "yellow"), feed.checks, feed.key)


# ------------------------------------------------------------------------ audits

def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows per feed and quality label, rejected ones included."""
    parts = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        labelled = labelled_raw(spark, root, feed)
        parts.append(
            labelled.groupBy(F.col(feed.audit_label).alias("label"))
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(RAW).alias("distinct_rows"))
            .select(F.lit(name).alias("feed"), "label",
                    F.col("label").isin(*feed.kept_labels).alias("kept"),
                    "raw_rows", "distinct_rows")
        )
    return _union(parts)


def column_profile(bronze: DataFrame) -> DataFrame:
    """Rows, NULLs and exact number of different values of every column and load.

    Each row becomes narrow pairs of a column and a value, and every task
    reduces them to the pairs it has seen before they are shuffled.
    """
    fields = [field for field in bronze.schema if field.name != INGESTION_AT]
    # 0.0 and -0.0 are one value; all others differ in their text if they differ.
    values = [(F.col(f"`{f.name}`") + 0.0 if isinstance(f.dataType, DoubleType) else F.col(f"`{f.name}`")).cast("string") for f in fields]
    pairs = bronze.select(INGESTION_AT, F.posexplode(F.array(*values)).alias("place", "value"))
    counted = pairs.groupBy(INGESTION_AT, "place", "value").agg(F.count("*").alias("rows"))
    names = F.array(*(F.lit(f.name) for f in fields))
    return counted.groupBy(INGESTION_AT, "place").agg(
        F.sum("rows").alias("total_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
        F.count("value").alias("distinct_values")).select(
        INGESTION_AT, names[F.col("place")].alias("column_name"), "total_rows", "null_rows", "distinct_values")


def bronze_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every delivered column of every feed and load."""
    return _union([column_profile(read_table(spark, root, FEEDS[name].table)).select(F.lit(name).alias("feed"), "*") for name in FEED_ORDER])


QUARANTINE_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "ingestion_at",
    "row_quality_flag", "payment_type",
)


def rejected_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Delivered rows the clean table rejects, converted and labelled, repeats kept."""
    feed = FEEDS[name]
    return label_rows(feed, read_table(spark, root, feed.table)).where(~feed.kept())


def yellow_rejected_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected yellow row to a quarantine table with its label."""
    rejected = rejected_rows(spark, root, "yellow").withColumnRenamed("payment_type_id", "payment_type")
    path = layer_path(new_run_dir(spark, "yellow_quarantine"), "quarantine", "yellow_trips")
    write_table(rejected.select(*QUARANTINE_COLUMNS), path)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and load: rows delivered, rejected, passed and still in the clean table."""
    parts = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        labelled = label_rows(feed, read_table(spark, root, feed.table))
        delivered = labelled.groupBy(INGESTION_AT).agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~feed.kept()).alias("rejected_rows"),
        )
        in_silver = clean_trips(spark, root, name).groupBy(INGESTION_AT).agg(
            F.count(F.lit(1)).alias("silver_rows"))
        parts.append(
            delivered.join(in_silver, on=INGESTION_AT, how="left").select(
                F.lit(name).alias("feed"), INGESTION_AT, "raw_rows", "rejected_rows",
                (F.col("raw_rows") - F.col("rejected_rows")).alias("passed_rows"),
                F.coalesce(F.col("silver_rows"), F.lit(0)).cast("long").alias("silver_rows"),
            )
        )
    return _union(parts)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips delivered in a later load than their pickup month implies.

    A load stamped in month M expects pickups of month M-1; earlier pickups
    are late.  The stamp's month is its UTC calendar month.
    """
    parts = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        raw = conform(read_table(spark, root, feed.table), feed.schema, rescue=False)
        pickup = F.col(feed.pickup)
        expected_from = F.add_months(month_start(utc_date(INGESTION_AT)), -1)
        late = raw.where(pickup.cast("date") < expected_from)
        parts.append(
            late.groupBy(INGESTION_AT, month_start(pickup).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("late_rows"))
            .select(F.lit(name).alias("feed"), INGESTION_AT, "pickup_month", "late_rows")
        )
    return _union(parts)


REDELIVERY_KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
                  "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "total_amount")


def redelivered_trip_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips delivered in several loads: unchanged re-sends versus corrections.

    Values are compared as delivered; grouping makes NULL equal NULL and NaN
    equal NaN.  Distinct counts are computed by a two-level aggregate, so a
    hot key is combined map-side before it is shuffled.
    """
    raw = read_table(spark, root, "yellow_trips")
    rest = [c for c in raw.columns if c != INGESTION_AT]
    grouped = raw.groupBy(*REDELIVERY_KEY).agg(
        F.min(INGESTION_AT).alias("first_ingestion_at"),
        F.max(INGESTION_AT).alias("last_ingestion_at"),
        F.count_distinct(INGESTION_AT).alias("loads"),
        F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("versions"),
    )
    return grouped.where(F.col("loads") >= 2)


def orphan_code_references(spark: SparkSession, root: str) -> DataFrame:
    """Codes in clean cab trips that no lookup knows, with the trips carrying them."""
    known = _union([
        load_lookup(spark, root, "vendor_loads").select(F.lit("vendor").alias("code_kind"),
                                                         F.col("VendorId").cast("long").alias("code")),
        load_lookup(spark, root, "payment_types").select(F.lit("payment_type").alias("code_kind"),
                                                          F.col("payment_type_id").cast("long").alias("code")),
        load_lookup(spark, root, "rate_codes").select(F.lit("rate_code").alias("code_kind"),
                                                       F.col("RatecodeId").cast("long").alias("code")),
        load_lookup(spark, root, "trip_types").select(F.lit("trip_type").alias("code_kind"),
                                                       F.col("trip_type_id").cast("long").alias("code")),
        load_lookup(spark, root, "zone_loads").select(F.lit("pickup_zone").alias("code_kind"),
                                                       F.col("LocationID").cast("long").alias("code")),
        load_lookup(spark, root, "zone_loads").select(F.lit("dropoff_zone").alias("code_kind"),
                                                       F.col("LocationID").cast("long").alias("code")),
    ]).distinct()
    parts = []
    for name in ("yellow", "green"):
        kinds = [("vendor", "VendorID"), ("payment_type", "payment_type_id"), ("rate_code", "RatecodeID"),
                 ("pickup_zone", "PULocationID"), ("dropoff_zone", "DOLocationID")]
        if name == "green":
            kinds.append(("trip_type", "trip_type"))
        codes = F.array(*[F.struct(F.lit(k).alias("code_kind"), F.col(c).cast("long").alias("code"))
                          for k, c in kinds])
        trips = clean_trips(spark, root, name)
        exploded = trips.select(F.explode(codes).alias("_c")).select("_c.code_kind", "_c.code")
        exploded = exploded.where(F.col("code").isNotNull())
        # Pre-aggregate per code before the anti join: the code set is small.
        counted = exploded.groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("trips"))
        orphans = counted.join(known, on=["code_kind", "code"], how="left_anti")
        parts.append(orphans.select(F.lit(name).alias("feed"), "code_kind", "code", "trips"))
    return _union(parts)


def rescued_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered values that cannot take their declared integer type, per feed and column."""
    parts = []
    for name in ("yellow", "green"):
        feed = FEEDS[name]
        raw = read_table(spark, root, feed.table)
        for column in ("passenger_count", "RatecodeID"):
            actual = next(c for c in raw.columns if c.lower() == column.lower())
            bad = raw.where(is_unconvertible(f"`{actual}`", "bigint"))
            parts.append(
                bad.groupBy(F.col(f"`{actual}`").cast("double").alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("feed"), F.lit(actual).alias("column_name"), "raw_value", "rows")
            )
    return _union(parts)


def load_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """The load watermark of each clean table: its largest ``ingestion_at``."""
    return _union([
        clean_trips(spark, root, name).agg(F.max(INGESTION_AT).alias("silver_watermark"))
        .select(F.lit(name).alias("feed"), "silver_watermark")
        for name in FEED_ORDER
    ])
