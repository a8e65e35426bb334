"""Declarations of the four trip feeds.

A feed is data, not code: its declared schema, its trip times and zones, its
trip key, the ordered rules that label each row, the labels kept in the clean
table, the clean table's columns and the assertions run on it.  The generic
operators in :mod:`tripforge.operators` interpret these declarations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripforge.functions import elapsed_seconds, first_match, format_duration

INGESTION_AT = "ingestion_at"


def _schema(spec: str) -> StructType:
    types = {
        "int": IntegerType(),
        "long": LongType(),
        "double": DoubleType(),
        "string": StringType(),
        "ts": TimestampNTZType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Declared bronze schemas, in file order.  Trip times are read as wall-clock
# TIMESTAMP_NTZ so that values and keys never depend on a session time zone.
YELLOW_SCHEMA = _schema(
    "VendorID int, tpep_pickup_datetime ts, tpep_dropoff_datetime ts, passenger_count long,"
    "trip_distance double, RatecodeID long, store_and_fwd_flag string, PULocationID int,"
    "DOLocationID int, payment_type long, fare_amount double, extra double, mta_tax double,"
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double,"
    "congestion_surcharge double, Airport_fee double, cbd_congestion_fee double"
)
GREEN_SCHEMA = _schema(
    "VendorID int, lpep_pickup_datetime ts, lpep_dropoff_datetime ts, store_and_fwd_flag string,"
    "RatecodeID long, PULocationID int, DOLocationID int, passenger_count long,"
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double,"
    "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double,"
    "payment_type long, trip_type long, congestion_surcharge double, cbd_congestion_fee double"
)
FHV_SCHEMA = _schema(
    "dispatching_base_num string, pickup_datetime ts, dropOff_datetime ts, PUlocationID long,"
    "DOlocationID long, SR_Flag long, Affiliated_base_number string"
)
FHVHV_SCHEMA = _schema(
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string,"
    "request_datetime ts, on_scene_datetime ts, pickup_datetime ts, dropoff_datetime ts,"
    "PULocationID int, DOLocationID int, trip_miles double, trip_time long,"
    "base_passenger_fare double, tolls double, bcf double, sales_tax double,"
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double,"
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string,"
    "wav_request_flag string, wav_match_flag string, cbd_congestion_fee double"
)


@dataclass(frozen=True)
class Check:
    """One assertion on a clean table.

    ``kind`` is ``unique``, ``not_null``, ``accepted_values`` or ``expression``.
    ``values`` lists accepted values; ``predicate`` builds the expression that
    must hold (a NULL result passes).
    """

    kind: str
    column: str
    severity: str = "error"
    values: tuple = ()
    predicate: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"


def _checks(
    unique: str,
    not_null: list[str],
    accepted: list[tuple[str, tuple, str]],
    expressions: list[tuple[str, Callable[[Column], Column]]],
) -> tuple[Check, ...]:
    out = [Check("unique", unique)]
    out += [Check("not_null", c) for c in not_null]
    out += [Check("accepted_values", c, sev, values=vals) for c, vals, sev in accepted]
    out += [Check("expression", c, predicate=p) for c, p in expressions]
    return tuple(out)


@dataclass(frozen=True)
class Feed:
    """Everything the generic cleaning operators need to know about a feed."""

    name: str
    table: str
    schema: StructType
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    key: tuple[str, ...]
    id_column: str
    label: Callable[[DataFrame], DataFrame]
    audit_label: str
    kept_labels: tuple[str, ...]
    output: tuple[str, ...]
    checks: tuple[Check, ...] = field(default=())
    fare: str | None = None
    renames: tuple[tuple[str, str], ...] = ()

    def kept(self) -> Column:
        """True for rows that the clean table keeps."""
        return F.col(self.audit_label).isin(*self.kept_labels)


# ---------------------------------------------------------------- yellow, green

# Payment types 4 and 6 are a disputed and a voided trip.
REFUND_PAYMENT_TYPES = (4, 6)
CAB_KEPT_LABELS = ("valid", "valid_refund", "suspicious_negative_fare", "suspicious_negative_total")


def _cab_quality(df: DataFrame, pickup: str, dropoff: str, passenger_label: str,
                 fare_cap: float, refund_on_total: bool) -> Column:
    s = elapsed_seconds(pickup, dropoff)
    dist, pax = F.col("trip_distance"), F.col("passenger_count")
    fare, total, pay = F.col("fare_amount"), F.col("total_amount"), F.col("payment_type")
    refund_pay = pay.isin(*REFUND_PAYMENT_TYPES)
    refund_amount = (fare < 0) | (total < 0) if refund_on_total else fare < 0
    return first_match(
        [
            (s <= 0, "invalid_pickup_and_drop_time"),
            ((dist < 0) | (dist > 100), "invalid_distance"),
            ((pax < 0) | (pax > 6), passenger_label),
            (F.col("mta_tax") < 0, "invalid_tax"),
            (F.col("improvement_surcharge") < 0, "invalid_surcharge"),
            (fare > fare_cap, "invalid_fare_amount"),
            ((fare < 0) & ~refund_pay, "suspicious_negative_fare"),
            ((total < 0) & ~refund_pay, "suspicious_negative_total"),
            (refund_amount & refund_pay, "valid_refund"),
        ],
        "valid",
    )


def _all_null(*cols: str) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def label_yellow(df: DataFrame) -> DataFrame:
    pax = F.col("passenger_count")
    completeness = first_match(
        [
            (pax == 0, "Not_recorded"),
            (_all_null("passenger_count", "RatecodeID", "store_and_fwd_flag"), "Incomplete_vendor_feed"),
            (pax.isNull(), "Partial_null"),
        ],
        "Complete",
    )
    return df.withColumns({
        "data_completeness_flag": completeness,
        "row_quality_flag": _cab_quality(df, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                         "invalid_passenger", 500.0, False),
    })


def label_green(df: DataFrame) -> DataFrame:
    pax = F.col("passenger_count")
    completeness = first_match(
        [
            (_all_null("passenger_count", "RatecodeID", "store_and_fwd_flag"), "Vendor_feed_incomplete"),
            (pax == 0, "Not_recorded"),
            (pax.isNull(), "Partial_null"),
        ],
        "Complete",
    )
    return df.withColumns({
        "data_completeness_flag": completeness,
        "row_quality_flag": _cab_quality(df, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                                         "invalid_passenger_count", 400.0, True),
    })


_CAB_KEY_TAIL = ("PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                 "fare_amount", "total_amount")

_VENDORS = (1, 2, 6, 7)
_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
_RATE_CODES = (1, 2, 3, 4, 5, 6, 99)


def _cab_checks(id_column: str, pickup: str, dropoff: str, completeness_labels: tuple) -> tuple[Check, ...]:
    return _checks(
        unique=id_column,
        not_null=[id_column, "VendorID", pickup, dropoff, "trip_distance", "fare_amount",
                  "PULocationID", "DOLocationID", "data_completeness_flag", "row_quality_flag"],
        accepted=[
            ("VendorID", _VENDORS, "error"),
            ("payment_type_id", _PAYMENT_TYPES, "warn"),
            ("RatecodeID", _RATE_CODES, "warn"),
            ("data_completeness_flag", completeness_labels, "error"),
            ("row_quality_flag", CAB_KEPT_LABELS, "error"),
        ],
        expressions=[
            ("trip_distance", lambda c: c >= 0),
            ("PULocationID", lambda c: c > 0),
            ("DOLocationID", lambda c: c > 0),
        ],
    )


YELLOW = Feed(
    name="yellow",
    table="yellow_trips",
    schema=YELLOW_SCHEMA,
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    key=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime") + _CAB_KEY_TAIL,
    id_column="yellow_taxi_trip_id",
    label=label_yellow,
    audit_label="row_quality_flag",
    kept_labels=CAB_KEPT_LABELS,
    output=(
        "yellow_taxi_trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "trip_duration", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
        "PULocationID", "DOLocationID", "payment_type_id", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "Airport_fee", "cbd_congestion_fee", "ingestion_at",
        "data_completeness_flag", "row_quality_flag",
    ),
    checks=_cab_checks("yellow_taxi_trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                       ("Complete", "Incomplete_vendor_feed", "Partial_null", "Not_recorded")),
    fare="fare_amount",
    renames=(("payment_type", "payment_type_id"),),
)

GREEN = Feed(
    name="green",
    table="green_trips",
    schema=GREEN_SCHEMA,
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    key=("VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime") + _CAB_KEY_TAIL,
    id_column="green_taxi_trip_id",
    label=label_green,
    audit_label="row_quality_flag",
    kept_labels=CAB_KEPT_LABELS,
    output=(
        "green_taxi_trip_id", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
        "trip_duration", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
        "PULocationID", "DOLocationID", "payment_type_id", "trip_type", "fare_amount", "extra",
        "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "cbd_congestion_fee", "ingestion_at",
        "data_completeness_flag", "row_quality_flag",
    ),
    checks=_cab_checks("green_taxi_trip_id", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                       ("Complete", "Vendor_feed_incomplete", "Partial_null", "Not_recorded")),
    fare="fare_amount",
    renames=(("payment_type", "payment_type_id"),),
)

# ------------------------------------------------------------------------ FHV

FHV_DISPATCH_KEPT = ("self_dispatched", "cross_base_dispatch", "non_affiliated_or_independent")


def label_fhv(df: DataFrame) -> DataFrame:
    base, affiliated = F.col("dispatching_base_num"), F.col("Affiliated_base_number")
    pu, do = F.col("PUlocationID"), F.col("DOlocationID")
    s = elapsed_seconds("pickup_datetime", "dropOff_datetime")
    dispatch = first_match(
        [
            (base.isNull(), "invalid_no_dispatcher"),
            (affiliated.isNull(), "non_affiliated_or_independent"),
            (base == affiliated, "self_dispatched"),
        ],
        "cross_base_dispatch",
    )
    quality = first_match(
        [
            (s <= 0, "invalid_pu_do_time"),
            (pu < 0, "invalid_pu_location"),
            (do < 0, "invalid_do_location"),
        ],
        "valid_row",
    )
    location = first_match(
        [
            (pu.isNull() & do.isNull(), "unknown_pickup_dropoff_zone"),
            (pu.isNull(), "unknown_pickup_zone"),
            (do.isNull(), "unknown_dropoff_zone"),
        ],
        "Complete_pu_do_zone",
    )
    return df.withColumns({
        "dispatch_type_flag": dispatch,
        "row_quality": quality,
        "location_flag": location,
        # The audit label: a missing dispatcher outranks the row quality.
        "fhv_label": F.when(base.isNull(), F.lit("invalid_no_dispatcher")).otherwise(quality),
    })


FHV = Feed(
    name="fhv",
    table="fhv_trips",
    schema=FHV_SCHEMA,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
    key=("dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PUlocationID",
         "DOlocationID", "Affiliated_base_number", "SR_Flag"),
    id_column="fhv_trip_id",
    label=label_fhv,
    audit_label="fhv_label",
    kept_labels=("valid_row",),
    output=(
        "fhv_trip_id", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        "trip_duration", "PUlocationID", "DOlocationID", "SR_Flag", "Affiliated_base_number",
        "ingestion_at", "location_flag", "dispatch_type_flag",
    ),
    checks=_checks(
        unique="fhv_trip_id",
        not_null=["fhv_trip_id", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                  "dispatch_type_flag"],
        accepted=[("dispatch_type_flag", FHV_DISPATCH_KEPT, "error")],
        expressions=[],
    ),
    renames=(("dropOff_datetime", "dropoff_datetime"),),
)

# ---------------------------------------------------------------------- FHVHV

# Charges that default to 0 and flags that default to 'N' when missing.
FHVHV_ZERO_DEFAULTS = ("airport_fee", "congestion_surcharge", "cbd_congestion_fee", "tips", "tolls")
FHVHV_FLAG_DEFAULTS = ("shared_request_flag", "shared_match_flag", "access_a_ride_flag",
                       "wav_request_flag", "wav_match_flag")
FHVHV_ROUTING_LABELS = ("direct_dispatch", "same_base_dispatch", "cross_base_dispatch", "unknown")
FHVHV_LICENCES = ("HV0002", "HV0003", "HV0004", "HV0005")


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL charges become 0 and NULL flags 'N'; ``coalesce`` leaves NaN alone."""
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in FHVHV_ZERO_DEFAULTS}
    filled.update({c: F.coalesce(F.col(c), F.lit("N")) for c in FHVHV_FLAG_DEFAULTS})
    return df.withColumns(filled)


def label_fhvhv(df: DataFrame) -> DataFrame:
    df = fill_defaults(df)
    miles, secs = F.col("trip_miles"), F.col("trip_time")
    fare, pay = F.col("base_passenger_fare"), F.col("driver_pay")
    origin, dispatcher = F.col("originating_base_num"), F.col("dispatching_base_num")
    quality = first_match(
        [
            (F.col("hvfhs_license_num").isNull(), "invalid_no_platform"),
            (dispatcher.isNull(), "invalid_no_dispatcher"),
            (F.col("pickup_datetime").isNull(), "invalid_no_pickup_time"),
            (F.col("dropoff_datetime").isNull(), "invalid_no_dropoff_time"),
            (F.col("PULocationID").isNull(), "invalid_no_pickup_location"),
            (F.col("DOLocationID").isNull(), "invalid_no_dropoff_location"),
            (miles.isNull() | (miles <= 0) | (miles > 150), "invalid_trip_miles"),
            (secs.isNull() | (secs <= 0) | (secs > 21600), "invalid_trip_time"),
            (fare.isNull() | (fare < 0) | (fare > 500), "invalid_fare"),
            (pay.isNull() | (pay < 0) | (pay > fare), "invalid_driver_pay"),
            (elapsed_seconds("pickup_datetime", "dropoff_datetime") <= 0, "invalid_duration"),
        ],
        "valid",
    )
    routing = first_match(
        [
            (origin.isNull() & dispatcher.isNotNull(), "direct_dispatch"),
            (origin == dispatcher, "same_base_dispatch"),
            (origin != dispatcher, "cross_base_dispatch"),
        ],
        "unknown",
    )
    return df.withColumns({
        "row_quality_flag": quality,
        "dispatch_routing_flag": routing,
        # Part of the trip key, so it is computed before deduplication.
        "trip_duration": format_duration("trip_time"),
        "platform_fee": F.round((fare - pay) - F.col("tips"), 2),
    })


FHVHV = Feed(
    name="fhvhv",
    table="fhvhv_trips",
    schema=FHVHV_SCHEMA,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    key=("hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
         "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID",
         "DOLocationID", "trip_miles", "trip_duration"),
    id_column="fhvhv_trip_id",
    label=label_fhvhv,
    audit_label="row_quality_flag",
    kept_labels=("valid",),
    output=(
        "fhvhv_trip_id", "hvfhs_license_num", "dispatching_base_num", "originating_base_num",
        "request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime",
        "trip_duration", "PULocationID", "DOLocationID", "trip_miles", "base_passenger_fare",
        "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
        "tips", "driver_pay", "platform_fee", "shared_request_flag", "shared_match_flag",
        "access_a_ride_flag", "wav_request_flag", "wav_match_flag", "dispatch_routing_flag",
        "row_quality_flag", "ingestion_at",
    ),
    checks=_checks(
        unique="fhvhv_trip_id",
        not_null=["fhvhv_trip_id", "hvfhs_license_num", "base_passenger_fare", "driver_pay",
                  "trip_miles", "dispatch_routing_flag"],
        accepted=[
            ("hvfhs_license_num", FHVHV_LICENCES, "warn"),
            ("dispatch_routing_flag", FHVHV_ROUTING_LABELS, "error"),
        ],
        expressions=[
            ("base_passenger_fare", lambda c: c >= 0),
            ("driver_pay", lambda c: c >= 0),
            ("trip_miles", lambda c: c > 0),
        ],
    ),
    fare="base_passenger_fare",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (YELLOW, GREEN, FHV, FHVHV)}


def feed(name: str) -> Feed:
    return FEEDS[name]
