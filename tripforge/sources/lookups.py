"""Lookup tables (seeds) with declared column types.

The key column is an INT and every other column a STRING, kept exactly as
delivered: case, blanks, non-ASCII text and the literal ``N/A`` all survive.
Lookups can come as Parquet tables or as CSV files with a header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from tripforge.sources.tables import read_table


def _lookup_schema(key: str, *text: str, loaded_at: bool = False) -> StructType:
    fields = [StructField(key, IntegerType(), True)]
    fields += [StructField(c, StringType(), True) for c in text]
    if loaded_at:
        fields.append(StructField("loaded_at", TimestampType(), True))
    return StructType(fields)


@dataclass(frozen=True)
class Lookup:
    table: str
    schema: StructType
    key: str
    dimension: str


LOOKUPS: dict[str, Lookup] = {
    "rate_codes": Lookup("rate_codes", _lookup_schema(
        "RatecodeId", "rate_code_name", "description", "applies_to"), "RatecodeId", "dim_rate_code"),
    "payment_types": Lookup("payment_types", _lookup_schema(
        "payment_type_id", "payment_type_name", "description"), "payment_type_id", "dim_payment_type"),
    "trip_types": Lookup("trip_types", _lookup_schema(
        "trip_type_id", "trip_type_name", "description", "assigned_by"), "trip_type_id", "dim_trip_type"),
    "zone_loads": Lookup("zone_loads", _lookup_schema(
        "LocationID", "Borough", "Zone", "service_zone", loaded_at=True), "LocationID", "dim_taxi_zone"),
    "vendor_loads": Lookup("vendor_loads", _lookup_schema(
        "VendorId", "vendor_name", "vendor_full_name", "tpep_provider", loaded_at=True),
        "VendorId", "dim_vendor"),
}


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns (names matched ignoring case) cast to their types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
        if f.name.lower() in by_lower else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def load_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lookup table under ``root`` with its declared types."""
    lookup = LOOKUPS[name]
    return typed(read_table(spark, root, lookup.table), lookup.schema)


def load_seed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup delivered as a UTF-8 CSV file with a header and optional quoting."""
    lookup = LOOKUPS[name]
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("encoding", "UTF-8").schema(lookup.schema).csv(path))
    return typed(raw, lookup.schema)
