"""Landing delivered files, held with their bytes in a table, in the bronze tables.

Each file is placed in its feed's directory and its rows are appended to the
feed's bronze table under the declared columns, whatever columns the file has.
A ledger for each feed lists the files that were landed and those that can't
be read, so a later run takes only new ones.  The rows of a run are one
partition of the bronze table and the ledger is written last: a run that was
stopped in between is repeated and replaces that partition.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.landing import FEED_PREFIXES, place_files, route_files
from tripforge.sources.rescue import RESCUED, conform
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, read_table, write_table

LANDED = ("feed", "file_path", INGESTION_AT, "pickup_datetime", "dropoff_datetime", "pickup_location_id",
          "dropoff_location_id", RESCUED)
FILE = "_delivered_file"
BATCH = "_batch"


def _with_columns_of_files(files: DataFrame) -> DataFrame:
    """Add ``columns``, the schema of each file as JSON, or NULL if it isn't complete Parquet."""
    def schema_of(content: bytes) -> str | None:
        try:
            return from_arrow_schema(pq.read_schema(io.BytesIO(content)), prefer_timestamp_ntz=True).json()
        except (pa.ArrowException, OSError):
            return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                found = pa.array([schema_of(row["content"][0].as_py())], pa.string())
                yield pa.RecordBatch.from_arrays([*row.columns, found], [*row.schema.names, "columns"])

    return files.mapInArrow(run, StructType([*files.schema]).add("columns", "string"))


def _rows_of_files(files: DataFrame, columns: StructType) -> DataFrame:
    """All rows of files that have these columns, with the file's name and stamp."""
    schema = StructType([*columns]).add(FILE, "string").add(INGESTION_AT, "timestamp")
    inner = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for rows in pq.ParquetFile(io.BytesIO(batch["content"][i].as_py())).iter_batches(4096):
                    rows = pa.Table.from_batches([rows]).cast(inner).combine_chunks()
                    for name in ("file_path", "delivered_at"):
                        rows = rows.append_column(name, pa.repeat(batch[name][i], len(rows)))
                    yield from rows.rename_columns(schema.names).to_batches()

    return files.select("file_path", "delivered_at", "content").mapInArrow(run, schema)


def land_files(spark: SparkSession, deliveries: DataFrame, run_dir: str) -> None:
    """Land all files not landed before under ``run_dir``.

    ``deliveries`` has ``file_path``, ``delivered_at`` and ``content``.  Besides
    the bronze tables this writes the placed files, the number placed in each
    directory (``audit/placed_files``) and each feed's ledger
    (``audit/landed/<feed>``), in which ``readable`` is false for files that
    land nothing.
    """
    routed = _with_columns_of_files(route_files(deliveries).select("file_path", "delivered_at", "content", "feed", "target_dir"))
    ledger = read_if_exists(spark, layer_path(run_dir, "audit", "landed"))
    number = 0
    if ledger is not None:
        routed = routed.join(ledger.select("file_path"), on="file_path", how="left_anti")
        number = ledger.agg(F.max(BATCH)).first()[0] + 1
    placed_path = f"{layer_path(run_dir, 'raw', 'placed')}/{BATCH}={number}"
    counts = place_files(routed.withColumn("shape", F.md5("columns")), placed_path, "shape")
    if not sum(counts.values()):
        return
    write_table(spark.createDataFrame(list(counts.items()), "target_dir string, files long"),
                f"{layer_path(run_dir, 'audit', 'placed_files')}/{BATCH}={number}")
    placed = spark.read.parquet(placed_path)
    for name in FEED_PREFIXES:
        _land_feed(FEEDS[name], placed.where(F.col("feed") == name), run_dir, number)
    done = placed.select("file_path", "feed", F.col("columns").isNotNull().alias("readable"))
    write_table(done, f"{layer_path(run_dir, 'audit', 'landed')}/{BATCH}={number}", partition_by="feed")


def _land_feed(feed: Feed, files: DataFrame, run_dir: str, number: int) -> None:
    # Files have few different sets of columns, however many files there are.
    shapes = files.where(F.col("columns").isNotNull()).select("shape", "columns").distinct().collect()
    if shapes:
        groups = [conform(_rows_of_files(files.where(F.col("shape") == row.shape), StructType.fromJson(json.loads(row.columns))),
                          feed.schema, carry=(FILE, INGESTION_AT)) for row in shapes]
        write_table(reduce(DataFrame.unionByName, groups), f"{layer_path(run_dir, 'bronze', feed.table)}/{BATCH}={number}")


def landed_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """What all feeds landed, one row per trip: file, stamp, times, zones and rescued values."""
    parts = [spark.createDataFrame([], "feed string, file_path string, ingestion_at timestamp, pickup_datetime timestamp_ntz, "
                                       "dropoff_datetime timestamp_ntz, pickup_location_id long, dropoff_location_id long, "
                                       "_rescued_data string")]
    for name in FEED_PREFIXES:
        feed = FEEDS[name]
        table = read_if_exists(spark, layer_path(run_dir, "bronze", feed.table))
        if table is not None:
            parts.append(table.select(
                F.lit(name).alias("feed"), F.col(FILE).alias("file_path"), INGESTION_AT, F.col(feed.pickup).alias("pickup_datetime"),
                F.col(feed.dropoff).alias("dropoff_datetime"), F.col(feed.pickup_zone).cast("long").alias("pickup_location_id"),
                F.col(feed.dropoff_zone).cast("long").alias("dropoff_location_id"), RESCUED))
    return reduce(DataFrame.unionByName, parts)


def land_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivered trip file in its feed's bronze table, each row exactly once."""
    run_dir = new_run_dir(spark, "land_delivered_files")
    land_files(spark, read_table(spark, root, "delivered_files"), run_dir)
    return landed_rows(spark, run_dir)


def schema_drift(landed: DataFrame) -> DataFrame:
    """Delivered columns that are undeclared or didn't convert, per feed and load, read back from the rescued values."""
    declared = F.create_map(*(x for name in FEED_PREFIXES for x in (
        F.lit(name), F.array(*(F.lit(field.lower()) for field in FEEDS[name].schema.names)))))
    loads = landed.groupBy("feed", INGESTION_AT).agg(F.count("*").alias("landed_rows"))
    names = (landed.select("feed", INGESTION_AT, F.explode(F.json_object_keys(RESCUED)).alias("column_name"))
             .groupBy("feed", INGESTION_AT, "column_name").agg(F.count("*").alias("rescued_rows")))
    known = F.array_contains(declared[F.col("feed")], F.lower("column_name"))
    return names.join(loads, on=["feed", INGESTION_AT]).select(
        "feed", INGESTION_AT, "column_name", F.when(known, "retyped").otherwise("undeclared").alias("drift"), "rescued_rows", "landed_rows")


def bronze_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared and retyped columns of each load of delivered files."""
    return schema_drift(land_delivered_files(spark, root))
