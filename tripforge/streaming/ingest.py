"""Bronze ingest: raw trip files appended to the bronze tables exactly once.

Each feed has its own stream of new files and its own checkpoint.  The stream
carries only the names of files not seen before, so a run opens no others,
and files whose columns changed don't stop it: every batch of files is read in
groups with a common schema and held to the declared one.  A batch becomes one
partition of the bronze table; when it is repeated after a stop or a lost
executor it replaces that partition, so nothing is appended twice.
Corrections must arrive under a new file name: a path already processed is not
read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripforge.sources.feeds import FEEDS, INGESTION_AT, Feed
from tripforge.sources.rescue import RESCUED
from tripforge.sources.schemas import read_drifting
from tripforge.sources.tables import layer_path, new_run_dir, read_if_exists, table_path

#: Partition column of a bronze table: the stream's batch that brought the rows.
BATCH = "_batch"


def stamp_ingestion(df: DataFrame, at=None) -> DataFrame:
    """Add ``ingestion_at`` when the delivery lacks it: the current time, or ``at``."""
    if INGESTION_AT in df.columns:
        return df
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTION_AT, value)


def new_files(spark: SparkSession, source_dir: str, file_glob: str | None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of new files as a streaming DataFrame; their content is not read.

    ``source_dir`` is a folder, or a table of one or many files; a glob picks
    files of the feed by name where the folder also holds others.
    """
    listing = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(listing).option("pathGlobFilter", file_glob or "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a table of a single file only by a pattern; this one matches just the table.
    return reader.load(source_dir if file_glob else f"{source_dir[:-1]}[{source_dir[-1]}]").select("path")


def start_drain(spark: SparkSession, feed: Feed, files: DataFrame, process: Callable[[DataFrame, int], None],
                checkpoint: str) -> StreamingQuery:
    """Start passing the rows of all new files to ``process``, batch by batch; stops when there are no more files."""
    def run(batch: DataFrame, number: int) -> None:
        rows, broken = read_drifting(spark, feed, [row.path for row in batch.collect()], stamp_ingestion)
        if broken:
            raise OSError(f"can't read {len(broken)} files of feed {feed.name}, such as {broken[0]}")
        process(rows, number)

    return (files.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_ingest(spark: SparkSession, feed: Feed, source_dir: str, file_glob: str | None, bronze_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start draining one feed's new files into its bronze table."""
    def append(rows: DataFrame, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{bronze_path}/{BATCH}={number}")

    return start_drain(spark, feed, new_files(spark, source_dir, file_glob, max_files_per_trigger), append, checkpoint)


def ingest_feeds(spark: SparkSession, sources: dict[str, tuple[str, str | None]], run_dir: str) -> dict[str, str]:
    """Drain several feeds concurrently, one stream and checkpoint each; wait for all.

    ``sources`` maps a feed name to ``(source_dir, file_glob)``.  Returns the
    bronze table path of each feed.
    """
    paths, queries = {}, []
    for name, (source_dir, glob) in sources.items():
        feed = FEEDS[name]
        paths[name] = layer_path(run_dir, "bronze", feed.table)
        checkpoint = layer_path(run_dir, "_checkpoints", f"ingest_{feed.table}")
        queries.append(start_ingest(spark, feed, source_dir, glob, paths[name], checkpoint))
    for q in queries:
        q.awaitTermination()
    return paths


def read_bronze(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """A bronze table under the declared schema; rows that came before a column was declared have NULL there."""
    table = read_if_exists(spark, path, mergeSchema=True)
    columns = [*feed.schema, *StructType.fromDDL(f"{INGESTION_AT} timestamp, {RESCUED} string")]
    if table is None:
        return spark.createDataFrame([], StructType(columns))
    known = {name.lower() for name in table.columns}
    return table.select(*(F.col(f.name) if f.name.lower() in known else F.lit(None).cast(f.dataType).alias(f.name) for f in columns))


def ingest_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    feed = FEEDS[name]
    run_dir = new_run_dir(spark, f"ingest_{name}_bronze")
    paths = ingest_feeds(spark, {name: (table_path(root, feed.table), None)}, run_dir)
    return read_bronze(spark, feed, paths[name])


def ingest_yellow_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land new yellow trip files in bronze under the 20-column schema, with rescue."""
    return ingest_bronze(spark, root, "yellow")


def ingest_green_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land new green trip files in bronze under the 21-column schema, with rescue."""
    return ingest_bronze(spark, root, "green")


def ingest_fhv_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land new fhv trip files in bronze under the 7-column schema, with rescue."""
    return ingest_bronze(spark, root, "fhv")


def ingest_fhvhv_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land new fhvhv trip files in bronze under the 25-column schema, with rescue."""
    return ingest_bronze(spark, root, "fhvhv")
