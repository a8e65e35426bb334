"""Reading input tables and writing the layered tables.

Input tables are single Parquet datasets named ``<root>/<name>.parquet``.
Written tables live under a working root taken from the session's
``spark.checkpoint.dir`` (a folder every executor can reach on a cluster), one
fresh sub-folder per job run, addressed by path: ``<run>/<layer>/<table>``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, since there every task shares
    the machine; a cluster session without a shared folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripforge-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the tables of one job run."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def layer_path(run_dir: str, layer: str, table: str) -> str:
    return f"{run_dir}/{layer}/{table}"


def read_if_exists(spark: SparkSession, path: str, **options) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the table at ``path``, or, when partitioned, only the partitions in ``df``."""
    if partition_by:
        write_partitions(balanced(df, partition_by), path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)


def balanced(df: DataFrame, partition_by: str) -> DataFrame:
    """Deal rows out by partition: small partitions become one file each, and large ones are split over several tasks."""
    return df.hint("rebalance", F.col(partition_by))


def write_partitions(df: DataFrame, path: str, partition_by: str, append: bool = False) -> None:
    """Replace the partitions in ``df``, or ``append`` to them.

    Dynamic partition overwrite stages the new files and swaps the touched
    partitions at commit, so a table can be rewritten from a plan that reads
    its own untouched partitions.  Trip ids are hex digits, which Zstandard
    halves and Spark's default codec leaves as they are.
    """
    writer = df.write.partitionBy(partition_by).option("compression", "zstd")
    if append:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


__all__ = [
    "balanced",
    "layer_path",
    "new_run_dir",
    "read_if_exists",
    "read_table",
    "table_path",
    "work_root",
    "write_partitions",
    "write_table",
]
