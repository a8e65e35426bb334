"""Helpers that several operators use."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tripforge
from tripforge.sources.tables import new_run_dir

#: Rows that Python works on at a time: texts may be long, and a task has little memory beside the JVM's.
SLICE = 256
#: Rows that Spark hands to Python in one batch, which the executor and the Python process both hold.
BATCH = 1024
#: The ASCII white space that separates words.
SPACE = " \t\n\x0b\x0c\r"
ARROW = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
         "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "map<int,int>": pa.map_(pa.int32(), pa.int32()),
         "array<binary>": pa.list_(pa.binary()), "array<float>": pa.list_(pa.float32())}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on it,
    and what follows reads the written rows instead of computing them again.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Give the executors this package, for operators whose tasks run Python.

    Needed where the package is not installed on every machine; done once per
    Spark application.  Rows with texts are large, so the session's limit on
    the rows of an Arrow batch is also lowered to ``BATCH``, if it is higher.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH:
        spark.conf.set(rows, BATCH)
    context = spark.sparkContext
    if getattr(context, "_tripforge_shipped", False):
        return
    top = os.path.dirname(tripforge.__file__)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(top)))
    target = os.path.join(tempfile.mkdtemp(prefix="tripforge-package-"), "tripforge.zip")
    with open(target, "wb") as out:
        out.write(packed.getvalue())
    context.addPyFile(target)
    context._tripforge_shipped = True


def computed(df: DataFrame, column: str, make: Callable[[], Callable], **fields: str) -> DataFrame:
    """Add columns that Python works out from one column, a slice at a time.

    ``make`` runs once in each task and returns a function that takes the list
    of a slice's values and returns a list for each of ``fields``, whose types
    are the keys of ``ARROW``.  They replace columns that already have these
    names, in any case; other columns pass through as they are.
    """
    ship_package(df.sparkSession)
    place = df.columns.index(column)
    new = {name.lower() for name in fields}
    others = [i for i, name in enumerate(df.columns) if name.lower() not in new]
    schema = StructType([*(df.schema[i] for i in others),
                         *StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))])
    names, kinds = [field.name for field in schema], [ARROW[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                found = compute(rows.column(place).to_pylist())
                columns = [pa.array(values, kind) for values, kind in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in others), *columns], names)

    return df.mapInArrow(run, schema)


def once_each(work: Callable) -> Callable:
    """Work on a list of values, but only once on equal ones: copies of a text often lie next to each other."""
    def run(values: list) -> list:
        known = {value: work(value) for value in set(values)}
        return [known[value] for value in values]
    return run


def learnable(id_column: Column) -> Column:
    """Whether a row may be learned from: true for about three quarters of all ids.

    The rest is held out, so that accuracy can be measured on rows that no
    model has seen.  A null id is never held out.
    """
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 != 2, F.lit(True))


def drawn(key: Column, share: Column | float) -> Column:
    """Whether a row is in a sample of this share, by a 64-bit hash of what the row holds."""
    return F.pmod(key, F.lit(1 << 40)) / float(1 << 40) < share


def spanning(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that links from ``a`` to ``b`` connect it with."""
    label = np.arange(size)
    while True:
        new = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
