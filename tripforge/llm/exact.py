"""Exact duplicates by a tree of merges over sorted runs of text digests.

Every partition turns its digests into one sorted run.  In each round, groups
of partitions exchange parts of their runs: a partition keeps one range of the
digests and merges it with the same range from the others, so after
log(partitions) rounds every range is merged over the whole table.  Equal
digests collapse at every level into one entry with the smallest id and the
number of copies, so a text that a third of all rows share takes one entry per
run, and no task ever holds more than a partition's worth of digests.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import ship_package, stored

#: SHA-256, a second independent hash and the length in bytes identify a text; ids that are null come after all others.
ENTRY = np.dtype([("sha", "V32"), ("check", "<i8"), ("length", "<i8"), ("no_id", "u1"), ("id", "<i8"), ("copies", "<i8")])
RUNS = "run long, part long, entries binary"


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     fan_in: int = 16) -> DataFrame:
    """Group equal texts and name the row that stays in each group.

    Texts are equal when they are identical after replacing every stretch of
    ASCII white space by one space; a null text counts as empty.  Returns one
    row per input row: the id column, ``keep_id`` (the smallest id of the
    group, null only if no row of it has an id), ``group_size``, ``kept`` and
    ``text_sha256``.  Rows that repeat an id count as copies and are all kept
    if that id is the smallest.  ``fan_in`` runs are merged at a time.
    """
    ship_package(docs.sparkSession)
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = stored(docs.select(F.col(id_column).alias("id"), text.alias("text")).select(
        "id", F.unhex(F.sha2("text", 256)).alias("sha"), F.xxhash64("text").alias("check"),
        F.octet_length("text").cast("long").alias("length")), "digests")
    groups = stored(merge_tree(digests, fan_in), "groups")
    key = ["sha", "check", "length"]
    return digests.join(groups, on=key, how="left").select(
        F.col("id").alias(id_column), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def merge_tree(digests: DataFrame, fan_in: int) -> DataFrame:
    """``(sha, check, length, keep_id, copies)`` of every distinct text in ``(id, sha, check, length)``."""
    leaves = max(1, digests.rdd.getNumPartitions())
    levels = next(level for level in range(64) if fan_in ** level >= leaves)
    runs = digests.select("sha", "check", "length", F.isnull("id").alias("no_id"), F.coalesce("id", F.lit(0)).cast("long").alias("id"),
                          F.spark_partition_id().alias("run")).mapInPandas(_run_former(fan_in, levels), RUNS)
    for level in range(1, levels + 1):
        merge = _run_merger(fan_in, level, level < levels)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", "part").applyInPandas(merge, RUNS)
    # Batches of one partition are runs of their own, so even a single partition needs a last merge.
    last = _run_merger(fan_in, levels, False)
    runs = runs if levels else runs.groupBy("run", "part").applyInPandas(last, RUNS)
    return runs.mapInPandas(_groups, "sha binary, check long, length long, keep_id long, copies long")


def _merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs; entries of the same text become one with the smallest id and all copies."""
    for text, same in groupby(heapq.merge(*runs), key=itemgetter(0, 1, 2)):
        first, *others = same  # entries are sorted by id within a text
        yield *first[:5], first[5] + sum(entry[5] for entry in others)


def _ranges(run: int, entries: Iterator[tuple], parts: int) -> pd.DataFrame:
    """Cut a sorted run into ``parts`` equal ranges of all digests, one row for each range that has entries."""
    cut = [(part, np.array(list(some), ENTRY).tobytes())
           for part, some in groupby(entries, key=lambda entry: int.from_bytes(entry[0][:16], "big") * parts >> 128)]
    return pd.DataFrame({"run": run, "part": [part for part, _ in cut], "entries": [some for _, some in cut]})


def _run_former(fan_in: int, levels: int):
    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                columns = (rows[name] for name in ("sha", "check", "length", "no_id", "id"))
                entries = sorted((*entry, 1) for entry in zip(*columns))
                yield _ranges(int(rows["run"].iloc[0]), _merged([entries]), fan_in if levels else 1)
    return form


def _run_merger(fan_in: int, level: int, more: bool):
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        runs = [np.frombuffer(run, ENTRY).tolist() for run in rows["entries"]]
        return _ranges(int(key[0]), _merged(runs), fan_in ** (level + more))
    return merge


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for run in rows["entries"]:
            sha, check, length, no_id, first, copies = zip(*np.frombuffer(run, ENTRY).tolist())
            yield pd.DataFrame({"sha": sha, "check": check, "length": length, "copies": copies,
                                "keep_id": pd.array([None if no else x for no, x in zip(no_id, first)], "Int64")})
