"""Incremental maintenance of Parquet tables: watermarks and upserts.

Plain Parquet has no MERGE, so an upsert looks up which keys of the batch the
table already holds.  In each partition the side with fewer rows is sent to the
other, so neither is shuffled unless both are large.  Partitions that hold some
of the keys are written back without these rows and with the batch's, by
dynamic partition overwrite; to all others the batch is appended.  Rows that
stay are copied from file to file.  Every trip key contains the pickup time, so
a trip never moves between partitions.  One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions import null_safe_join_condition
from tripforge.sources.tables import balanced, read_if_exists, write_partitions

#: Keys that every executor can hold at once; partitions with more are matched by a shuffle.
FEW = 1_000_000


def high_watermark(target: DataFrame | None, column: str):
    """Largest ``column`` value in the target; None for a missing or empty one."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def newer_than(df: DataFrame, watermark, column: str) -> DataFrame:
    """Rows strictly after the watermark; everything when there is none.

    The watermark is a literal, so the filter reaches the Parquet scan.
    """
    if watermark is None:
        return df
    return df.where(F.col(column) > F.lit(watermark))


def partition_filter(column: str, values: Sequence) -> Column:
    """Null-safe membership, so the NULL partition can be selected too."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def count_by(df: DataFrame, column: str) -> dict:
    """Rows for each value of a partition column: calendar months, so a short list whatever the data volume."""
    return dict(df.groupBy(column).count().collect())


def within_few(counts: dict) -> list:
    """The partitions, smallest first, whose keys together are few enough for every executor."""
    chosen, total = [], 0
    for value in sorted(counts, key=counts.get):
        total += counts[value]
        if total > FEW:
            break
        chosen.append(value)
    return chosen


def held_rows(target: DataFrame, batch: DataFrame, key: str, partition_by: str, columns: Sequence[str] = ()) -> DataFrame:
    """Key, partition and ``columns`` of the target's rows whose key is in ``batch``; both are unique on ``key``."""
    arrived = count_by(batch, partition_by)
    target = target.where(partition_filter(partition_by, list(arrived)))
    held = count_by(target, partition_by)
    few = within_few({value: min(held[value], arrived[value]) for value in held})
    send_batch = [value for value in few if arrived[value] <= held[value]]
    send_held = [value for value in few if arrived[value] > held[value]]
    both_large = [value for value in held if value not in few]

    def sides(values: Sequence) -> tuple[DataFrame, DataFrame]:
        chosen = partition_filter(partition_by, values)
        return target.where(chosen).select(key, partition_by, *columns), batch.where(chosen).select(key)

    old, new = sides(both_large)
    found = old.join(new, on=key)
    if send_batch:
        old, new = sides(send_batch)
        found = found.unionByName(old.join(F.broadcast(new), on=key))
    if send_held:
        old, new = sides(send_held)
        found = found.unionByName(F.broadcast(old).join(new, on=key))
    return found


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str, partition_by: str, columns: Sequence[str],
           balance: bool = True, replaced: DataFrame | None = None) -> int:
    """Replace matching rows whole, insert new ones, delete nothing.

    ``batch`` must be unique on ``key`` and carry ``partition_by``.  A batch
    that is read from files laid out by the same partitions needs no
    ``balance``.  ``replaced`` is the persisted result of :func:`held_rows`, if
    it is known already.  Returns the number of partitions that got rows (0
    when the batch is empty).
    """
    batch = batch.select(*columns, partition_by)
    touched = list(count_by(batch, partition_by))
    if not touched:
        return 0
    batch = batch.where(partition_filter(partition_by, touched))
    arriving = balanced(batch, partition_by) if balance else batch
    target = read_if_exists(spark, path)
    if target is None:
        write_partitions(arriving, path, partition_by)
        return len(touched)
    current = target.select(*columns, partition_by)
    stale = held_rows(current, batch, key, partition_by).persist() if replaced is None else replaced
    try:
        counts = count_by(stale, partition_by)
        if counts:
            few = within_few(counts)
            many = [value for value in counts if value not in few]
            rows = arriving.where(partition_filter(partition_by, list(counts)))
            for values, send in ((few, F.broadcast), (many, lambda keys: keys)):
                if values:
                    chosen = partition_filter(partition_by, values)
                    rows = rows.unionByName(current.where(chosen).join(send(stale.where(chosen).select(key)), on=key, how="left_anti"))
            write_partitions(rows, path, partition_by)
    finally:
        if replaced is None:
            stale.unpersist()
    others = [value for value in touched if value not in counts]
    if others:
        write_partitions(arriving.where(partition_filter(partition_by, others)), path, partition_by, append=True)
    return len(touched)


def semi_join_null_safe(df: DataFrame, groups: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` match a row of ``groups``, NULL matching NULL."""
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = term if cond is None else cond & term
    return df.join(g, on=cond, how="left_semi")


__all__ = [
    "held_rows",
    "high_watermark",
    "newer_than",
    "null_safe_join_condition",
    "semi_join_null_safe",
    "upsert",
]
