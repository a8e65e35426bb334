"""Type-2 history of lookups (SCD2) and time-correct joins against it.

A history row is one version of a key: its tracked values, ``valid_from``
and ``valid_to`` (half-open, NULL while current) and ``scd_id``.

:func:`history_from_loads` builds the whole history of a sequence of lookup
loads in one declarative pass (gaps and islands over the load sequence), with
no loop over loads: a version starts where a key appears, reappears after an
absence, or changes a tracked value, and it ends at the next load after its
last one.  :func:`apply_snapshot` is the same rule for one new load against an
existing history, for runs that arrive one at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions import instant_micros, surrogate_key, wall_clock_micros
from tripforge.sources.tables import read_if_exists

#: Partition column of a stored history: the snapshot run that wrote it, as epoch microseconds.
AS_OF = "_as_of"


class SnapshotError(ValueError):
    """A snapshot run that must not be applied."""


def _same(cols: Sequence[str], left_prefix: str, right_prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return cond


def scd_id(key: str) -> Column:
    """Version id: hash of the key and ``valid_from`` (as epoch microseconds)."""
    return surrogate_key(F.col(key), instant_micros("valid_from"))


def check_unique_per_load(rows: DataFrame, key: str, load_col: str) -> None:
    """Fail when one key has two different rows in the same load."""
    clash = rows.groupBy(key, load_col).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise SnapshotError(f"key {key}={clash[0][0]} has conflicting rows in one load")


def history_from_loads(loads: DataFrame, key: str, tracked: Sequence[str],
                       load_col: str = "loaded_at") -> DataFrame:
    """Every version produced by applying each load in ``load_col`` order.

    Exact repeats within a load count once; a key with two different rows in
    one load raises :class:`SnapshotError` before anything is written.
    """
    rows = loads.select(key, *tracked, load_col).distinct()
    check_unique_per_load(rows, key, load_col)
    # One row per load: the number of loads is small and bounded.
    seq = loads.select(load_col).distinct().withColumn(
        "_seq", F.row_number().over(Window.orderBy(load_col)))
    numbered = rows.join(seq, on=load_col)
    by_key = Window.partitionBy(key).orderBy("_seq")
    prev = numbered.select(
        "*",
        F.lag("_seq").over(by_key).alias("_prev_seq"),
        *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in tracked],
    )
    starts = prev.withColumn(
        "_start",
        (F.col("_prev_seq").isNull()
         | (F.col("_prev_seq") != F.col("_seq") - 1)
         | ~_same(tracked, "", "_prev_")).cast("int"),
    )
    versioned = starts.withColumn(
        "_version", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    spans = versioned.groupBy(key, "_version").agg(
        F.min_by(F.struct(*tracked), F.col("_seq")).alias("_vals"),
        F.min(load_col).alias("valid_from"),
        F.max("_seq").alias("_last_seq"),
    )
    ends = seq.select((F.col("_seq") - 1).alias("_last_seq"), F.col(load_col).alias("valid_to"))
    out = spans.join(ends, on="_last_seq", how="left")
    return out.select(
        key, *[F.col(f"_vals.{c}").alias(c) for c in tracked],
        scd_id(key).alias("scd_id"), "valid_from", "valid_to",
    )


def apply_snapshot(history: DataFrame | None, source: DataFrame, key: str,
                   tracked: Sequence[str], as_of, last_as_of=None) -> DataFrame:
    """History after one more snapshot of ``source`` taken at ``as_of``.

    Open versions whose key left the source or whose tracked values changed
    are closed at ``as_of``; new, returning and changed keys open a version.
    ``as_of`` earlier than the previous run is refused.
    """
    if last_as_of is not None and as_of < last_as_of:
        raise SnapshotError(f"as_of {as_of} precedes the last snapshot {last_as_of}")
    src = source.select(key, *tracked).distinct()
    check_unique_per_load(src.withColumn("_load", F.lit(1)), key, "_load")
    cols = [key, *tracked, "scd_id", "valid_from", "valid_to"]
    as_of_col = F.lit(as_of).cast("timestamp")
    if history is None:
        opened = src.withColumn("valid_from", as_of_col).withColumn("valid_to", F.lit(None).cast("timestamp"))
        return opened.withColumn("scd_id", scd_id(key)).select(*cols)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    o = open_.select(*[F.col(c).alias(f"_o_{c}") for c in open_.columns])
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns])
    joined = o.join(s, on=F.col(f"_o_{key}") == F.col(f"_s_{key}"), how="full_outer")
    unchanged = F.col(f"_o_{key}").isNotNull() & F.col(f"_s_{key}").isNotNull() & _same(tracked, "_o_", "_s_")
    keep_open = joined.where(unchanged).select(*[F.col(f"_o_{c}").alias(c) for c in cols])
    to_close = joined.where(F.col(f"_o_{key}").isNotNull() & ~unchanged).select(
        *[F.col(f"_o_{c}").alias(c) for c in cols if c != "valid_to"], as_of_col.alias("valid_to"))
    to_open = joined.where(F.col(f"_s_{key}").isNotNull() & ~unchanged).select(
        *[F.col(f"_s_{c}").alias(c) for c in [key, *tracked]],
        as_of_col.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    ).withColumn("scd_id", scd_id(key))
    return (closed.select(*cols).unionByName(keep_open).unionByName(to_close.select(*cols))
            .unionByName(to_open.select(*cols)))


def stored_history(spark: SparkSession, path: str, before=None) -> tuple[DataFrame | None, int | None]:
    """The history as the last snapshot run left it, or the last one before ``before``, and that run's ``as_of`` in microseconds."""
    runs = read_if_exists(spark, path)
    if runs is None:
        return None, None
    earlier = runs if before is None else runs.where(F.col(AS_OF) < before)
    last = earlier.agg(F.max(AS_OF)).first()[0]
    return (None, None) if last is None else (runs.where(F.col(AS_OF) == last).drop(AS_OF), last)


def run_snapshot(spark: SparkSession, path: str, source: DataFrame, key: str, tracked: Sequence[str], as_of: dt.datetime) -> None:
    """Bring the history stored at ``path`` up to date with the rows that a lookup holds at ``as_of``.

    The lookup needn't keep its past, as the history does.  A run earlier than
    the last one is refused; repeating the last one replaces what it wrote.
    An empty lookup closes every version.
    """
    at = round(as_of.timestamp() * 1_000_000)
    last = stored_history(spark, path)[1]
    if last is not None and at < last:
        raise SnapshotError(f"as_of {as_of} precedes the last snapshot run")
    history = apply_snapshot(stored_history(spark, path, before=at)[0], source, key, tracked, as_of)
    history.coalesce(1).write.mode("overwrite").parquet(f"{path}/{AS_OF}={at}")


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions only: at most one per key."""
    return history.where(F.col("valid_to").isNull())


def as_of_lookup(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
                 wall_clock_ts: str, take: dict[str, str]) -> DataFrame:
    """Attach the version valid at each fact's wall-clock time (read as UTC).

    A version matches when ``valid_from <= t < valid_to`` (NULL ``valid_to``
    is open); a key's earliest version also covers all earlier times.  A fact
    without a time matches no version.
    Versions of a key never overlap, so each fact keeps exactly one row.  The
    history is bounded by keys times loads; read from a written table its size
    is known, and Spark broadcasts it instead of shuffling the facts by key.
    """
    first = Window.partitionBy(history_key)
    hist = history.select(
        F.col(history_key).alias("_hk"),
        F.when(F.col("valid_from") == F.min("valid_from").over(first), F.lit(None))
         .otherwise(instant_micros("valid_from")).alias("_lo"),
        instant_micros("valid_to").alias("_hi"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    t = wall_clock_micros(wall_clock_ts)
    cond = ((F.col(fact_key) == F.col("_hk")) & t.isNotNull()
            & (F.col("_lo").isNull() | (F.col("_lo") <= t))
            & (F.col("_hi").isNull() | (t < F.col("_hi"))))
    return facts.join(hist, on=cond, how="left").drop("_hk", "_lo", "_hi")


def current_lookup(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                   take: dict[str, str]) -> DataFrame:
    """Left join to a lookup unique on its key; unmatched or NULL codes give NULL names."""
    small = lookup.select(F.col(lookup_key).alias("_lk"),
                          *[F.col(src).alias(dst) for src, dst in take.items()])
    return facts.join(small, on=F.col(fact_key) == F.col("_lk"), how="left").drop("_lk")
