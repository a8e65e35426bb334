"""Declarative data-quality assertions.

All row-level checks (not NULL, accepted values, expressions) of a table are
counted in one aggregate, one scan; each uniqueness check is one more
aggregate.  The report has one row per check with its violation count and a
status of ``pass``, ``warn`` or ``error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripforge.sources.feeds import Check

REPORT_SCHEMA = StructType([
    StructField("check_name", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("severity", StringType(), False),
    StructField("violations", LongType(), False),
    StructField("status", StringType(), False),
])


class CheckFailed(AssertionError):
    """At least one error-severity check found violations."""


def violation(check: Check) -> Column:
    """True for a row that breaks a row-level check (NULL passes where it should)."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "expression":
        return F.coalesce(~check.predicate(c), F.lit(False))
    raise ValueError(f"not a row-level check: {check.kind}")


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
              .where(F.col("count") > 1))


def run_checks(spark: SparkSession, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One report row per check, planned lazily as a few aggregates of ``df``."""
    row_checks = [c for c in checks if c.kind != "unique"]
    parts = []
    if row_checks:
        counts = df.agg(*[F.count_if(violation(c)).alias(c.name) for c in row_checks])
        parts.append(counts.unpivot([], [c.name for c in row_checks], "check_name", "violations"))
    for c in checks:
        if c.kind == "unique":
            dup = duplicated_values(df, c.column).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
            parts.append(dup.select(F.lit(c.name).alias("check_name"), F.col("violations").cast("long")))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    # The check declarations themselves: a fixed, tiny table.
    meta = spark.createDataFrame([(c.name, c.kind, c.column, c.severity) for c in checks],
                                 "check_name string, kind string, column_name string, severity string")
    report = F.broadcast(meta).join(counted, on="check_name")
    return report.select(
        "check_name", "kind", "column_name", "severity",
        F.col("violations").cast("long").alias("violations"),
        F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def with_gate(report: DataFrame) -> DataFrame:
    """Add ``gate`` to a written report: closed in every row if any check has status ``error``, else open."""
    closed = not report.where(F.col("status") == "error").isEmpty()
    return report.withColumn("gate", F.lit("closed" if closed else "open"))


def pass_gate(report: DataFrame) -> None:
    """Raise :class:`CheckFailed`, naming the checks with status ``error``, if there are any."""
    failed = [".".join(row) for row in report.where(F.col("status") == "error").select("feed", "check_name").collect()]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(sorted(failed)))


def violating_rows(df: DataFrame, checks: Sequence[Check], identity: Sequence[str]) -> DataFrame:
    """One row per check and violating row: ``check_name``, ``identity`` columns, ``severity``.

    Row-level checks are evaluated in a single pass that tags each row with
    the checks it breaks; uniqueness checks join back the duplicated values.
    """
    row_checks = [c for c in checks if c.kind != "unique"]
    parts = []
    if row_checks:
        tags = F.array(*[
            F.when(violation(c), F.struct(F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity")))
            for c in row_checks
        ])
        tagged = df.select(*identity, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_t"))
        parts.append(tagged.select("_t.check_name", *identity, "_t.severity"))
    for c in checks:
        if c.kind == "unique":
            dups = duplicated_values(df, c.column).select(c.column)
            hits = df.join(dups, on=c.column, how="left_semi")
            parts.append(hits.select(F.lit(c.name).alias("check_name"), *identity,
                                     F.lit(c.severity).alias("severity")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
