"""Column expressions shared by every feed.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.  None of them depends on
the session time zone: wall-clock trip times are ``TIMESTAMP_NTZ`` and load
stamps are converted through epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder hashed in place of a NULL key part, and the separator between
# parts.  Keys hashed this way match those of the dbt-utils surrogate-key macro.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated (0.2 s counts as 0)."""
    return _seconds_between(col(start), col(end)).cast("long")


def _seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds; ``timestamp_diff`` would go through the session's time zone and its clock changes."""
    return (end - start).cast("interval second").cast("decimal(30,6)")


def format_duration(seconds: str | Column) -> Column:
    """``HH:MM:SS`` with each part padded to two characters.

    ``lpad`` also cuts a longer part to its first two characters, so 123 hours
    prints as ``12``: that is the published format and is kept on purpose.
    NULL in gives NULL out (``concat`` propagates NULL, unlike ``concat_ws``).
    """
    s = col(seconds).cast("long")
    hours = (s / 3600).cast("long")
    minutes = ((s % 3600) / 60).cast("long")
    secs = (s % 60).cast("long")
    return F.concat(
        F.lpad(hours.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(secs.cast("string"), 2, "0"),
    )


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic 32-character hex key of an ordered list of columns.

    Each part is rendered as a string, NULL becomes a fixed placeholder, the
    parts are joined with ``-`` and hashed with MD5.  Minus zero equals zero,
    so both get the same key.
    """
    texts = [col(c).cast("string") for c in cols]
    parts = [F.when(text == "-0.0", "0.0").otherwise(F.coalesce(text, F.lit(NULL_KEY_PART))) for text in texts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def first_match(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Label of the first rule whose condition is true.

    A NULL condition is not true, so it falls through to the next rule, as in
    SQL ``CASE WHEN``.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def exact_cast(c: str | Column, target: str) -> Column:
    """Convert to ``target`` only when the value survives unchanged.

    ``try_cast`` alone truncates 1.5 to 1; comparing the round trip rejects it.
    NaN, infinities and out-of-range values give NULL.
    """
    c = col(c)
    converted = c.try_cast(target)
    number = c.try_cast("double")
    # The largest long is 2^63 as a double, and so is what is one too large.
    return F.when((converted.cast("double") == number) & (number < 2.0 ** 63), converted)


def is_unconvertible(c: str | Column, target: str) -> Column:
    """True for a non-NULL value that :func:`exact_cast` turns into NULL."""
    return col(c).isNotNull() & exact_cast(c, target).isNull()


def pickup_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return col(ts).cast("date")


def month_start(ts_or_date: str | Column) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(col(ts_or_date).cast("date"), "month")


def hour_start(ts: str | Column) -> Column:
    """Wall-clock timestamp truncated to the hour, still ``TIMESTAMP_NTZ``."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    return (_seconds_between(F.expr(_EPOCH_NTZ), col(ts)) * 1_000_000).cast("long")


def instant_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zoned ``TIMESTAMP``."""
    return F.unix_micros(col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a zoned ``TIMESTAMP``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(instant_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def null_safe_join_condition(left, right, cols: Iterable[str]) -> Column:
    """``left.c <=> right.c`` for every column, NULL matching NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
