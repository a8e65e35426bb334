"""Holding a feed to its declared schema while keeping what does not fit.

Delivered files drift: a column arrives as DOUBLE where BIGINT is declared, a
name changes case, an extra column appears.  :func:`conform` maps every
declared column onto the delivered one whose name matches ignoring case and
converts it only when the value survives exactly.  Values that do not, and
undeclared columns, go to ``_rescued_data`` as a JSON object from the
delivered column name to the original value; it is NULL when nothing was
rescued.  Everything is a column expression, so it runs in the scan's stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripforge.functions import exact_cast

RESCUED = "_rescued_data"


def _convert(source: Column, source_type: DataType, target: DataType) -> tuple[Column, Column | None]:
    """The converted value and a condition that is true when it was lost.

    A number converts to another numeric type that holds the same value, and a
    point in time to its wall-clock time.  No other change of type converts.
    """
    if source_type == target:
        return source, None
    if isinstance(target, TimestampNTZType) and isinstance(source_type, TimestampType):
        return source.cast(target), None
    if isinstance(target, IntegralType) and isinstance(source_type, NumericType):
        value = exact_cast(source, target.simpleString())
    elif isinstance(target, NumericType) and isinstance(source_type, NumericType):
        number = source.cast(target)
        same = number.try_cast(source_type).eqNullSafe(source) | F.isnan(source.cast("double"))
        value = F.when(same, number)
    else:
        value = F.lit(None).cast(target)
    return value, source.isNotNull() & value.isNull()


def conform(df: DataFrame, declared: StructType, carry: Iterable[str] = ("ingestion_at",),
            rescue: bool = True) -> DataFrame:
    """Select the declared columns (names and types as declared) plus ``carry``.

    With ``rescue`` a ``_rescued_data`` column is added after them.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    carry = list(carry)
    carried_lower = {c.lower() for c in carry}
    values: list[Column] = []
    rescued_parts: list[Column] = []
    used = set()
    for target in declared.fields:
        source_field = by_lower.get(target.name.lower())
        if source_field is None:
            values.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        used.add(source_field.name.lower())
        src = F.col(f"`{source_field.name}`")
        value, lost = _convert(src, source_field.dataType, target.dataType)
        values.append(value.alias(target.name))
        if lost is not None:
            rescued_parts.append(F.when(lost, src).alias(source_field.name))
    for f in df.schema.fields:
        low = f.name.lower()
        if low in used or low in carried_lower or low == RESCUED.lower():
            continue
        rescued_parts.append(F.col(f"`{f.name}`").alias(f.name))
    carried = [F.col(c) for c in carry if c.lower() in by_lower]
    out = values + carried
    if rescue:
        if rescued_parts:
            as_json = F.to_json(F.struct(*rescued_parts))
            rescued = F.when(as_json != F.lit("{}"), as_json)
        else:
            rescued = F.lit(None).cast("string")
        out.append(rescued.alias(RESCUED))
    return df.select(*out)
