"""Comparing a Spark result with a DuckDB statement over the same tables.

Rows are compared as multisets of Python values, so NULL and NaN stay
distinct; doubles are rounded to a number of digits and zoned timestamps
are compared in UTC.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


class DuckResult:
    def __init__(self, columns, records):
        self.columns = list(columns)
        self.records = records


def duck(sf_dir: str, sql: str, folders: dict[str, str] | None = None) -> DuckResult:
    """Run ``sql`` over the tables in ``sf_dir`` and over Parquet ``folders`` by view name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (folders or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path.removeprefix('file:')}/**/*.parquet', hive_partitioning=false)")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def _counter(records, positions, digits) -> Counter:
    return Counter(tuple(_norm(rec[i], digits) for i in positions) for rec in records)


def assert_same(spark_df, expected: DuckResult, columns, tol_digits=6):
    got = spark_df.select(*columns).collect()
    a = _counter(got, range(len(columns)), tol_digits)
    lower = [c.lower() for c in expected.columns]
    b = _counter(expected.records, [lower.index(c.lower()) for c in columns], tol_digits)
    only_spark, only_duck = a - b, b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")


def assert_close_by_key(spark_df, expected: DuckResult, key, columns, abs_tol=1e-9):
    """Rows matched on ``key``; other ``columns`` equal, doubles within ``abs_tol``."""
    lower = [c.lower() for c in expected.columns]
    got = {}
    for r in spark_df.select(*key, *columns).collect():
        k = tuple(_norm(r[i], 9) for i in range(len(key)))
        assert k not in got, f"key {k} repeated in Spark result"
        got[k] = [r[len(key) + i] for i in range(len(columns))]
    want = {}
    for rec in expected.records:
        k = tuple(_norm(rec[lower.index(c.lower())], 9) for c in key)
        want[k] = [rec[lower.index(c.lower())] for c in columns]
    assert set(got) == set(want), (
        f"keys only in Spark: {list(set(got) - set(want))[:3]}; only in DuckDB: {list(set(want) - set(got))[:3]}")
    for k, vals in got.items():
        for c, a, b in zip(columns, vals, want[k]):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (k, c, a, b)
                else:
                    assert abs(a - float(b)) <= abs_tol, (k, c, a, b)
            else:
                assert _norm(a, 9) == _norm(b, 9), (k, c, a, b)
