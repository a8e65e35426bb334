"""Upserts into partitioned Parquet tables."""

from pyspark.sql import functions as F

from tripforge.operators import merge

COLUMNS = ("id", "value", "month")


def rows(spark, *values):
    return spark.createDataFrame(values, "id string, value int, month int")


def files(spark, path, month):
    found = spark.read.parquet(path).where(F.col("month").eqNullSafe(F.lit(month))).select("_metadata.file_path").distinct()
    return {row.file_path for row in found.collect()}


def test_only_partitions_with_replaced_rows_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    assert merge.upsert(spark, path, rows(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("d", 1, None)), "id", "month", COLUMNS[:2]) == 3
    before = {month: files(spark, path, month) for month in (1, 2, None)}
    batch = rows(spark, ("e", 2, 1), ("b", 2, 2), ("f", 2, 3), ("d", 2, None))
    for _ in range(2):  # repeating a run changes nothing
        assert merge.upsert(spark, path, batch, "id", "month", COLUMNS[:2]) == 4
        found = sorted(map(tuple, spark.read.parquet(path).select(*COLUMNS).collect()))
        assert found == [("a", 1, 1), ("b", 2, 2), ("c", 1, 2), ("d", 2, None), ("e", 2, 1), ("f", 2, 3)]
        if before:
            assert before[1] < files(spark, path, 1)
            assert not before[2] & files(spark, path, 2) and not before[None] & files(spark, path, None)
            before = {}


def test_many_replaced_rows_are_matched_by_a_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "FEW", 0)
    path = str(tmp_path / "table")
    for value in (1, 2):
        merge.upsert(spark, path, rows(spark, ("a", value, 1), (f"b{value}", value, 1)), "id", "month", COLUMNS[:2])
    assert sorted(map(tuple, spark.read.parquet(path).select(*COLUMNS).collect())) == [("a", 2, 1), ("b1", 1, 1), ("b2", 2, 1)]


def test_keys_are_looked_up_without_a_shuffle_unless_both_sides_are_large(spark, monkeypatch, capsys):
    target = rows(spark, *((f"a{i}", i, 1) for i in range(9)), ("b1", 1, 2), ("c1", 1, None))
    batch = rows(spark, ("a3", 0, 1), *((f"b{i}", 0, 2) for i in range(9)), ("c1", 0, None), ("d", 0, 3))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(merge, "FEW", 3)
    spark.conf.set(threshold, "-1")  # as with tables that are too large for Spark to send by itself
    try:
        found = merge.held_rows(target, batch, "id", "month", ["value"])
        assert sorted(tuple(r) for r in found.collect()) == [("a3", 1, 3), ("b1", 2, 1), ("c1", None, 1)]
        found.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        monkeypatch.setattr(merge, "FEW", 2)
        found = merge.held_rows(target, batch, "id", "month", ["value"])
        assert sorted(tuple(r) for r in found.collect()) == [("a3", 1, 3), ("b1", 2, 1), ("c1", None, 1)]
    finally:
        spark.conf.unset(threshold)
