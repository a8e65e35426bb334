"""Assertions: every kind can fail, warn differs from error, empty tables pass.

The rows here are made up for the tests.
"""

import pytest

from pyspark.sql import functions as F

from tripforge.operators.quality import CheckFailed, pass_gate, run_checks, violating_rows, with_gate
from tripforge.sources.feeds import Check

CHECKS = (
    Check("unique", "id"),
    Check("not_null", "id"),
    Check("accepted_values", "code", "warn", values=(1, 2)),
    Check("expression", "amount", predicate=lambda c: c >= 0),
)


def report(spark, rows):
    df = spark.createDataFrame(rows, "id string, code int, amount double")
    return {r["check_name"]: (r["violations"], r["status"]) for r in run_checks(spark, df, CHECKS).collect()}


def test_each_check_can_fail(spark):
    got = report(spark, [("a", 1, 1.0), ("a", 3, -1.0), (None, None, None), ("b", 2, 0.0)])
    assert got == {
        "unique_id": (2, "error"),
        "not_null_id": (1, "error"),
        "accepted_values_code": (1, "warn"),
        "expression_amount": (1, "error"),
    }


def test_clean_and_empty_tables_pass(spark):
    assert set(report(spark, [("a", 1, 1.0)]).values()) == {(0, "pass")}
    assert set(report(spark, []).values()) == {(0, "pass")}


def test_gate_raises_only_on_errors(spark):
    df = spark.createDataFrame([("a", 3, 1.0)], "id string, code int, amount double")
    report = run_checks(spark, df, CHECKS).withColumn("feed", F.lit("made up"))
    pass_gate(report)  # only a warning
    assert {row.gate for row in with_gate(report).collect()} == {"open"}
    bad = spark.createDataFrame([("a", 1, -1.0)], "id string, code int, amount double")
    with pytest.raises(CheckFailed):
        pass_gate(run_checks(spark, bad, CHECKS).withColumn("feed", F.lit("made up")))


def test_violating_rows_match_counts(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 3, -1.0), (None, None, None)], "id string, code int, amount double")
    rows = violating_rows(df, CHECKS, ["id", "code"]).collect()
    counts = {}
    for r in rows:
        counts[r["check_name"]] = counts.get(r["check_name"], 0) + 1
    assert counts == {"unique_id": 2, "not_null_id": 1, "accepted_values_code": 1, "expression_amount": 1}
