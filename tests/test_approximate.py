"""Approximate, sampled, graph and model queries against brute-force answers."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripforge.functions import elapsed_seconds, month_start
from tripforge.plans import approximate, models, network
from tripforge.plans.reports import unified_trips
from tripforge.plans.silver import clean_trips


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_fare_quantiles_within_rank_error(spark, sf001):
    got = {r["PULocationID"]: r for r in approximate.approx_fare_quantiles_by_zone(spark, sf001).collect()}
    trips = clean_trips(spark, sf001, "yellow").where(
        F.col("PULocationID").isNotNull() & F.col("fare_amount").isNotNull())
    fares = defaultdict(list)
    for r in trips.select("PULocationID", "fare_amount").collect():
        fares[r[0]].append(r[1])
    assert set(got) == set(fares)
    for zone, values in fares.items():
        assert got[zone]["trips"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, got[zone][col], q), (zone, col)


def test_distinct_bases_within_five_percent(spark, sf001):
    got = {r["pickup_date"]: r for r in approximate.approx_distinct_bases_daily(spark, sf001).collect()}
    trips = clean_trips(spark, sf001, "fhv").where(F.col("pickup_datetime").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in trips.groupBy(F.col("pickup_datetime").cast("date")).agg(
        F.count(F.lit(1)), F.count_distinct("dispatching_base_num")).collect()}
    assert set(got) == set(exact)
    for day, (n, bases) in exact.items():
        assert got[day]["trips"] == n
        assert abs(got[day]["approx_bases"] - bases) <= 0.05 * bases


def test_heavy_hitters_bounds(spark, sf001):
    got = approximate.heavy_hitter_routes(spark, sf001).collect()
    trips = unified_trips(spark, sf001).where(
        F.col("pickup").isNotNull() & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    counts = defaultdict(Counter)
    for r in trips.select(month_start("pickup").alias("m"), "pickup_zone", "dropoff_zone").collect():
        counts[r[0]][(r[1], r[2])] += 1
    listed = defaultdict(dict)
    for r in got:
        listed[r["pickup_month"]][(r["pickup_zone"], r["dropoff_zone"])] = r["est_trips"]
    for month, c in counts.items():
        n = sum(c.values())
        top = sorted(c.values(), reverse=True)
        c20 = top[min(19, len(top) - 1)]
        assert len(listed[month]) <= 20
        for route, est in listed[month].items():
            assert abs(est - c[route]) <= 0.001 * n
            assert c[route] >= c20 - 0.002 * n
        for route, cnt in c.items():
            if cnt > c20 + 0.002 * n:
                assert route in listed[month]


def test_sample_is_stratified_and_stable(spark, sf001):
    first = approximate.sampled_trip_audit(spark, sf001)
    rows = first.collect()
    again = approximate.sampled_trip_audit(spark, sf001).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    trips = clean_trips(spark, sf001, "yellow")
    strata = Counter((r[0], r[1]) for r in trips.select(
        month_start("tpep_pickup_datetime"), "row_quality_flag").collect())
    picked = Counter((r["pickup_month"], r["row_quality_flag"]) for r in rows)
    for s, n in strata.items():
        assert abs(picked.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_pagerank_matches_power_iteration(spark, sf0001):
    got = {r["zone_id"]: r["rank"] for r in network.zone_flow_pagerank(spark, sf0001).collect()}
    trips = unified_trips(spark, sf0001).where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    edges = Counter((r[0], r[1]) for r in trips.select("pickup_zone", "dropoff_zone").collect())
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ spread + dangling / n)
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-8


def test_components_match_union_find(spark, sf0001):
    got = {r["base"]: (r["component"], r["component_size"])
           for r in network.base_affiliation_components(spark, sf0001).collect()}
    trips = clean_trips(spark, sf0001, "fhv").where(
        F.col("dispatching_base_num").isNotNull() & F.col("Affiliated_base_number").isNotNull())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in trips.select("dispatching_base_num", "Affiliated_base_number").collect():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == expected


def test_fare_model_beats_median_baseline(spark, sf001):
    scored = models.fare_amount_model(spark, sf001).collect()
    assert scored and all(r["predicted_fare"] is not None for r in scored)
    trips = clean_trips(spark, sf001, "yellow").where(
        (F.col("row_quality_flag") == "valid") & (F.col("fare_amount") > 0))
    train = [r[0] for r in trips.where(F.col("tpep_pickup_datetime") < "2025-06-01").select("fare_amount").collect()]
    median = float(np.median(train))
    mae = np.mean([abs(r["predicted_fare"] - r["fare_amount"]) for r in scored])
    base = np.mean([abs(median - r["fare_amount"]) for r in scored])
    assert mae <= 0.5 * base, (mae, base)


def test_duration_model_beats_median_baseline(spark, sf001):
    scored = models.trip_duration_model(spark, sf001)
    secs = scored.select("predicted_seconds", elapsed_seconds("pickup_datetime", "dropoff_datetime"),
                         "trip_duration").collect()
    assert secs and all(r[0] is not None for r in secs)
    def to_s(d):
        h, m, s = map(int, d.split(":"))
        return h * 3600 + m * 60 + s
    trips = clean_trips(spark, sf001, "fhvhv").where(F.col("pickup_datetime") < "2025-06-01")
    median = float(np.median([to_s(r[0]) for r in trips.select("trip_duration").collect()]))
    mae = np.mean([abs(r[0] - to_s(r[2])) for r in secs])
    base = np.mean([abs(median - to_s(r[2])) for r in secs])
    assert mae <= 0.7 * base, (mae, base)


def test_models_read_written_examples_instead_of_cleaning_again(spark, sf001, capsys):
    trips = clean_trips(spark, sf001, "fhvhv").select("pickup_datetime", "trip_miles")
    examples = models.write_examples(spark, trips, "t_examples")
    examples.explain()
    assert "Window" not in capsys.readouterr().out
    assert examples.exceptAll(trips).isEmpty() and trips.exceptAll(examples).isEmpty()
