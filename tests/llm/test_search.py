"""Nearest neighbours and ranked search against brute force, on made-up vectors and texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripforge.llm import neighbours, ranking
from tripforge.llm.neighbours import nearest_neighbours
from tripforge.llm.ranking import rank_documents


def found_by_query(rows):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.query_id, row["rank"])):
        found[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


@pytest.mark.parametrize("kind", ["uniform", "clustered", "common part, other lengths"])
def test_recall_of_neighbours(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    random_ = np.random.default_rng(5)
    vectors = random_.standard_normal((3000, 24)).astype("f4")
    if kind == "clustered":
        vectors = vectors / 4 + random_.standard_normal((12, 24))[random_.integers(0, 12, 3000)].astype("f4")
    if kind.startswith("common"):
        vectors = (vectors + 3) * random_.uniform(0.5, 2, (3000, 1)).astype("f4")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = found_by_query(nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect())
    hits, exact = 0, vectors.astype("f8")
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in found[query]} & set(np.argsort(-scores, kind="stable")[:10].tolist()))
        assert len(found[query]) == 10 and all(math.isclose(score, scores[i], rel_tol=1e-12) for i, score in found[query])
    assert hits >= 0.95 * 1500


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]),
            (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []), (None, [9.0, 9.0]), (9, [-1.0, 0.5]), (10, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, score string")
    found = found_by_query(nearest_neighbours(table, table, k=2).collect())
    assert found == {0: [(2, 2.0), (1, 1.0)], 1: [(2, 2.0), (0, 1.0)], 2: [(0, 2.0), (1, 2.0)], 9: [(0, -1.0), (1, -1.0)]}
    assert nearest_neighbours(table.limit(0), table, k=2).count() == nearest_neighbours(table, table.limit(0), k=2).count() == 0


def test_many_equal_vectors(spark):
    table = spark.range(3000).select(F.col("id").alias("vec_id"), F.when(F.col("id") % 3 > 0, F.array(F.lit(1.0), F.lit(0.0)))
                                     .otherwise(F.array(F.rand(1), F.rand(2) + 2)).alias("embedding"))
    found = found_by_query(nearest_neighbours(table, table.where("vec_id % 1000 = 1"), k=5).collect())
    assert [i for i, _ in found[1]] == [2, 4, 5, 7, 8] and [i for i, _ in found[2001]] != [i for i, _ in found[1]]


def ranked_by_brute_force(docs, items, k):
    def terms(text):
        folded = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    held = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total = sum(c.total() for _, c in held)
    holders, wanted, rows = Counter(term for _, c in held for term in c), defaultdict(set), []
    for item, text in items:
        wanted[item].update(terms(text))
    for item, some in wanted.items():
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in some if t in c), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SEGMENT", 100)
    monkeypatch.setattr(ranking, "ITEM_BYTES", 2000)  # so that items are searched for in several batches
    draw = random.Random(3)
    words = [f"w{i}" if i % 7 else f"É{i}ß" for i in range(400)]

    def text(n):
        return draw.choice([" ", "-", ".\n"]).join(words[min(399, int(draw.paretovariate(0.5)))].upper() for _ in range(n))

    docs = [(i, text(draw.randrange(1, 120))) for i in range(900)] + [(i, "same old W5 w6 text") for i in range(900, 1300)]
    docs += [(1300, None), (1301, ""), (1302, " ;; "), (1303, text(20_000))]
    items = [(i, text(25)) for i in range(30)] + [(30, None), (31, "nowhere"), (32, "OLD w6"), (32, "old w6"), (33, "W9"), (33, "w5")]
    found = rank_documents(spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, terms int"),
                           spark.createDataFrame(items, "item_id long, text string"), k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_brute_force(docs, items, 20)


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some"), (2, None)], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items.where("item_id = 2")).count() == 0
