"""Runs of repeated words against the definition, on made-up sequences."""

import random

import pytest
from pyspark.sql import functions as F

from tripforge.llm.queries import collapse_word_runs
from tripforge.llm.word_runs import find_word_runs, maximal_runs


def runs_by_definition(words, shortest):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= shortest:
                found.add((start, end + period - start, period))
            start = end + 1
    smallest = {}
    for start, length, period in sorted(found, key=lambda run: -run[2]):
        smallest[start, length] = period
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_definition(seed):
    draw = random.Random(seed)
    for shortest in (2, 5, 12):
        words = [draw.choice("ab" if seed % 2 else "abcd").encode() for _ in range(draw.randrange(90))]
        for _ in range(seed % 4):
            at, period = draw.randrange(len(words) + 1), draw.randrange(1, 9)
            words[at:at] = (words[at:at + period] or [b"x"]) * draw.randrange(2, 7)
        assert maximal_runs(words, shortest) == runs_by_definition(words, shortest)


def test_one_word_throughout():
    assert maximal_runs([b"no"] * 100_000) == [(0, 100_000, 1)]
    phrase = [str(i).encode() for i in range(500)]
    assert maximal_runs(phrase * 60 + [b"end"]) == [(0, 30_000, 500)]


def test_odd_rows(spark):
    texts = [None, "", " \n", "a b " * 6, "x " + "a b c " * 5 + "a y", "a\u00a0b " * 12, "a b " * 5]
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)] + [(3, texts[3], "kept")],
                                 "doc_id long, text string, Starts string")
    found = find_word_runs(docs)
    assert found.columns == ["doc_id", "text", "starts", "lengths", "periods", "collapsed"]
    rows = {row.doc_id: (row.starts, row.lengths, row.periods, row.collapsed) for row in found.collect()}
    assert rows[0] == rows[1] == rows[2] == ([], [], [], "")
    assert rows[3] == ([0], [12], [2], "a b")
    assert rows[4] == ([1], [16], [3], "x a b c y")
    assert rows[5] == ([0], [12], [1], "a\u00a0b")  # only ASCII white space separates words
    assert rows[6] == ([], [], [], "a b a b a b a b a b")
    assert found.count() == len(texts) + 1 and find_word_runs(docs.limit(0)).count() == 0


def test_report(spark):
    text = "x " + "a b c " * 5 + "a y " + "n " * 16
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = collapse_word_runs(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 16, 3, 5333)
    digests = docs.select(F.sha2(F.lit("1,16,3\n18,16,1\n"), 256), F.sha2(F.lit("x a b c y n"), 256), F.sha2(F.lit(""), 256)).first()
    assert (first.runs_sha256, first.collapsed_sha256, second.runs_sha256) == tuple(digests)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert second.collapsed_sha256 == digests[2]
