"""Ranked search: the documents that score highest for each of a set of texts.

Documents are indexed where they lie, some thousands at a time.  Each term has
a posting list of the documents that hold it, which is cut into blocks of
similar documents, and a block's summary has the greatest value of every term
in it.  What an item's terms add up to in the summary is more than any document
of the block can score.  A block is skipped only where that is less than what
enough documents reach for sure; in the others every document is scored, so the
result is exact.

A document can only score high if it holds one of an item's telling terms: the
others together don't reach that score.  So only their lists are searched.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.shared import SLICE, computed, drawn, ship_package, stored

#: Bytes that belong to terms, with A-Z in lower case; all others separate terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of item texts searched for at a time.
ITEM_BYTES = 1 << 20
#: Share of all documents that are scored first, to see which scores are within reach.
SAMPLE = 1 / 8
#: Numbers in the table of documents and terms that a task works on, documents in it at most, and in a block.
TABLE, SEGMENT, BLOCK = 1 << 24, 4096, 8
#: Buckets of terms by which similar documents are told.
BUCKETS = 64


def terms_of(text: str | None) -> list[bytes]:
    """Maximal sequences of ASCII letters, digits and all other characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Items(NamedTuple):
    """Pairs of an item and a term it holds, both as numbers, sorted by term."""

    item: np.ndarray
    term: np.ndarray
    telling: np.ndarray  # whether the item's best documents may be found by this term
    count: int

    def match(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``term``, each with every pair that holds this term."""
        start = np.searchsorted(self.term, term)
        times = np.searchsorted(self.term, term, "right") - start
        return np.repeat(np.arange(len(term)), times), np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """What each of the ``rows`` scores for each item, given the values of their terms."""
        place, pair = self.match(term)
        # Sums stay far below 2**53, so they are exact in double precision.
        return np.bincount(row[place] * self.count + self.item[pair], value[place], rows * self.count).reshape(rows, self.count)


class Search(NamedTuple):
    """An item set with what is known of the corpus."""

    items: Items
    weight: np.ndarray  # of each term
    floor: np.ndarray  # score that the best documents of each item reach for sure


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item, with ``rank`` from 1 and ``score``.

    Terms are sequences of letters, digits and characters beyond ASCII; A-Z
    count as lower case.  With N documents that have terms, L terms in them
    all, n in a document, df documents with a term that occurs tf times in
    this one, and whole divisions that round down, a document scores for each
    term of the item ``w * (1e9 * tf / (1000 * tf + 20 * m))``, where ``w =
    floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 50 + 50 * n * N / L``.

    Only documents with a score above 0 are ranked, equal scores by id.  Null
    and empty texts have no terms.  Every row of ``docs`` is a document of its
    own; rows of ``items`` with the same id are one item.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = math.ceil(size / ITEM_BYTES) or 1
    found = None
    for i in range(batches):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(batches)) == i).collect()
        part = _ranked(spark, docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), rows, k, wanted)
        found = part if found is None else found.union(part)
    return found.toDF(item_column, "rank", id_column, "score")


def _ranked(spark: SparkSession, docs: DataFrame, rows: list, k: int, wanted: DataFrame) -> DataFrame:
    ship_package(spark)
    ids = list(dict.fromkeys(row.item_id for row in rows))
    numbers, vocabulary = {item: i for i, item in enumerate(ids)}, {}
    pairs = {(vocabulary.setdefault(term, len(vocabulary)), numbers[row.item_id]) for row in rows for term in terms_of(row.text)}
    term, item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    known = spark.sparkContext.broadcast(vocabulary)

    def make() -> Callable:
        number = known.value.get

        def count(text: str | None) -> tuple[int, list[int], list[int]]:
            terms = terms_of(text)
            held = Counter(filter(lambda term: term is not None, map(number, terms)))
            return len(terms), list(held), list(held.values())
        return lambda texts: list(zip(*map(count, texts))) if texts else [[]] * 3

    vectors = stored(computed(docs, "text", make, n="long", terms="array<int>", times="array<int>").drop("text"), "vectors")
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    # The value of a term in a document before it is weighted.
    values = F.expr(f"transform(times, t -> (1000000000L * t) div (1000L * t + 20 * (50 + (50 * n * {total.docs}L) div {total.terms or 1}L)))")
    valued = vectors.where(F.size("terms") > 0).select("doc_id", "terms", values.alias("values"))
    held = valued.select(F.explode(F.arrays_zip("terms", "values")).alias("x")).groupBy("x.terms").agg(
        F.count("*").alias("docs"), F.max("x.values").alias("most")).collect()
    weight, most = np.zeros((2, len(vocabulary)), np.int64)
    for row in held:
        weight[row.terms] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row.docs + 1)))
        most[row.terms] = row.most
    search = Search(Items(item, term, np.ones(len(item), bool), len(ids)), weight, np.ones(len(ids)))
    search = search._replace(floor=_floors(valued.where(drawn(F.xxhash64("doc_id", "terms", "values"), SAMPLE)), search, k))
    search = search._replace(items=search.items._replace(telling=_telling(search, weight * most)))
    shared = spark.sparkContext.broadcast(search)
    hits = valued.mapInArrow(_search(shared, k), f"item int, {_ddl(valued, 'doc_id')}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(ids)), f"item int, {_ddl(wanted, 'item_id')}")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names, on="item").select("item_id", "rank", "doc_id", "score"))


def _ddl(df: DataFrame, column: str) -> str:
    return f"{column} {df.schema[column].dataType.simpleString()}"


def _flat(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and value of everything in the lists of some rows."""
    terms, values = ((pc.list_flatten(rows[name]).to_numpy()) for name in ("terms", "values"))
    return np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy()), terms.astype(np.int64), values


def _floors(sample: DataFrame, search: Search, k: int) -> np.ndarray:
    """For each item the score that ``k`` of the sampled documents reach; 1 if fewer score at all."""
    shared = sample.sparkSession.sparkContext.broadcast(search)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value.items
        kept = np.zeros((k, items.count))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                row, term, value = _flat(rows)
                scores = items.scores(row, term, value * shared.value.weight[term], len(rows))
                kept = np.partition(np.vstack([kept, scores]), len(scores), axis=0)[len(scores):]
        item, score = np.tile(np.arange(items.count), k), kept.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(item[score > 0], pa.int32()), pa.array(score[score > 0])], ["item", "score"])

    ranked = sample.mapInArrow(best, "item int, score double").withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"))))
    floor = np.ones(search.items.count)
    for row in ranked.where(F.col("rank") == k).collect():
        floor[row.item] = row.score
    return floor


def _telling(search: Search, most: np.ndarray) -> np.ndarray:
    """Whether a term is telling for an item; its other terms can't reach the floor together."""
    items = search.items
    order = np.lexsort((most[items.term], items.item))  # the least valuable terms of an item come first
    item, value = items.item[order], most[items.term[order]]
    sums = np.cumsum(value)
    telling = np.empty(len(order), bool)
    telling[order] = sums - (sums - value)[np.searchsorted(item, item)] >= search.floor[item]
    return telling


def by_similarity(row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """An order of the rows in which those most similar to the same row are together."""
    sketch = np.bincount(row * BUCKETS + term % BUCKETS, value, rows * BUCKETS).reshape(rows, BUCKETS)
    sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
    return np.argsort(np.argmax(sketch @ sketch[::BLOCK * BLOCK].T, axis=1), kind="stable")


def _search(shared: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        items, size = search.items, max(1, min(SEGMENT, TABLE // max(1, len(search.weight))))
        holds = np.zeros((len(search.weight), items.count), "f4")
        holds[items.term, items.item] = 1
        # For each telling term the items that it is telling for, and all their terms.
        telling = {}
        for term in np.unique(items.term[items.telling]):
            asking = items.item[(items.term == term) & items.telling]
            telling[term] = asking, np.flatnonzero(holds[:, asking].any(axis=1))
        for rows in segments(batches, size):
            at, item, score = _segment(rows, search, holds, telling)
            ids = pc.rank(rows["doc_id"], null_placement="at_start").to_numpy()
            order = np.lexsort((ids[at], -score, item))
            order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < k]
            yield pa.RecordBatch.from_arrays([pa.array(item[order], pa.int32()), rows["doc_id"].take(pa.array(at[order])),
                                              pa.array(score[order].astype(np.int64))], ["item", "doc_id", "score"])
    return run


def segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``, but for the last one."""
    held, count = [], 0
    for batch in batches:
        while count + batch.num_rows >= size:
            held.append(batch.slice(0, size - count))
            batch = batch.slice(size - count)
            yield pa.concat_batches(held)
            held, count = [], 0
        held.append(batch)
        count += batch.num_rows
    if count:
        yield pa.concat_batches(held)


def _segment(rows: pa.RecordBatch, search: Search, holds: np.ndarray, telling: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item and score of every row that reaches the item's floor."""
    row, term, value = _flat(rows)
    value = value * search.weight[term]
    place = np.empty(len(rows), np.int64)
    place[by_similarity(row, term, value, len(rows))] = np.arange(len(rows))
    table = np.zeros((len(rows), len(search.weight)), "f4")
    table[place[row], term] = value * (1 + 1e-5)  # more than rounding to single precision may take off
    order = np.lexsort((place[row], term))
    listed, ends = place[row][order], np.searchsorted(term[order], np.arange(len(search.weight) + 1))
    wanted = np.zeros((len(rows), search.items.count), bool)
    for one, (asking, terms) in telling.items():
        posting = listed[ends[one]:ends[one + 1]]
        if len(posting):
            summaries = np.maximum.reduceat(table[posting[:, None], terms], np.arange(0, len(posting), BLOCK))
            promising = summaries @ holds[terms[:, None], asking] >= search.floor[asking]
            wanted[posting[:, None], asking] |= np.repeat(promising, BLOCK, axis=0)[:len(posting)]
    wanted = wanted[place]
    read = wanted.any(axis=1)[row]
    scores = search.items.scores(row[read], term[read], value[read], len(rows))
    at, item = np.nonzero(wanted & (scores >= search.floor))
    return at, item, scores[at, item]
