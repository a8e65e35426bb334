"""Nearest neighbours by inner product, with candidates abandoned after a part of their dimensions.

Vectors lie in lists around centres.  A query looks only into its most
promising lists; how many it needs is measured on a sample.  Vectors are
rotated at random, so any columns of a rotated vector are a fair sample of it,
and they are compared column block by column block.  After each block a
hypothesis test asks whether the candidate could still be near enough, given
its distance so far, and most candidates are dropped there.  Those that stay to
the end are compared by the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripforge.llm.shared import drawn, ship_package, stored

#: Vectors, at most about, from which centres and the number of lists to look into are learned.
SAMPLE = 16384
#: Sampled vectors that act as queries when the number of lists is measured.
TRIALS = 512
#: Lists at most.
LISTS = 1024
#: Numbers in the vectors of a shelf, which a task holds at a time, at most; fewer where that gives less than so many shelves.
SHELF, SHELVES = 1 << 19, 32
#: Column blocks of a rotated vector, and queries worked on at a time.
BLOCKS, QUERIES = 4, 256
#: Chance that a test drops a candidate that is just near enough.
ERROR = 1e-3


class Index(NamedTuple):
    """What is learned from sampled vectors of one length."""

    rotation: np.ndarray
    centres: np.ndarray  # of unit length
    sample: np.ndarray
    probes: int  # lists that a query looks into
    shelf: np.ndarray  # of each list, the first one that holds it
    shelves: np.ndarray  # number that hold a list

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector, that of the centre in the most similar direction."""
        return np.argmax(vectors @ self.centres.T, axis=1)

    def promising(self, queries: np.ndarray) -> np.ndarray:
        """The lists that each query looks into, best first."""
        return np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")[:, :self.probes]

    def floor(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """A score that the best ``wanted`` candidates of each query reach for sure, as so many sampled ones do."""
        if len(self.sample) < wanted:
            return np.full(len(queries), -np.inf)
        least = np.partition(queries @ self.sample.T, -wanted, axis=1)[:, -wanted]
        return least - 1e-9 * np.abs(least)  # for rounding


def learn_index(sample: np.ndarray, vectors: int, k: int, recall: float, seed: int) -> Index:
    """Place centres by k-means over directions, and count the lists that hold enough of the true neighbours."""
    random = np.random.default_rng(seed)
    size, dimensions = sample.shape
    rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    count = max(1, min(LISTS, math.isqrt(vectors), size // 16))
    centres = unit[random.choice(size, count, replace=False)]
    for _ in range(10):
        home = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, unit)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    index = Index(rotation, centres, sample, count, *np.zeros((2, count), int))
    trials = random.choice(size, min(TRIALS, size), replace=False)
    scores = sample[trials] @ sample.T
    scores[np.arange(len(trials)), trials] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :max(1, min(k, size - 1))]
    turn = np.argsort(index.promising(sample[trials]), axis=1)  # when a query comes to each list
    home = index.lists(sample)
    needed = np.sort(np.take_along_axis(turn, home[near], axis=1), axis=None)
    # Lists share shelves up to a shelf's size; a larger one gets several of its own.
    filled = np.bincount(home, minlength=count) / size * max(SHELVES, vectors * dimensions / SHELF)
    first, parts, used, level = [], [], 0, 0.0
    for share in filled:
        if level + share > 1 and level:
            used, level = used + 1, 0.0
        first.append(used)
        parts.append(max(1, math.ceil(share)))
        used, level = (used + parts[-1], 0.0) if share > 1 else (used, level + share)
    return index._replace(probes=int(needed[math.ceil(recall * len(needed)) - 1]) + 1,
                          shelf=np.array(first), shelves=np.array(parts))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and no null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                       id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 42) -> DataFrame:
    """For each query its ``k`` rows of ``vectors`` with the largest inner product, other than those with its own id.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the
    inner product in double precision.  Equal scores go by id.  A query with
    fewer candidates gets all it can find; ``recall`` is the share of
    neighbours that its lists hold.

    Rows without an id, and vectors that are null, empty or zero or have null
    or non-finite components, take no part.  Only vectors of the same length
    are compared.  Rows that repeat an id with the same vector count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows, asked = (df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
                   .where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct() for df in (vectors, queries))
    # Of equal vectors only the first k + 1 ids can be anyone's neighbours, so a vector is indexed once, however often it comes.
    first = Window.partitionBy("vector").orderBy("id")
    nodes = stored(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    sizes = {row.length: row.vectors for row in nodes.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("vectors")).collect()}
    share = SAMPLE / max(1, sum(sizes.values()))
    picked = [row.vector for row in nodes.where(drawn(F.xxhash64("vector", F.lit(seed)), share)).select("vector").collect()]
    model = spark.sparkContext.broadcast({
        length: learn_index(np.array([v for v in picked if len(v) == length]), sizes[length], k, recall, seed)
        for length in {len(v) for v in picked}})
    asked = stored(asked, "queries")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("query"))
    # A task reads a shelf's vectors first and holds them, and then its queries batch by batch.
    placed = nodes.withColumn("query", F.lit(None).cast(distinct.schema["query"].dataType)).unionByName(distinct, allowMissingColumns=True)
    found = (placed.mapInArrow(_place(model, k + 1), StructType([*placed.schema, *StructType.fromDDL(
                 "length int, lists array<int>, floor double, shelves array<int>")]))
             .withColumn("shelf", F.explode("shelves")).drop("shelves").repartition("length", "shelf")
             .sortWithinPartitions("length", "shelf", F.col("query").isNotNull())
             .mapInArrow(_search(model, k + 1), StructType([*placed.select("query", "ids").schema, *StructType.fromDDL("score double")])))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    scored = F.transform("ids", lambda i: F.struct((-F.col("score")).alias("minus"), i.alias("id")))
    answers = (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
               .groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(scored))).alias("near")))
    own = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (asked.join(distinct, on="vector").select("id", "query").join(answers, on="query")
            .select(F.col("id").alias("query_id"), F.posexplode(own).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_column), (-F.col("hit.minus")).alias("score")))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), -1)


def _place(model: Broadcast, wanted: int):
    """Add the lists and shelves of a vector, or those that a query looks into, and a score that its neighbours reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in pc.unique(lengths).to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                vectors, asks = matrix(rows["vector"]), rows["query"].is_valid().to_numpy(zero_copy_only=False)
                lists, shelves, floor = [[0]] * len(rows), [[0]] * len(rows), np.full(len(rows), -np.inf)
                if index := model.value.get(length):  # a length too rare for the sample has just one list
                    home, part = index.lists(vectors), np.arange(len(rows))
                    lists = home[:, None].tolist()
                    shelves = (index.shelf[home] + part % index.shelves[home])[:, None].tolist()
                    at = np.flatnonzero(asks)
                    floor[at] = index.floor(vectors[at], wanted)
                    for i, chosen in zip(at, index.promising(vectors[at])):
                        lists[i] = chosen.tolist()
                        shelves[i] = sorted({shelf for one in chosen for shelf in
                                             range(index.shelf[one], index.shelf[one] + index.shelves[one])})
                columns = [pa.array(np.full(len(rows), length, "i4")), pa.array(lists, pa.list_(pa.int32())), pa.array(floor),
                           pa.array(shelves, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "length", "lists", "floor", "shelves"])
    return run


class Shelf:
    """Vectors that queries are compared with, list by list."""

    def __init__(self, rows: pa.Table, index: Index | None):
        order = np.argsort(np.array(rows["lists"].to_pylist())[:, 0], kind="stable")
        rows = rows.take(order).combine_chunks()
        home = np.array(rows["lists"].to_pylist())[:, 0]
        self.ids, self.vectors = rows["ids"].to_pylist(), matrix(rows["vector"].chunk(0))
        self.first = np.array([ids[0] for ids in self.ids])
        self.rotation = index.rotation if index else np.eye(self.vectors.shape[1])
        self.rotated = (self.vectors @ self.rotation).astype("f4")
        self.squares = np.square(self.vectors).sum(1)
        starts = np.flatnonzero(np.diff(home, prepend=-1))
        self.lists = list(zip(home[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(home)]))

    def near(self, queries: np.ndarray, lists: list[list[int]], floor: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
        """Query, vector and score of the best ``wanted`` vectors for each query."""
        rotated, squares, lists = (queries @ self.rotation).astype("f4"), np.square(queries).sum(1), [set(some) for some in lists]
        best, found = np.full((len(queries), wanted), -np.inf), []
        for home, start, end in self.lists:
            asking = np.array([i for i, some in enumerate(lists) if home in some], int)
            if not len(asking):
                continue
            a, b = self._likely(rotated[asking], squares[asking], floor[asking], slice(start, end))
            a, b = asking[a], b + start
            score = np.concatenate([np.einsum("ij,ij->i", queries[a[i:i + 65536]], self.vectors[b[i:i + 65536]])
                                    for i in range(0, len(a), 65536)] or [np.zeros(0)])
            a, b, score = top(a, b, score, self.first, wanted)
            found.append((a, b, score))
            # The better the neighbours found so far, the more candidates the tests drop from now on.
            place = np.arange(len(a)) - np.searchsorted(a, a)
            new = np.full_like(best, -np.inf)
            new[a, place] = score
            best = np.partition(np.hstack([best, new]), wanted, axis=1)[:, wanted:]
            floor = np.maximum(floor, best.min(1))
        return top(*(np.concatenate(x) for x in zip(*found)), self.first, wanted) if found else (np.zeros(0, int),) * 3

    def _likely(self, queries: np.ndarray, squares: np.ndarray, floor: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that no test on their distance so far rules out."""
        vectors, dimensions = self.rotated[part], self.rotated.shape[1]
        # A pair whose inner product is the floor has this squared distance.
        limit = (squares[:, None] + self.squares[part] - 2 * floor[:, None]).astype("f4")
        edges = [dimensions * i // BLOCKS for i in range(BLOCKS)]
        a = b = distance = None
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            some, others = queries[:, start:end], vectors[:, start:end]
            if a is None:
                distance = np.square(some).sum(1)[:, None] + np.square(others).sum(1) - 2 * (some @ others.T)
                a, b = np.nonzero(distance <= limit * share(end, dimensions))
                distance, limit = distance[a, b], limit[a, b]
            else:
                distance = distance + np.square(some[a] - others[b]).sum(1)
                stay = distance <= limit * share(end, dimensions)
                a, b, distance, limit = a[stay], b[stay], distance[stay], limit[stay]
        return np.nonzero(np.ones_like(limit)) if a is None else (a, b)


def share(columns: int, dimensions: int) -> float:
    """Largest share of a squared distance that lies in some columns after a random rotation, but for a chance of ``ERROR``.

    The share has a beta distribution, here taken as normal.
    """
    mean = columns / dimensions
    return min(1.0, mean + NormalDist().inv_cdf(1 - ERROR) * math.sqrt(mean * (1 - mean) / (dimensions / 2 + 1))) + 1e-5


def top(asked: np.ndarray, vector: np.ndarray, score: np.ndarray, first: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """The best ``wanted`` entries of each query, by query; of equal scores those with the smaller first id."""
    order = np.lexsort((first[vector], -score, asked))
    queries = asked[order]
    order = order[np.arange(len(order)) - np.searchsorted(queries, queries) < wanted]
    return tuple(x[order] for x in (asked, vector, score))


def _search(model: Broadcast, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shelf = None, [], None
        for batch in batches:
            keys = list(zip(batch["length"].to_pylist(), batch["shelf"].to_pylist(), batch["query"].is_valid().to_pylist()))
            starts = [i for i, now in enumerate(keys) if not i or now != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                rows, (length, number, asks) = batch.slice(start, end - start), keys[start]
                if (length, number) != key:
                    key, held, shelf = (length, number), [], None
                if not asks:
                    held.append(rows)
                elif held:
                    shelf = shelf or Shelf(pa.Table.from_batches(held), model.value.get(length))
                    for i in range(0, len(rows), QUERIES):
                        some = rows.slice(i, QUERIES)
                        query, vector, score = shelf.near(matrix(some["vector"]), some["lists"].to_pylist(), some["floor"].to_numpy(), wanted)
                        yield pa.RecordBatch.from_arrays([some["query"].take(pa.array(query)), pa.array(
                            [shelf.ids[j] for j in vector], rows.schema.field("ids").type), pa.array(score)], ["query", "ids", "score"])
    return run
