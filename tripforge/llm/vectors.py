"""Near duplicates among embeddings by counting collisions in one-dimensional projections.

Vectors are projected onto many random directions.  Two near vectors lie within
a small window of each other in nearly all of them, others in few.  For a pair
the collisions are counted, and only pairs that reach a count which near ones
almost never miss are compared by cosine.

So that not every pair has to be counted, the line of each projection is also
cut at zero, and vectors on the same side in a whole group of projections form
a tile.  Pairs are counted in tiles only.  There are as many such groups as
near pairs need to share a tile at least once, which follows from the angle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import computed, spanning, stored
from tripforge.operators.graph import connected_components

#: Vectors in a tile, on average, and in a part of a crowded one.
TILE, PART = 256, 1024
#: Projections in which collisions are counted.
WINDOWS = 16


class Plan(NamedTuple):
    """How vectors are projected, tiled and counted."""

    cuts: int  # projections that make a tile
    groups: int  # tilings
    window: float  # half the width
    collisions: int  # windows that a pair must share
    seed: int

    def directions(self, dimensions: int) -> np.ndarray:
        """Random directions, those of the windows first."""
        random = np.random.default_rng([self.seed, dimensions])
        return random.standard_normal((dimensions, WINDOWS + self.cuts * self.groups))


def make_plan(vectors: int, threshold: float, recall: float, seed: int) -> Plan:
    """Calibrate for pairs whose cosine is just the threshold; nearer ones are found more surely."""
    missed = (1 - recall) / 2
    cuts = max(0, math.ceil(math.log2(max(1, vectors) / TILE)))
    same_tile = (1 - math.acos(threshold) / math.pi) ** cuts
    groups = 1 if same_tile == 1 else math.ceil(math.log(missed) / math.log(1 - same_tile))
    # Projections of such a pair differ by its distance times a standard normal number.
    window, hit = 2 * math.sqrt(2 - 2 * threshold), math.erf(2 / math.sqrt(2))
    chance, collisions = 0.0, 0
    while (chance := chance + math.comb(WINDOWS, collisions) * hit ** collisions * (1 - hit) ** (WINDOWS - collisions)) < missed:
        collisions += 1
    return Plan(cuts, groups, window, collisions, seed)


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, id_column: str = "vec_id",
                 vector_column: str = "embedding", seed: int = 42) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Pairs found are verified, so none below the threshold is linked; ``recall``
    is the share of links just at the threshold that are found.  Returns one
    row per input row: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept``, whether that is the row's own id.

    Vectors that are null, empty or zero, or have null or non-finite
    components, link with nothing, and neither do rows without an id, whose
    component is null.  Vectors of different lengths never link.  Rows that
    repeat an id with the same vector are one vector.
    """
    def make_packed() -> Callable:
        def pack(vector: list | None) -> bytes | None:
            values = np.array(vector or (), "f8")  # null components become NaN
            return values.tobytes() if np.isfinite(values).all() and values.any() else None
        return lambda rows: [[pack(vector) for vector in rows]]

    rows = stored(computed(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")),
                           "vector", make_packed, packed="binary").select("id", "packed"), "packed")
    usable = rows.where(F.col("id").isNotNull() & F.col("packed").isNotNull())
    texts = stored(usable.distinct().groupBy("packed").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct")
    plan = make_plan(texts.count(), threshold, recall, seed)
    found = stored(_compared(texts, plan, threshold), "links")
    linked = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = stored(texts.join(linked, on="node", how="left").join(parts, on="node", how="left").select(
        "packed", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "named")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.join(named, on="packed", how="left").select(
        F.col("id").alias(id_column), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))


def _compared(texts: DataFrame, plan: Plan, threshold: float) -> DataFrame:
    """``(node, links, other)``: how many vectors a block of a tile links to a node, and links that join the block's nodes."""
    def make_tiles() -> Callable:
        def tiles(packed: list[bytes]) -> list[list[bytes]]:
            found: list = [None] * len(packed)
            for length in {len(vector) for vector in packed}:
                places = [i for i, vector in enumerate(packed) if len(vector) == length]
                side = unit_vectors([packed[i] for i in places]) @ plan.directions(length // 8)[:, WINDOWS:] > 0
                codes = side.reshape(len(places), plan.groups, plan.cuts) @ (1 << np.arange(plan.cuts, dtype=np.int64))
                for i, code in zip(places, codes.astype("<i8")):
                    found[i] = code.tolist()
            return [found]
        return tiles

    tiled = stored(computed(texts, "packed", make_tiles, tiles="array<long>"), "tiles")
    placed = tiled.select("*", F.posexplode("tiles").alias("tiling", "tile"), F.length("packed").alias("length"))
    place = ["tiling", "tile", "length"]
    crowded = stored(placed.groupBy(place).count().where(F.col("count") > PART).select(
        *place, F.ceil(F.col("count") / PART).alias("parts")), "crowded")
    # Each part of a crowded tile meets every other part, and itself, in a block of its own.
    part: Column = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = (placed.join(crowded, on=place, how="left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors, tiling = unit_vectors(rows["packed"].tolist()), int(key[0])
        lines = (vectors @ plan.directions(vectors.shape[1])[:, :WINDOWS]).T.astype("f4")
        left = np.flatnonzero(rows["part"] == key[3])
        right = left if key[3] == key[4] else np.flatnonzero(rows["part"] == key[4])
        hits = np.zeros((len(left), len(right)), np.int8)
        for line in lines:
            hits += np.abs(line[left, None] - line[None, right]) <= plan.window
        a, b = np.nonzero(hits >= plan.collisions)
        a, b = left[a], right[b]
        if right is left:
            a, b = a[a < b], b[a < b]
        near = np.concatenate([np.einsum("ij,ij->i", vectors[a[i:i + 65536]], vectors[b[i:i + 65536]]) >= threshold
                               for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[near], b[near]
        tiles = np.array(rows["tiles"].tolist())
        first = np.argmax(tiles[a] == tiles[b], axis=1) == tiling if len(a) else near[near]  # the others have it from there
        a, b = a[first], b[first]
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        label = spanning(len(rows), a, b)
        used = np.flatnonzero(links)
        return pd.DataFrame({"node": node[used], "links": links[used].astype("int64"),
                             "other": pd.array([node[label[i]] if label[i] != i else None for i in used], "Int64")})

    return blocks.groupBy(*place, "low", "high").applyInPandas(compare, "node long, links long, other long")
