"""Iterative graph algorithms on DataFrames: weighted PageRank and connected components.

Each iteration is a join of the edge table with the current vertex values
and an aggregate per vertex.  The vertex values are checkpointed to the
session's checkpoint folder every iteration, which cuts the lineage (plans
stay small and a lost executor recomputes one iteration, not all of them).
Only scalars (a sum, a change count) come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _materialize(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, weight)``.

    Nodes are every ``src`` and ``dst``.  A node without out-edges spreads its
    rank evenly over all nodes; ranks sum to 1.  Returns ``(node, rank)``.
    Iterates until the L1 change is below ``tol`` and raises an error if that
    takes more than ``max_iter`` rounds.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_weight = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    e = _materialize(e.join(out_weight, on="src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    nodes = _materialize(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    ranks = _materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        contrib = (e.join(ranks.select(F.col("node").alias("src"), "rank"), on="src")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("p")).alias("_c")))
        partial = _materialize(nodes.join(contrib, on="node", how="left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("rank")))
        # Rank held by nodes without out-edges is what the partial ranks lack
        # of 1; it is spread evenly.
        total = partial.agg(F.sum("rank")).first()[0]
        new = partial.withColumn("rank", F.col("rank") + F.lit((1.0 - total) / n))
        if i % check_every == 0:
            delta = (new.join(ranks.withColumnRenamed("rank", "_old"), on="node")
                        .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
            ranks = _materialize(new)
            if delta is not None and delta < tol:
                return ranks
        else:
            ranks = new
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)``.

    Returns ``(node, component, component_size)`` where the component is its
    smallest node.  Edges with a null end are ignored; an edge from a node to
    itself makes the node a component of its own.

    Every round rewires the links so that each node points at smaller and
    smaller nodes of its component: first the larger neighbours of a node are
    tied to its smallest neighbour, then the smaller ones are.  A chain of n
    nodes needs about log n rounds, and the loop ends only when a round
    changes nothing.
    """
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = _materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before, state = None, _fingerprint(links)
    while state != before:
        both = links.select("node", "root").union(links.select("root", "node"))
        links = _tie_to_smallest(both, larger=True)
        links = _materialize(_tie_to_smallest(links, larger=False))
        before, state = state, _fingerprint(links)
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()
    labels = nodes.join(links, on="node", how="left").select(
        "node", F.coalesce("root", "node").alias("component"))
    sizes = _materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")))
    return labels.join(sizes, on="component").select("node", "component", "component_size")


def _tie_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours in ``(node, root)`` to the node's smallest neighbour.

    The smallest neighbours are written out first, so that both join sides are
    plain shuffles and a node with very many links is split over tasks.
    """
    smallest = _materialize(links.groupBy("node").agg(F.least("node", F.min("root")).alias("_least")))
    tied = links.join(smallest, on="node")
    if larger:
        tied = tied.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("_least").alias("root"))
    else:
        tied = tied.select(F.when(F.col("root") == F.col("_least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                           F.col("_least").alias("root"))
    return tied.distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
