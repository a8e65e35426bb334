"""Mixing sources to target weights by pivotal rounding of copy numbers.

Every document of a source should be taken as often as its source's rate says,
for instance 1.3 times: once for sure, and once more with probability 0.3.
Pivotal rounding settles these probabilities two documents at a time: words
move from one to the other, in a random direction that keeps every
probability's mean, until one of the two is 0 or 1.  What the pair holds in
words never changes, so a source ends within one document of its target.

The documents of a source are dealt into chunks.  Each chunk rounds all its
documents but one, and the ones left over form the chunks of the next level of
a reduction tree, so a source of any size needs only a few levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.llm.shared import stored

#: Documents that one chunk rounds, on average.
CHUNK = 128
#: Probabilities this near to 0 or 1 are whole.
TINY = 1e-9


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), total: float = 1.0, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                seed: int = 42) -> DataFrame:
    """Decide how many copies of each document a weighted mix takes.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total`` times the words of all documents.  No source gets more than
    ``most`` times its own words; what it can't take goes to the others by
    weight.  Returns one row per input row: the id and source columns, ``size`` (words of
    its text, 0 for null), ``source_size``, ``target`` (both of its source)
    and ``copies``, a whole number of at most ``most`` rounded up.

    Reruns give the same copies.  Rows of one source that repeat an id, or have
    none, are taken alike.  Texts without words are taken as often as the
    source's rate, rounded down.
    """
    words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                               words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, total, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sizes.join(targets, on=sizes["source"].eqNullSafe(targets["source"])).select(
        "id", sizes["source"], "size", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"))
    units = (rated.where((F.col("part") > TINY) & (F.col("size") > 0)).groupBy("source", "id")
             .agg(F.sum("size").alias("size"), F.first("part").alias("part")))
    extra = stored(round_large_first(stored(units, "units"), seed), "rounded")
    same = rated["id"].eqNullSafe(extra["id"]) & rated["source"].eqNullSafe(extra["source"])
    return rated.join(extra, on=same, how="left").select(
        rated["id"].alias(id_column), rated["source"].alias(source_column), "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("size") > 0, F.coalesce("extra", F.lit(0))).otherwise(0)).cast("long").alias("copies"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` in words.

    Targets are the lesser of a source's limit and its weight times one level
    for all.  With the sources in order of limit per weight, those before some
    point are full, which gives the level from what is left.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(total) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = limited.withColumn("level", level)
    # The first source that isn't full sets the level; if all are, every source gets its limit.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return leveled.withColumn("open", open_level).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("open") * F.col("weight"), F.col("limit"))).alias("target"))


def round_large_first(units: DataFrame, seed: int) -> DataFrame:
    """Round like ``pivotal_rounding``, but units above their source's mean size before the others.

    The last of the large ones may leave a source off its target by its whole
    size.  The probabilities of the smaller ones make up for that, so what is
    missing in the end is at most one of them.  As the large ones are off in
    either direction alike, every unit's probability keeps its mean.
    """
    means = stored(units.groupBy("source").agg(F.avg("size").alias("mean")), "means")
    sized = stored(units.join(means, on=units["source"].eqNullSafe(means["source"])).select(
        units["source"], "id", "size", "part", (F.col("size") > F.col("mean")).alias("large")), "sized")
    large, small = sized.where("large"), sized.where("not large")
    first = stored(pivotal_rounding(large, seed), "large")
    taken = first.join(large, on=first["id"].eqNullSafe(large["id"]) & first["source"].eqNullSafe(large["source"])).select(
        large["source"], (F.col("size") * (F.col("extra") - F.col("part"))).alias("over"), F.lit(0).alias("room"))
    room = small.select("source", F.lit(0.0).alias("over"), F.col("size").alias("room"))
    shifts = stored(taken.union(room).groupBy("source").agg((F.sum("over") / F.sum("room")).alias("shift")), "shifts")
    shifted = small.join(shifts, on=small["source"].eqNullSafe(shifts["source"])).select(
        small["source"], "id", "size", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("part") - F.col("shift"))).alias("part"))
    return first.union(pivotal_rounding(stored(shifted, "small"), seed + 1000))


def pivotal_rounding(units: DataFrame, seed: int) -> DataFrame:
    """Round the probability ``part`` of each ``(source, id, size, part)`` to ``extra``, 0 or 1.

    In each source the words of the units taken add up to the sum of size times
    probability, give or take a part of one unit.
    """
    counts = stored(units.groupBy("source").agg(F.count(F.lit(1)).alias("units")), "unit_counts")
    left = units.join(counts, on=units["source"].eqNullSafe(counts["source"])).select(
        units["source"], "units", F.struct("size", "id", "part").alias("unit"))
    remaining, settled = counts.agg(F.max("units")).first()[0] or 1, []
    while True:
        chunks = F.ceil(F.col("units") / CHUNK)
        chunk = F.pmod(F.xxhash64("unit.id", F.lit(seed + len(settled))), chunks)
        # Large units come first, so that a small one is left over.
        level = stored(left.groupBy("source", chunks.alias("units"), chunk.alias("chunk"))
                       .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("members"))
                       .select("source", "units", _round_chunk(F.col("members"), left.schema["unit"].dataType["id"].dataType.simpleString(), seed).alias("state")),
                       f"level_{len(settled)}")
        settled.append(level.select("source", F.explode("state.settled").alias("unit")).select("source", "unit.id", "unit.extra"))
        left = level.select("source", "units", F.col("state.open").alias("unit"))
        if remaining <= 1:
            break
        remaining = -(-remaining // CHUNK)
    last = left.select("source", "unit.id", (_uniform(seed, F.col("unit.id")) < F.col("unit.part")).cast("int").alias("extra"))
    return reduce(DataFrame.union, settled, last)


def _uniform(seed: int, *ids: Column) -> Column:
    """A number from 0 to 1 that depends on the ids and the seed only."""
    return F.pmod(F.xxhash64(F.lit(seed), *ids), F.lit(1 << 53)) / float(1 << 53)


def _round_chunk(members: Column, id_type: str, seed: int) -> Column:
    """``settled``, all members but one with their ``extra``, and ``open``, the one whose probability is left."""
    def settle(state: Column, b: Column) -> Column:
        a = state["open"]
        to_a = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
        to_b = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
        words = F.when(_uniform(seed, a["id"], b["id"]) * (to_a + to_b) < to_b, to_a).otherwise(-to_b)
        part_a, part_b = a["part"] + words / a["size"], b["part"] - words / b["size"]
        a_whole = (part_a < TINY) | (part_a > 1 - TINY)
        rounded = F.struct(F.when(a_whole, a["id"]).otherwise(b["id"]).alias("id"),
                           F.round(F.when(a_whole, part_a).otherwise(part_b)).cast("int").alias("extra"))
        still_open = F.when(a_whole, F.struct(b["size"].alias("size"), b["id"].alias("id"), part_b.alias("part"))).otherwise(
            F.struct(a["size"].alias("size"), a["id"].alias("id"), part_a.alias("part")))
        return F.struct(still_open.alias("open"), F.concat(state["settled"], F.array(rounded)).alias("settled"))

    start = F.struct(members[0].alias("open"), F.array().cast(f"array<struct<id:{id_type},extra:int>>").alias("settled"))
    return F.aggregate(F.slice(members, F.lit(2), F.size(members)), start, settle)
