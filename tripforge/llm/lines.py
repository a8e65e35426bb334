"""Removal of lines that many documents repeat, with levelled sorted runs of line hashes.

Documents arrive in batches, those with the largest ids first.  Each batch is
anti-joined with the runs of lines that earlier batches brought: lines not
seen before become a sorted run of their own, lines seen before are only
counted.  So every line lies in exactly one run, at the largest id that holds
it.  Whenever a level has gathered ``fan_in`` runs, they are merged into one
run of the next level, which keeps the number of runs to look in logarithmic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripforge.llm.shared import SLICE, SPACE, computed, stored


class LineRuns:
    """The lines of all batches so far: where each was first seen, and how often it came again."""

    def __init__(self, fan_in: int = 2):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Take in the lines of one batch, given as distinct ``(id, line)``.

        Its ids should be smaller than those of earlier batches, as a line
        stays in the document that had it first.
        """
        lines = stored(batch.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")), "batch")
        fresh = lines
        for run in self.runs():
            fresh = fresh.join(run, on="line", how="left_anti")
            self.again.append(lines.join(run, on="line", how="left_semi").select("line", "documents"))
        self._put(0, fresh)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        run = stored(run.repartition("line").sortWithinPartitions("line"), f"run_level_{level}")
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._put(level + 1, merged)

    def repeated(self, min_documents: int) -> DataFrame:
        """``(line, keeper)`` of the lines that at least ``min_documents`` documents hold."""
        first = reduce(DataFrame.union, self.runs())
        again = reduce(DataFrame.union, self.again, first.select("line", "documents").limit(0))
        more = again.groupBy("line").agg(F.sum("documents").alias("more"))
        return first.join(more, on="line", how="left").where(
            F.col("documents") + F.coalesce("more", F.lit(0)) >= min_documents).select("line", "keeper")


def line_key(line: str, min_length: int) -> bytes | None:
    """128-bit hash of a line without white space at its ends and with A-Z in lower case; None if it is too short."""
    line = line.strip(SPACE)
    if len(line) < min_length:
        return None
    return hashlib.md5(line.encode("utf-8", "surrogatepass").lower(), usedforsecurity=False).digest()


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = 20, min_documents: int = 3, batches: int = 4) -> DataFrame:
    """Drop lines found in many documents from all of them but the one with the largest id.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case; lines shorter than ``min_length`` code points always stay.
    Returns the rows of ``docs`` with the remaining lines as text, joined by a
    line feed, and the columns ``n_lines`` (before) and ``n_dropped``, which
    replace any columns of these names.  A null or empty text is one empty
    line.  Rows that repeat an id are one document; rows without an id are too,
    and it comes last, so it keeps only lines that no other document has.
    """
    rows = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # no name of the input can clash below
    id_, text = (F.col(f"c{docs.columns.index(name)}") for name in (id_column, text_column))
    lines = stored(computed(rows.select(id_.alias("id"), text.alias("text")), "text", _line_keys(min_length), keys="array<binary>")
                   .select("id", F.explode("keys").alias("line")).distinct(), "lines")
    runs = LineRuns()
    for batch in _from_largest(lines, batches):
        runs.add(batch)
    repeated = stored(runs.repeated(min_documents), "repeated")
    drops = stored(lines.join(repeated, on="line").where(~F.col("id").eqNullSafe(F.col("keeper")))
                   .groupBy("id").agg(F.collect_list("line").alias("drops")), "drops")
    kept = [f for f in docs.schema if f.name.lower() not in (text_column.lower(), "n_lines", "n_dropped")]
    schema = StructType([*kept, StructField(text_column, StringType()), StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    # What is dropped grows with the corpus, so it is merged with the rows at any size and never broadcast.
    result = (rows.join(drops.hint("merge"), on=id_.eqNullSafe(drops["id"]), how="left")
              .select(*(f"c{docs.columns.index(f.name)}" for f in kept), text, "drops")
              .mapInArrow(_without_lines(min_length), schema))
    return result.select(*(c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")


def _from_largest(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Cut ``lines`` by id into about equal batches, largest ids first, rows without an id last."""
    steps = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("id", steps)).first()[0] if steps else None
    below = F.lit(True)
    for cut in sorted(set(cuts or []), reverse=True):
        yield lines.where(below & (F.col("id") > cut))
        below = F.col("id") <= cut
    yield lines.where(below | F.col("id").isNull())


def _line_keys(min_length: int) -> Callable:
    def keys(text: str | None) -> list[bytes]:
        return list({line_key(line, min_length) for line in (text or "").split("\n")} - {None})
    return lambda: lambda texts: [[keys(text) for text in texts]]


def _without_lines(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(start, SLICE) for batch in batches for start in range(0, batch.num_rows, SLICE)):
            *others, texts, drops = rows.columns
            kept, before, dropped = [], [], []
            for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
                lines = (text or "").split("\n")
                unwanted = set(drop or ())
                stay = [x for x in lines if line_key(x, min_length) not in unwanted] if unwanted else lines
                kept.append("\n".join(stay))
                before.append(len(lines))
                dropped.append(len(lines) - len(stay))
            columns = [*others, pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])
    return run
