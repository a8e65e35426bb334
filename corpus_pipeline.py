"""From raw documents to token ids for training, in five stages.

Every stage takes all documents that the one before it kept, and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import bpe, lines, mixing, simhash, toxicity
from tripforge.llm.queries import vocabulary
from tripforge.llm.shared import stored
from tripforge.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` isn't among ``ids``; rows without an id stay.

    The ids are written first, so that Spark knows their size and needn't
    shuffle the texts if they are few.
    """
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped"), on="doc_id", how="left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't toxic by their nearest labelled examples."""
    scored = toxicity.score_toxicity(docs, read_table(spark, root, "labels"))
    return scored.where(F.col("score") < toxicity.TOXIC).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that at least three of them hold, but for the one with the largest id."""
    kept = lines.drop_repeated_lines(docs, min_length=20, min_documents=3)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many copies of each document as a weighted mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(docs, weights=(3, 1, 2), total=1.5, most=2.0).where("copies > 0")
    taken = stored(mixed.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
                   .agg(F.max("copies").alias("_copies")), "taken")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
    return docs.join(taken, on=same).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to.

    The ids are written before they are decoded, so that a task never needs
    two Python processes, each with the vocabulary in its memory.
    """
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")
    return bpe.decode_ids(stored(encoded, "ids"), ranks).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
