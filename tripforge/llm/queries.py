"""The operators with production parameters over whole tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import bpe, exact, hosts, language, lines, mixing, neighbours, ranking, simhash, token_counts, toxicity, vectors, word_runs
from tripforge.llm.shared import learnable
from tripforge.sources.tables import read_table

#: Documents with more tokens than this don't fit one training window.
WINDOW_TOKENS = 2048


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), threshold=0.95)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def simhash_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_bits=2)


def host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page, by the rules for its host and path or else by the host's place in the link graph."""
    return hosts.judge_pages(read_table(spark, root, "pages"), allow=["com/", "www.example.com/en/"],
                             block=["example.com/en/", "net/es/", "net/fr/"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, with sources weighted 3, 1, 2."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"), weights=(3, 1, 2), total=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without lines that at least three documents hold."""
    kept = lines.drop_repeated_lines(read_table(spark, root, "documents"), min_length=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = read_table(spark, root, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_languages(docs))
    return found.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for a training window."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that aren't held out."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"), "evidence")


def collapse_word_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of every document, its longest one, and digests of all runs and of the text without repeats."""
    found = word_runs.find_word_runs(docs.select("doc_id", "text"), min_length=12)
    runs = F.arrays_zip("starts", "lengths", "periods")
    # The greatest length comes first, then the smallest start and period.
    longest = F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["lengths"]).alias("shorter"), run["starts"].alias("start"), run["periods"].alias("period"))))
    lines = F.transform(runs, lambda run: F.concat_ws(",", run["starts"], run["lengths"], run["periods"]))
    return found.select("doc_id", F.size("starts").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").alias("lines"), "collapsed").select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.shorter) div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item, which shows where the corpus holds its text."""
    return ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)
