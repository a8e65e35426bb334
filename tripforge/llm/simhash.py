"""Near duplicates by SimHash fingerprints, found through an index of their bytes.

Two 64-bit fingerprints that differ in at most k bits agree in at least 8 - k
of their eight bytes.  The inverted index has one posting list for every
choice of 8 - k byte positions and the bytes there, so a pair meets in a list
exactly when its tally of shared positional bytes reaches that guaranteed
minimum.  Pairs in a list are then verified by counting the bits in which they
differ.  A list can't grow with the table: its members differ in k bytes only.
Equal fingerprints are one entry, whatever the number of documents that have
it, and a list yields the links that join its members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import computed, spanning, stored
from tripforge.operators.graph import connected_components

BYTES = 8
ALL = (1 << 64) - 1
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    A-Z count as lower case, words are separated by ASCII white space.  A text
    of fewer words than a shingle has is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, BLOCK):
        some = words[start:min(start + BLOCK, count) + shingle - 1]
        shingles = zip(*(some[i:] for i in range(shingle))) if len(words) >= shingle else [some]
        hashes = np.array([digest(b" ".join(x), 42) for x in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count, bitorder="little").tobytes(), "little")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits (0 to 7).

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links (null
    only if no document of the component has an id).  Null and empty texts
    have fingerprint 0 and are linked like any others.
    """
    def make() -> Callable:
        return lambda texts: [[_signed(fingerprint(text, shingle)) for text in texts]]

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = stored(computed(texts, "text", make, print="long").select("id", "print"), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct_fingerprints")
    links = posting_lists(first, max_bits).mapInPandas(_list_links(max_bits), "a long, b long").distinct()
    parts = connected_components(stored(links, "links")).select(F.col("node").alias("print"), "component")
    joined = first.join(parts, on="print", how="left").withColumn("component", F.coalesce("component", "print"))
    ids = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(joined.join(ids, on="component").select("print", "component_id"), "components")
    return prints.join(named, on="print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def posting_lists(prints: DataFrame, max_bits: int) -> DataFrame:
    """``members``, the fingerprints of every posting list that has at least two."""
    masks = [sum(0xFF << 8 * place for place in places) for places in combinations(range(BYTES), BYTES - max_bits)]
    signed = F.array(*(F.lit(_signed(mask)) for mask in masks))
    return (prints.select("print", F.posexplode(signed).alias("places", "mask"))
            .groupBy("places", F.col("print").bitwiseAND(F.col("mask")).alias("shared"))
            .agg(F.collect_list("print").alias("members")).where(F.size("members") > 1).select("members"))


def _signed(value: int) -> int:
    """The 64-bit integer with a sign that has the same bits."""
    return value - (value >> 63 << 64)


def spanning_links(members: np.ndarray, max_bits: int, rows: int = 1024) -> list[tuple[int, int]]:
    """Links that join the members of a list just as all its pairs within ``max_bits`` bits would."""
    values, pairs = members.view(np.uint64), []
    for start in range(0, len(values), rows):
        a, b = np.nonzero(np.bitwise_count(values[start:start + rows, None] ^ values[None, start:]) <= max_bits)
        pairs.append(np.stack([a, b])[:, a < b] + start)
    label = spanning(len(values), *np.concatenate(pairs, axis=1))
    return [(int(members[i]), int(members[j])) for i, j in enumerate(label) if i != j]


def _list_links(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            links = []
            for members in rows["members"]:
                if len(members) > 2:
                    links += spanning_links(np.asarray(members, np.int64), max_bits)
                elif ((int(members[0]) ^ int(members[1])) & ALL).bit_count() <= max_bits:
                    links.append((int(members[0]), int(members[1])))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run
