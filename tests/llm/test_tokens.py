"""Tokenizing against the libraries that the vocabularies are made for."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tripforge.llm import bpe, token_counts
from tripforge.llm.queries import vocabulary
from tripforge.llm.shared import once_each

PIECES = ["a", "b", "ab", "th", "the", "ing", "e", "X", " ", "  ", "\n", "\t", "\x1d", "\u00a0", "é", "é", "漢字", "İ", "Σ", "😀", "\x00",
          "'", "'s", "\"", "1", "23", "!!", "--", "=", "aaaa", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    """Random strings of awkward pieces, made up for the test."""
    random.seed(9)
    short = ["".join(random.choices(PIECES, k=random.randint(0, 14))) for _ in range(4000)]
    return [*short, "", "a" * 5000, "=" * 5001 + "ab" * 900, "word " * 20_000,
            "a  b \n c\u3000 d \u00a0e\x1c f\x85 g", " a", "a ", " ", "\n \n"]


def test_encoding_equals_merging(texts):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    decoder = bpe.ByteDecoder(ranks)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.byte_encoder(content)
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text[:50])
        assert decoder.decode(ids) == text.encode()


def test_a_full_cache_changes_nothing(texts):
    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = bpe.byte_encoder(file.read())
    expected = [encoder.encode(text) for text in texts[:500]]
    for cache in (encoder.words, encoder.pieces, encoder.merges.known):
        cache.clear()
        cache.limit = 7
    assert [encoder.encode(text) for text in texts[:500]] == expected
    bpe.byte_encoder.cache_clear()


def test_copies_are_encoded_once():
    seen = []
    assert once_each(lambda text: seen.append(text) or len(text or ""))(["ab", "ab", None, "c", None, "ab"]) == [2, 2, 0, 1, 0, 2]
    assert len(seen) == 3


def test_counts_equal_the_library(texts, monkeypatch):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counter = token_counts.token_counter(file.read())
    expected = [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == expected
    monkeypatch.setattr(token_counts, "CHUNK", 3)  # chunks that end anywhere
    assert [counter.count(text) for text in texts[:4000]] == expected[:4000]


def test_columns(spark):
    docs = spark.createDataFrame([(1, "The cat", 5), (1, None, 6), (None, "", 7)], "doc_id long, text string, n int")
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    rows = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).orderBy("n").collect()
    assert [bytes(r.decoded) for r in rows] == [b"The cat", b"", b""] and [r.doc_id for r in rows] == [1, 1, None]
    counted = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json")).orderBy("n").collect()
    assert [r.n_tokens for r in counted] == [2, 0, 0]
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0
    assert os.path.exists(ranks)
