"""Toxicity of texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over terms that set toxic examples apart
from clean ones.  An inverted index over the examples has, for each term, its
postings by block of examples and the largest weight in each block.  The sum of
those gives a bound for any example of a block, so a search visits the blocks
from the highest bound down and ends, with the exact nearest examples, when no
other block can hold a nearer one.  The neighbours vote with their cosine as
weight, and votes are calibrated to probabilities on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import computed, drawn, learnable, stored

WORD = re.compile(r"[^\W\d_]+")
#: Besides the word, terms are how it starts, in so many letters: this finds inflected and compound forms.
STEMS = (4, 6)
#: Texts with this score or more count as toxic.
TOXIC = 0.3
#: Examples in a block of the index.
BLOCK = 64


def word_terms(word: str) -> tuple[str, ...]:
    return (word, *(word[:n] + "*" for n in STEMS if len(word) > n))


def choose_terms(texts: list[str | None], toxic: list[bool], least: float = 40.0) -> list[str]:
    """Terms that mark toxic texts: at least half of the texts that have one are toxic, and not by chance.

    ``least`` is the chi-squared statistic that a term must reach.  It is high
    because many thousand terms are tried.  The statistic is at most the number
    of texts, so a third of that is enough where texts are few.  Copies of a
    text count once.
    """
    texts, toxic = zip(*dict(zip(texts, toxic)).items()) if texts else ((), ())
    least = min(least, len(texts) / 3)
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic):
        words = set(WORD.findall((text or "").lower()))
        counts[label].update({term for word in words for term in word_terms(word)})
    bad, good = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    chosen = []
    for term, a in counts[True].items():
        b = counts[False][term]
        c, d = bad - a, good - b
        if a >= b and (a * d - b * c) ** 2 * (bad + good) >= least * (a + b) * (c + d) * bad * good:
            chosen.append(term)
    return sorted(chosen)


class TermCounter:
    """Counts the chosen terms in texts."""

    def __init__(self, terms: list[str]):
        self.places = {term: i for i, term in enumerate(terms)}
        #: How the words of all terms start; few words of a text do, and only those are looked up.
        self.heads = {term.rstrip("*")[:STEMS[0]] for term in terms}

    def count(self, text: str | None) -> dict[int, int]:
        words = [word for word in WORD.findall((text or "").lower()) if word[:STEMS[0]] in self.heads]
        found = Counter(self.places[term] for word in words for term in word_terms(word) if term in self.places)
        return dict(sorted(found.items()))


class BlockMaxIndex:
    """Exact nearest vectors by cosine.  Vectors are given as weights by term, of length one."""

    def __init__(self, vectors: list[dict[int, float]]):
        # Examples with the same heaviest term share blocks, which keeps the bounds close.
        self.order = sorted(range(len(vectors)), key=lambda i: (max(vectors[i], key=vectors[i].get, default=-1), i))
        self.blocks = -(-len(vectors) // BLOCK)
        postings: dict[tuple[int, int], tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        self.peaks: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(self.blocks))
        for place, i in enumerate(self.order):
            for term, weight in vectors[i].items():
                places, weights = postings[term, place // BLOCK]
                places.append(place % BLOCK)
                weights.append(weight)
                self.peaks[term][place // BLOCK] = max(self.peaks[term][place // BLOCK], weight)
        self.postings = {key: (np.array(places), np.array(weights)) for key, (places, weights) in postings.items()}
        self.peaks = dict(self.peaks)

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """Up to ``k`` pairs of cosine and vector number, nearest first; those with cosine 0 aren't neighbours.

        Of equally near vectors those with smaller numbers come first.
        """
        terms = [term for term in vector if term in self.peaks]
        if not terms:
            return []
        bounds = sum(vector[term] * self.peaks[term] for term in terms)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < -best[-1][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for term in terms:
                if (term, block) in self.postings:
                    places, weights = self.postings[term, block]
                    cosines[places] += vector[term] * weights
            hits = np.flatnonzero(cosines > 0)
            best = sorted(best + [(-round(float(cosines[hit]), 12), self.order[block * BLOCK + hit]) for hit in hits])[:k]
        return [(-cosine, i) for cosine, i in best]


class ToxicityModel:
    """Votes of the nearest examples; ``counts`` and ``toxic`` are the examples' terms and labels."""

    def __init__(self, ids: list[int], counts: list[dict[int, int]], toxic: list[bool], idf: dict[int, float], neighbours: int = 15):
        self.ids, self.toxic, self.idf, self.neighbours = ids, toxic, idf, neighbours
        vectors = [self.vector(count) for count in counts]
        self.index = BlockMaxIndex(vectors)
        self.slope, self.shift = 0.0, -4.0
        if not vectors:
            return
        votes = np.array([self.vote(self.index.nearest(vector, neighbours + 1), i) for i, vector in enumerate(vectors)])
        self.slope, self.shift = calibrate(votes, np.array(toxic, float))

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        weights = {term: (1 + np.log(n)) * self.idf.get(term, 0.0) for term, n in counts.items()}
        length = np.sqrt(sum(x * x for x in weights.values()))
        return {term: float(x / length) for term, x in weights.items()} if length > 0 else {}

    def vote(self, near: list[tuple[float, int]], but: int = -1) -> float:
        """Share of toxic examples among the neighbours, by cosine; one clean voice of weight 0.5 always counts."""
        near = [(cosine, i) for cosine, i in near if i != but][:self.neighbours]
        return sum(cosine for cosine, i in near if self.toxic[i]) / (0.5 + sum(cosine for cosine, _ in near))

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the ids of the toxic examples nearest to it."""
        near = self.index.nearest(self.vector(counts), self.neighbours)
        chance = 1 / (1 + np.exp(-(self.slope * self.vote(near) + self.shift)))
        return float(chance), [self.ids[i] for _, i in near if self.toxic[i]]


def calibrate(votes: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from votes to probabilities, held back a little for few examples."""
    x = np.column_stack([votes, np.ones(len(votes))])
    fit = np.array([0.0, -2.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ fit))
        gradient = x.T @ (toxic - p) - 0.1 * (fit - [0.0, -2.0])
        fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient).clip(-2, 2)
    return max(0.0, float(fit[0])), float(fit[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, examples: int, label_column: str) -> pa.Table:
    """``id``, ``text`` and ``label`` of about ``examples`` labelled documents of ``docs``, given as ``(id, text)``.

    They are drawn by a hash of id and text from those that aren't held out.
    Documents with the same id and text count once.  An id with several labels
    counts as toxic if one of them says so.
    """
    known = labels.groupBy("id").agg(F.max(label_column).alias("label")).where(F.col("label").isNotNull() & learnable(F.col("id")))
    key = F.xxhash64("id", "text").alias("key")
    labelled = stored(docs.select("id", key).join(known, on="id").distinct(), "labelled")
    some = labelled.where(drawn(F.col("key"), examples / max(1, labelled.count())))
    sample = docs.select("id", "text", key).join(F.broadcast(some), on=["id", "key"]).dropDuplicates(["id", "key"])
    return sample.toArrow().sort_by([("id", "ascending"), ("key", "ascending")]).select(["id", "text", "label"])  # bounded by ``examples``


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 8000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Probability that each text is toxic, as ``labels`` marks it with 1 by id.

    The index holds about ``examples`` labelled texts at most; held-out ids
    (see ``learnable``) are never among them.  How rare a term is comes from
    all documents.  Returns the rows of ``docs`` with ``score`` (0 to 1) and
    ``evidence``, the ids of the toxic examples nearest to the text, in place
    of any columns of these names.  Texts are read once each to draw
    examples, to fetch them, to count terms and to score; only those of
    examples are shuffled.
    A text without telling terms, such as a null or empty one, gets the low
    score of no evidence.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias(label_column))
    sample = labelled_sample(texts, marks, examples, label_column)
    example_texts, toxic = sample["text"].to_pylist(), [label == 1 for label in sample["label"].to_pylist()]
    terms = choose_terms(example_texts, toxic)
    context = docs.sparkSession.sparkContext
    shared_terms = context.broadcast(terms)

    def make_terms() -> Callable:
        count = TermCounter(shared_terms.value).count
        return lambda batch: [[list(count(text)) for text in batch]]

    total = texts.count()
    holders = computed(texts, "text", make_terms, terms="array<long>").select(
        F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each chosen term
    idf = {term: math.log((total + 1) / (count + 0.5)) for term, count in holders}
    count = TermCounter(terms).count
    model = context.broadcast(ToxicityModel(sample["id"].to_pylist(), [count(text) for text in example_texts], toxic, idf))

    def make_scores() -> Callable:
        score, count = model.value.score, TermCounter(shared_terms.value).count
        return lambda batch: zip(*(score(count(text)) for text in batch))

    return computed(docs.drop("score", "evidence"), text_column, make_scores, score="double", evidence="array<long>")
