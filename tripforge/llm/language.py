"""Language of texts: first the family, then the language within it.

Linear support vector machines over the frequencies of short letter sequences
tell the families apart, one machine for each pair of families.  Within the
family that wins most, one machine for each pair of its languages decides.  So
each machine has only to learn what separates two classes, and closely related
languages are never drowned out by the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.shared import computed, drawn, learnable

#: Languages by family; one that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
}
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
SIZE = 1 << 12
#: Bytes of a text that are looked at together, which bounds the memory for long ones.
BLOCK = 1 << 20


def features(text: str) -> np.ndarray:
    """Square roots of the frequencies of all sequences of one to three bytes of the words, hashed to ``SIZE`` places."""
    data = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(SIZE)
    for start in range(0, len(data), BLOCK):
        part = data[start:start + BLOCK + 2].astype(np.uint32)
        pairs = part[:-1] * 257 + part[1:]
        for codes in (part, pairs, pairs[:-1] * 263 + part[2:]):
            counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


class Machine(NamedTuple):
    """Separates two classes: positive for the first, negative for the second."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def separate(first: str, second: str, x: np.ndarray, y: np.ndarray, rounds: int = 120, penalty: float = 1e-4) -> Machine:
    """Fit a linear support vector machine with squared hinge loss to rows ``x`` and signs ``y``.

    Both classes weigh the same however many rows they have.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    mean = x.mean(0)
    x = x - mean
    weights = ahead = np.zeros(x.shape[1], np.float32)
    bias = ahead_bias = 0.0
    step = 0.5 / (1.0 + float((share[:, None] * x * x).sum()))
    for n in range(rounds):  # gradient steps with momentum
        lack = np.maximum(0, 1 - y * (x @ ahead + ahead_bias)) * y * share
        new, new_bias = ahead + step * (2 * lack @ x - penalty * ahead), ahead_bias + step * 2 * lack.sum()
        pace = n / (n + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return Machine(first, second, weights, float(bias - mean @ weights))


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: list[str], families: dict[str, tuple[str, ...]] | None = None):
        """Fit to feature rows and their languages."""
        family_of = {language: family for family, some in (families or FAMILIES).items() for language in some}
        names, labels = sorted(set(languages)), np.array(languages)
        self.family = {name: family_of.get(name, name) for name in names}
        self.members = {family: [name for name in names if self.family[name] == family] for family in sorted(set(self.family.values()))}
        groups = np.array([self.family[language] for language in languages])
        self.between = [self._fit(x, groups, *pair) for pair in combinations(self.members, 2)]
        self.within = {family: [self._fit(x, labels, *pair) for pair in combinations(some, 2)] for family, some in self.members.items()}

    @staticmethod
    def _fit(x: np.ndarray, labels: np.ndarray, first: str, second: str) -> Machine:
        used = (labels == first) | (labels == second)
        return separate(first, second, x[used], np.where(labels[used] == first, 1, -1).astype(np.float32))

    @staticmethod
    def _vote(x: np.ndarray, names: list[str], machines: list[Machine]) -> tuple[str, float]:
        """The class that wins most pairs, by margin if several do, and how sure its closest pair is."""
        wins, sure = dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
        for first, second, weights, bias in machines:
            chance = 1 / (1 + np.exp(-4 * np.clip(float(x @ weights) + bias, -10, 10)))
            for name, value in ((first, chance), (second, 1 - chance)):
                wins[name] += (value > 0.5) + value / (4 * len(names))
                sure[name] = min(sure[name], value)
        best = max(names, key=wins.get)
        return best, sure[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` and 0 for a text without letters."""
        if not text or not self.members or not LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, family_score = self._vote(x, list(self.members), self.between)
        language, score = self._vote(x, self.members[family], self.within[family])
        return language, float(family_score * score)


def fit_languages(docs: DataFrame, per_language: int = 1000, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang") -> LanguageModel:
    """Learn from a sample of about ``per_language`` texts of each language, drawn by a hash of id and text.

    Rows with the same id and text count once, so ids may repeat or be null.
    Rows that are held out (see ``learnable``), without a language or without
    letters aren't used.  Only features of the sample reach the driver.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).where(
        learnable(F.col("id")) & F.col("language").isNotNull() & F.col("text").isNotNull()).withColumn("key", F.xxhash64("id", "text"))
    share = rows.groupBy("language").agg((F.lit(float(per_language)) / F.approx_count_distinct("key")).alias("share")).collect()
    wanted = F.lit(0.0)
    for language, part in share:
        wanted = F.when(F.col("language") == language, part).otherwise(wanted)
    sample = rows.where(drawn(F.col("key"), wanted)).dropDuplicates(["language", "key"])

    def make() -> Callable:
        return lambda texts: [[features(text) if LETTER.search(text) else None for text in texts]]

    found = computed(sample, "text", make, features="array<float>").select("language", "key", "features").where("features is not null")
    table = found.toArrow().sort_by([("language", "ascending"), ("key", "ascending")])  # the same model however rows are dealt
    x = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE) if len(table) else np.zeros((0, SIZE), np.float32)
    return LanguageModel(x, table["language"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language of the whole text, and its ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable:
        predict = shared.value.predict
        return lambda texts: zip(*map(predict, texts)) if texts else [[], []]

    return computed(docs, text_column, make, lang_pred="string", score="double")
