"""Language and toxicity: accuracy on texts that weren't learned from, and exact neighbours."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from tripforge.llm import language, toxicity
from tripforge.llm.shared import learnable
from tripforge.sources.tables import read_table


def held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def test_a_quarter_is_held_out(spark):
    rows = spark.range(200).select("id", learnable(F.col("id")).alias("learned")).collect()
    assert all(r.learned != held_out(r.id) for r in rows)


def test_languages_of_unseen_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = language.identify_languages(docs, language.fit_languages(docs)).where(~learnable(F.col("doc_id"))).collect()
    assert len(found) > 200
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_have_no_language(spark, sf001):
    model = language.fit_languages(read_table(spark, sf001, "documents"))
    assert [model.predict(text) for text in (None, "", "12 !?", "\n")] == [("und", 0.0)] * 4
    assert model.predict("É")[0] in ("de", "en", "es", "fr")
    nothing = spark.createDataFrame([(1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify_languages(nothing, language.fit_languages(nothing)).collect()] == ["und", "und"]


def test_samples_are_bounded_whatever_the_ids(spark, monkeypatch):
    """Made-up texts whose ids are null or all the same, each of them twice."""
    rows = [(i, f"text {word} {word}", "en", 1) for i in (None, 1) for word in map(str, range(2000))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    sizes = []
    monkeypatch.setattr(language, "LanguageModel", lambda x, languages: sizes.append(len(languages)))
    language.fit_languages(docs, per_language=200)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    labels = spark.createDataFrame([(1, 1)], "id long, toxic int")
    sample = toxicity.labelled_sample(texts, labels, 200, "toxic")["text"].to_pylist()
    assert len(set(sample)) == len(sample)
    assert all(140 < size < 260 for size in (*sizes, len(sample)))


def test_nearest_examples_are_exact():
    random = np.random.default_rng(2)
    dense = random.random((700, 40)) * (random.random((700, 40)) < 0.1)
    dense[5] = dense[6] = dense[7]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)
    sparse = [{int(t): float(row[t]) for t in np.flatnonzero(row)} for row in dense]
    index = toxicity.BlockMaxIndex(sparse)
    for row, vector in zip(dense[:200], sparse):
        cosines = dense @ row
        order = sorted((-round(float(c), 12), i) for i, c in enumerate(cosines) if c > 0)[:10]
        found = index.nearest(vector, 10)
        assert [i for _, i in found] == [i for _, i in order]


def test_few_examples_have_telling_terms():
    """Made-up texts, 9 of 63 toxic, of which four share a made-up word."""
    texts = ["plain " + chr(97 + i % 26) * (20 + i // 26) + " snarzel" * (i < 4) for i in range(63)]
    assert toxicity.choose_terms(texts, [i < 9 for i in range(63)]) == ["snar*", "snarze*", "snarzel"]


def test_toxicity_of_unseen_documents(spark):
    """Made-up texts in which two made-up words mark the toxic ones."""
    random = np.random.default_rng(4)
    words = [a + b for a in ("bla", "gru", "mip", "tos", "wen") for b in ("da", "fer", "lo", "nik", "sch", "tum")]
    toxic = random.random(800) < 0.2
    rows = [(i, " ".join([*random.choice(words, 30), *(["Snarzel!"] if bad and i % 2 else ["krumpig"] if bad else [])])) for i, bad in enumerate(toxic)]
    docs = spark.createDataFrame([*rows, (9000, None), (9001, ""), (None, "krumpig"), rows[0]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels)
    scores = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) + 4
    assert all((scores[i].score >= toxicity.TOXIC) == bad for i, bad in enumerate(toxic) if held_out(i))
    assert scores[9000].score == scores[9001].score < toxicity.TOXIC < scores[None].score
    assert all(toxic[i] and not held_out(i) for r in scores.values() for i in r.evidence)
    assert all(r.score < toxicity.TOXIC for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())


