"""The whole pipeline on a small scale."""

import corpus_pipeline
from tripforge.llm.shared import stored
from tripforge.sources.tables import read_table


def test_stages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), "stage")
        counts.append(docs.count())
        assert name == "encoding" or docs.columns == columns
    start, clean, lines, single, mixed, encoded = counts
    assert start > clean == lines > single > 0.5 * start and encoded == mixed > single
    row = docs.where("n_tokens > 0").first()
    assert len(row.ids) == 4 * row.n_tokens and row.text


def test_encoding_needs_one_python_process_at_a_time(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "web", "The cat"), (2, "en", "web", None)], "doc_id long, lang string, source string, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    encoded.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert [row.text for row in encoded.orderBy("doc_id").collect()] == ["The cat", ""]
