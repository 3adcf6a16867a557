"""Every operator gives its defined result for nulls, repeats, empty texts, long texts and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marketlens.llm import (
    bpe,
    codes,
    covertree,
    divergence,
    likelihood,
    lines,
    neighbours,
    packing,
    personal,
    quality,
    simhash,
    toxicity,
    urls,
)

ON_DOCUMENTS = [bpe.encoded_documents, lines.document_lines, packing.packed_documents, personal.document_personal_data,
                quality.document_quality, simhash.document_duplicates, toxicity.document_toxicity,
                likelihood.document_likelihood]
LONG = "word and number 17 " * 20_000
DOCUMENTS = [(None, "no id"), (1, None), (2, ""), (3, " \n\t "), (4, "same text here"), (4, "same text here"),
             (4, "other text, same id"), (5, LONG), (6, "x" * 50_000), (7, "emoji 👍🏽 and \u0000 and <|endoftext|>"),
             (8, "a\n \nb  c \n  d")]
LABELS = [(1, 1, 0), (2, None, None), (3, 0, 1), (4, 1, 1), (4, 1, 1), (5, 0, 0), (None, 1, 1), (99, 1, 0)]


@pytest.mark.parametrize("operator", ON_DOCUMENTS, ids=lambda f: f.__name__)
def test_documents(spark, stored, operator):
    rows = operator(spark, stored(documents=DOCUMENTS, labels=LABELS)).collect()
    ids = [r.doc_id for r in rows]
    if operator is packing.packed_documents:
        assert set(ids) == {d[0] for d in DOCUMENTS}
    else:
        assert sorted(ids, key=str) == sorted((d[0] for d in DOCUMENTS), key=str)
    assert operator(spark, stored()).collect() == []


def test_sources(spark, stored):
    rows = [(1, None, None, None), (2, "word " * 40, "en", "a"), (2, "Word, word", "en", "b"), (3, "word", "en", "b")] + [
        (i, "word", "en", "c") for i in range(40)]
    found = {tuple(r) for r in divergence.document_divergence(spark, stored(documents=rows)).collect()}
    assert found == {("en", a, "pair", b, 0, i) for a, others in (("a", "bc"), ("b", "ac"), ("c", "ab"))
                     for i, b in enumerate(others, 1)}
    assert divergence.document_divergence(spark, stored()).collect() == []


def test_pipeline_on_odd_and_empty_tables(spark, stored):
    packed = corpus_pipeline.run(spark, stored(documents=DOCUMENTS, labels=LABELS)).collect()
    assert {r.doc_id for r in packed} <= {d[0] for d in DOCUMENTS}
    assert corpus_pipeline.run(spark, stored()).collect() == []


def test_stages_keep_the_columns_of_documents(spark, stored):
    root = stored(documents=[(1, "one", "en", "web", 3), (2, "two", "en", "web", 3)])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {(r.doc_id, r.text, r.lang) for r in docs.collect()} == {(1, "one", "en"), (2, "two", "en")}


def test_embeddings(spark, stored):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [1.0, None]), (5, [2.0, 0.0]),
            (50, [0.0, 1.0]), (6, [3.0, 0.01]), (7, []), (8, [0.6, 0.8]), (9, [0.0, 0.0, 1.0]), (100, [0.0, 0.0, 2.0]), (11, [1.0, 0.0, 0.0])]
    root = stored(embeddings=rows)
    groups = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in covertree.embedding_duplicates(spark, root).collect()}
    assert groups == {0: (2, 0, True), 5: (2, 0, False), 6: (2, 0, False),
                      9: (1, 9, True), 100: (1, 9, False), 11: (0, 11, True),
                      **{i: (0, i, True) for i in (1, 2, 3, 4, 7, 8, 50)}}
    near = neighbours.embedding_neighbours(spark, root).collect()
    found = {q: [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 50, 100)}
    assert found == {0: [5, 6, 8, 50], 50: [8, 6, 0, 5], 100: [9, 11]}
    assert {r.vec_id: r.label_error for r in codes.embedding_codes(spark, root).collect()} == dict.fromkeys([0, 2, 5, 50, 6, 7, 8, 9, 100, 11], 0)
    assert codes.embedding_codes(spark, stored()).collect() == []
    assert covertree.embedding_duplicates(spark, stored()).collect() == []
    assert neighbours.embedding_neighbours(spark, stored()).collect() == []


def test_pages(spark, stored):
    rows = [(1, None), (2, "no scheme/x"), (3, "http://A.Example.NET/en/x?y#z"), (4, "http://example.net"),
            (5, "https://b.net/en/"), (6, "http://notexample.net.org/fr/a"), (None, "http://example.com/de/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.page_verdicts(spark, stored(pages=rows)).collect()}
    assert found == {1: ("", "", None, "allow"), 2: ("", "", None, "allow"),
                     3: ("a.example.net", "/en/x", "example.net/en/", "allow"), 4: ("example.net", "", None, "allow"),
                     5: ("b.net", "/en/", "net/", "block"), 6: ("notexample.net.org", "/fr/a", "org/fr/", "allow"),
                     None: ("example.com", "/de/", "example.com/de/", "block")}
    assert urls.page_verdicts(spark, stored()).collect() == []
