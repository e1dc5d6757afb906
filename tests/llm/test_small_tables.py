"""Every operator gives its defined result on empty tables, NULLs, ties, repeated rows and extra columns."""

import pytest
from pyspark.sql import functions as F

from starforge.llm import (chat_format, line_dedup, packing, quality_grade, quality_rules, secret_scan, simhash,
                           source_mixing, top_k_search, toxicity)
from starforge.llm.tokens import tokenizer_definition

WORDS = "the quick brown fox jumps over the lazy dog while seven grey geese watch from the wall "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, name string, s string, " \
         "spans string, fingerprint string, component_id string, grade string, copy string, place string, id string"


def _docs(spark, rows):
    width = SCHEMA.count(",") + 1
    return spark.createDataFrame([(i, t, None, s, 7, *["kept"] * (width - 5)) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, WORDS * 3, None), (3, WORDS * 3, None), (4, WORDS * 3, "b"),
            (None, "no id here", "b"), (5, " \n\t ", None), (6, WORDS * 4000, "a")]
    return _docs(spark, rows)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (4, 0, 1), (4, None, None), (6, 1, 0), (99, 1, 1), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def _operators(docs, labels):
    tokens = tokenizer_definition("word_bpe_49k.json")
    quality = quality_grade.fit_quality(docs, quality_grade.quality_ratings(labels))
    toxic = toxicity.fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return {
        "quality": quality_grade.grade_quality(docs, quality),
        "toxicity": toxicity.grade_toxicity(docs, toxic),
        "rules": quality_rules.judge(docs, labels),
        "secrets": secret_scan.secret_spans(docs),
        "redacted": secret_scan.redact(docs),
        "simhash": simhash.near_duplicates(docs),
        "lines": line_dedup.repeated_passages(docs),
        "mixed": source_mixing.mix_sources(docs),
        "packed": packing.pack(docs, tokens),
    }


def test_odd_rows(odd_docs, labels):
    got = {name: df.collect() for name, df in _operators(odd_docs, labels).items()}
    for name in ("quality", "toxicity", "rules", "secrets", "redacted", "simhash"):
        assert sorted(map(str, (r.doc_id for r in got[name]))) == sorted(["1", "2", "3", "3", "4", "None", "5", "6"]), name
    assert {r.doc_id: r.component_id for r in got["simhash"] if r.doc_id != 6} == {1: 1, 2: 1, 5: 1, 3: 3, 4: 3, None: None}
    assert {(r.doc_id, r.kept_doc_id) for r in got["lines"]} == {(4, 3), (6, 3), (6, 6)}
    assert sum(r.length for r in got["packed"] if r.doc_id in (1, 2, 5)) == 3
    assert {r.kept for r in got["rules"] if r.doc_id in (None, 1, 2, 5)} == {False}
    assert got["mixed"][0].asDict().keys() == odd_docs.first().asDict().keys()


def test_empty_tables(spark, labels):
    for name, df in _operators(_docs(spark, []), labels.limit(0)).items():
        assert df.count() == 0, name


def test_removed_passages_leave_other_columns(spark, odd_docs):
    left = line_dedup.remove_passages(odd_docs, line_dedup.repeated_passages(odd_docs)).collect()
    assert {r.doc_id: len(r.text or "") for r in left if r.doc_id in (3, 4)} == {3: len(WORDS * 3), 4: 0}
    assert len(left) == 8 and {r.row for r in left} == {"kept"}


def test_search_and_chat_on_odd_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k_search.top_k(none.withColumnRenamed("vec_id", "query_id"), none).count() == 0
    vectors = spark.createDataFrame([(1, [1, 1]), (2, [1, 1]), (3, []), (4, None), (None, [9, 9]), (5, [1, 1, 5])],
                                    "vec_id long, vector array<long>")
    got = top_k_search.top_k(vectors.filter("vec_id = 1").withColumnRenamed("vec_id", "query_id"), vectors, k=9)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 2), (1, 2, 5, 2), (1, 3, 3, 0)]
    twice = vectors.filter("vec_id < 3").unionAll(vectors.filter("vec_id < 3"))
    got = top_k_search.top_k(twice.filter("vec_id = 1").withColumnRenamed("vec_id", "query_id"), twice, k=9)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 2), (1, 2, 2, 2)]
    tokens = tokenizer_definition("byte_bpe_50k.json")
    turns = spark.createDataFrame([(1, None, "user", "last"), (1, 0, None, None), (1, 0, None, None), (None, 1, "x", "")],
                                  "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_conversations(
        chat_format.format_conversations(turns, tokens), tokens).collect()}
    assert read[1].roles == ["", "", "user"] and read[1].texts == ["", "", "last"] and read[1].trained == ""
    assert read[None].roles == ["x"]
    assert chat_format.conversation_digests(turns.limit(0), tokens).count() == 0


def test_documents_without_an_id_are_mixed_apart(spark):
    docs = _docs(spark, [(None, f"text {i}", "a") for i in range(400)])
    got = [r.text for r in source_mixing.mix_sources(docs).collect()]
    assert 300 < len(got) < 500 and 200 < len(set(got)) < 300
