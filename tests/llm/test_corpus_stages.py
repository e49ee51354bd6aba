from __future__ import annotations

import pytest

from chargeflow.llm import corpus_stages as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_sha256 string"
WORDS = "the quick brown fox jumps over a lazy dog while nine small birds sing in tall green trees near our old house".split()


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", 1, "own") for i, text, lang in rows], SCHEMA)


def _ids(found):
    return sorted(r.doc_id for r in found.collect())


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(WORDS[:12])), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("lang", ["en", None])
def test_texts_in_a_language_stay_with_and_without_labels(spark, tables, lang):
    text = " ".join(WORDS)
    docs = _docs(spark, [(1, text, lang), (2, text + ".", None), (2, text + ".", None), (3, None, lang), (4, "", "en"), (5, "12 !", "en"), (None, text, lang)])
    found = stages.keep_known_languages(spark, docs, tables)
    assert found.columns == docs.columns and _ids(found) == [1, 2, 2]
    assert {r.lang for r in found.collect()} == {lang}


def test_first_copies(spark, tables):
    docs = _docs(spark, [(3, "a  b", None), (2, "a b", None), (5, None, None), (4, "", None), (7, "c", None), (7, "c", None), (7, "d", None)])
    found = stages.keep_first_copies(spark, docs, tables)
    assert found.columns == docs.columns and _ids(found) == [2, 4, 7, 7]
    assert {r.text_sha256 for r in found.collect()} == {"own"}


def test_one_of_similar_documents(spark, tables):
    long = " ".join(WORDS * 3)
    docs = _docs(spark, [(1, long, None), (2, long + " end", None), (3, "other text", None), (4, None, None), (5, "", None), (3, "other text", None)])
    assert _ids(stages.keep_one_of_similar(spark, docs, tables)) == [1, 3, 3, 4, 5]


def test_benchmark_leaks(spark, tables):
    docs = _docs(spark, [(1, "so: " + " ".join(WORDS), None), (2, " ".join(WORDS[8:]), None), (3, None, None), (4, "", None)])
    assert _ids(stages.drop_benchmark_leaks(spark, docs, tables)) == [2, 3, 4]


def test_encoded_texts(spark, tables):
    found = {r.doc_id: r for r in stages.encode_texts(spark, _docs(spark, [(1, "a b", None), (2, None, None), (3, "x " * 200_000, None)]), tables).collect()}
    assert [found[i].n_tokens for i in (1, 2)] == [2, 0] and found[3].n_tokens >= 200_000


@pytest.mark.parametrize("stage", [stages.keep_known_languages, stages.keep_first_copies, stages.keep_one_of_similar, stages.drop_benchmark_leaks, stages.encode_texts])
def test_no_documents(spark, tables, stage):
    assert stage(spark, _docs(spark, []), tables).count() == 0
