from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chargeflow.llm import language_id, toxicity
from chargeflow.llm.labelled import remainder


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = remainder(4) == 2
    network = language_id.fit(docs, ~held_out)
    found = language_id.predict(docs.where(held_out), network).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "the and of that " * 50000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_id.predict(odd, network).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[None].lang_pred in network.languages
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_toxic_spans_and_scores(spark, sf_dir):
    docs = spark.createDataFrame(
        # Made-up texts: every fifth holds an insult, and is labelled toxic.
        [(i, f"word{i % 37} some text here and " + ("you Idiot, " if i % 5 == 0 else "") + f"more{i % 11} text") for i in range(400)], "doc_id long, text string"
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, F.lit(True))
    odd = spark.createDataFrame([(1, "é what an IDIOT he is"), (2, "some text here"), (3, None), (4, ""), (5, "text " * 200000)], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(odd, model).collect()}
    assert [found[i].score >= 0.5 for i in range(1, 6)] == [True, False, False, False, False]
    begin, end = found[1].spans[0]
    assert "é what an IDIOT he is".encode()[begin:end] == b"IDIOT" and len(found[1].spans) == 1
    # Without labels nothing is learned, and nothing is toxic.
    assert not any(r.score > 0.5 for r in toxicity.score(odd, toxicity.fit(docs, labels.limit(0), F.lit(True))).collect())


def test_words_of_a_long_text_know_their_neighbours_across_stretches():
    rng = np.random.default_rng(5)
    emissions, follow, first = rng.normal(0, 2, 400), rng.normal(0, 1, (2, 2)), np.array([0, 300, 300, 364, 400])
    found, moves = toxicity.forward_backward(emissions, follow, *toxicity.chains(first))
    step, total = np.exp(follow), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        own = np.stack([np.ones(b - a), np.exp(emissions[a:b])], 1)
        ahead, behind = np.ones((b - a, 2)), np.ones((b - a, 2))
        for t in range(1, b - a):
            behind[t] = (behind[t - 1] * own[t - 1]) @ step
            behind[t] /= behind[t].sum()
        for t in range(b - a - 2, -1, -1):
            ahead[t] = step @ (ahead[t + 1] * own[t + 1])
            ahead[t] /= ahead[t].sum()
            pair = (behind[t] * own[t])[:, None] * step * (own[t + 1] * ahead[t + 1])
            total += pair / pair.sum()
        both = behind * own * ahead
        assert np.allclose(found[a:b], both[:, 1] / both.sum(1))
    assert np.allclose(moves, total)


def test_toxic_documents_that_were_held_out(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = remainder(5) == 0
    found = toxicity.score(docs.where(held_out), toxicity.fit(docs, labels, ~held_out)).join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    right = F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))
    share = {(r.toxic, r.lang): r.right for r in found.cube("toxic", "lang").agg(right.alias("right")).collect()}
    assert share[1, None] >= 0.9 and share[0, None] >= 0.97, share
    assert all(share[1, lang] > 0.6 for lang in ("en", "de", "fr", "es")), share
