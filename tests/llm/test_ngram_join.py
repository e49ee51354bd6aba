from __future__ import annotations

import random
import re

from chargeflow.llm import ngram_join
from chargeflow.operators.components import component_labels


def _lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected(rows, percent=85):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lowered(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def _rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    common = [[rng.choice(vocabulary) for _ in range(60)] for _ in range(3)]
    rows = []
    for _ in range(40):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 12, 80, 300]))] + rng.choice([[], [], rng.choice(common)])
        for _ in range(rng.choice([1, 1, 2, 30])):
            own = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(own)))
    rng.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " "), (903, "One two"), (904, "one TWO"), (905, "é"), (906, "É"), (907, "a b c d"), (908, "a b c d")]


def test_same_as_comparing_all_pairs(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, cluster int, shingles string")
    expected = _expected(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == expected
    # Clusters cut into parts and blocks give the same.
    monkeypatch.setattr(ngram_join, "BIN_GRAMS", 700)
    monkeypatch.setattr(ngram_join, "BLOCK", 5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()} == expected
    # So do n-grams too common to compare their holders' marks.
    monkeypatch.setattr(ngram_join, "COMPARED_HOLDERS", 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()} == expected


def test_unrelated_texts_with_common_phrases_are_no_candidates(spark, monkeypatch):
    rng = random.Random(5)
    phrases = [" ".join(f"p{rng.randrange(10**6)}" for _ in range(5)) for _ in range(400)]
    texts = [" ".join(rng.choice([rng.choice(phrases), f"w{rng.randrange(10**6)}"]) for _ in range(60)) for _ in range(600)]
    rows = list(enumerate(texts)) + [(1000, texts[0] + " end")]
    found = []
    candidates = ngram_join._candidates
    monkeypatch.setattr(ngram_join, "_candidates", lambda *given: found.append(candidates(*given)) or found[0])
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, group in groups.items() if i != group} == {1000} and groups[1000] == 0
    assert sorted(map(tuple, found[0].collect())) == [(0, 1000)]


def test_null_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (9, "a b c"), (10, None)], "doc_id long, text string")
    found = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str)
    assert found == [(10, 0, 10), (3, 1, 3), (3, 1, 3), (9, 1, 3), (None, 1, None)]
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).selectExpr("(id * 7) % 501 a", "((id + 1) * 7) % 501 b")
    assert {r.component for r in component_labels(chain).collect()} == {0}
    assert component_labels(chain).count() == 501


def test_narrow_hash_ranges_lose_no_link(spark, monkeypatch):
    ranges = []
    monkeypatch.setattr(ngram_join, "RANGE_BYTES", 2_000)
    monkeypatch.setattr(ngram_join, "shelve", lambda *a, inner=ngram_join.shelve: ranges.append(inner(*a)) or ranges[-1])
    rows = _rows()
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert ranges[0][1] > 5
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(rows)
