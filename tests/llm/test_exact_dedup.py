from __future__ import annotations

import re
from collections import defaultdict

from chargeflow.llm.exact_dedup import exact_duplicates


def test_smallest_id_of_equal_texts_stays(spark):
    texts = [None, "", "a b", "a  b", "a\n\tb", "A b", " a b", "a b"] + ["hot"] * 400 + [f"t{i % 90}" for i in range(200)]
    docs = spark.createDataFrame([(1000 - i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, group_size int")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(1000 - i)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for support in (0.001, 0.3):
        assert {tuple(r)[:4] for r in exact_duplicates(docs, support).collect()} == expected


def test_repeated_and_null_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(3, "x"), (3, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    found = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 3, False), (3, 3, False), (3, 3, True)]
    assert exact_duplicates(docs.limit(0)).collect() == []
