from __future__ import annotations

import random

from chargeflow.llm.decontamination import find_benchmark_items, simhash, window_length
from pyspark.sql import functions as F


def _text(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_finds_items_at_any_offset_and_with_a_changed_word(spark):
    rng = random.Random(3)
    # Made-up words. Half of the documents hold an item, some with one word changed.
    items = [(i, _text(rng, n)) for i, n in enumerate([5, 7, 9, 14, 15, 16, 22, 31, 32, 45, 49, 60, 63, 64, 70, 100, 130])]
    docs, expected = [], set()
    for doc in range(300):
        text = _text(rng, rng.randrange(0, 90))
        if doc % 2:
            item, passage = rng.choice(items)
            passage = list(passage)
            if len(passage) >= 50 and rng.random() < 0.6:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() if rng.random() < 0.2 else w for w in passage]
            expected.add((doc, item))
        docs.append((doc, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(None, " ".join(items[9][1])), (500, None), (501, ""), (502, " ".join(items[9][1])), (502, " ".join(items[9][1]))]
    expected.add((502, 9))
    left = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, bits int, item_id int")
    right = spark.createDataFrame([(i, " ".join(w), 0) for i, w in items] + [(None, "a b c d e f", 0), (90, None, 0), (91, "w1 w2", 0), (0, " ".join(items[0][1]), 0)], "item_id long, text string, doc_id int")
    found = find_benchmark_items(left, right).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected)
    assert find_benchmark_items(left, right.limit(0)).collect() == []
    assert find_benchmark_items(left.limit(0), right).collect() == []


def test_fingerprint_is_the_majority_of_each_bit(spark):
    rng = random.Random(4)
    for length in {window_length(n) for n in range(5, 200)}:
        window = [rng.getrandbits(64) - (1 << 63) for _ in range(length)]
        bits = spark.range(1).select(simhash(F.array(*[F.lit(x) for x in window]), F.lit(length))).first()[0]
        assert bits == sum((sum(x >> b & 1 for x in window) * 2 > length) << b for b in range(60))
