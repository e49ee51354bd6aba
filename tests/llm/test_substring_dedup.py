from __future__ import annotations

import random
import re

from chargeflow.llm import shelves
from chargeflow.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages


def _expected(rows, width=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    smallest = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            smallest.setdefault(tuple(words[i][at : at + width]), i)
    found = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - width + 1):
            if smallest[tuple(own[at : at + width])] < i:
                gone.update(range(at, at + width))
        found[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return found


def test_every_shift_reaches_the_cover():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert any((a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER for s in range(PERIOD))


def test_same_as_comparing_every_window(spark):
    rng = random.Random(5)
    # Made-up words; passages of many lengths are copied between documents at any offset.
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 20, 60, 200)]
    rows = []
    for i in range(300):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            at, own = rng.randint(0, len(text)), rng.choice(passages)
            a = rng.randint(0, len(own) - 12)
            text[at:at] = own[a : a + rng.randint(12, 70)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(500, None), (501, ""), (502, " \n "), (503, "été " * 30), (504, "x été " * 20), (505, "short"), (506, rows[7][1]), (507, "y" * 70000 + " z")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, shelf int, keys string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert found == _expected(rows)


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(3, 0), (3, 0), (9, 20), (99, 20)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_rows_without_an_id_are_judged_alike_on_any_shelf(spark, monkeypatch):
    passage = " ".join(f"w{k}" for k in range(20))
    rows = [(None, f"{passage} end{k}") for k in range(6)] + [(4, f"start {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for size in (1 << 20, 60):
        monkeypatch.setattr(shelves, "SHELF_BYTES", size)
        results.append(sorted((r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()))
    assert results[0] == results[1]
    assert [n for n, _ in results[0]] == [0] + [20] * 6
