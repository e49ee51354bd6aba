from __future__ import annotations

import os

import numpy as np
import pytest
import tokenizers

from chargeflow.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _largest_first(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, gap in enumerate(gaps) if gap >= length]
        best = min(fits, key=gaps.__getitem__) if fits else len(gaps)
        if not fits:
            gaps.append(capacity)
        gaps[best] -= length
    return len(gaps)


@pytest.mark.parametrize("kind", ["mixed", "equal", "halves", "one"])
def test_pieces_fill_sequences_without_holes(spark, kind):
    rng = np.random.default_rng(2)
    lengths = {"mixed": rng.integers(1, 100, 700), "equal": np.full(300, 30), "halves": np.full(40, 51), "one": np.array([100])}[kind].tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece long, length long")
    found = packing.place_by_best_fit(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found.piece) == list(range(len(lengths)))
    found["length"] = [lengths[p] for p in found.piece]
    groups = found.groupby("sequence_id").length
    assert (groups.cumsum() - found.length == found.offset).all() and groups.sum().max() <= 100
    assert groups.ngroups <= 1.02 * _largest_first(lengths, 100) + 1


def test_meetings_take_the_smallest_gap_left():
    runs = packing.meetings([(0, 0, 3), (1, 1, 2), (2, 4, 0)])
    met: dict[int, list] = {}
    for part, piece, low, high, base, sign in runs:
        for rank in range(low, high):
            met.setdefault(base + sign * rank, []).append((part, piece, rank))
    assert sorted(map(tuple, map(sorted, met.values()))) == sorted(
        tuple(sorted(pair)) for pair in [
            [(1, True, 0), (0, False, 2)], [(2, True, 0), (1, False, 1)], [(2, True, 1), (1, False, 0)], [(2, True, 2), (0, False, 1)], [(2, True, 3), (0, False, 0)],
        ]
    )


def test_documents_keep_the_ids_of_the_tokenizer(spark):
    library = tokenizers.Tokenizer.from_file(FILE)
    texts = [
        None, "", "  \n", "It's a test.It isn't!", "a\x01b \x01 c", "é ́x.́ Å", "ΣΑΣ. ΣΑΣ ß İ", "x y z", "<|endoftext|> a<|startoftext|>b",
        "1234 5,6.7 'll we'll", "word " * 5000, "x" * 9000, "It's a test.It isn't!",
    ]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    packed = packing.pack_documents(docs, FILE, 256, 1)
    rows = packed.collect()
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == (i or None)), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids, text
        assert [r.start for r in own] == list(range(0, len(ids), 256))
    stored = packing.sequences(packed).collect()
    assert sum(len(r.ids) for r in stored) == 4 * sum(r.length for r in rows) and max(len(r.ids) for r in stored) <= 4 * 256


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE, 256, 1).count() == 0
