from __future__ import annotations

import os
import random
import struct
import weakref

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers

from chargeflow.llm import byte_bpe, token_counts, token_files
from chargeflow.sources.store import shared_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    odd = [None, "", "   ", "a \n b \n\n  c  ", "\n\nfoo's  bar\t\tx ", "a" * 3000, "日本語 😀😀 .", "x   y", "no,end.", "a..b ,.c", "<|endoftext|>"]
    return odd + ["".join(rng.choice("ab th'es \n,.é1") for _ in range(rng.randrange(90))) for _ in range(500)] + ["same"] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(4)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encode_and_decode(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert bytes(found[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert found[i].n_tokens == len(ids) and bytes(found[i].decoded) == (text or "").encode()


def test_appends_and_edits_equal_a_new_encoding():
    vocabulary, rng = byte_bpe.Vocabulary(byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")), random.Random(2)
    some = lambda n: bytes(rng.choice(b"thesandiogre") for _ in range(n))
    for _ in range(200):
        piece = byte_bpe.PrefixEncoding(vocabulary, some(rng.randrange(1, 400)))
        piece.append(some(rng.randrange(5)))
        at = rng.randrange(len(piece.piece) + 1)
        piece.replace(at, min(len(piece.piece), at + rng.randrange(4)), some(rng.randrange(4)))
        assert piece.ids() == byte_bpe.PrefixEncoding(vocabulary, piece.piece).ids()


def test_token_counts_use_and_fill_the_cache(spark, docs, texts):
    path, cache = f"{FOLDER}/piece_bpe_32k.model", shared_work_dir(spark, "test")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    for _ in range(2):
        found = token_counts.count_tokens(docs, path, cache, limit=10).collect()
        assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in found} == expected and len(found) == len(texts)
        assert all(r.over_limit == (r.n_tokens > 10) for r in found)
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts.count_tokens(docs.limit(0), path, cache).collect() == []


def test_a_second_count_encodes_nothing(spark, docs, monkeypatch):
    path, cache = f"{FOLDER}/piece_bpe_32k.model", shared_work_dir(spark, "test")
    first = sorted(token_counts.count_tokens(docs, path, cache).collect())
    stored = spark.read.parquet(cache).count()
    # Any text that reached the tokenizer now would fail the job.
    monkeypatch.setattr(token_counts, "row_slices", None)
    assert sorted(token_counts.count_tokens(docs, path, cache).collect()) == first
    assert spark.read.parquet(cache).count() == stored


def test_token_files_give_back_all_ids(spark, docs, texts):
    path, folder = f"{FOLDER}/byte_bpe_50k.json", shared_work_dir(spark, "test")
    own = tokenizers.Tokenizer.from_file(path)
    token_files.write_token_files(docs, path, folder, end_id=2)
    start = 0
    for i, row in enumerate(token_files.read_token_files(spark, folder).orderBy("doc_id").collect()):
        ids = own.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        start += len(ids)
    assert i == len(texts) - 1
    everything = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    some = token_files.read_token_files(spark, folder, [5, 300, 5, 10**9]).collect()
    assert sorted(some) == [everything[5], everything[300]]
    assert token_files.read_token_files(spark, folder, []).collect() == []
    empty = shared_work_dir(spark, "test")
    token_files.write_token_files(docs.limit(0), path, empty, end_id=2)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_nothing_holds_the_encoder_once_the_texts_are_encoded():
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["ab"])], ["doc_id", "text"])
    found = list(byte_bpe._encoded(iter([batch]), {bytes([i]): i for i in range(256)}, "bytes"))
    encoder = weakref.ref(byte_bpe._tools["bytes"][0])
    byte_bpe._tools.clear()
    assert encoder() is None and found[0]["decoded"].to_pylist() == [b"ab"]
