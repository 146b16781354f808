"""Token counts and packing against the tokenizer itself, on texts made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from audiolake.llm import packing, token_counts

TEXTS = [None, "", "aaaaaaa aaaa", "a<|endoftext|>b <|endoftext|>", "x²y ½ ٣٤ déjà vu\x1c z", "  a  b\n\n c\t",
         "日本語テキスト🙂🙂", "don't I'll we've", "_a_ __x9_", " a\u0085b", " " * 50 + "x", "\0a b \0c", "a b ", "a\n b \nc",
         "Lorem ipsum dolor sit amet, " * 700]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_tokenizer(spark, ids):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, keep=["doc_id", "n_tokens"]).collect()}
    assert found == {i: len(x) for i, x in enumerate(ids)}


def test_pieces_rebuild_every_document(spark, ids):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, own in enumerate(ids):
        own, at = own + [2], 0
        for n, r in enumerate(sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at)
            assert r.length == 64 or n == 0
            assert r.ids_crc32 == zlib.crc32(np.array(own[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(own)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_sequences_are_nearly_as_few_as_can_be():
    lengths = np.minimum(1023, np.random.default_rng(0).lognormal(6, 1, 50_000).astype(int) + 1)
    stock = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing.packing_plan(stock, 1024)
    assert max(s + b - a for _, a, b, s, _ in plan) <= 1.005 * lengths.sum() / 1024
    assert sum(b - a for _, a, b, _, _ in plan) == len(lengths)
