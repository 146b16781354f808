"""Token files: exact round trips, and ids as the tokenizer gives them."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from audiolake.llm.token_files import BLOCK, COUNTS, pack_ids, read_token_files, text_ids, unpack_ids, write_token_files
from audiolake.session import scratch_path


@pytest.mark.parametrize("top", [1, 2, 3, 255, 40_000, 50_257, 1 << 31, 1 << 59, (1 << 64) - 1])
@pytest.mark.parametrize("n", [0, 1, BLOCK - 1, BLOCK, 3 * BLOCK + 7])
def test_round_trip(top, n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n, np.uint64, endpoint=True) >> rng.integers(0, 64, n, np.uint64)
    ids[::5] = top
    words, sizes = pack_ids(ids)
    assert sizes.sum() == len(words)
    assert np.array_equal(unpack_ids(words, sizes, n), ids)


def test_words_are_filled_and_large_ids_escape():
    words, _ = pack_ids(np.full(BLOCK, 9, np.uint32))
    assert len(words) == -(-BLOCK // COUNTS[5])
    assert len(pack_ids(np.zeros(BLOCK, np.uint32))[0]) == -(-BLOCK // 120)
    words, sizes = pack_ids(np.array([1 << 63, 5], np.uint64))
    assert len(words) == 3 and words[0] == 0 and words[1] == 1 << 63 and sizes.tolist() == [3]


def test_ids_of_odd_texts():
    """Made-up texts of blanks, digits, scripts and special strings, some with words too long for the lean encoder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = np.random.default_rng(2)
    signs = [*"ab 'sl.19\n\t ", "\x1c", "\x85", "\xa0", "\u3000", "é", "漢", "😀", "²", "_", "\0", "  ",
             "x" * 250, " " * 250, "<|endoftext|>"]
    texts = ["", *("".join(rng.choice(signs, rng.integers(1, 40))) for _ in range(3000))]
    encode = Tokenizer.from_file(path).encode
    for text, ids in zip(texts, text_ids(texts, path)):
        assert ids.tolist() == encode(text, add_special_tokens=False).ids, text


def test_files_hold_every_document(spark):
    rng = np.random.default_rng(1)
    texts = {i: " ".join(rng.choice(["the", "tokenizer", "été", "<|endoftext|>", "\n\n", "日本"], rng.integers(0, 60)))
             for i in range(-20, 200)}
    texts |= {7: None, 8: "", 9: "long text, " * 40_000}
    rows = [(i, t) for i, t in texts.items()] + [(None, "without an id"), (3, "the same id again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS start")
    folder = scratch_path(spark, "tokens")
    write_token_files(docs.repartition(5), folder)
    found = read_token_files(spark, folder).orderBy("start").collect()

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    expected = {(i, np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows}
    assert {(r["doc_id"], bytes(r["ids"])) for r in found} == expected and len(found) == len(rows)
    ids = [r["doc_id"] for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    at = 0
    for r in found:
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]) // 4)
        at += r["n_tokens"]
    assert zlib.crc32(found[-1]["ids"]) == read_token_files(spark, folder).orderBy("start").selectExpr(
        "crc32(ids) AS c").tail(1)[0]["c"]


def test_empty_table(spark):
    folder = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert read_token_files(spark, folder).collect() == []


def test_failed_write_leaves_no_list(spark):
    """A task that fails ends the write; nothing can be read from its folder."""
    folder = scratch_path(spark, "tokens")
    docs = spark.range(50).selectExpr("id AS doc_id", "IF(id = 40, raise_error('lost'), 'x') AS text")
    with pytest.raises(Exception, match="lost"):
        write_token_files(docs, folder)
    with pytest.raises(Exception):
        read_token_files(spark, folder).collect()
