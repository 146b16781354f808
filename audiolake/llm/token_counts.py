"""Token counts by rank-synchronous merging.

Pre-tokens are held as one ragged numpy array of symbols. Each step finds every
sequence's lowest-ranked adjacent pair and merges it in all sequences at once;
when no sequence has a pair left, the symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import DataFrame

from audiolake.llm.batches import held_in_worker, with_text_columns
from audiolake.llm.pretokens import SpecialStrings, WordCache, byte_symbols, pieces

NO_RANK = np.int64(1 << 40)


class MergeTable:
    """The merges of a byte-level BPE file, as sorted arrays of pairs."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.of_byte[byte] = vocab[symbol]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_RANK for those that never merge."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        counts = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), lengths)
        while len(symbols) > 1:
            rank = self.rank(symbols[:-1], symbols[1:])
            rank[owner[:-1] != owner[1:]] = NO_RANK
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, NO_RANK), starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            here = np.append(rank, NO_RANK)
            hit = (here == np.repeat(lowest, sizes)) & (here < NO_RANK)
            # In a run such as a-a-a the pair fits at every place: take every second one.
            places = np.flatnonzero(hit)
            if not len(places):
                break
            run_start = np.diff(places, prepend=-2) != 1
            nth = np.arange(len(places)) - np.maximum.accumulate(np.where(run_start, np.arange(len(places)), 0))
            places = places[nth % 2 == 0]
            symbols[places] = self.merged[here[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            # Sequences without a pair are done: note their size and leave them out.
            done = np.repeat(lowest == NO_RANK, sizes)
            if done.any():
                counts[owner[starts[lowest == NO_RANK]]] = sizes[lowest == NO_RANK]
                stay &= ~done
            symbols, owner = symbols[stay], owner[stay]
        if len(symbols):
            left, sizes = np.unique(owner, return_counts=True)
            counts[left] = sizes
        return counts.tolist()


def _cached_counts(tokenizer_file: str) -> tuple[SpecialStrings, WordCache]:
    return held_in_worker(tokenizer_file, lambda: (SpecialStrings(tokenizer_file),
                                                   WordCache(MergeTable(tokenizer_file).count)))


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text by a byte-level BPE file.

    The file (by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR) must
    be readable on every executor. Special strings inside a text count as one
    token each. Null and empty texts have none. ``keep`` names the columns to
    keep, all by default.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def compute(texts):
        special, sizes = _cached_counts(path)
        parts = [list(special.parts(t or "")) for t in texts]
        words = [[w for p in ps if p not in special.ids for w in pieces(p)] for ps in parts]
        return {"n_tokens": [sum(counts) + sum(p in special.ids for p in ps)
                             for ps, counts in zip(parts, sizes.lookup(words))]}

    return with_text_columns(docs, text, "n_tokens long", compute, keep)
