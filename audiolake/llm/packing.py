"""Packing documents into fixed-length sequences by minimum bin slack.

A sequence is filled by the fullest combination of the lengths still on hand,
found with subset sums held in the bits of one integer. Only lengths matter to
that search, so it runs on the number of pieces per length, a table no longer
than a sequence, and each combination is repeated as often as the stock allows.
The pieces themselves are numbered within their length and look their places up.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from audiolake.llm.batches import held_in_worker, with_text_columns
from audiolake.llm.numbering import number_rows
from audiolake.llm.pretokens import PATTERN, PartCache, SpecialStrings, byte_symbols
from audiolake.session import materialize


def fullest_combination(stock: dict[int, int], capacity: int) -> list[int]:
    """Lengths from ``stock`` that fill ``capacity`` best, the largest length among them."""
    largest = max(stock)
    left = capacity - largest
    reach, steps = 1, []  # bit s of reach: the lengths so far can add up to s
    for length in sorted(stock, reverse=True):
        copies = min(stock[length] - (length == largest), left // length)
        for _ in range(copies):
            steps.append((length, reach))
            reach |= (reach << length) & ((2 << left) - 1)
        if reach >> left & 1:
            break
    total = reach.bit_length() - 1
    chosen = [largest]
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def packing_plan(stock: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: ``length, from, to, sequence, offset``.

    The pieces numbered ``from`` to ``to - 1`` of a length lie at ``offset`` in
    the sequences from ``sequence`` on, one in each.
    """
    stock, used, plan, sequence = dict(stock), dict.fromkeys(stock, 0), [], 0
    while stock:
        chosen = fullest_combination(stock, capacity)
        repeats = min(stock[length] // chosen.count(length) for length in set(chosen))
        offset = 0
        for length in chosen:
            plan.append((length, used[length], used[length] + repeats, sequence, offset))
            used[length] += repeats
            stock[length] -= repeats
            offset += length
        sequence += repeats
        stock = {length: n for length, n in stock.items() if n}
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces in one sequence lie side by side from offset 0. ``order`` names
    columns that tell the pieces apart. An empty table gives no rows.
    """
    numbered = number_rows(pieces, order, "length", "_nth")
    stock = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(stock, capacity), "_length long, _from long, _to long, _sequence long, offset long")
    # The plan grows with the capacity, not with the pieces.
    return numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                         & (F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to"))).select(
        *pieces.columns, (F.col("_sequence") + F.col("_nth") - F.col("_from")).alias("sequence_id"), "offset")


class TokenIds:
    """The token ids of strings as little-endian unsigned 32-bit integers.

    Single words go through a leaner encoder with the vocabulary of the same
    file, which gives the same ids several times faster; whatever could hold a
    special string goes through the file's own tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = SpecialStrings(tokenizer_file).ids
        byte = byte_symbols()
        ranks = {bytes(byte[c] for c in token): i for token, i in self._tokenizer.get_vocab(False).items()}
        self._words = tiktoken.Encoding("words", pat_str=PATTERN.pattern, mergeable_ranks=ranks,
                                        special_tokens=self._special)

    def __call__(self, texts: list[str]) -> list[bytes]:
        encode, special = self._words.encode_ordinary, tuple(self._special)
        return [array("I", self._tokenizer.encode(t, add_special_tokens=False).ids
                      if len(t) > 200 or any(s in t for s in special) else encode(t)).tobytes()
                for t in texts]

    def whole(self, text: str) -> np.ndarray | None:
        """The ids of a text in one go, or None where it has special strings or very long words or gaps.

        The leaner encoder's time grows with the square of a word's length.
        """
        coded = np.frombuffer(text.encode(), np.uint8)
        gap = (coded == 32) | ((coded >= 9) & (coded <= 13))
        borders = np.flatnonzero(gap[1:] != gap[:-1])
        if np.diff(borders, prepend=-1, append=len(coded) - 1).max() > 200 or any(s in text for s in self._special):
            return None
        return self._words.encode_to_numpy(text, disallowed_special=())


def cached_ids(tokenizer_file: str) -> PartCache:
    """The encoder that this Python worker keeps for the running pass."""
    return held_in_worker(tokenizer_file, lambda: PartCache(TokenIds(tokenizer_file)))


def token_pieces(docs: DataFrame, capacity: int, tokenizer_file: str | None = None, end_id: int = 2,
                 text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    Adds ``piece, start, length, ids_crc32``: the piece's place in the document
    from 0, the ids before it, its own ids and their checksum. A document's ids
    end with ``end_id``, so a null or empty text has one piece of one id. Only
    the first piece may be shorter than the others. The tokenizer file defaults
    to ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()

    def compute(texts):
        found = []
        for parts in cached_ids(path).values([t or "" for t in texts]):
            ids = b"".join(parts) + end
            n = len(ids) // 4
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
            found.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                          for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return {"_pieces": found}

    fields = ["piece", "start", "length", "ids_crc32"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields]
    cut = with_text_columns(docs, text, "_pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>",
                            compute, kept)
    return cut.select(*kept, F.inline("_pieces"))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_file: str | None = None, end_id: int = 2,
                   text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. See :func:`token_pieces` for the cuts. Documents with the same or
    a null id each have rows of their own.
    """
    pieces = materialize(token_pieces(docs, capacity, tokenizer_file, end_id, text, [doc_id])
                         .withColumn("_row", F.monotonically_increasing_id()))
    return pack_pieces(pieces, capacity, [doc_id, "piece", "_row"]).drop("_row")
