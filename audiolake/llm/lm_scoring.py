"""Scoring whole documents with a gated recurrent language model.

The output is factored by class: the network gives the probability of the next
word's class, and counts over all training documents that of the word within
its class. Words are counted everywhere, in blocks of documents: each block
keeps its distinct words as a sorted array of hashes, slices of these arrays
meet by hash range to be summed, and the sums return to their blocks. The
network learns on every part of the corpus at once; after each round the parts'
weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.llm.batches import one_thread_per_task, slices
from audiolake.llm.recurrent import GatedNetwork
from audiolake.session import materialize

BLOCK_BYTES = 6 << 20
RANGE_WORDS = 4_000_000  # distinct words of all blocks that one merging task holds
FREQUENT = 64  # words with a class of their own
STEPS = np.array([2, 4, 16, 128, 1024])  # counts at which the other classes begin
KINDS = 4
ROUNDS = 4  # each training document takes part in one of them
END = np.uint64(0xFFFFFFFFFFFFFFFF)
ORDINARY = (len(STEPS) + 1) * KINDS
PUNCTUATION = frozenset(b".,;:!?)\"'")
VOWELS = frozenset(b"aeiouy")


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _kind(word: bytes) -> int:
    """A coarse look at a word that is unlike between languages and places in a sentence."""
    if not word.isascii():
        return 0
    return 1 if word[-1] in PUNCTUATION else 2 if word[-1] in VOWELS else 3


def _blocks(batches):
    """One row per block: its documents, distinct words, and each token's place among those."""
    for batch in slices(batches, "text", BLOCK_BYTES):
        texts = batch.column("text").to_pylist()
        words, ends = [], []
        for t in texts:
            words += (t or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(b"")  # the end
            ends.append(len(words))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        _, first, token = np.unique(hashes, return_index=True, return_inverse=True)
        kinds = np.fromiter((_kind(words[i]) if words[i] else 3 for i in first), np.uint64, len(first))
        names = np.where(np.fromiter((not words[i] for i in first), bool, len(first)), END,
                         hashes[first] & ~np.uint64(KINDS - 1) | kinds)
        order = np.argsort(names)
        token = np.argsort(order)[token]
        lengths = np.diff(ends, prepend=0)
        learn = np.repeat(np.array(batch.column("learn").to_pylist(), bool), lengths)
        counts = np.bincount(token[learn], minlength=len(first))
        yield pa.RecordBatch.from_pydict({
            "doc_ids": [batch.column("doc_id").to_pylist()], "learn": [batch.column("learn").to_pylist()],
            "lengths": [lengths.tolist()], "n_words": [len(first)], "words": [names[order].tobytes()],
            "counts": [_pack(counts.astype("<i4"))], "tokens": [_pack(token.astype("<u4"))]},
            schema=pa.schema([("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                              ("lengths", pa.list_(pa.int64())), ("n_words", pa.int64()), ("words", pa.binary()),
                              ("counts", pa.binary()), ("tokens", pa.binary())]))


def _rows(batches):
    """Rows one by one: a batch of blocks would be large as Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _by_range(ranges: int):
    def run(batches):
        borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        for row in _rows(batches):
            words, counts = np.frombuffer(row["words"], np.uint64), _unpack(row["counts"], "<i4", row["n_words"])
            cuts = [0, *np.searchsorted(words, borders).tolist(), len(words)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * ranges, pa.int64()), "range": pa.array(range(ranges), pa.int32()),
                "words": [words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                "counts": [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})
    return run


def word_class(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Class by training count and kind, for words without a class of their own."""
    return np.searchsorted(STEPS, counts, side="right") * KINDS + (words & np.uint64(KINDS - 1)).astype(np.int64)


def _sum_range(table: pa.Table) -> pa.Table:
    """Total counts for each block's words, and one row on the range as a whole."""
    blocks = table["block"].to_pylist()
    words = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<i4") for c in table["counts"].to_pylist()])
    distinct, which = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    back = [_pack(t.astype("<i8")) for t in np.split(total[which], ends[:-1])]
    kind = word_class(total, distinct)
    known = total > 0
    sums = np.concatenate([np.bincount(kind, w, ORDINARY) for w in (
        known, total, np.where(known, total + 1, 0), total == 1, total == 2)])
    top = np.argsort(-total, kind="stable")[:FREQUENT + 1]
    return pa.table({
        "block": pa.array([*blocks, None], pa.int64()), "range": pa.array([table["range"][0].as_py()] * (len(blocks) + 1), pa.int32()),
        "totals": pa.array([*back, None], pa.binary()), "sums": pa.array([None] * len(blocks) + [sums.tolist()], pa.list_(pa.float64())),
        "top_words": pa.array([None] * len(blocks) + [distinct[top].view(np.int64).tolist()], pa.list_(pa.int64())),
        "top_counts": pa.array([None] * len(blocks) + [total[top].tolist()], pa.list_(pa.int64()))})


class Vocabulary:
    """What scoring needs to know of all counts: a summary of fixed size."""

    def __init__(self, sums: np.ndarray, top: list[tuple[int, int]]):
        types, tokens, weight, once, twice = sums.reshape(5, ORDINARY)
        self.n_types, self.n_tokens = int(types.sum()), int(tokens.sum())
        end = int(END.view(np.int64))
        self.end_count = dict(top).get(end, 0)
        own = [(w, c) for w, c in top if w != end and c >= STEPS[0]][:FREQUENT]
        words = np.array([w for w, _ in own] + [end], np.int64).view(np.uint64)
        counts = np.array([c for _, c in own] + [self.end_count])
        for w, c in zip(words, counts):
            if c:
                k = word_class(np.array([c]), np.array([w]))[0]
                types[k] -= 1
                tokens[k] -= c
                weight[k] -= c + 1
        order = np.argsort(words)
        self.words = words[order]
        self.own_class = (ORDINARY + np.arange(len(words)))[order]
        # Rare words leave room for unseen ones, as many as the counts of one and two suggest.
        self.unseen = (once[:KINDS] + 0.5) / (once[:KINDS] + 2 * twice.reshape(-1, KINDS).sum(axis=0) + 1)
        self.types, self.weight = types, weight
        self.frequencies = np.concatenate([np.maximum(tokens, 0), counts])

    def describe(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class and its log10 probability within the class."""
        kind = word_class(counts, words)
        inside = np.log10(counts + 1) - np.log10(np.maximum(self.weight, 1))[kind]
        rare = counts < STEPS[0]
        k = kind[rare]
        inside[rare] = np.log10(np.where(counts[rare] == 0, self.unseen[k], (1 - self.unseen[k]) / np.maximum(self.types[k], 1)))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        own = self.words[at] == words
        return np.where(own, self.own_class[at], kind), np.where(own, 0.0, inside)


def _coded(vocabulary: Vocabulary):
    """One row per document: its classes, and all that depends on counts alone."""
    def run(batches):
        for row in _rows(batches):
            words, parts = np.frombuffer(row["words"], np.uint64), sorted(row["parts"], key=lambda p: p["range"])
            borders = [(i << 64) // len(parts) for i in range(1, len(parts))]
            cuts = [0, *np.searchsorted(words, np.array(borders, np.uint64)).tolist(), len(words)]
            counts = np.concatenate([_unpack(p["totals"], "<i8", b - a) for p, a, b in zip(parts, cuts, cuts[1:])])
            kind, inside = vocabulary.describe(words, counts)
            token = _unpack(row["tokens"], "<u4", sum(row["lengths"]))
            starts = np.cumsum(row["lengths"]) - row["lengths"]
            base = np.log10(counts + 1) - np.log10(vocabulary.n_tokens + vocabulary.n_types + 1)
            classes = np.split(kind.astype(np.uint8)[token], starts[1:])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "learn": pa.array(row["learn"], pa.bool_()),
                "n_tokens": pa.array(row["lengths"], pa.int64()),
                "n_known": np.add.reduceat((counts > 0)[token], starts, dtype=np.int64),
                "base_score": np.add.reduceat(base[token], starts), "inside": np.add.reduceat(inside[token], starts),
                "classes": pa.array([c.tobytes() for c in classes], pa.binary())})
    return run


def _groups(batches, limit: int):
    """Arrow tables of about ``limit`` tokens."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += sum(batch.column("n_tokens").to_pylist())
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _train(coded: DataFrame, network: GatedNetwork) -> None:
    """Rounds of learning on every partition, each followed by the average of their weights."""
    for number in range(ROUNDS):
        start = network.weights()

        def learn(batches):
            network.set_weights(start)
            seen = 0
            for table in _groups(batches, 500_000):
                seen += network.train([np.frombuffer(c, np.uint8) for c in table["classes"].to_pylist()])
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [network.weights().astype(float).tolist()]})

        turn = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(ROUNDS)) == number
        found = coded.filter("learn").filter(turn).select("n_tokens", "classes").mapInArrow(
            learn, "seen long, weights array<double>")
        mean = found.select("seen", F.posexplode("weights").alias("at", "w")).groupBy("at").agg(
            (F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w")).collect()
        network.set_weights(np.array([r["w"] for r in sorted(mean)]) if mean else start)


def score_documents(docs: DataFrame, learn, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Log10 probability of every whole text under the model and under plain word counts.

    ``learn`` is a condition for the documents to learn from (null counts as
    true). Gives ``doc_id, learn, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are the words, A-Z folded, and one end; a null text has the
    end only. ``n_known`` counts those seen in training documents, of which
    ``train_tokens`` tells the tokens. ``base_score`` adds one to each word's
    training count and to that of unseen words together. An empty table gives
    no rows.
    """
    one_thread_per_task(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(True)).alias("learn"))
    blocks = materialize(rows.mapInArrow(
        _blocks, "doc_ids array<long>, learn array<boolean>, lengths array<long>, n_words long, words binary, "
                 "counts binary, tokens binary").withColumn("block", F.monotonically_increasing_id()))
    ranges = int((blocks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS + 12)
    totals = materialize(
        blocks.select("block", "n_words", "words", "counts")
        .mapInArrow(_by_range(ranges), "block long, range int, words binary, counts binary")
        .groupBy("range").applyInArrow(_sum_range, "block long, range int, totals binary, sums array<double>, "
                                                   "top_words array<long>, top_counts array<long>"))
    summary = totals.filter("block IS NULL")
    sums = summary.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    top = summary.select(F.explode(F.arrays_zip("top_words", "top_counts")).alias("t")).select("t.*").orderBy(
        F.desc("top_counts"), "top_words").limit(FREQUENT + 1).collect()
    ends = summary.select(F.explode(F.arrays_zip("top_words", "top_counts")).alias("t")).select("t.*").filter(
        F.col("top_words") == int(END.view(np.int64))).collect()
    vocabulary = Vocabulary(np.array([r["x"] for r in sorted(sums)]) if sums else np.zeros(5 * ORDINARY),
                            list(dict.fromkeys((r["top_words"], r["top_counts"]) for r in top + ends)))

    parts = totals.filter("block IS NOT NULL").groupBy("block").agg(
        F.collect_list(F.struct("range", "totals")).alias("parts"))  # one entry per range
    coded = materialize(blocks.drop("counts", "n_words").join(parts, "block").select(
        "doc_ids", "learn", "lengths", "words", "tokens", "parts").mapInArrow(
        _coded(vocabulary), "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, "
                            "inside double, classes binary"))
    network = GatedNetwork(vocabulary.frequencies)
    _train(coded, network)

    def score(batches):
        for table in _groups(batches, 8_000_000):
            found = network.score([np.frombuffer(c, np.uint8) for c in table["classes"].to_pylist()])
            out = table.drop_columns(["classes", "inside"]).append_column(
                "score", pa.array(found / np.log(10) + table["inside"].to_numpy()))
            yield from out.to_batches()

    scored = coded.mapInArrow(score, "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, "
                                     "score double")
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
