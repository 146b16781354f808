"""Token ids of a corpus in compact binary files, and the way back.

Ids are packed into 64-bit words. The upper four bits of a word select how its
other 60 are divided: many small ids or a few large ones. An id too large for
any division stands alone in a word of its own after an escape. Blocks of 1024
ids begin at word borders that the file lists, so any block is found at once
and many are unpacked side by side.

A file is one piece of the corpus: ``TOKENID1``, the words, and then, each as
64-bit little-endian integers, the first word of every block, the documents'
ids and whether they are null, the number of ids up to each document's end, and
the sizes of these parts. ``files.json`` lists the files in order. It is written
when all of them are complete, and readers open nothing else.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from audiolake.llm.batches import begin_pass, held_in_worker, slices
from audiolake.llm.packing import TokenIds, cached_ids

# Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024
PAD = int(COUNTS.max())
MAGIC = b"TOKENID1"
INDEX = "files.json"
READ_BLOCKS = 1024  # blocks that a reader unpacks at a time
SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks of ``ids`` (any unsigned integers), and the number of words in each block."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + PAD), ids.dtype)
    whole = np.zeros(blocks * BLOCK, ids.dtype)
    whole[:len(ids)] = ids
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)

    # The narrowest division that takes each id, then the same for every window of ids.
    largest = int(ids.max(initial=0))
    need = np.ones(padded.shape, np.uint8)
    for bits in BITS[1:].tolist():
        if largest >> bits:
            need += padded >= np.array(1 << bits, ids.dtype)
    width = {1: need}
    selector = np.full((blocks, BLOCK), 15, np.uint8)
    for s in range(14, 0, -1):
        n = int(COUNTS[s])
        half = max(k for k in width if k < n <= 2 * k)
        window = width[half]
        width[n] = np.maximum(window[:, :window.shape[1] - (n - half)], window[:, n - half:])
        np.copyto(selector, s, where=width[n][:, :BLOCK] <= s)
    selector[need[:, :BLOCK] > 15] = 0

    # All blocks step from word to word together.
    step = COUNTS[selector]
    begins = np.zeros((blocks, BLOCK), bool)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    end = np.minimum(len(ids) - row * BLOCK, BLOCK)
    while len(row):
        begins[row, at] = True
        at = at + step[row, at]
        more = at < end[row]
        row, at = row[more], at[more]

    row, at = np.nonzero(begins)
    chosen = selector[row, at]
    place = np.cumsum(1 + (chosen == 0)) - 1
    words = np.zeros(place[-1] + 1 if len(place) else 0, np.uint64)
    for s in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == s)
        if s:
            value = np.full(len(here), s << 60, np.uint64)
            for i in range(int(COUNTS[s]) if BITS[s] else 0):
                value |= padded[row[here], at[here] + i].astype(np.uint64) << np.uint64(i * BITS[s])
        else:
            value = padded[row[here], at[here]].astype(np.uint64)  # the escape before it is a zero word
        words[place[here]] = value
    return words, np.bincount(row, 1 + (chosen == 0), blocks).astype(np.int64)


def unpack_ids(words: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of consecutive blocks with ``sizes`` words each."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A large id has a bit among the upper four, so only escapes have selector 0.
    alone = np.concatenate([[False], selector[:-1] == 0]) if len(words) else np.zeros(0, bool)
    counts = np.where(alone, 1, np.where(selector == 0, 0, COUNTS[selector]))
    block = np.repeat(np.arange(len(sizes)), sizes)
    before = np.cumsum(counts) - counts
    at = before - before[np.cumsum(sizes) - sizes][block] + block * (BLOCK + PAD)
    out = np.zeros(len(sizes) * (BLOCK + PAD), np.uint64)
    out[at[alone]] = words[alone]
    for s in np.unique(selector[~alone]).tolist():
        if s and BITS[s]:
            here = np.flatnonzero((selector == s) & ~alone)
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for i in range(int(COUNTS[s])):
                out[at[here] + i] = (words[here] >> np.uint64(i * BITS[s])) & mask
    return out.reshape(-1, BLOCK + PAD)[:, :BLOCK].ravel()[:n]


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, which may be a path or a URI, and the folder's path there."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def text_ids(texts: list[str], tokenizer_file: str) -> list[np.ndarray]:
    """The token ids of whole texts; those with very long words are encoded word by word."""
    encoder = held_in_worker("whole texts", lambda: TokenIds(tokenizer_file))
    found = [encoder.whole(t) for t in texts]
    rest = [i for i, ids in enumerate(found) if ids is None]
    if rest:
        for i, parts in zip(rest, cached_ids(tokenizer_file).values([texts[i] for i in rest])):
            found[i] = np.frombuffer(b"".join(parts), "<u4")
    return found


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    name: str
    documents: int
    ids: int


class _TokenWriter(DataSourceArrowWriter):
    """Writes the token ids of ``doc_id, text`` rows, one file per task in the order of the rows."""

    def __init__(self, folder: str, tokenizer_file: str, end_id: int):
        self.folder, self.tokenizer_file = folder, tokenizer_file
        self.end = np.array([end_id], np.uint32)

    def write(self, iterator):
        store, root = _open(self.folder)
        store.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.tokens"
        documents, nulls, ends, sizes, words, total = [], [], [], [], 0, 0
        held = np.zeros(0, np.uint32)
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(MAGIC)

            def put(ids: np.ndarray) -> None:
                nonlocal words
                packed, per_block = pack_ids(ids)
                out.write(packed.astype("<u8").tobytes())
                sizes.append(per_block)
                words += len(packed)

            begin_pass("token files")
            for batch in slices(iterator, "text"):
                ids = text_ids([t or "" for t in batch.column("text").to_pylist()], self.tokenizer_file)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
                documents.append(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False))
                nulls.append(batch.column("doc_id").is_null().to_numpy(zero_copy_only=False))
                ends.append(total + np.cumsum(lengths))
                total += int(lengths.sum())
                held = np.concatenate([held, *(part for own in ids for part in (own, self.end))])
                full = len(held) // BLOCK * BLOCK
                if full:
                    put(held[:full])
                    held = held[full:]
            if len(held):
                put(held)
            per_block = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
            docs = sum(map(len, documents))
            parts = [np.cumsum(per_block) - per_block, *documents, *nulls, *ends, [docs, total, len(per_block), words]]
            out.write(b"".join(np.asarray(p).astype("<i8").tobytes() for p in parts))
        return _Written(TaskContext.get().partitionId(), name, docs, total)

    def commit(self, messages) -> None:
        store, root = _open(self.folder)
        start, files = 0, []
        for m in sorted((m for m in messages if m and m.documents), key=lambda m: m.partition):
            files.append({"name": m.name, "documents": m.documents, "start": start})
            start += m.ids
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{INDEX}") as out:
            out.write(json.dumps({"files": files, "ids": start}).encode())

    def abort(self, messages) -> None:
        store, root = _open(self.folder)
        for m in messages:
            if m:
                store.delete_file(f"{root}/{m.name}")


class _File(InputPartition):
    def __init__(self, name: str, start: int):
        super().__init__(name)
        self.name, self.start = name, start


class _TokenReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self):
        store, root = _open(self.folder)
        with store.open_input_stream(f"{root}/{INDEX}") as f:
            found = json.loads(f.read())
        return [_File(f["name"], f["start"]) for f in found["files"]] or [_File("", 0)]

    def read(self, partition):
        if not partition.name:
            return
        store, root = _open(self.folder)
        with store.open_input_file(f"{root}/{partition.name}") as f:
            size = f.size()

            def ints(at: int, n: int) -> np.ndarray:
                f.seek(at)
                return np.frombuffer(f.read(8 * n), "<i8")

            docs, total, blocks, words = ints(size - 32, 4).tolist()
            at = len(MAGIC) + 8 * words
            first = np.append(ints(at, blocks), words)
            ids, null, ends = np.split(ints(at + 8 * blocks, 3 * docs), 3)
            starts = np.concatenate([[0], ends[:-1]])
            doc, held, held_from = 0, b"", 0
            for a in range(0, blocks, READ_BLOCKS):
                b = min(a + READ_BLOCKS, blocks)
                packed = ints(len(MAGIC) + 8 * int(first[a]), int(first[b] - first[a])).view("<u8")
                done = min(b * BLOCK, total)
                held += unpack_ids(packed, np.diff(first[a:b + 1]), done - a * BLOCK).astype("<u4").tobytes()
                last = int(np.searchsorted(ends, done, side="right"))
                if last > doc:
                    cuts = 4 * (np.append(starts[doc:last], ends[last - 1]) - held_from)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[doc:last], mask=null[doc:last] != 0),
                        "start": partition.start + starts[doc:last], "n_tokens": ends[doc:last] - starts[doc:last],
                        "ids": pa.array([held[i:j] for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})
                    held, held_from, doc = held[cuts[-1]:], int(ends[last - 1]), last


class TokenFiles(DataSource):
    """``format("token_files")``: the files of one folder."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _TokenWriter(self.options["path"], self.options["tokenizer"], int(self.options["end_id"]))

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TokenReader(self.options["path"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2,
                      text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the token ids of all whole texts to a new ``folder``, in ascending order of the documents' ids.

    Every document ends with ``end_id``; a null or empty text has only that.
    Null ids come first, and rows with the same id stay apart, in any order. An
    empty table gives a list without files. The folder must be reachable from
    every executor, by a path or a URI. The tokenizer file defaults to
    ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Texts are moved and encoded where they are written: sampling the order would otherwise encode them twice.
    ordered = docs.selectExpr(f"CAST(`{doc_id}` AS long) AS doc_id", f"`{text}` AS text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    docs.sparkSession.dataSource.register(TokenFiles)
    ordered.write.format("token_files").options(tokenizer=path, end_id=end_id).mode("append").save(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(folder)
