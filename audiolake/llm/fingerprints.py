"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, held in one array per modulus, give the
hash of any span by one subtraction: spans are compared, and longest common
extensions found by binary search, without reading the text again. The
fingerprint is the hash of the whole text followed by the lowest hashes among
all its spans of fixed width, so shared passages show wherever they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from audiolake.llm.batches import slices

MODULI = (np.uint64(2147483647), np.uint64(2147483629))
BASE = 1000003
SPAN = 24  # characters
KEPT = 64  # lowest span hashes in a fingerprint
STRETCHES = 2_000  # at most; each is sorted and read as a stream
RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64()), ("same_start", pa.int64())])

_powers: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, modulus: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, by doubling."""
    have = _powers.get((base, int(modulus)), np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), int(modulus))) % modulus])
    _powers[base, int(modulus)] = have
    return have[:n]


class PrefixHashes:
    """Answers questions about the spans of one text."""

    def __init__(self, codes: np.ndarray):
        self.length = len(codes)
        self._sums = [np.concatenate([np.zeros(1, np.uint64),
                                      np.cumsum((codes + np.uint64(1)) * powers(BASE, m, len(codes)) % m) % m])
                      for m in MODULI]

    def span(self, start, length: int, which: int = 0):
        """Hash of the spans of ``length`` characters from ``start``, the same wherever they stand."""
        m, sums = MODULI[which], self._sums[which]
        back = powers(pow(BASE, -1, int(m)), m, self.length + 1)
        return (sums[start + length] + m - sums[start]) % m * back[start] % m

    def same(self, i: int, other: PrefixHashes, j: int, length: int) -> bool:
        """Whether ``length`` characters from ``i`` equal those of ``other`` from ``j``."""
        return all(self.span(i, length, k) == other.span(j, length, k) for k in range(len(MODULI)))

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """How many characters from ``i`` here and from ``j`` in ``other`` agree."""
        low, high = 0, min(self.length - i, other.length - j)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(i, other, j, middle) else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """Hex: 16 digits for length and whole text, then 8 for each of the lowest span hashes."""
        width = min(SPAN, self.length)
        spans = np.zeros(0, np.uint64)
        if width:
            spans = self.span(np.arange(self.length - width + 1), width) * np.uint64(2654435761) % np.uint64(1 << 32)
            if len(spans) > 4 * KEPT:
                low = np.unique(np.partition(spans, 4 * KEPT)[:4 * KEPT])
                # Repeated spans can fill the lowest places; then all are sorted.
                spans = low if len(low) >= KEPT else spans
            spans = np.unique(spans)[:KEPT]
        whole = (int(self._sums[0][-1]) << 32 | int(self._sums[1][-1])) ^ (self.length << 1)
        return f"{whole & (1 << 64) - 1:016x}" + "".join(f"{int(v):08x}" for v in spans)


def likeness(one: str, other: str) -> float:
    """Estimated share of spans that two fingerprints' texts have in common, 0 to 1.

    Computed over the lowest hashes of both together; equal fingerprints give 1.
    """
    if one == other:
        return 1.0
    a, b = ({f[i:i + 8] for i in range(16, len(f), 8)} for f in (one, other))
    lowest = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in lowest) / max(1, len(lowest))


def hashes_of(text: str) -> PrefixHashes:
    return PrefixHashes(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64))


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each row of a stretch from itself and the row after it."""
    last = None
    for batch in slices(batches, "text"):
        out = []
        for row in batch.to_pylist():
            text = row["text"]
            hashes = hashes_of(text)
            mark = hashes.fingerprint()
            if last and last[0]["stretch"] == row["stretch"] and not last[0]["guest"]:
                first, own, own_hashes, own_mark = last
                third = len(own) // 3
                edited = own[:len(own) - third] + text[:third]
                edited_hashes = hashes_of(edited)
                edited_mark = edited_hashes.fingerprint()
                out.append({
                    "doc_id": first["doc_id"], "n_chars": len(own),
                    "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                    "fingerprint": own_mark, "edited_fingerprint": edited_mark,
                    "near_edited": likeness(own_mark, edited_mark), "near_next": likeness(own_mark, mark),
                    "same_start": own_hashes.common_extension(0, edited_hashes, 0)})
            last = (row, text, hashes, mark)
        yield pa.RecordBatch.from_pylist(out, RESULT)


def edit_fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edit replaces the last third of a text by as many characters from the
    start of the next document in descending order of ``doc_id``; the first
    document follows the last. Gives ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next,
    same_start`` (characters that text and edit share from the start). Null
    texts count as empty, null ids come last, and rows with equal ids follow
    each other by text. A single document is its own next.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = min(STRETCHES, 4 * docs.sparkSession.sparkContext.defaultParallelism + rows.count() // 20_000)
    # Stretches start at ids that exist, so that each one's first document is known beforehand.
    shares = [i / pieces for i in range(1, pieces)]
    found, top = rows.agg(F.percentile_approx("doc_id", shares, 10_000), F.max("doc_id")).first()
    starts = sorted({*(found or []), top} - {None}, reverse=True)
    if not starts:
        starts = [None]
    cuts = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.when(F.col("doc_id").isNull(), len(starts) - 1).otherwise(
        F.size(F.filter(cuts, lambda s: s >= F.col("doc_id"))) - 1).cast("int")
    place = F.array_position(cuts, F.col("doc_id"))
    before = F.when(F.col("doc_id").isNull() & F.lit(starts == [None]), F.lit(0)).when(
        place > 0, F.pmod(place - 2, F.lit(len(starts)))).cast("int")
    visits = F.filter(F.array(F.struct(own.alias("stretch"), F.lit(False).alias("guest")),
                              F.struct(before.alias("stretch"), F.lit(True).alias("guest"))),
                      lambda v: v["stretch"].isNotNull())
    placed = (rows.select("doc_id", "text", F.explode(visits).alias("v")).select("doc_id", "text", "v.*")
              .repartition("stretch")
              .sortWithinPartitions("stretch", "guest", F.desc_nulls_last("doc_id"), "text"))
    return placed.mapInArrow(_with_next, from_arrow_schema(RESULT))
