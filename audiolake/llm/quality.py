"""Quality scores by regularised quadratic discriminant analysis.

Each class of documents is a normal distribution over transformed statistics of
the text, with its own covariance shrunk towards the common one. A score comes
from the difference of the two log densities, whose Mahalanobis distances use
Cholesky factors inverted once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.llm.batches import with_text_columns

SHRINKAGE = 0.1
THRESHOLD = 0.3

# Kinds of bytes: lower case, upper case, digits, blanks, line feeds, sentence marks, other ASCII, beyond ASCII.
_KINDS = np.full(256, 6, np.uint8)
_KINDS[128:] = 7
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\r", b"\n", b".,;:!?'\"-")):
    _KINDS[list(_bytes)] = _kind

STATISTICS = ["size", "upper", "digits", "blanks", "lines", "marks", "symbols", "beyond_ascii", "word_length",
              "word_spread", "distinct_words", "top_word", "repeated_lines", "short_words", "shouted_words",
              "distinct_pairs"]


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text; those of an empty text are all defined."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kinds = np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=8) / max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = [x for x in raw.split(b"\n") if x.strip()]
    # Square roots even out the spread of shares, logarithms that of sizes.
    return [np.log1p(len(raw)), *np.sqrt(kinds[1:]), np.log1p(lengths.mean()), np.log1p(lengths.std()),
            len(counts) / n, np.sqrt(max(counts.values(), default=0) / n),
            np.sqrt(1 - len(set(lines)) / max(1, len(lines))), np.sqrt((lengths <= 3).mean()),
            np.sqrt(sum(map(bytes.isupper, words)) / n), len(set(zip(words, words[1:]))) / n]


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``stats``, the array of :data:`STATISTICS` of each whole text."""
    return with_text_columns(docs, text, "stats array<double>",
                             lambda texts: {"stats": [[float(v) for v in statistics(t)] for t in texts]}, keep)


@dataclass
class QuadraticDiscriminant:
    means: np.ndarray
    inverse_factors: np.ndarray
    log_priors: np.ndarray
    cut: float = 0.0
    scale: float = 1.0

    def difference(self, stats: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0."""
        away = np.einsum("kij,nkj->nki", self.inverse_factors, stats[:, None, :] - self.means[None])
        size = np.log(np.diagonal(self.inverse_factors, axis1=1, axis2=2)).sum(axis=1)
        density = size - 0.5 * (away ** 2).sum(axis=2) + self.log_priors
        return density[:, 1] - density[:, 0]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """0 to 1, with THRESHOLD at the cut between the classes."""
        x = (self.difference(stats) - self.cut) * self.scale + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_quality(labelled: DataFrame, label: str = "quality", shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on all rows of ``labelled(stats, label)`` with label 0 or 1.

    Only sums over the classes reach the driver. The cut is where the shares
    of rightly sorted documents of both classes add up to most. With a class
    missing, everything scores as the one that is there (as class 1 if none).
    """
    d = len(STATISTICS)
    rows = labelled.filter(F.col(label).isin(0, 1))
    s = [F.col("stats")[i] for i in range(d)]
    sums = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x) for x in s]).alias("one"),
                                   F.array(*[F.sum(s[i] * s[j]) for i in range(d) for j in range(i + 1)]).alias("two"))
    found = {int(r[label]): r for r in sums.collect()}
    if len(found) < 2:
        only = 0 if 0 in found else 1
        return QuadraticDiscriminant(np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2), 1.0 if only == 0 else -1.0)
    n = np.array([found[k]["n"] for k in (0, 1)], float)
    means = np.array([found[k]["one"] for k in (0, 1)]) / n[:, None]
    spread = np.zeros((2, d, d))
    for k in (0, 1):
        spread[k][np.tril_indices(d)] = found[k]["two"]
        spread[k] = (spread[k] + np.tril(spread[k], -1).T) / n[k] - np.outer(means[k], means[k])
    common = np.tensordot(n / n.sum(), spread, 1)
    common += np.diag(np.maximum(np.diag(common) * 1e-3, 1e-6))
    factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
    model = QuadraticDiscriminant(means, np.linalg.inv(factors), np.log(n / n.sum()))

    # How many of each class fall on each step of the difference: a table of fixed size.
    def steps(batches):
        for batch in batches:
            x = model.difference(np.array(batch.column("stats").to_pylist(), float).reshape(-1, d))
            at = np.clip(np.rint(x * 4), -2000, 2000).astype(np.int64)
            yield batch.drop_columns(["stats"]).append_column("step", at)

    counted = {(r["step"], r["label"]): r["count"] for r in rows.select("stats", F.col(label).cast("int").alias("label"))
               .mapInArrow(steps, "label int, step long").groupBy("step", "label").count().collect()}
    at = np.array(sorted({k for k, _ in counted}))
    share = [np.cumsum([counted.get((k, c), 0) for k in at]) / n[c] for c in (0, 1)]
    model.cut = float(at[np.argmax(share[0] - share[1])] + 0.5) / 4
    model.scale = 4 / max(1.0, float(np.ptp(at)) / 4) * 5
    return model


def score_quality(stats: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Replace ``stats`` by ``score`` (0 to 1, higher for class 1) and ``predicted`` (1 from THRESHOLD on)."""
    others = [c for c in stats.columns if c not in ("stats", "score", "predicted")]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = model.score(np.array(batch.column("stats").to_pylist(), float))
                yield batch.select(others).append_column("score", x).append_column(
                    "predicted", (x >= THRESHOLD).astype(np.int32))

    schema = stats.select(*others, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return stats.select(*others, "stats").mapInArrow(run, schema)
