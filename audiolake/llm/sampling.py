"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; null for a null id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, label: str, per_label: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of the id; all of a rarer label."""
    sizes = docs.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.lit(17), doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # One row per label: a handful for every label set that a model can be fitted to.
    rates = {r["_label"]: min(1.0, per_label / r["_rows"]) for r in sizes.collect()}
    chosen = F.lit(False)
    for value, rate in rates.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw <= rate))
    return docs.filter(chosen)
