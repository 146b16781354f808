"""The storage listing: dataset directories, sections and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_files(stored_files: DataFrame) -> DataFrame:
    """File entries inside a dataset directory, with their dataset and section.

    Loose files at the root are left out; hidden, empty and ``_``-prefixed
    files are kept. ``section`` is the second path component when the path has
    three or more components (``audio``, ``json`` or a stray folder).
    """
    parts = F.split(F.col("path"), "/", -1)
    return (
        stored_files
        .filter((F.col("entry_kind") == "file") & F.col("path").contains("/"))
        .select(
            "path",
            parts.getItem(0).alias("storage_name"),
            F.when(F.size(parts) >= 3, parts.getItem(1)).alias("section"),
            "length",
            "modified_at",
        )
    )


def dataset_entries(stored_files: DataFrame) -> DataFrame:
    """Every entry under a dataset directory, files and folders, with its dataset."""
    return (
        stored_files
        .filter(F.col("path").contains("/"))
        .withColumn("storage_name", F.split(F.col("path"), "/", -1).getItem(0))
    )


def directory_prefixes(path: Column, marker: str | list[str] | None = None,
                       need_rest: bool = False) -> Column:
    """Candidate directory names ``d`` such that ``path`` starts with ``d + '/'``.

    With ``marker`` the candidates are those followed by ``/<marker>/``, so
    ``a/b/audio/x`` gives ``a/b`` for marker ``audio``. With ``need_rest`` the
    path must continue after the marker folder. Storage keys can contain ``/``
    (revisions such as ``refs/convert/parquet``), so prefix tests become an
    equi-join against these few candidates per path instead of a theta join.
    """
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    if marker is None:
        idx = F.when(n > 1, F.sequence(F.lit(1), n - 1)).otherwise(
            F.array().cast("array<int>"))
        keep = lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/") != F.lit("")
        cands = F.filter(idx, keep)
        return F.transform(cands, lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    markers = [marker] if isinstance(marker, str) else list(marker)
    # i is the 1-based position of the marker component; something must
    # precede it, and with need_rest something non-empty must follow it.
    idx = F.sequence(F.lit(2), F.greatest(n - 1, F.lit(2)))

    def ok(i: Column) -> Column:
        cond = F.try_element_at(parts, i).isin(*markers) & (i < n)
        if need_rest:
            rest = F.array_join(F.slice(parts, i + 1, n), "/")
            cond = cond & (rest != F.lit(""))
        return cond

    cands = F.filter(idx, ok)
    return F.transform(cands, lambda i: F.array_join(F.slice(parts, F.lit(1), i - 1), "/"))
