"""Column-adding passes over whole texts, in slices that fit a small worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 4 << 20

# What the latest pass over texts holds in this Python worker.
_held: dict[str, object] = {}


def held_in_worker(name: str, build: Callable[[], object]) -> object:
    """A value that a pass builds once per Python worker and finds again in later partitions."""
    if name not in _held:
        _held[name] = build()
    return _held[name]


def begin_pass(columns: str) -> None:
    """Let go of what a pass that adds other columns left in this worker.

    Spark hands Python workers on from one stage to the next.
    """
    if _held.get("columns") != columns:
        _held.clear()
        _held["columns"] = columns


def one_thread_per_task(spark: SparkSession) -> None:
    """Let matrix products in Python workers started from now on use one thread.

    Spark keeps every core busy with a task of its own; more threads only wait for each other.
    """
    spark.sparkContext.environment.setdefault("OPENBLAS_NUM_THREADS", "1")


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes a slice.

    No row is cut: one that is longer by itself makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes) - sizes) // limit
        starts = [*np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def with_text_columns(docs: DataFrame, text: str, fields: str,
                      compute: Callable[[list], dict[str, object]],
                      keep: list[str] | None = None) -> DataFrame:
    """Add the columns of the DDL string ``fields``, computed from lists of whole texts.

    ``compute`` takes a list of texts (None for null) and returns one array or
    list per field. Columns of ``docs`` with a name in ``fields`` are replaced.
    ``keep`` names the columns of ``docs`` that stay; by default all do.
    """
    added = _parse_datatype_string(fields)
    names = [f.name for f in added]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))
    types = {f.name: f.type for f in to_arrow_schema(added)}
    schema = StructType([source.schema[c] for c in kept] + list(added))

    def run(batches):
        begin_pass(fields)
        for piece in slices(batches, "_text"):
            out = compute(piece.column("_text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [piece.column(c) for c in kept] + [pa.array(out[n], types[n]) for n in names],
                names=kept + names)

    return source.mapInArrow(run, schema)


def filter_by(docs: DataFrame, added: list[str], mark: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` that meet ``condition`` after ``mark``, with their own columns.

    ``mark`` adds the columns ``added``; those of the same name in ``docs`` come back unchanged.
    """
    own = {c: f"_own_{c}" for c in docs.columns if c in added}
    marked = mark(docs.withColumnsRenamed(own)).filter(condition)
    return marked.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
