"""Which stored files are still needed: by the manifest, by metadata records, by runs that may resume."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiolake.sources.listing import list_storage

# Storage keys can contain "/", and audio files can lie in subfolders.
RECORD_PATH = r"(?s)\A(.*)/json/[0-9]+\.json\z"
AUDIO_PATH = r"(?s)\A(.*?)/audio/.+\z"
# This many metadata records are held at a time.
READ_FILES = 1000


def _reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, READ_FILES):
                records = []
                for path in batch.column("path").slice(start, READ_FILES).to_pylist():
                    with open(os.path.join(root, path), "rb") as f:
                        records.append(f.read().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], names=["record"])
    return read


def read_references(spark: SparkSession, root: str) -> DataFrame:
    """The audio file that each metadata record under ``root`` names, null where it names none.

    ``root`` has the file-per-row layout, on a path every executor can read. A
    record that can't be parsed names no file. Many small files are read by each
    task; Spark's own reader takes a task for every few of them.
    """
    files = list_storage(spark, root).filter((F.col("entry_kind") == "file") & F.col("path").endswith(".json"))
    tasks = 4 * spark.sparkContext.defaultParallelism
    return (files.select("path").repartition(tasks, "path").mapInArrow(_reader(root.removeprefix("file:")), "record string")
            .select(F.from_json("record", "audio string")["audio"].alias("audio")))


def unreferenced_files(listing: DataFrame, references: DataFrame, manifest_entries: DataFrame,
                       unfinished: DataFrame) -> DataFrame:
    """Stored audio files and metadata records that nothing needs, with the ``reason``.

    ``dataset``: no manifest entry has the storage name. ``record``: no metadata
    record names the audio file. All files of the datasets in ``unfinished`` are
    needed, as their ingest may resume. Files of other kinds aren't judged, and
    nothing is deleted. Each input is reduced to distinct keys before it is joined.
    """
    path = F.col("path")
    kind = F.when(path.rlike(RECORD_PATH), "metadata").when(path.rlike(AUDIO_PATH), "audio")
    name = F.when(F.col("kind") == "metadata", F.regexp_extract(path, RECORD_PATH, 1)).otherwise(
        F.regexp_extract(path, AUDIO_PATH, 1))
    stored = (listing.filter(F.col("entry_kind") == "file").select("path", kind.alias("kind"))
              .filter(F.col("kind").isNotNull()).withColumn("storage_name", name)
              .join(unfinished.select("storage_name").distinct(), "storage_name", "left_anti"))
    listed = manifest_entries.select("storage_name", F.lit(True).alias("_listed")).distinct()
    named = references.select(F.col("audio").alias("path"), F.lit(True).alias("_named")).distinct()
    reason = F.when(F.col("_listed").isNull(), "dataset").when(
        (F.col("kind") == "audio") & F.col("_named").isNull(), "record")
    return (stored.join(listed, "storage_name", "left").join(named, "path", "left")
            .select("path", "storage_name", "kind", reason.alias("reason")).filter(F.col("reason").isNotNull()))
