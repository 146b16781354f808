"""Export of ingested datasets in the file-per-row layout.

Each dataset directory gets ``audio/<name>`` with the encoded clip and
``json/<row_idx>.json`` with its metadata record. Files are written by the
executors that hold the rows (``mapInArrow``), each to a temporary name and
then renamed, with names fixed by the data, so a retried task rewrites the
same files. Paths that would leave the export root are refused.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_SCHEMA = "storage_name string, path string, section string, size_bytes bigint"

# File suffix of each codec; names from the ingest end in ``.mp3``.
CODEC_SUFFIX = {"mp3": ".mp3", "wav": ".wav"}


def _local(root: str) -> str:
    """The folder as a path for ordinary file calls, which know no other scheme than ``file``."""
    scheme, found, rest = root.partition(":")
    if found and "/" not in scheme and scheme != "file":
        raise ValueError(f"the export writes to mounted folders only, not to {root!r}")
    return rest if found and scheme == "file" else root


def _safe_join(root: str, rel: str) -> str:
    target = os.path.normpath(os.path.join(root, rel))
    if os.path.commonpath([root, target]) != root:
        raise ValueError(f"refusing to write outside the export root: {rel!r}")
    return target


def _writer(root: str):
    base = os.path.normpath(_local(root))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            out = {"storage_name": [], "path": [], "section": [], "size_bytes": []}
            for name, rel, payload, section in zip(cols["storage_name"], cols["rel_path"],
                                                   cols["payload"], cols["section"]):
                target = _safe_join(base, rel)
                os.makedirs(os.path.dirname(target), exist_ok=True)
                tmp = f"{target}.tmp-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(payload)
                os.replace(tmp, target)
                out["storage_name"].append(name)
                out["path"].append(rel)
                out["section"].append(section)
                out["size_bytes"].append(len(payload))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("storage_name", pa.string()), ("path", pa.string()), ("section", pa.string()),
                ("size_bytes", pa.int64())]))
    return write


def export_clip_files(audio_table: DataFrame, metadata_table: DataFrame, root: str) -> DataFrame:
    """Write the layout under ``root``; returns the listing of written files.

    ``audio_table`` is the ingest's audio with its bytes, ``metadata_table`` its
    metadata sink. The listing is lazy: writing happens when it is computed,
    and computing it again rewrites identical files.
    """
    suffix = F.when(F.col("codec") == "wav", F.lit(".wav")).otherwise(F.lit(".mp3"))
    audio = (audio_table.filter(F.col("status") == "converted")
             .select("storage_name",
                     F.concat(F.regexp_replace("audio_path", r"\.mp3$", ""), suffix).alias("rel_path"),
                     F.col("audio_bytes").alias("payload"), F.lit("audio").alias("section")))
    meta = metadata_table.select(
        "storage_name",
        F.concat_ws("/", "storage_name", F.lit("json"),
                    F.concat(F.col("row_idx").cast("string"), F.lit(".json"))).alias("rel_path"),
        F.encode(F.col("json"), "UTF-8").alias("payload"), F.lit("json").alias("section"))
    return audio.unionByName(meta).mapInArrow(_writer(root), LISTING_SCHEMA)
