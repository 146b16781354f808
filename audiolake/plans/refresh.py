"""Bring mirrored datasets up to date with their sources.

Only datasets whose source changed after they were added are read and ingested
again. The new files go to a folder of their own and the new manifest version is
written after them, so readers see the old data until the new is complete. Files
of the old version are left for the storage operator to delete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiolake.plans import ingest
from audiolake.session import broadcast_small, materialize


def refresh_states(manifest_entries: DataFrame, source_datasets: DataFrame,
                   clips: DataFrame) -> DataFrame:
    """What a refresh has to do for each active dataset, judged by its first entry.

    ``state`` is the first that applies: ``gone`` (the source has no such
    revision any more), ``current`` (unchanged since the dataset was added),
    ``failed`` (changed, but without clips to ingest) and ``refreshed``.
    """
    entry = F.struct("hf_id", "revision", "added_at", "file_count")
    entries = (manifest_entries.groupBy("storage_name").agg(F.min_by(entry, "seq").alias("_e"))
               .select("storage_name", "_e.*"))
    sources = source_datasets.groupBy("hf_id", "revision").agg(
        F.max("last_modified").alias("last_modified"), F.lit(True).alias("_known"))
    available = clips.select("storage_name").distinct().withColumn("_clips", F.lit(True))
    changed = F.coalesce(F.col("last_modified") > F.col("added_at"), F.lit(False))
    return (entries.join(sources, ["hf_id", "revision"], "left").join(available, "storage_name", "left")
            .select("storage_name", "hf_id",
                    F.when(F.col("_known").isNull(), "gone").when(~changed, "current")
                    .when(F.col("_clips").isNull(), "failed").otherwise("refreshed").alias("state"),
                    "file_count"))


def refresh_datasets(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                     now: dt.datetime, codec: str = "auto") -> DataFrame:
    """Ingest every changed dataset anew; returns each dataset's state and file count.

    Reads ``manifest_entries``, ``source_datasets``, ``clips`` and
    ``source_audio``. Writes under ``out_dir``: ``data``, the operations log
    ``history`` and a manifest version ``manifest/refresh=<time>``, from which the
    next refresh can start.
    """
    out = out_dir.rstrip("/")
    entries = tables["manifest_entries"]
    states = materialize(refresh_states(entries, tables["source_datasets"], tables["clips"]))
    changed = broadcast_small(states.filter("state = 'refreshed'"))
    clips = tables["clips"].join(changed, "storage_name", "left_semi")
    paths = ingest.write_ingest(spark, clips, tables["source_audio"], f"{out}/data", codec=codec)
    stats = ingest.read_sink(spark, paths, "stats").select(
        "storage_name", F.col("downloaded_files").alias("_files"), F.col("audio_bytes").alias("_bytes"))

    at = F.lit(now).cast("timestamp_ntz")
    is_new = F.col("_files").isNotNull()
    (entries.join(stats, "storage_name", "left")
     .withColumn("added_at", F.when(is_new, at).otherwise(F.col("added_at")))
     .withColumn("file_count", F.coalesce("_files", "file_count"))
     .withColumn("size_bytes", F.coalesce("_bytes", "size_bytes"))
     .select(*entries.columns)
     .write.parquet(f"{out}/manifest/refresh={now:%Y%m%dT%H%M%S%f}"))
    (changed.select(F.lit("refresh").alias("action"), at.alias("recorded_at"), "hf_id", "storage_name",
                    F.lit("source changed").alias("reason"), F.lit(paths["audio"]).alias("data_path"))
     .write.mode("append").parquet(f"{out}/history"))
    return (states.join(stats, "storage_name", "left")
            .select("storage_name", "hf_id", "state",
                    F.coalesce("_files", "file_count").alias("file_count")))
