"""Ingest of clips that arrive as a stream of unknown length and in any order.

Each micro-batch (``foreachBatch``) converts its clips once, with the same code
as the batch ingest, and appends them under ``batch_id=<id>``. What an earlier
attempt at the same batch left there counts as copies. A row's index and file
name depend on rows that may still come, so they are worked out when the result
is read, from the narrow key and name columns of all batches. A late row is so
never lost, and a row that came twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiolake.plans.ingest import (STAGED_SCHEMA, convert_referenced, label_clips, stage_clips)

STAGED_DIR = "clips"
REFERENCED_DIR = "referenced"


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append")
     .partitionBy("batch_id").parquet(path))


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{STAGED_SCHEMA}, batch_id int").parquet(path)


def process_batch(batch: DataFrame, batch_id: int, source_audio: DataFrame, out_dir: str,
                  codec: str = "auto") -> None:
    """Convert one micro-batch of clips and store it, the same however often it runs."""
    staged_path = f"{out_dir}/{STAGED_DIR}"
    _write_batch(stage_clips(batch, codec), batch_id, staged_path)
    staged = _read(batch.sparkSession, staged_path).filter(F.col("batch_id") == batch_id)
    _write_batch(convert_referenced(staged, source_audio, codec), batch_id,
                 f"{out_dir}/{REFERENCED_DIR}")


def start_ingest_stream(clips_stream: DataFrame, source_audio: DataFrame, out_dir: str,
                        checkpoint_path: str, codec: str = "auto",
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest; its checkpoint records which batches committed."""
    out = out_dir.rstrip("/")
    writer = (clips_stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, source_audio, out, codec))
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clips stored so far, one row each, indexed and named as by the batch ingest."""
    out = out_dir.rstrip("/")
    return label_clips(_read(spark, f"{out}/{STAGED_DIR}").drop("batch_id"),
                       _read(spark, f"{out}/{REFERENCED_DIR}").drop("batch_id"))
