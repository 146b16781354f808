"""Ingest: turn source clips into stored mono audio, metadata and statistics.

Plan, per the cost of each step at scale:

1. The audio payload is read once. One Arrow pass per input partition
   (``mapInArrow``) decodes, mixes down and encodes float samples and embedded
   files where they lie and writes the result from there: encoded audio is
   never moved. The few naming columns are stored beside it.
2. Clips that reference a file are converted from ``source_audio``, found by
   exact path; only those rows and files take part.
3. Row indices and output names come from the narrow columns of what is stored
   (keys, kind, names). The resulting table ``audio`` says for every clip where
   its audio lies: the file and the row in it. Statistics, rejects and metadata
   records are derived from that table.

Every conversion task hands in its file as soon as it is done. A run that was
stopped can so be continued: what it has stored is read back as ranges of rows
per source file, and only the other clips are converted.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiolake.functions import codec as codecs
from audiolake.operators.audio import (audio_kind, check_audio_column, name_audio,
                                       to_audio_struct)
from audiolake.operators.indexing import CLIP_KEYS, index_rows, prefix_sum
from audiolake.operators.metadata import RECORD_OPTIONS, metadata_records
from audiolake.session import broadcast_small, materialize, path_exists, scratch_path

CONVERTED_SCHEMA = (
    "storage_name string, source_file string, file_row int, kind string, status string, "
    "sample_rate int, sample_count bigint, codec string, audio_bytes binary, source_path string, "
    "error string, size_bytes bigint")

RESULT_COLUMNS = ["storage_name", "row_idx", "status", "audio_path", "sample_rate", "sample_count"]


def _channels(samples: pa.Array, i: int) -> list[np.ndarray] | None:
    row = samples[i]
    if not row.is_valid:
        return None
    out = []
    for ch in row.values:
        if not ch.is_valid:
            out.append(np.zeros(0, dtype=np.float32))
        else:
            out.append(ch.values.fill_null(float("nan")).to_numpy(zero_copy_only=False))
    return out


def _converter(codec: str):
    """Arrow-batch converter; path clips without their file yet come out ``pending``.

    Clips whose file can't be decoded or encoded, or whose samples come without
    a positive sample rate, are ``rejected`` with the reason.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            kinds = batch.column("kind").to_pylist()
            rates_in = batch.column("sampling_rate").to_pylist()
            found = batch.column("found").to_pylist()
            data_col = batch.column("data")
            samples_col = batch.column("samples")
            status, rate, count, payload, error = [], [], [], [], []
            for i in range(n):
                kind = kinds[i]
                st, r, c, b, e = "no_audio", None, None, None, None
                try:
                    if kind == "samples":
                        mono = codecs.downmix_float(_channels(samples_col, i) or [])
                        if len(mono) > 0:
                            r = rates_in[i]
                            if r is None or r < 1:
                                raise codecs.DecodeError(f"no usable sample rate: {r}")
                            pcm = codecs.quantize_pcm16(mono)
                            b = codecs.encode(pcm, r, codec)
                            st, c = "converted", len(pcm)
                    elif kind == "embedded" or (kind == "path" and found[i]):
                        r, _, pcm = codecs.decode_audio_file(data_col[i].as_py())
                        mono = codecs.downmix_pcm16(pcm)
                        b = codecs.encode(mono, r, codec)
                        st, c = "converted", len(mono)
                    elif kind == "path":
                        st = "pending" if found[i] is None else "missing"
                except (ValueError, RuntimeError, OverflowError, struct.error) as exc:
                    # One clip that can't be read or encoded is set aside; the others go on.
                    st, r, e = "rejected", None, str(exc)
                status.append(st)
                rate.append(r)
                count.append(c)
                payload.append(b)
                error.append(e)
            yield pa.RecordBatch.from_arrays(
                [batch.column("storage_name"), batch.column("source_file"),
                 batch.column("file_row"), batch.column("kind"), pa.array(status, pa.string()),
                 pa.array(rate, pa.int32()), pa.array(count, pa.int64()),
                 pa.array([codec if b is not None else None for b in payload], pa.string()),
                 pa.array(payload, pa.binary()), batch.column("source_path"),
                 pa.array(error, pa.string()),
                 pa.array([None if b is None else len(b) for b in payload], pa.int64()),
                 batch.column("audio_filename"),
                 batch.column("name_filename"), batch.column("name_path")],
                names=STAGED_COLUMNS)
    return convert


STAGED_COLUMNS = ["storage_name", "source_file", "file_row", "kind", "status", "sample_rate",
                  "sample_count", "codec", "audio_bytes", "source_path", "error", "size_bytes",
                  "audio_filename", "name_filename", "name_path"]
STAGED_SCHEMA = (CONVERTED_SCHEMA + ", audio_filename string, name_filename string, "
                 "name_path string")
_CONVERT_INPUT = [*CLIP_KEYS, "kind", "samples", "sampling_rate", "data", "found", "source_path",
                  "audio_filename", "name_filename", "name_path"]


def _clip_inputs(clips: DataFrame) -> DataFrame:
    """The columns the converter reads, for every clip row (copies included)."""
    return clips.select(*CLIP_KEYS, audio_kind(F.col("audio")).alias("kind"),
                        F.col("audio.samples").alias("samples"),
                        F.col("audio.sampling_rate").alias("sampling_rate"),
                        F.col("audio.bytes").alias("data"),
                        F.lit(None).cast("boolean").alias("found"),
                        F.lit(None).cast("string").alias("source_path"),
                        "audio_filename", F.col("audio.filename").alias("name_filename"),
                        F.col("audio.path").alias("name_path"))


def stage_clips(clips: DataFrame, codec: str = "auto") -> DataFrame:
    """One pass over the payload: convert what the row itself holds.

    Float samples and embedded files are converted here; clips that reference a
    file come out ``pending``. The naming columns ride along, so nothing later
    has to read the audio column again.
    """
    codec = codecs.resolve_codec(codec)
    return _clip_inputs(clips).mapInArrow(_converter(codec), STAGED_SCHEMA)


def convert_referenced(staged: DataFrame, source_audio: DataFrame, codec: str = "auto") -> DataFrame:
    """Convert the ``pending`` clips with their file from ``source_audio`` (exact path).

    The files stay where they are as long as the clips that ask for them are
    few enough to be sent to every task.
    """
    codec = codecs.resolve_codec(codec)
    files = source_audio.select(F.col("path").alias("name_path"), F.col("content").alias("data"))
    pending = broadcast_small(staged.filter(F.col("status") == "pending").select(
        *CLIP_KEYS, "kind", "audio_filename", "name_filename", "name_path"))
    found = files.filter("data IS NOT NULL").join(pending, "name_path")
    missing = pending.join(files.filter("data IS NOT NULL").select("name_path"), "name_path", "left_anti")
    inputs = found.unionByName(missing.withColumn("data", F.lit(None).cast("binary"))).select(
        *CLIP_KEYS, "kind", F.lit(None).cast("array<array<float>>").alias("samples"),
        F.lit(None).cast("int").alias("sampling_rate"), "data", F.col("data").isNotNull().alias("found"),
        F.when(F.col("data").isNull(), F.col("name_path")).alias("source_path"),
        "audio_filename", "name_filename", "name_path")
    return inputs.mapInArrow(_converter(codec), STAGED_SCHEMA)


def labels_from_staged(staged: DataFrame) -> DataFrame:
    """Every distinct clip's ``row_idx`` and, for clips with audio, its output file."""
    inputs = (staged.select(*CLIP_KEYS, "kind", "audio_filename",
                            F.col("name_filename").alias("_filename"),
                            F.col("name_path").alias("_path"))
              .dropDuplicates(CLIP_KEYS))
    index = index_rows(inputs)
    named_inputs = materialize(inputs.join(index, CLIP_KEYS))  # narrow, and read three times below
    names = name_audio(named_inputs).select(*CLIP_KEYS, "stem", "file_path")
    return named_inputs.select(*CLIP_KEYS, "row_idx").join(names, CLIP_KEYS, "left")


def _clip_columns(clips: DataFrame, audio_column: str = "audio") -> DataFrame:
    """``clips`` with the audio struct and file name columns that the conversion reads."""
    check_audio_column(clips, audio_column)
    if audio_column != "audio":
        clips = clips.withColumnRenamed(audio_column, "audio")
    clips = to_audio_struct(clips, "audio")
    if "audio_filename" not in clips.columns:
        clips = clips.withColumn("audio_filename", F.lit(None).cast("string"))
    return clips


def ingest_frame(clips: DataFrame, source_audio: DataFrame, codec: str = "auto",
                 audio_column: str = "audio") -> DataFrame:
    """The full ingest result with encoded audio, one row per distinct clip, without storing it.

    The payload pass is written once to a fresh folder under the checkpoint
    root; everything after it reads that table. Reading ``audio_bytes`` moves
    the audio to its row; :func:`write_ingest` stores it without that.
    """
    clips = _clip_columns(clips, audio_column)
    stage_dir = scratch_path(clips.sparkSession, "ingest-stage")
    stage_clips(clips, codec).write.parquet(stage_dir)
    staged = clips.sparkSession.read.parquet(stage_dir)
    return label_clips(staged, convert_referenced(staged, source_audio, codec))


def ingest_outcomes(clips: DataFrame, source_audio: DataFrame) -> DataFrame:
    """What an ingest would store of each distinct clip, without encoding or writing audio.

    ``size_bytes`` is null. Clips are decoded, so bad ones are found; failures
    of an encoder are not.
    """
    result = ingest_frame(clips, source_audio, codec="none")
    return materialize(result.drop("audio_bytes", "file_path", "codec")
                       .withColumn("size_bytes", F.lit(None).cast("bigint")))


def label_clips(staged: DataFrame, referenced: DataFrame) -> DataFrame:
    """Join converted clips with their index and output path, one row per distinct clip.

    ``staged`` comes from :func:`stage_clips`, ``referenced`` holds its
    ``pending`` rows after :func:`convert_referenced`.
    """
    labels = labels_from_staged(staged)
    converted = (staged.filter(F.col("status") != "pending").unionByName(referenced)
                 .drop("audio_filename", "name_filename", "name_path"))
    joined = converted.join(labels, CLIP_KEYS).dropDuplicates(CLIP_KEYS)
    return joined.withColumn(
        "audio_path",
        F.when(F.col("status") == "converted",
               F.concat(F.col("storage_name"), F.lit("/"), F.col("file_path"))))


# Column types of the four sinks, so a sink with no rows (nothing to ingest)
# still reads back with its columns; ``storage_name`` is the folder partition.
SINK_SCHEMAS = {
    "audio": ("source_file string, file_row int, kind string, status string, sample_rate int, "
              "sample_count bigint, codec string, source_path string, error string, size_bytes bigint, "
              "stored_file string, stored_row bigint, row_idx bigint, stem string, audio_path string, "
              "storage_name string"),
    "metadata": "json string, row_idx bigint, storage_name string",
    "rejects": "storage_name string, row_idx bigint, kind string, error string",
    "stats": ("storage_name string, total_files bigint, audio_files bigint, json_files bigint, "
              "downloaded_files bigint, rejected bigint, audio_bytes bigint"),
}


def read_sink(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    """One sink written by :func:`write_ingest`, with its columns even when empty."""
    reader = spark.read.schema(SINK_SCHEMAS[name])
    return reader.json(paths[name]) if name == "metadata" else reader.parquet(paths[name])


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Converted clips as their tasks wrote them, each with its file and row there."""
    return (spark.read.schema(STAGED_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
            .select("*", F.col("_metadata.file_name").alias("stored_file"),
                    F.col("_metadata.row_index").alias("stored_row")))


def read_audio(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The sink ``audio`` with each clip's encoded ``audio_bytes``, fetched from where they are stored.

    Filter before reading: the audio of clips that aren't asked for is skipped.
    """
    bytes_ = _stored_rows(spark, paths["clips"]).select("stored_file", "stored_row", "audio_bytes")
    return read_sink(spark, paths, "audio").join(bytes_, ["stored_file", "stored_row"])


def read_stored(spark: SparkSession, paths: dict[str, str], record_schema: str) -> DataFrame:
    """Stored metadata records with the size of the audio file that each one names.

    ``record_schema`` types the fields of the records; binary ones were stored
    as text. ``audio_bytes`` is null where a record names no file. Files are
    measured where they are read, so no audio is shuffled.
    """
    records = read_sink(spark, paths, "metadata").select(
        "storage_name", "row_idx", F.from_json("json", record_schema, RECORD_OPTIONS).alias("_r"))
    sizes = _stored_rows(spark, paths["clips"]).select(
        "stored_file", "stored_row", F.octet_length("audio_bytes").cast("bigint").alias("audio_bytes"))
    files = (read_sink(spark, paths, "audio").filter(F.col("audio_path").isNotNull())
             .join(sizes, ["stored_file", "stored_row"])
             .select("storage_name", F.col("audio_path").alias("audio"), "audio_bytes"))
    return records.select("storage_name", "row_idx", "_r.*").join(
        files, ["storage_name", "audio"], "left")


def _by_dataset(df: DataFrame) -> DataFrame:
    """Gather a dataset's rows before a write partitioned by dataset.

    Without it every task would write a file into every dataset folder.
    Adaptive execution merges small datasets into one task and splits a
    large one into advisory-sized tasks, so files per dataset follow its size.
    """
    return df.hint("rebalance", "storage_name")


PROGRESS_SCHEMA = "run string, status string"


def unfinished_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of an ingest into ``out_dir`` that has started and not completed, if there is one."""
    log = f"{out_dir.rstrip('/')}/progress"
    if not path_exists(spark, log):
        return None
    runs = spark.read.schema(PROGRESS_SCHEMA).parquet(log).groupBy("run").agg(
        F.bool_or(F.col("status") == "completed").alias("completed"))
    row = runs.filter("NOT completed").agg(F.max("run")).first()
    return row[0]


def finished_clips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keys of the clips that an unfinished run into ``out_dir`` has converted; none without such a run."""
    run = unfinished_run(spark, out_dir)
    if run is None or not path_exists(spark, f"{run}/clips/own"):
        return spark.createDataFrame([], STAGED_SCHEMA).select(*CLIP_KEYS)
    return _stored_rows(spark, f"{run}/clips/own").select(*CLIP_KEYS).distinct()


def finished_ranges(stored: DataFrame) -> DataFrame:
    """The rows that ``stored`` holds, as ranges ``first_row`` to ``last_row`` per source file."""
    in_file = Window.partitionBy("storage_name", "source_file").orderBy("file_row")
    return (stored.select(*CLIP_KEYS).distinct()
            .withColumn("_gap", F.col("file_row") - F.row_number().over(in_file))
            .groupBy("storage_name", "source_file", "_gap")
            .agg(F.min("file_row").alias("first_row"), F.max("file_row").alias("last_row")).drop("_gap"))


def without_ranges(clips: DataFrame, ranges: DataFrame) -> DataFrame:
    """The clips outside ``ranges``, with their own columns."""
    spans = ranges.groupBy("storage_name", "source_file").agg(
        F.collect_list(F.struct("first_row", "last_row")).alias("_done"))
    done = F.exists("_done", lambda r: F.col("file_row").between(r["first_row"], r["last_row"]))
    return (clips.join(broadcast_small(spans), ["storage_name", "source_file"], "left")
            .filter(F.col("_done").isNull() | ~done).select(*clips.columns))


def _store(converted: DataFrame, folder: str) -> None:
    """Write converted clips so that each task's file counts from the moment the task ends."""
    converted.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder)


def convert_clips(clips: DataFrame, run: str, codec: str = "auto") -> DataFrame:
    """Convert clips and store them in the folder ``run``, leaving out those it holds already.

    Returns what is stored there, without the audio. A clip whose file can't be
    read from the clip itself is ``pending``; one that was stored twice counts once.
    """
    spark, folder = clips.sparkSession, f"{run}/clips/own"
    if path_exists(spark, folder):
        clips = without_ranges(clips, finished_ranges(_stored_rows(spark, folder)))
    _store(stage_clips(clips, codec), folder)
    return _stored_rows(spark, folder).drop("audio_bytes")


def convert_pending(own: DataFrame, source_audio: DataFrame, run: str, codec: str = "auto") -> DataFrame:
    """The same for the ``pending`` clips of ``own``, with their files from ``source_audio``.

    A file that was missing before is looked for again.
    """
    spark, folder = own.sparkSession, f"{run}/clips/referenced"
    now = f"{folder}/{uuid.uuid4().hex}"
    found = F.col("status") != "missing"
    pending = own.filter("status = 'pending'")
    if path_exists(spark, folder):
        pending = pending.join(_stored_rows(spark, folder).filter(found).select(*CLIP_KEYS), CLIP_KEYS, "left_anti")
    _store(convert_referenced(pending, source_audio, codec), now)
    return (_stored_rows(spark, folder).filter(found)
            .unionByName(_stored_rows(spark, now).filter(~found)).drop("audio_bytes"))


def write_ingest(spark: SparkSession, clips: DataFrame, source_audio: DataFrame, out_dir: str,
                 codec: str = "auto", audio_column: str = "audio", resume: bool = False) -> dict[str, str]:
    """Run the ingest and write its sinks under ``out_dir``; returns their paths.

    ``clips``: the encoded audio, as the converting tasks wrote it. ``audio``:
    one row per distinct clip with status, output path and the place of its
    audio, partitioned by dataset. ``metadata``: one JSON record per kept row
    with the audio replaced by its path. ``rejects``: rows whose audio did not
    decode, with the reason. ``stats``: per-dataset counters.

    Every run writes a new folder under ``out_dir``, so readers of an earlier run
    keep its files. With ``resume``, a run that has not completed is continued
    instead: clips that it has stored are not converted again. The result is that
    of a new run over ``clips``, whatever the stopped one was given.
    """
    out = out_dir.rstrip("/")
    run = (unfinished_run(spark, out) if resume else None) or f"{out}/run-{uuid.uuid4().hex}"
    note_run(spark, out, run, "started")
    clips = _clip_columns(clips, audio_column)
    own = convert_clips(clips, run, codec)
    if resume:
        own = own.join(clips.select(*CLIP_KEYS).distinct(), CLIP_KEYS, "left_semi")
    result = label_clips(own, convert_pending(own, source_audio, run, codec))

    sinks = f"{run}/result-{uuid.uuid4().hex}"
    paths = {k: f"{sinks}/{k}" for k in SINK_SCHEMAS} | {"clips": f"{run}/clips"}
    (_by_dataset(result.drop("file_path"))
     .write.partitionBy("storage_name").parquet(paths["audio"]))
    stored = read_sink(spark, paths, "audio")
    (stored.filter(F.col("status") == "rejected")
     .select("storage_name", "row_idx", "kind", "error")
     .write.parquet(paths["rejects"]))
    ingest_stats(stored).write.parquet(paths["stats"])
    (_by_dataset(metadata_records(clips, stored))
     .write.partitionBy("storage_name").json(paths["metadata"]))
    note_run(spark, out, run, "completed")
    return paths


def note_run(spark: SparkSession, out_dir: str, run: str, status: str) -> None:
    """Add a line on a run to the progress log of ``out_dir``."""
    (spark.range(1).select(F.lit(run).alias("run"), F.lit(status).alias("status"))
     .coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/progress"))


def ingest_stats(result: DataFrame) -> DataFrame:
    """Per dataset: input rows, audio and JSON files written, rejects and audio bytes.

    Reads narrow columns only (``size_bytes``, not the payload).
    """
    status = F.col("status")
    return (result.groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(status == "converted").alias("audio_files"),
        F.count_if(status != "rejected").alias("json_files"),
        F.count_if(status == "rejected").alias("rejected"),
        F.coalesce(F.sum(F.when(status == "converted", F.col("size_bytes"))), F.lit(0))
        .cast("bigint").alias("audio_bytes"))
        .withColumn("downloaded_files", F.col("audio_files") + F.col("json_files"))
        .select("storage_name", "total_files", "audio_files", "json_files", "downloaded_files",
                "rejected", "audio_bytes"))


def empty_extractions(stats: DataFrame) -> DataFrame:
    """Datasets with rows but no converted audio."""
    return (stats.filter((F.col("total_files") > 0) & (F.col("audio_files") == 0))
            .select("storage_name", "total_files", "audio_files"))


def quarantine_rows(result: DataFrame) -> DataFrame:
    return (result.filter(F.col("status") == "rejected")
            .select("storage_name", "row_idx", "kind", "error"))


def externalize_audio(result: DataFrame) -> DataFrame:
    """Kept rows with the audio payload replaced by its stored path."""
    return (result.filter(F.col("status") != "rejected")
            .select("storage_name", "row_idx", F.col("audio_path").alias("audio"),
                    F.when(F.col("status") == "missing", F.col("source_path"))
                    .alias("source_path")))


def progress_checkpoints(result: DataFrame, interval: int = 10_000) -> DataFrame:
    """Running kept-row and file counts at every kept row whose index is a multiple of ``interval``.

    Rows are first counted per block of ``interval`` indices, ``((k-1)*I, k*I]``,
    and the running sums run over those block counts with the block-offset
    scheme of :func:`prefix_sum`, so no dataset is summed by a single task.
    """
    kept = result.filter(F.col("status") != "rejected")
    idx = F.col("row_idx")
    block = F.when(idx == 0, F.lit(0)).otherwise(F.floor((idx - 1) / interval) + 1)
    blocks = kept.groupBy("storage_name", block.alias("block")).agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.col("status") == "converted").alias("_conv"))
    running = prefix_sum(blocks, "storage_name", ["block"], ["_kept", "_conv"],
                         ["rows_done", "_conv_done"])
    marks = kept.filter(idx % interval == 0).select(
        "storage_name", "row_idx", (idx / interval).cast("bigint").alias("block"))
    return (marks.join(running, ["storage_name", "block"])
            .select("storage_name", "row_idx", F.col("rows_done").cast("bigint"),
                    (F.col("rows_done") + F.col("_conv_done")).cast("bigint").alias("files_done")))


def pending_rows(labels: DataFrame, done: DataFrame) -> DataFrame:
    """Distinct clip rows a previous run has not finished (``done`` holds their keys)."""
    return (labels.join(done.select("storage_name", "row_idx"), ["storage_name", "row_idx"],
                        "left_anti")
            .select("storage_name", "row_idx", "source_file", "file_row"))
