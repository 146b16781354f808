"""Audio column operators: classify, name, resolve, decode, mix, quantize, pack.

Classification, naming and the float-sample transforms are native column
expressions. Decoding and packing run per clip inside Arrow batches
(``mapInArrow``) with NumPy, because Spark has no audio codec; they see only
the rows and columns they need, selected before the Python stage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiolake.functions import codec
from audiolake.functions.columns import path_stem
from audiolake.operators.indexing import CLIP_KEYS, index_rows

AUDIO_KINDS = ("samples", "embedded", "path")
# This many packed clips are held at a time.
PACKED_CLIPS = 64


def audio_kind(audio: Column) -> Column:
    """Kind of an audio value, deciding on non-null fields only.

    ``other`` for a null value, then ``samples`` (decoder output), ``embedded``
    (file bytes), ``path`` (a non-empty reference to a file), else ``unknown``.
    """
    return (F.when(audio.isNull(), F.lit("other"))
            .when(audio["samples"].isNotNull(), F.lit("samples"))
            .when(audio["bytes"].isNotNull(), F.lit("embedded"))
            .when(audio["path"].isNotNull() & (audio["path"] != F.lit("")), F.lit("path"))
            .otherwise(F.lit("unknown")))


def check_audio_column(df: DataFrame, audio_column: str = "audio") -> None:
    """Fail when the audio column is absent, suggesting columns named like audio."""
    if audio_column in df.columns:
        return
    similar = [c for c in df.columns if "audio" in c.lower()]
    hint = f"; columns that look like audio: {', '.join(similar)}" if similar else ""
    raise ValueError(f"audio column '{audio_column}' not found{hint}")


AUDIO_STRUCT = ("struct<bytes:binary,path:string,filename:string,"
                "samples:array<array<float>>,sampling_rate:int>")


def to_audio_struct(df: DataFrame, column: str = "audio") -> DataFrame:
    """Bring an audio column of any accepted shape to the one struct the operators read.

    Raw ``binary`` becomes embedded bytes; a struct with ``array`` (one channel
    of floats) and ``sampling_rate`` becomes mono samples; a struct with only
    some of the fields gets the others as nulls. A null value stays null.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.BinaryType):
        value = F.struct(c.alias("bytes"), *[F.lit(None).alias(n) for n in
                                             ("path", "filename", "samples", "sampling_rate")])
    elif isinstance(dtype, T.StructType):
        names = set(dtype.fieldNames())

        def field(name, cast):
            return (c[name] if name in names else F.lit(None)).cast(cast).alias(name)

        samples = (c["samples"] if "samples" in names
                   else F.when(c["array"].isNotNull(), F.array(c["array"]))
                   if "array" in names else F.lit(None))
        value = F.struct(field("bytes", "binary"), field("path", "string"),
                         field("filename", "string"),
                         samples.cast("array<array<float>>").alias("samples"),
                         field("sampling_rate", "int"))
    else:
        raise ValueError(f"audio column '{column}' has an unsupported type {dtype.simpleString()}")
    return df.withColumn(column, F.when(c.isNull(), F.lit(None)).otherwise(value)
                         .cast(AUDIO_STRUCT))


def indexed_clips(clips: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Distinct clip rows with ``row_idx`` and ``kind``, all columns kept."""
    index = index if index is not None else index_rows(clips)
    return (clips.dropDuplicates(CLIP_KEYS)
            .join(index, CLIP_KEYS)
            .withColumn("kind", audio_kind(F.col("audio"))))


def naming_inputs(clips: DataFrame, index: DataFrame) -> DataFrame:
    """The narrow columns naming needs, one row per distinct clip.

    Only key, kind and name columns are read, so the payload stays in place.
    """
    narrow = clips.select(*CLIP_KEYS, audio_kind(F.col("audio")).alias("kind"),
                          "audio_filename", F.col("audio.filename").alias("_filename"),
                          F.col("audio.path").alias("_path"))
    return narrow.dropDuplicates(CLIP_KEYS).join(index, CLIP_KEYS)


def _non_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def audio_stem(kind: Column, audio_filename: Column, filename: Column, path: Column,
               row_idx: Column) -> Column:
    """File stem by kind: a given name first, the row index as the fallback."""
    idx = row_idx.cast("string")
    return (F.when(kind == "samples",
                   F.coalesce(path_stem(_non_empty(audio_filename)), idx))
            .when(kind == "embedded",
                  F.coalesce(path_stem(F.coalesce(_non_empty(audio_filename),
                                                  _non_empty(filename), _non_empty(path))), idx))
            .when(kind == "path", path_stem(path)))


def name_audio(named_inputs: DataFrame) -> DataFrame:
    """Output file of each clip with audio; collisions go to ``audio/<row_idx>/``.

    Within a dataset the lowest ``row_idx`` of a name keeps ``audio/<name>``.
    The per-name minimum is a partial-then-final aggregate and the join back
    is split by adaptive execution when one name is very common.
    """
    rows = (named_inputs.filter(F.col("kind").isin(*AUDIO_KINDS))
            .withColumn("stem", audio_stem(F.col("kind"), F.col("audio_filename"),
                                           F.col("_filename"), F.col("_path"), F.col("row_idx")))
            .withColumn("name", F.concat(F.col("stem"), F.lit(".mp3"))))
    keeper = rows.groupBy("storage_name", "name").agg(F.min("row_idx").alias("_kept"))
    return (rows.join(keeper, ["storage_name", "name"])
            .withColumn("file_path",
                        F.when(F.col("row_idx") == F.col("_kept"),
                               F.concat(F.lit("audio/"), F.col("name")))
                        .otherwise(F.concat(F.lit("audio/"), F.col("row_idx").cast("string"),
                                            F.lit("/"), F.col("name"))))
            .drop("_kept"))


def filename_collisions(names: DataFrame) -> DataFrame:
    """Names that two or more clips of one dataset would share."""
    return (names.groupBy("storage_name", "name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_idx").alias("kept_row_idx"))
            .filter(F.col("rows") >= 2))


def resolve_audio_paths(named_inputs: DataFrame, source_audio: DataFrame) -> DataFrame:
    """Path-kind clips with the length of the referenced file, if it exists."""
    files = source_audio.select(F.col("path").alias("_path"), "length")
    return (named_inputs.filter(F.col("kind") == "path")
            .join(files, "_path", "left")
            .select("storage_name", "row_idx", F.col("_path").alias("path"),
                    F.col("length").isNotNull().alias("found"), "length"))


# Float samples ---------------------------------------------------------------

def downmix_expr(samples: Column) -> Column:
    """Per-sample channel mean in double, rounded to float, over the shortest channel."""
    n = F.aggregate(samples, F.lit(None).cast("int"),
                    lambda acc, ch: F.when(acc.isNull(), F.size(ch)).otherwise(F.least(acc, F.size(ch))))
    n = F.coalesce(n, F.lit(0))
    channels = F.size(samples).cast("double")

    def mean_at(i: Column) -> Column:
        total = F.aggregate(samples, F.lit(0.0).cast("double"),
                            lambda acc, ch: acc + F.get(ch, i).cast("double"))
        return (total / channels).cast("float")

    mixed = F.transform(F.sequence(F.lit(0), n - 1), mean_at)
    return (F.when(F.size(samples) == 1, F.slice(F.get(samples, F.lit(0)), 1, n))
            .when(n == 0, F.array().cast("array<float>"))
            .otherwise(mixed))


def quantize_expr(mono: Column) -> Column:
    """NaN to 0, clamp to [-1, 1], times 32767 in single precision, truncate to smallint."""
    def q(x: Column) -> Column:
        clamped = F.when(F.isnan(x) | x.isNull(), F.lit(0.0).cast("float")).otherwise(
            F.greatest(F.lit(-1.0).cast("float"), F.least(F.lit(1.0).cast("float"), x)))
        return (clamped * F.lit(32767.0).cast("float")).cast("smallint")
    return F.transform(mono, q)


def samples_values(clips: DataFrame, index: DataFrame, **values: Column) -> DataFrame:
    """``values`` of each distinct float-sample clip, with its ``row_idx``.

    They are worked out where the clip lies, so only results are shuffled to
    remove copies.
    """
    return (clips.filter(audio_kind(F.col("audio")) == "samples")
            .select(*CLIP_KEYS, *[c.alias(name) for name, c in values.items()])
            .dropDuplicates(CLIP_KEYS).join(index, CLIP_KEYS)
            .select("storage_name", "row_idx", *values))


def downmix_mono(clips: DataFrame, index: DataFrame) -> DataFrame:
    return samples_values(clips, index, mono=downmix_expr(F.col("audio.samples")),
                          sample_rate=F.col("audio.sampling_rate"))


def quantize_pcm16(clips: DataFrame, index: DataFrame) -> DataFrame:
    return samples_values(clips, index, pcm=quantize_expr(downmix_expr(F.col("audio.samples"))))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Samples stay in Arrow's arrays, as Python numbers take 18 times their room; files leave a few at a time.
    for batch in batches:
        for start in range(0, batch.num_rows, PACKED_CLIPS):
            piece = batch.slice(start, PACKED_CLIPS)
            rates = piece.column("sample_rate").to_pylist()
            wavs = [codec.pack_wav(p.values.to_numpy(zero_copy_only=False), r or 0) if p.is_valid else None
                    for p, r in zip(piece.column("pcm"), rates)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("storage_name"), piece.column("row_idx"), pa.array(wavs, pa.binary()),
                 pa.array([None if w is None else len(w) for w in wavs], pa.int64())],
                names=["storage_name", "row_idx", "wav", "size_bytes"])


def pack_wav(clips: DataFrame, index: DataFrame) -> DataFrame:
    """Mono 16-bit WAV of each float-sample clip at its source rate."""
    pcm = samples_values(clips, index, pcm=quantize_expr(downmix_expr(F.col("audio.samples"))),
                         sample_rate=F.col("audio.sampling_rate"))
    return pcm.mapInArrow(_pack_batches,
                          "storage_name string, row_idx bigint, wav binary, size_bytes bigint")


# Decoding files ----------------------------------------------------------------

def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"ok": [], "sample_rate": [], "channels": [], "frames": []}
        for data in batch.column("data").to_pylist():
            try:
                rate, channels, pcm = codec.decode_audio_file(data)
                out["ok"].append(True)
                out["sample_rate"].append(rate)
                out["channels"].append(channels)
                out["frames"].append(int(pcm.shape[0]))
            except codec.DecodeError:
                out["ok"].append(False)
                for k in ("sample_rate", "channels", "frames"):
                    out[k].append(None)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(k) for k in CLIP_KEYS], pa.array(out["ok"], pa.bool_()),
             pa.array(out["sample_rate"], pa.int32()), pa.array(out["channels"], pa.int32()),
             pa.array(out["frames"], pa.int64())],
            names=[*CLIP_KEYS, "ok", "sample_rate", "channels", "frames"])


def audio_files(clips: DataFrame, source_audio: DataFrame) -> DataFrame:
    """The file behind each embedded clip and each path clip whose file exists.

    Embedded bytes come from the clip itself; referenced files are joined in
    from ``source_audio`` by exact path. Only path rows take part in the join.
    Repeated clip rows stay repeated.
    """
    kind = audio_kind(F.col("audio"))
    embedded = clips.filter(kind == "embedded").select(*CLIP_KEYS, F.col("audio.bytes").alias("data"))
    referenced = (clips.filter(kind == "path")
                  .select(*CLIP_KEYS, F.col("audio.path").alias("_path"))
                  .join(source_audio.select(F.col("path").alias("_path"),
                                            F.col("content").alias("data")), "_path")
                  .drop("_path"))
    return embedded.unionByName(referenced)


def decode_audio(files: DataFrame, index: DataFrame) -> DataFrame:
    """Rate, channels and frames of each distinct clip's file, or ``ok = false``.

    Files are decoded where they lie; only these columns are shuffled.
    """
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.select(*CLIP_KEYS).schema)
    return (files.select(*CLIP_KEYS, "data")
            .mapInArrow(_decode_batches, f"{keys}, ok boolean, sample_rate int, channels int, frames bigint")
            .dropDuplicates(CLIP_KEYS).join(index, CLIP_KEYS)
            .select("storage_name", "row_idx", "ok", "sample_rate", "channels", "frames"))


CLASSIFY_AUDIO_SQL = """
WITH c AS (SELECT DISTINCT ON (storage_name, source_file, file_row) * FROM clips),
i AS (
  SELECT *, row_number() OVER (PARTITION BY storage_name ORDER BY source_file, file_row) - 1 AS row_idx
  FROM c
)
SELECT storage_name, row_idx::BIGINT AS row_idx,
       CASE WHEN audio IS NULL THEN 'other'
            WHEN audio.samples IS NOT NULL THEN 'samples'
            WHEN audio.bytes IS NOT NULL THEN 'embedded'
            WHEN audio.path IS NOT NULL AND audio.path <> '' THEN 'path'
            ELSE 'unknown' END AS kind
FROM i
"""

PATH_STEM_SQL = """
WITH v AS (SELECT DISTINCT audio_filename AS value FROM clips),
p AS (
  SELECT value,
         list_filter(string_split(value, '/'), lambda x: x <> '' AND x <> '.') AS parts
  FROM v
)
SELECT value,
       CASE WHEN value IS NULL THEN NULL
            ELSE regexp_replace(COALESCE(parts[-1], ''), '(.)[.][^.]+$', '\\1') END AS stem
FROM p
"""

_STEM = """CASE WHEN {v} IS NULL THEN NULL ELSE regexp_replace(
    COALESCE(list_filter(string_split({v}, '/'), lambda x: x <> '' AND x <> '.')[-1], ''),
    '(.)[.][^.]+$', '\\1') END"""

NAME_AUDIO_SQL = f"""
WITH c AS (SELECT DISTINCT ON (storage_name, source_file, file_row) * FROM clips),
i AS (
  SELECT *,
         (row_number() OVER (PARTITION BY storage_name ORDER BY source_file, file_row) - 1)::BIGINT
           AS row_idx,
         CASE WHEN audio IS NULL THEN 'other'
              WHEN audio.samples IS NOT NULL THEN 'samples'
              WHEN audio.bytes IS NOT NULL THEN 'embedded'
              WHEN audio.path IS NOT NULL AND audio.path <> '' THEN 'path'
              ELSE 'unknown' END AS kind
  FROM c
), s AS (
  SELECT storage_name, row_idx,
         CASE kind
           WHEN 'samples' THEN COALESCE({_STEM.format(v="NULLIF(audio_filename, '')")},
                                        row_idx::VARCHAR)
           WHEN 'embedded' THEN COALESCE({_STEM.format(
               v="COALESCE(NULLIF(audio_filename, ''), NULLIF(audio.filename, ''), "
                 "NULLIF(audio.path, ''))")}, row_idx::VARCHAR)
           ELSE {_STEM.format(v="audio.path")} END AS stem
  FROM i WHERE kind IN ('samples', 'embedded', 'path')
), n AS (
  SELECT *, stem || '.mp3' AS name,
         MIN(row_idx) OVER (PARTITION BY storage_name, stem || '.mp3') AS kept
  FROM s
)
SELECT storage_name, row_idx, stem,
       CASE WHEN row_idx = kept THEN 'audio/' || name
            ELSE 'audio/' || row_idx::VARCHAR || '/' || name END AS file_path
FROM n
"""

FILENAME_COLLISIONS_SQL = f"""
SELECT storage_name, split_part(file_path, '/', -1) AS name, COUNT(*)::BIGINT AS rows,
       MIN(row_idx)::BIGINT AS kept_row_idx
FROM ({NAME_AUDIO_SQL}) GROUP BY ALL HAVING COUNT(*) >= 2
"""

RESOLVE_AUDIO_PATHS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (storage_name, source_file, file_row) * FROM clips),
i AS (
  SELECT *,
         (row_number() OVER (PARTITION BY storage_name ORDER BY source_file, file_row) - 1)::BIGINT
           AS row_idx
  FROM c
)
SELECT i.storage_name, i.row_idx, i.audio.path AS path, a.path IS NOT NULL AS found, a.length
FROM i LEFT JOIN source_audio a ON a.path = i.audio.path
WHERE i.audio IS NOT NULL AND i.audio.samples IS NULL AND i.audio.bytes IS NULL
  AND i.audio.path IS NOT NULL AND i.audio.path <> ''
"""
