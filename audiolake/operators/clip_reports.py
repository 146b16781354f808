"""Reports over the source clips of the datasets being mirrored.

All take distinct clip rows with ``row_idx`` and ``kind`` (see
:func:`audiolake.operators.audio.indexed_clips`) or the raw clips where only
key columns matter, and aggregate with partial-then-final hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.functions.columns import strip_ws
from audiolake.operators.audio import audio_kind
from audiolake.operators.indexing import CLIP_KEYS

ROW_ESTIMATE_CAP = 100_000


def _duration(samples: F.Column, rate: F.Column) -> F.Column:
    shortest = F.coalesce(F.array_min(F.transform(samples, lambda ch: F.size(ch))), F.lit(0))
    return shortest.cast("double") / rate.cast("double")


def clip_durations_rows(clips: DataFrame) -> DataFrame:
    """Distinct float-sample clips with a positive rate and their duration in seconds."""
    rate = F.col("audio.sampling_rate")
    return (clips.filter((audio_kind(F.col("audio")) == "samples") & (rate > 0))
            .select(*CLIP_KEYS, _duration(F.col("audio.samples"), rate).alias("seconds"))
            .dropDuplicates(CLIP_KEYS).select("storage_name", "seconds"))


def clip_durations(clips: DataFrame) -> DataFrame:
    return clip_durations_rows(clips).groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("clips"), F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"))


def duration_quantiles(clips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of clip duration (rank error at most 1/accuracy of the count)."""
    q = F.percentile_approx("seconds", [0.25, 0.5, 0.75], accuracy)
    return (clip_durations_rows(clips).groupBy("storage_name")
            .agg(F.count(F.lit(1)).alias("clips"), q.alias("q"))
            .select("storage_name", "clips", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def audio_kind_mix(clips: DataFrame) -> DataFrame:
    """Rows per dataset, audio kind and (for float samples) sample rate."""
    kind = audio_kind(F.col("audio"))
    rows = clips.select(*CLIP_KEYS, kind.alias("kind"),
                        F.when(kind == "samples", F.col("audio.sampling_rate"))
                        .alias("sample_rate")).dropDuplicates(CLIP_KEYS)
    return rows.groupBy("storage_name", "kind", "sample_rate").agg(
        F.count(F.lit(1)).alias("rows"))


def duplicate_audio(clips: DataFrame, index: DataFrame) -> DataFrame:
    """Groups of clips whose embedded bytes are identical.

    Bytes are compared by length and SHA-256, worked out where the clip lies,
    so no payload is shuffled.
    """
    data = F.col("audio.bytes")
    hashed = (clips.filter(data.isNotNull())
              .select(*CLIP_KEYS, F.unhex(F.sha2(data, 256)).alias("_hash"),
                      F.octet_length(data).cast("bigint").alias("size_bytes"))
              .dropDuplicates(CLIP_KEYS).join(index, CLIP_KEYS))
    return (hashed.groupBy("_hash", "size_bytes")
            .agg(F.min(F.struct("storage_name", "row_idx")).alias("_first"),
                 F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("storage_name").alias("datasets"))
            .filter(F.col("copies") >= 2)
            .select(F.col("_first.storage_name").alias("first_storage_name"),
                    F.col("_first.row_idx").alias("first_row_idx"), "size_bytes", "copies",
                    "datasets"))


def speaker_counts_approx(clips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct rows and HyperLogLog++ distinct speakers per dataset."""
    rows = clips.select(*CLIP_KEYS, "speaker_id").dropDuplicates(CLIP_KEYS)
    return rows.groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("speaker_id", rsd).alias("speakers"))


def metadata_locale_mix(clips: DataFrame) -> DataFrame:
    """Share of each dataset's rows by case-folded, trimmed locale tag (blank = null)."""
    key = F.lower(strip_ws(F.col("locale")))
    rows = clips.select(*CLIP_KEYS, F.when(key != "", key).alias("locale_key")).dropDuplicates(
        CLIP_KEYS)
    counts = rows.groupBy("storage_name", "locale_key").agg(F.count(F.lit(1)).alias("rows"))
    per_dataset = Window.partitionBy("storage_name")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_dataset))


def check_audio_rows(clips: DataFrame) -> DataFrame:
    """Distinct rows per dataset and how many hold no audio value (warnings only)."""
    kind = audio_kind(F.col("audio"))
    rows = clips.select(*CLIP_KEYS, kind.alias("kind")).dropDuplicates(CLIP_KEYS)
    return rows.groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("kind").isin("other", "unknown")).alias("not_audio"))


def capped_count(clips: DataFrame, cap: int = ROW_ESTIMATE_CAP) -> DataFrame:
    """Distinct rows per dataset, capped at ``cap``, and whether the cap was hit."""
    counts = clips.select(*CLIP_KEYS).distinct().groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return counts.select("storage_name", F.least(F.col("_n"), F.lit(cap)).cast("bigint")
                         .alias("row_estimate"), (F.col("_n") > cap).alias("capped"))


_DISTINCT_CLIPS = "(SELECT DISTINCT ON (storage_name, source_file, file_row) * FROM clips)"

CLIP_DURATIONS_SQL = f"""
WITH c AS {_DISTINCT_CLIPS},
d AS (
  SELECT storage_name,
         COALESCE(list_min(list_transform(audio.samples, lambda ch: len(ch))), 0)::DOUBLE
           / audio.sampling_rate AS seconds
  FROM c
  WHERE audio IS NOT NULL AND audio.samples IS NOT NULL AND audio.sampling_rate > 0
)
SELECT storage_name, COUNT(*)::BIGINT AS clips, SUM(seconds) AS total_seconds,
       MAX(seconds) AS max_seconds
FROM d GROUP BY storage_name
"""

AUDIO_KIND_MIX_SQL = f"""
WITH c AS (
  SELECT storage_name,
         CASE WHEN audio IS NULL THEN 'other'
              WHEN audio.samples IS NOT NULL THEN 'samples'
              WHEN audio.bytes IS NOT NULL THEN 'embedded'
              WHEN audio.path IS NOT NULL AND audio.path <> '' THEN 'path'
              ELSE 'unknown' END AS kind,
         audio.sampling_rate AS rate
  FROM {_DISTINCT_CLIPS}
)
SELECT storage_name, kind, CASE WHEN kind = 'samples' THEN rate END AS sample_rate,
       COUNT(*)::BIGINT AS rows
FROM c GROUP BY ALL
"""

METADATA_LOCALE_MIX_SQL = f"""
WITH c AS (
  SELECT storage_name, NULLIF(lower(trim(locale)), '') AS locale_key FROM {_DISTINCT_CLIPS}
), g AS (SELECT storage_name, locale_key, COUNT(*)::BIGINT AS rows FROM c GROUP BY ALL)
SELECT storage_name, locale_key, rows, rows / SUM(rows) OVER (PARTITION BY storage_name) AS share
FROM g
"""

CHECK_AUDIO_COLUMN_SQL = f"""
SELECT storage_name, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE audio IS NULL OR (audio.samples IS NULL AND audio.bytes IS NULL
                               AND (audio.path IS NULL OR audio.path = '')))::BIGINT AS not_audio
FROM {_DISTINCT_CLIPS} GROUP BY storage_name
"""

CAPPED_COUNT_SQL = """
WITH n AS (
  SELECT storage_name, COUNT(*) AS n
  FROM (SELECT DISTINCT storage_name, source_file, file_row FROM clips) GROUP BY 1
)
SELECT storage_name, LEAST(n, 100000)::BIGINT AS row_estimate, n > 100000 AS capped FROM n
"""

DUPLICATE_AUDIO_SQL = f"""
WITH c AS (
  SELECT storage_name, audio.bytes AS b,
         row_number() OVER (PARTITION BY storage_name ORDER BY source_file, file_row) - 1 AS row_idx
  FROM {_DISTINCT_CLIPS}
), g AS (
  SELECT b, arg_min(storage_name, (storage_name, row_idx)) AS first_storage_name,
         arg_min(row_idx, (storage_name, row_idx))::BIGINT AS first_row_idx,
         COUNT(*)::BIGINT AS copies, COUNT(DISTINCT storage_name)::BIGINT AS datasets,
         octet_length(b)::BIGINT AS size_bytes
  FROM c WHERE b IS NOT NULL GROUP BY b HAVING COUNT(*) >= 2
)
SELECT first_storage_name, first_row_idx, size_bytes, copies, datasets FROM g
"""
