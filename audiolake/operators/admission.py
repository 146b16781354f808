"""Checks that decide whether a request may proceed.

Each check is a join of the request table against one catalog table, so all
requests of a batch are judged in one pass; the optimizer picks broadcast or
shuffle joins from runtime sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.functions.columns import download_mode, is_blank, storage_name, strip_ws
from audiolake.operators.catalog import catalog_subsets, revision_source_bytes
from audiolake.operators.indexing import CLIP_KEYS, prefix_sum
from audiolake.operators.usage import total_usage_bytes
from audiolake.sources.storage import directory_prefixes

ADD_FIELDS = ["hf_id", "description", "revision", "subset", "split", "audio_column",
              "text_column"]

# Defaults of an add request's optional fields.
ADD_DEFAULTS = {"revision": "main", "split": "train", "audio_column": "audio",
                "text_column": "text"}


def normalize_adds(scanned: DataFrame) -> DataFrame:
    """Validate add requests and fill in their defaults.

    ``error`` is the first of ``unparsable``, ``hf_id`` (absent, blank or with
    more than one ``/``) and ``description`` (absent). Rows with an error keep
    only ``seq`` and ``error``.
    """
    hf = strip_ws(F.col("hf_id"))
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("hf_id").isNull() | (hf == F.lit(""))
                   | (F.size(F.split(hf, "/", -1)) > 2), F.lit("hf_id"))
             .when(F.col("description").isNull(), F.lit("description")))
    adds = scanned.filter(F.col("action") == "add").withColumn("_error", error)
    ok = F.col("_error").isNull()

    def field(name):
        value = hf if name == "hf_id" else F.col(name)
        if name in ADD_DEFAULTS:
            value = F.coalesce(value, F.lit(ADD_DEFAULTS[name]))
        return F.when(ok, value).alias(name)

    return adds.select("seq", *[field(n) for n in ADD_FIELDS], F.col("_error").alias("error"))


def validate_removes(scanned: DataFrame) -> DataFrame:
    """Validate remove requests: ``unparsable``, then blank ``hf_id``, then blank ``reason``."""
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(is_blank(F.col("hf_id")), F.lit("hf_id"))
             .when(is_blank(F.col("reason")), F.lit("reason")))
    return (scanned.filter(F.col("action") == "remove")
            .select("seq", "hf_id", "reason", error.alias("error")))


def valid_adds(normalized: DataFrame) -> DataFrame:
    """Error-free adds with their download mode and storage key."""
    return (normalized.filter(F.col("error").isNull())
            .withColumn("download_mode", download_mode(F.col("subset")))
            .withColumn("storage_name", storage_name(F.col("hf_id"), F.col("revision"),
                                                     F.col("subset"), F.col("split"))))


def request_storage_names(normalized: DataFrame) -> DataFrame:
    return valid_adds(normalized).select("seq", "download_mode", "storage_name")


def requested_rows(normalized: DataFrame, clips: DataFrame) -> DataFrame:
    """The source rows that valid adds select, one per distinct selection and clip.

    An empty subset means the default one, which has the split ``train`` only.
    A selection that the source lacks gives no rows.
    """
    subset = F.when(F.col("subset") != "", F.col("subset"))
    wanted = (normalized.filter(F.col("error").isNull())
              .select("hf_id", "revision", subset.alias("subset"), "split").distinct()
              .filter(F.col("subset").isNotNull() | (F.col("split") == "train"))
              .withColumn("storage_name", storage_name(F.col("hf_id"), F.col("revision"),
                                                       F.col("subset"), F.col("split"))))
    rows = clips.select(*CLIP_KEYS, "text").dropDuplicates(CLIP_KEYS)
    return rows.join(wanted, "storage_name").select(
        "hf_id", "revision", "subset", "split", "source_file", "file_row", "text")


def unknown_datasets(adds: DataFrame, source_datasets: DataFrame) -> DataFrame:
    """Adds whose id is absent from the catalog at every revision."""
    known = source_datasets.select("hf_id").distinct()
    return adds.join(known, "hf_id", "left_anti").select("seq", "hf_id")


def check_subsets(adds: DataFrame, source_datasets: DataFrame) -> DataFrame:
    """Adds asking for a subset their catalog revision does not list."""
    subsets = catalog_subsets(source_datasets)
    available = F.coalesce(F.col("subsets"), F.array().cast("array<string>"))
    return (adds.filter(F.col("subset").isNotNull())
            .join(subsets, ["hf_id", "revision"], "left")
            .select("seq", "subset",
                    ((F.size(available) > 0) & ~F.array_contains(available, F.col("subset")))
                    .alias("subset_missing")))


def active_names(manifest_entries: DataFrame) -> DataFrame:
    return manifest_entries.select("storage_name").distinct()


def duplicate_requests(adds: DataFrame, manifest_entries: DataFrame) -> DataFrame:
    """Adds whose storage key already has an active manifest entry."""
    active = active_names(manifest_entries).withColumn("_hit", F.lit(True))
    return (adds.join(active, "storage_name", "left")
            .select("seq", "storage_name",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("duplicate")))


def stored_names(stored_files: DataFrame) -> DataFrame:
    """Keys with at least one entry, of any kind, inside their audio/ or json/ folder."""
    return (stored_files
            .select(F.explode(directory_prefixes(F.col("path"), ["audio", "json"],
                                                 need_rest=True)).alias("storage_name"))
            .distinct())


def already_stored(adds: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Adds whose dataset already has stored data."""
    names = stored_names(stored_files).withColumn("_hit", F.lit(True))
    return (adds.join(names, "storage_name", "left")
            .select("seq", "storage_name", F.coalesce(F.col("_hit"), F.lit(False)).alias("stored")))


def check_quota(adds: DataFrame, source_files: DataFrame, stored_files: DataFrame,
                quota_bytes: int) -> DataFrame:
    """Adds whose whole source repository would push usage past ``quota_bytes``.

    A quota of 0 or less is unlimited; usage equal to the quota passes. Usage
    is one number for the batch, taken as a scalar subquery.
    """
    usage = total_usage_bytes(stored_files).scalar()
    sizes = revision_source_bytes(source_files)
    source_bytes = F.coalesce(F.col("source_bytes"), F.lit(0)).cast("bigint")
    over = (F.lit(quota_bytes) > 0) & ((usage + source_bytes) > F.lit(quota_bytes))
    return (adds.join(sizes, ["hf_id", "revision"], "left")
            .select("seq", source_bytes.alias("source_bytes"), over.alias("over_quota")))


def quota_candidates(accepted: DataFrame, source_files: DataFrame) -> DataFrame:
    """The first accepted add of each storage key with the size of its source."""
    first = accepted.groupBy("storage_name").agg(
        F.min("seq").alias("seq"), F.min_by(F.struct("hf_id", "revision"), "seq").alias("_source"))
    return (first.select("seq", "storage_name", "_source.*")
            .join(revision_source_bytes(source_files), ["hf_id", "revision"], "left")
            .select("seq", "storage_name",
                    F.coalesce(F.col("source_bytes"), F.lit(0)).cast("bigint").alias("source_bytes")))


def admit_within_quota(candidates: DataFrame, used_bytes: int, quota_bytes: int) -> DataFrame:
    """Admit candidates in ``seq`` order while they fit; one that doesn't fit uses nothing.

    ``used_bytes`` in the result is the space used just before a candidate is
    judged. A quota of 0 or less admits all.

    Candidates are not judged one by one. Call those of at least half the free
    space large: while the rest, summed up in order, leaves half of it free,
    every small one fits, and the first large one that fits ends that state.
    So each round settles all candidates up to that point and at least halves
    the free space, and there are at most as many rounds as the quota has bits.
    """
    quota = quota_bytes if quota_bytes > 0 else 1 << 62
    columns = ["seq", "storage_name", "source_bytes"]
    size = F.col("source_bytes")
    left, settled = candidates.select(*columns), []
    while True:
        half = max(quota - used_bytes, 0) // 2 + 1
        small = size < half
        counted = left.withColumn("_small", F.when(small, size).otherwise(F.lit(0)))
        before = F.lit(used_bytes) + F.col("_sum") - F.col("_small")
        judged = (prefix_sum(counted, None, ["seq"], "_small", "_sum")
                  .withColumn("used_bytes", before.cast("bigint"))
                  .withColumn("admitted", F.col("used_bytes") + size <= quota)
                  .select(*columns, "used_bytes", "admitted"))
        # A round ends with the first large candidate that fits or the small one after
        # which less than half of the space is free.
        ends = F.when(small, F.col("used_bytes") + size > quota - half).otherwise(F.col("admitted"))
        last = judged.filter(ends & (size > 0)).orderBy("seq").first()
        if last is None:
            return reduce(DataFrame.unionByName, [*settled, judged])
        settled.append(judged.filter(F.col("seq") <= last["seq"]))
        left = judged.filter(F.col("seq") > last["seq"]).select(*columns)
        used_bytes = last["used_bytes"] + last["source_bytes"]


def first_entry_by_id(manifest_entries: DataFrame) -> DataFrame:
    """The lowest-seq manifest entry of each exact ``hf_id``."""
    return manifest_entries.groupBy("hf_id").agg(
        F.min("seq").alias("entry_seq"),
        F.min_by("storage_name", "seq").alias("storage_name"))


def resolve_removals(removes: DataFrame, manifest_entries: DataFrame) -> DataFrame:
    """The manifest entry each valid remove deletes (null when none matches)."""
    first = first_entry_by_id(manifest_entries)
    return (removes.filter(F.col("error").isNull())
            .join(first, "hf_id", "left")
            .select("seq", "hf_id", "entry_seq", "storage_name"))
