"""Storage accounting over the listing of the storage root.

Every report here is a hash aggregation keyed by dataset, so the partial
aggregate runs before the shuffle and a dataset holding a large share of all
files costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.functions.columns import to_gib
from audiolake.sources.storage import dataset_entries, directory_prefixes, scan_files


def dataset_sizes(stored_files: DataFrame) -> DataFrame:
    """One row per dataset directory: bytes and number of its files.

    Directories without files count with size 0; loose root files count nowhere.
    """
    is_file = F.col("entry_kind") == "file"
    return (
        dataset_entries(stored_files)
        .groupBy("storage_name")
        .agg(F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint")
             .alias("size_bytes"),
             F.count_if(is_file).alias("file_count"))
    )


def storage_usage(stored_files: DataFrame) -> DataFrame:
    """Per-dataset usage plus one total row carrying the dataset count.

    The total is a global aggregate over the per-dataset sizes, so it is
    present even when nothing is stored; both branches share one shuffle.
    """
    sizes = dataset_sizes(stored_files)
    per_dataset = sizes.select("storage_name", F.lit(False).alias("is_total"), "size_bytes",
                               F.col("file_count").cast("bigint").alias("file_count"),
                               F.lit(None).cast("bigint").alias("dataset_count"))
    total = sizes.agg(
        F.lit(None).cast("string").alias("storage_name"),
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.count(F.lit(1)).cast("bigint").alias("dataset_count"))
    return per_dataset.unionByName(total)


def total_usage_bytes(stored_files: DataFrame) -> DataFrame:
    """One row, ``usage_bytes``: all file bytes under dataset directories."""
    return (scan_files(stored_files)
            .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("usage_bytes")))


def largest_datasets(stored_files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` datasets using the most bytes, ties by name; rank from 1."""
    top = (dataset_sizes(stored_files)
           .orderBy(F.col("size_bytes").desc(), F.col("storage_name").asc())
           .limit(k))
    w = Window.orderBy(F.col("size_bytes").desc(), F.col("storage_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "storage_name", "size_bytes")


def storage_by_month(stored_files: DataFrame) -> DataFrame:
    """Files and bytes per UTC calendar month of modification and section."""
    return (
        scan_files(stored_files)
        .groupBy(F.trunc(F.col("modified_at"), "month").alias("month"), "section")
        .agg(F.count(F.lit(1)).alias("files"),
             F.sum("length").cast("bigint").alias("bytes"))
    )


def manifest_storage_reconcile(manifest_entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Match manifest keys with dataset directories: orphan, missing, empty or ok."""
    entries = manifest_entries.groupBy("storage_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(F.col("skipped"), F.lit(False)) == F.lit(False))
        .alias("not_skipped"))
    dirs = dataset_sizes(stored_files).select(
        "storage_name", F.col("size_bytes").alias("stored_bytes"), "file_count",
        F.lit(True).alias("has_dir"))
    joined = entries.join(dirs, "storage_name", "full_outer")
    has_dir = F.coalesce(F.col("has_dir"), F.lit(False))
    state = (F.when(F.col("entries").isNull(), F.lit("orphan"))
             .when(~has_dir & (F.col("not_skipped") > 0), F.lit("missing"))
             .when(has_dir & (F.col("file_count") == 0), F.lit("empty"))
             .otherwise(F.lit("ok")))
    return joined.select(
        "storage_name",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.col("stored_bytes").cast("bigint").alias("stored_bytes"),
        state.alias("state"))


def orphan_storage_bytes(manifest_entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Per owner: dataset directories that no manifest entry names, their files and bytes.

    The owner is the part of the directory name before the first ``__`` (the
    account half of the source id). Directory sizes are aggregated before the
    anti-join, so the join sees one row per directory however many files it holds.
    """
    named = manifest_entries.select("storage_name").distinct()
    orphans = dataset_sizes(stored_files).join(named, "storage_name", "left_anti")
    return (orphans
            .groupBy(F.substring_index("storage_name", "__", 1).alias("owner"))
            .agg(F.count(F.lit(1)).alias("orphan_datasets"),
                 F.sum("file_count").cast("bigint").alias("orphan_files"),
                 F.sum("size_bytes").cast("bigint").alias("orphan_bytes")))


def audio_bytes_by_prefix(stored_files: DataFrame) -> DataFrame:
    """Bytes of files under each ``<name>/audio/`` folder, keyed by ``name``."""
    files = stored_files.filter(F.col("entry_kind") == "file")
    return (files
            .select(F.explode(directory_prefixes(F.col("path"), "audio")).alias("storage_name"),
                    "path", "length")
            .dropDuplicates(["storage_name", "path"])
            .groupBy("storage_name")
            .agg(F.sum("length").cast("bigint").alias("disk_audio_bytes")))


def manifest_size_drift(manifest_entries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Recorded audio size of each key's first entry against audio bytes on disk."""
    first = (manifest_entries.groupBy("storage_name")
             .agg(F.min_by("size_bytes", "seq").alias("size_bytes"))
             .filter(F.col("size_bytes").isNotNull()))
    disk = audio_bytes_by_prefix(stored_files)
    return (first.join(disk, "storage_name", "left")
            .select("storage_name", "size_bytes",
                    F.coalesce(F.col("disk_audio_bytes"), F.lit(0)).cast("bigint")
                    .alias("disk_audio_bytes"))
            .withColumn("drift_bytes", F.col("disk_audio_bytes") - F.col("size_bytes")))


def space_freed(stored_files: DataFrame, purged_names: DataFrame) -> DataFrame:
    """Usage before and after dropping the purged datasets, and the difference.

    ``purged_names`` holds a ``storage_name`` column; datasets are compared by
    their first path component, as in :func:`storage_usage`.
    """
    sizes = dataset_sizes(stored_files)
    purged = purged_names.select("storage_name").distinct().withColumn("purged", F.lit(True))
    tagged = sizes.join(purged, "storage_name", "left")
    out = tagged.agg(
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("before_bytes"),
        F.coalesce(F.sum(F.when(F.col("purged").isNull(), F.col("size_bytes"))), F.lit(0))
        .cast("bigint").alias("after_bytes"))
    freed = F.col("before_bytes") - F.col("after_bytes")
    return out.select("before_bytes", "after_bytes", freed.alias("freed_bytes"),
                      to_gib(freed).alias("freed_gb"))


STORAGE_USAGE_SQL = """
WITH e AS (
  SELECT split_part(path, '/', 1) AS storage_name, entry_kind, length
  FROM stored_files WHERE contains(path, '/')
), d AS (
  SELECT storage_name,
         COALESCE(SUM(CASE WHEN entry_kind = 'file' THEN length END), 0)::BIGINT AS size_bytes,
         COUNT(*) FILTER (WHERE entry_kind = 'file')::BIGINT AS file_count
  FROM e GROUP BY storage_name
)
SELECT storage_name, false AS is_total, size_bytes, file_count, NULL::BIGINT AS dataset_count FROM d
UNION ALL
SELECT NULL, true, COALESCE(SUM(size_bytes), 0)::BIGINT, COALESCE(SUM(file_count), 0)::BIGINT,
       COUNT(*)::BIGINT FROM d
"""

def stored_row_gaps(stored_files: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Ranges of row indices below a dataset's largest that have no metadata record.

    A record is a non-empty file ``<storage_name>/json/<idx>.json``. Records
    are compared with the one before within blocks of ``block`` indices, then
    the blocks' edges with each other, so a huge dataset is shared by many tasks.
    """
    pattern = r"\A([^/]+)/json/(0|[1-9][0-9]{0,17})\.json\z"
    records = (stored_files.filter((F.col("entry_kind") == "file") & (F.col("length") > 0)
                                   & F.col("path").rlike(pattern))
               .select(F.regexp_extract("path", pattern, 1).alias("storage_name"),
                       F.regexp_extract("path", pattern, 2).cast("bigint").alias("idx"))
               .withColumn("_block", F.expr(f"idx DIV {int(block)}")))
    inside = records.select("storage_name", "idx", F.lag("idx").over(
        Window.partitionBy("storage_name", "_block").orderBy("idx")).alias("before")).filter("before IS NOT NULL")
    edges = records.groupBy("storage_name", "_block").agg(F.min("idx").alias("idx"), F.max("idx").alias("_last"))
    between = edges.select("storage_name", "idx", F.lag("_last", 1, -1).over(
        Window.partitionBy("storage_name").orderBy("_block")).alias("before"))
    return (inside.unionByName(between).filter("idx > before + 1")
            .select("storage_name", (F.col("before") + 1).alias("first_idx"),
                    (F.col("idx") - 1).alias("last_idx"), (F.col("idx") - F.col("before") - 1).alias("missing")))


STORED_ROW_GAPS_SQL = r"""
WITH r AS (
  SELECT split_part(path, '/', 1) AS storage_name,
         regexp_extract(path, '([0-9]+)\.json$', 1)::BIGINT AS idx
  FROM stored_files
  WHERE entry_kind = 'file' AND length > 0
    AND regexp_full_match(path, '[^/]+/json/(0|[1-9][0-9]{0,17})\.json')
), g AS (
  SELECT *, lag(idx, 1, -1) OVER (PARTITION BY storage_name ORDER BY idx) AS before FROM r
)
SELECT storage_name, (before + 1)::BIGINT AS first_idx, (idx - 1)::BIGINT AS last_idx,
       (idx - before - 1)::BIGINT AS missing
FROM g WHERE idx > before + 1
"""

SCAN_FILES_SQL = """
SELECT path, split_part(path, '/', 1) AS storage_name,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN split_part(path, '/', 2) END AS section,
       length
FROM stored_files WHERE entry_kind = 'file' AND contains(path, '/')
"""

LARGEST_DATASETS_SQL = """
WITH d AS (
  SELECT split_part(path, '/', 1) AS storage_name,
         COALESCE(SUM(CASE WHEN entry_kind = 'file' THEN length END), 0)::BIGINT AS size_bytes
  FROM stored_files WHERE contains(path, '/') GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY size_bytes DESC, storage_name ASC))::INT AS rank,
       storage_name, size_bytes
FROM d ORDER BY size_bytes DESC, storage_name ASC LIMIT 10
"""

STORAGE_BY_MONTH_SQL = """
SELECT date_trunc('month', modified_at)::DATE AS month,
       CASE WHEN len(string_split(path, '/')) >= 3 THEN split_part(path, '/', 2) END AS section,
       COUNT(*)::BIGINT AS files, SUM(length)::BIGINT AS bytes
FROM stored_files WHERE entry_kind = 'file' AND contains(path, '/')
GROUP BY 1, 2
"""

MANIFEST_STORAGE_RECONCILE_SQL = """
WITH d AS (
  SELECT split_part(path, '/', 1) AS storage_name,
         COALESCE(SUM(CASE WHEN entry_kind = 'file' THEN length END), 0)::BIGINT AS size_bytes,
         COUNT(*) FILTER (WHERE entry_kind = 'file') AS file_count
  FROM stored_files WHERE contains(path, '/') GROUP BY 1
), m AS (
  SELECT storage_name, COUNT(*) AS entries,
         COUNT(*) FILTER (WHERE skipped IS NOT TRUE) AS not_skipped
  FROM manifest_entries GROUP BY 1
)
SELECT COALESCE(m.storage_name, d.storage_name) AS storage_name,
       COALESCE(m.entries, 0)::BIGINT AS entries,
       d.size_bytes AS stored_bytes,
       CASE WHEN m.storage_name IS NULL THEN 'orphan'
            WHEN d.storage_name IS NULL AND m.not_skipped > 0 THEN 'missing'
            WHEN d.storage_name IS NOT NULL AND d.file_count = 0 THEN 'empty'
            ELSE 'ok' END AS state
FROM m FULL OUTER JOIN d ON m.storage_name = d.storage_name
"""

ORPHAN_STORAGE_BYTES_SQL = """
WITH d AS (
  SELECT split_part(path, '/', 1) AS storage_name,
         COALESCE(SUM(CASE WHEN entry_kind = 'file' THEN length END), 0)::BIGINT AS size_bytes,
         COUNT(*) FILTER (WHERE entry_kind = 'file') AS file_count
  FROM stored_files WHERE contains(path, '/') GROUP BY 1
)
SELECT split_part(storage_name, '__', 1) AS owner,
       COUNT(*) AS orphan_datasets,
       SUM(file_count)::BIGINT AS orphan_files,
       SUM(size_bytes)::BIGINT AS orphan_bytes
FROM d
WHERE storage_name NOT IN (SELECT storage_name FROM manifest_entries
                           WHERE storage_name IS NOT NULL)
GROUP BY 1
"""

MANIFEST_SIZE_DRIFT_SQL = """
WITH f AS (
  SELECT storage_name, arg_min(size_bytes, seq) AS size_bytes
  FROM manifest_entries GROUP BY 1
)
SELECT f.storage_name, f.size_bytes,
       COALESCE((SELECT SUM(s.length) FROM stored_files s
                 WHERE s.entry_kind = 'file'
                   AND starts_with(s.path, f.storage_name || '/audio/')), 0)::BIGINT
         AS disk_audio_bytes,
       COALESCE((SELECT SUM(s.length) FROM stored_files s
                 WHERE s.entry_kind = 'file'
                   AND starts_with(s.path, f.storage_name || '/audio/')), 0)::BIGINT
         - f.size_bytes AS drift_bytes
FROM f WHERE f.size_bytes IS NOT NULL
"""
