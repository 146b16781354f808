"""The mirrored hub catalog and the status report of the active manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.functions.columns import gib_label, subset_names
from audiolake.sources.tables import distinct_rows


def catalog_snapshots(source_datasets: DataFrame) -> DataFrame:
    """One row per catalog revision; repeated snapshots are copies."""
    return distinct_rows(source_datasets, "source_datasets")


def source_summary(source_datasets: DataFrame, source_files: DataFrame) -> DataFrame:
    """Known size, file count and sorted file names of each catalog revision."""
    per_rev = source_files.groupBy("hf_id", "revision").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).alias("file_count"),
        F.count_if(F.col("size").isNull()).alias("unknown_sizes"),
        F.sort_array(F.collect_list("rfilename")).alias("files"),
    )
    snaps = catalog_snapshots(source_datasets).select("hf_id", "revision", "sha", "last_modified")
    return (snaps.join(per_rev, ["hf_id", "revision"], "left")
            .select("hf_id", "revision",
                    F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
                    F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
                    F.coalesce(F.col("unknown_sizes"), F.lit(0)).cast("bigint")
                    .alias("unknown_sizes"),
                    F.coalesce(F.col("files"), F.array().cast("array<string>")).alias("files"),
                    "sha", "last_modified"))


def revision_source_bytes(source_files: DataFrame) -> DataFrame:
    """Sum of known file sizes per ``(hf_id, revision)``."""
    return source_files.groupBy("hf_id", "revision").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("source_bytes"))


def catalog_subsets(source_datasets: DataFrame) -> DataFrame:
    """Available subset names of each catalog revision, in card order."""
    return (catalog_snapshots(source_datasets)
            .select("hf_id", "revision", subset_names(F.col("card_data")).alias("subsets")))


def catalog_status(manifest_entries: DataFrame) -> DataFrame:
    """One report line per active manifest entry."""
    variant = F.when(F.col("subset").isNotNull(),
                     F.concat(F.col("subset"), F.lit("/"), F.col("split"))).otherwise(F.col("split"))
    return manifest_entries.select(
        "seq", "hf_id",
        F.substring(F.col("description"), 1, 50).alias("description"),
        variant.alias("variant"),
        gib_label(F.col("size_bytes")).alias("size"),
        F.date_format(F.col("added_at"), "yyyy-MM-dd").alias("added"),
    )


SOURCE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT hf_id, revision, sha, last_modified FROM source_datasets),
f AS (
  SELECT hf_id, revision, COALESCE(SUM(size), 0)::BIGINT AS size_bytes, COUNT(*)::BIGINT AS file_count,
         COUNT(*) FILTER (WHERE size IS NULL)::BIGINT AS unknown_sizes,
         list_sort(list(rfilename)) AS files
  FROM source_files GROUP BY 1, 2
)
SELECT s.hf_id, s.revision, COALESCE(f.size_bytes, 0)::BIGINT AS size_bytes,
       COALESCE(f.file_count, 0)::BIGINT AS file_count,
       COALESCE(f.unknown_sizes, 0)::BIGINT AS unknown_sizes,
       COALESCE(f.files, []::VARCHAR[]) AS files, s.sha, s.last_modified
FROM s LEFT JOIN f USING (hf_id, revision)
"""

SUBSET_NAMES_SQL = """
WITH s AS (SELECT DISTINCT hf_id, revision, card_data FROM source_datasets),
p AS (
  SELECT hf_id, revision,
         CASE WHEN card_data IS NOT NULL AND json_valid(card_data)
                   AND json_type(card_data, '$.configs') = 'ARRAY'
              THEN json_extract(card_data, '$.configs[*]') END AS items
  FROM s
)
SELECT hf_id, revision,
       COALESCE(list_filter(
         list_transform(items, lambda x: CASE WHEN json_type(x) = 'OBJECT'
                                         THEN json_extract_string(x, '$.config_name') END),
         lambda n: n IS NOT NULL AND n <> ''), []::VARCHAR[]) AS subsets
FROM p
"""

CATALOG_STATUS_SQL = """
SELECT seq, hf_id, substr(description, 1, 50) AS description,
       CASE WHEN subset IS NOT NULL THEN subset || '/' || split ELSE split END AS variant,
       CASE WHEN size_bytes IS NULL OR size_bytes = 0 THEN 'N/A'
            ELSE printf('%.2f GB', round_even(size_bytes / 1073741824.0, 2)) END AS size,
       strftime(added_at, '%Y-%m-%d') AS added
FROM manifest_entries
"""
