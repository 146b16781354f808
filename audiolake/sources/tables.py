"""Readers for the service's tables and their declared copy rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns that identify a row of each input table. Rows that agree on them are
# copies of each other, so dropping duplicates on these narrow keys removes the
# copies without hashing wide payload columns.
ROW_KEYS = {
    "clips": ["storage_name", "source_file", "file_row"],
    "source_datasets": ["hf_id", "revision"],
    "source_files": ["hf_id", "revision", "rfilename"],
    "manifest_history": ["seq"],
    "progress_events": ["event_id"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop copies of ``table`` rows by its key columns."""
    return df.dropDuplicates(ROW_KEYS[table])
