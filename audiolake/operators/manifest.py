"""The active manifest and its operations history.

The history is the record of truth: the active list is the last operation of
each key when that operation is an add, ordered by that add. Replaying it is
therefore an aggregation per key plus one global numbering, not a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.operators.indexing import dense_index
from audiolake.sources.tables import distinct_rows

ENTRY_FIELDS = ["storage_name", "hf_id", "revision", "subset", "split", "added_at",
                "file_count", "size_bytes"]


def history_key() -> F.Column:
    """Key of an operation: the embedded entry's storage_name for adds, else its own."""
    return F.when(F.col("action") == "add", F.col("dataset.storage_name")).otherwise(
        F.col("storage_name"))


def operations(manifest_history: DataFrame) -> DataFrame:
    """History operations with copies removed and their key attached."""
    return distinct_rows(manifest_history, "manifest_history").withColumn("key", history_key())


def history_churn(manifest_history: DataFrame) -> DataFrame:
    """Adds, removes, re-adds without a remove between, and the last action per key.

    The history holds one row per request, so its largest key stays small
    next to the data it describes; a window per key is affordable here.
    """
    ops = operations(manifest_history)
    prev = F.lag("action").over(Window.partitionBy("key").orderBy("seq"))
    flagged = ops.withColumn("_readd", (F.col("action") == "add") & (prev == "add"))
    return (flagged.groupBy(F.col("key").alias("storage_name")).agg(
        F.count_if(F.col("action") == "add").alias("adds"),
        F.count_if(F.col("action") == "remove").alias("removes"),
        F.count_if(F.coalesce(F.col("_readd"), F.lit(False))).alias("readds"),
        F.max_by("action", "seq").alias("last_action")))


def rebuild_manifest(manifest_history: DataFrame) -> DataFrame:
    """The active list after replaying every operation in ``seq`` order."""
    last = (operations(manifest_history).groupBy("key")
            .agg(F.max_by(F.struct("seq", "action", "dataset"), "seq").alias("op")))
    active = (last.filter(F.col("op.action") == "add")
              .select(F.col("op.seq").alias("seq"), F.col("op.dataset").alias("d")))
    positions = dense_index(active.select("seq"), None, ["seq"], out="position")
    return (active.join(positions, "seq")
            .select("position", *[F.col(f"d.{f}").alias(f) for f in ENTRY_FIELDS]))


def manifest_periods(manifest_history: DataFrame) -> DataFrame:
    """From when to when each added dataset version was active, and what ended it.

    A period ends with the next operation on the same key, by ``seq``: another
    add replaces the version, a remove takes it away. Without one it lasts, and
    ``valid_to`` and ``ended_by`` are null. Operations without a key, and those
    that neither add nor remove, play no part.
    """
    ops = operations(manifest_history).filter("key IS NOT NULL AND action IN ('add', 'remove')")
    of_key = Window.partitionBy("key").orderBy("seq")
    return (ops.withColumns({"valid_to": F.lead("recorded_at").over(of_key), "ended_by": F.lead("action").over(of_key)})
            .filter("action = 'add'")
            .select("seq", F.col("key").alias("storage_name"),
                    *[f"dataset.{c}" for c in ("hf_id", "revision", "subset", "split", "file_count", "size_bytes")],
                    F.col("recorded_at").alias("valid_from"), "valid_to", "ended_by"))


HISTORY_CHURN_SQL = """
WITH o AS (
  SELECT DISTINCT ON (seq) seq, action,
         CASE WHEN action = 'add' THEN dataset.storage_name ELSE storage_name END AS key
  FROM manifest_history
), l AS (
  SELECT *, lag(action) OVER (PARTITION BY key ORDER BY seq) AS prev FROM o
)
SELECT key AS storage_name,
       COUNT(*) FILTER (WHERE action = 'add')::BIGINT AS adds,
       COUNT(*) FILTER (WHERE action = 'remove')::BIGINT AS removes,
       COUNT(*) FILTER (WHERE action = 'add' AND prev = 'add')::BIGINT AS readds,
       arg_max(action, seq) AS last_action
FROM l GROUP BY key
"""

REBUILD_MANIFEST_SQL = """
WITH o AS (
  SELECT DISTINCT ON (seq) seq, action, dataset,
         CASE WHEN action = 'add' THEN dataset.storage_name ELSE storage_name END AS key
  FROM manifest_history
), last AS (
  SELECT key, arg_max(action, seq) AS action, arg_max(dataset, seq) AS d, MAX(seq) AS seq
  FROM o GROUP BY key
)
SELECT (row_number() OVER (ORDER BY seq) - 1)::BIGINT AS position,
       d.storage_name, d.hf_id, d.revision, d.subset, d.split, d.added_at, d.file_count,
       d.size_bytes
FROM last WHERE action = 'add'
"""

MANIFEST_PERIODS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (seq) seq, action, recorded_at, dataset,
         CASE WHEN action = 'add' THEN dataset.storage_name ELSE storage_name END AS key
  FROM manifest_history
), valid AS (SELECT * FROM o WHERE key IS NOT NULL AND action IN ('add', 'remove'))
SELECT a.seq, a.key AS storage_name, a.dataset.hf_id, a.dataset.revision, a.dataset.subset, a.dataset.split,
       a.dataset.file_count, a.dataset.size_bytes, a.recorded_at AS valid_from,
       b.recorded_at AS valid_to, b.action AS ended_by
FROM valid a LEFT JOIN valid b
  ON b.key = a.key AND b.seq = (SELECT min(c.seq) FROM valid c WHERE c.key = a.key AND c.seq > a.seq)
WHERE a.action = 'add'
"""
