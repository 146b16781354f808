"""Exact duplicates by content sort.

Texts are range-partitioned between sampled splitters and sorted, by their first
characters, then by digest and content, so equal texts lie next to each other;
neighbours are compared in full and each run of equals keeps one row. A text that makes up a large share of all rows is dealt
over several runs, which are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A text in more than one of HOT_SHARE rows is sorted in RUNS separate runs. There are
# at most HOT_SHARE such texts, whatever the size of the table.
HOT_SHARE = 200
RUNS = 64

RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def _by_content(docs: DataFrame, text: str, doc_id: str, keep: str,
                normalise: Column | None) -> DataFrame:
    """``docs`` with ``_keep_id, _group_size, _kept, _text_sha256``."""
    body = F.coalesce(F.col(text) if normalise is None else normalise, F.lit(""))
    total = docs.count()
    hot = [r["digest"] for r in docs.groupBy(F.xxhash64(body).alias("digest")).count()
           .filter((F.col("count") * HOT_SHARE > total) & (F.col("count") > RUNS)).collect()]
    run = F.when(F.xxhash64("_body").isin(hot), F.pmod(F.xxhash64(doc_id), F.lit(RUNS)).cast("int")).otherwise(-1)
    # A constant run would be left out of the sort key, and the windows below then move all rows again.
    keys = ["_start", "_digest", *(["_run"] if hot else [])]
    rows = docs.withColumn("_body", body)
    if normalise is None:
        # The sorted bytes are the text itself: move it once, with a mark for nulls.
        rows = rows.withColumn("_null", F.col(text).isNull()).drop(text)
    # Splitters are sampled from the texts' first bytes and digests: whole texts would fill the driver.
    rows = rows.withColumn("_start", F.substring("_body", 1, 32)).withColumn("_digest", F.xxhash64("_body"))
    rows = (rows.withColumn("_run", run) if hot else rows).repartitionByRange(*keys)

    def ranked(c):
        return F.col(c).asc_nulls_last() if keep == "smallest" else F.col(c).desc_nulls_last()

    equals = Window.partitionBy(*keys, "_body").orderBy(ranked(doc_id))
    whole = equals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.select("*", (F.row_number().over(equals) == 1).alias("_kept"),
                         F.first(doc_id).over(whole).alias("_keep_id"),
                         F.count(F.lit(1)).over(whole).alias("_group_size")
                         ).withColumn("_text_sha256", F.sha2(F.col("_body").cast("binary"), 256))
    if normalise is None:
        marked = marked.withColumn(text, F.when(~F.col("_null"), F.col("_body")))
    found = [f"_{c}" for c in RESULT]
    if not hot:
        return marked.select(*docs.columns, *found)

    # One row per run of a hot text: at most HOT_SHARE * RUNS rows.
    heads = marked.filter("_run >= 0 AND _kept").select("_text_sha256", "_run", "_keep_id", "_group_size")
    runs = Window.partitionBy("_text_sha256")
    merged = heads.select(
        F.col("_text_sha256").alias("_sha"), F.col("_run").alias("_first_run"),
        F.col("_keep_id").alias("_best"), F.sum("_group_size").over(runs).alias("_sum"),
        F.row_number().over(runs.orderBy(ranked("_keep_id"), "_run")).alias("_rank")).filter("_rank = 1")
    split = F.col("_sha").isNotNull()
    return (marked.join(F.broadcast(merged), (F.col("_text_sha256") == F.col("_sha")) & (F.col("_run") >= 0), "left")
            .withColumn("_keep_id", F.when(split, F.col("_best")).otherwise(F.col("_keep_id")))
            .withColumn("_group_size", F.when(split, F.col("_sum")).otherwise(F.col("_group_size")))
            .withColumn("_kept", F.col("_kept") & (~split | (F.col("_run") == F.col("_first_run"))))
            .select(*docs.columns, *found))


def mark_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      keep: str = "smallest", normalise: Column | None = None) -> DataFrame:
    """Add ``keep_id, group_size, kept, text_sha256`` to every row.

    Rows are copies when ``normalise`` (by default the text itself) gives
    identical strings, null counting as empty. Of each group the row with the
    smallest or largest ``doc_id`` has ``kept`` true; null ids rank behind all
    others, and of rows that share the chosen id exactly one is kept. Columns
    of ``docs`` with one of the added names are replaced. An empty table gives
    no rows.
    """
    others = [c for c in docs.columns if c not in RESULT or c in (text, doc_id)]
    marked = _by_content(docs.select(*others), text, doc_id, keep, normalise)
    return marked.select(*[c for c in others if c not in RESULT],
                         *[F.col(f"_{c}").alias(c) for c in RESULT])


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_copies` keeps, with their own columns."""
    return _by_content(docs, text, doc_id, keep, None).filter("_kept").select(*docs.columns)


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
