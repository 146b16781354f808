"""Batches of requests end to end: decide, ingest, commit, audit.

:func:`run_batch` applies requests in commit order, each seeing the effects of
the earlier ones. :func:`run_adds` and :func:`run_removes` judge every request
against the state at batch start. All keep the stored state consistent after a
crash by the order of their steps:

1. Parse the request files once and decide every request.
2. Ingest the clips of every dataset whose add was accepted, before anything
   records the dataset as present. The table ``downloads`` lists each finished
   dataset with the folder that holds its files, and a stopped ingest is
   continued, so a batch that is run again converts only what is still missing.
3. Append one history operation per change, skipping any ``seq`` the history
   already holds, so a replayed batch appends nothing twice.
4. Write the resulting active list as a new manifest version under
   ``batch=<last seq>``; earlier versions stay as they are. It has all columns
   of the manifest it started from, so the next batch can start from it.
5. Append the audit events of every request, idempotent by ``(seq, ordinal)``.

An accepted dataset without source clips counts as a failed download: it enters
neither the history nor the manifest, and the other datasets go on.

Deleting the data of removed datasets is left to the storage operator: the
purge list (:func:`audiolake.plans.sync.purge_list`) names every path, and the
removal is logged before anything is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiolake.operators import admission
from audiolake.plans import ingest, sync
from audiolake.session import broadcast_small, materialize, path_exists, write_whole
from audiolake.sources import requests

MANIFEST_FIELDS = ["hf_id", "description", "revision", "subset", "split", "download_mode",
                   "storage_name", "added_at", "file_count", "size_bytes",
                   "download_time_seconds", "skipped", "reason"]


def history_operations(results: DataFrame, scanned: DataFrame, stats: DataFrame | None,
                       now: dt.datetime) -> DataFrame:
    """One operation per change of the batch: accepted adds and removals.

    An add embeds the new manifest entry with its ingest statistics, and one
    whose dataset has none is left out, as its download failed. Without
    ``stats``, when another job downloads the datasets, all are kept and have no
    counts yet. A removal carries the id, key and reason (``Unknown`` when none
    was given).
    """
    adds = admission.valid_adds(admission.normalize_adds(scanned))
    removes = admission.validate_removes(scanned).select("seq", "hf_id", "reason")
    ts = F.lit(now).cast("timestamp")
    added = (results.filter((F.col("action") == "add")
                            & F.col("status").isin("ingest", "skipped"))
             .select("seq", "status")
             .join(adds, "seq"))
    is_skip = F.col("status") == "skipped"
    if stats is None:
        added = added.withColumns({c: F.lit(None).cast("bigint")
                                   for c in ("audio_files", "audio_bytes")})
    else:
        added = (added.join(stats.select("storage_name", "audio_files", "audio_bytes"),
                            "storage_name", "left")
                 .filter(is_skip | F.col("audio_files").isNotNull()))
    entry = F.struct(
        F.col("hf_id"), F.col("description"), F.col("revision"), F.col("subset"), F.col("split"),
        F.col("download_mode"), F.col("storage_name"), ts.alias("added_at"),
        F.when(~is_skip, F.col("audio_files")).alias("file_count"),
        F.when(~is_skip, F.col("audio_bytes")).alias("size_bytes"),
        F.lit(None).cast("double").alias("download_time_seconds"),
        is_skip.alias("skipped"),
        F.when(is_skip, F.lit("already stored")).alias("reason"))
    add_ops = added.select("seq", F.lit("add").alias("action"), ts.alias("recorded_at"),
                           F.lit(None).cast("string").alias("hf_id"),
                           F.lit(None).cast("string").alias("storage_name"),
                           F.lit(None).cast("string").alias("reason"), entry.alias("dataset"))
    remove_ops = (results.filter((F.col("action") == "remove") & (F.col("status") == "removed"))
                  .select("seq", "storage_name").join(removes, "seq")
                  .select("seq", F.lit("remove").alias("action"), ts.alias("recorded_at"),
                          "hf_id", "storage_name",
                          F.coalesce(F.col("reason"), F.lit("Unknown")).alias("reason"),
                          F.lit(None).cast(add_ops.schema["dataset"].dataType).alias("dataset")))
    return add_ops.unionByName(remove_ops)


def manifest_version(final: DataFrame, manifest_entries: DataFrame, operations: DataFrame) -> DataFrame:
    """The active list after a batch, in the columns of ``manifest_entries``.

    Entries that the batch left alone keep their values; new ones come from
    the batch's operations. ``seq`` gives the order and may have gaps.
    """
    kept = (final.filter("origin = 0").select("position", F.col("origin_seq").alias("seq"))
            .join(manifest_entries, "seq").select(F.col("position").alias("seq"), *MANIFEST_FIELDS))
    added = (final.filter("origin = 1").select("position", F.col("origin_seq").alias("seq"))
             .join(operations.filter("action = 'add'"), "seq")
             .select(F.col("position").alias("seq"), *[
                 F.col(f"dataset.{c}").cast(manifest_entries.schema[c].dataType).alias(c)
                 for c in MANIFEST_FIELDS]))
    return kept.unionByName(added)


def append_history(operations: DataFrame, history_path: str) -> int:
    """Append operations whose ``seq`` the history does not hold yet; returns how many.

    A new history is created even with nothing to append, so it always reads back.
    """
    spark = operations.sparkSession
    present = path_exists(spark, history_path)
    fresh = operations
    if present:
        existing = spark.read.schema(operations.schema).parquet(history_path).select("seq")
        fresh = operations.join(existing, "seq", "left_anti")
    fresh = materialize(fresh)
    n = fresh.count()
    if n or not present:
        fresh.sort("seq").write.mode("append").parquet(history_path)
    return n


DOWNLOAD_SCHEMA = ("storage_name string, audio_files bigint, audio_bytes bigint, "
                   "data_path string, batch bigint")


def download_accepted(results: DataFrame, tables: dict[str, DataFrame], out: str,
                      batch: int | None, codec: str = "auto") -> DataFrame:
    """Ingest the accepted datasets that this batch has not finished yet.

    Returns the finished ones with their statistics and the folder of their
    files. Accepted datasets that are not among them have no source clips.
    """
    spark = results.sparkSession
    log = f"{out}/downloads"

    def finished() -> DataFrame:
        if not path_exists(spark, log):
            return spark.createDataFrame([], DOWNLOAD_SCHEMA)
        return (spark.read.schema(DOWNLOAD_SCHEMA).parquet(log)
                .filter(F.col("batch") == F.lit(batch)).dropDuplicates(["storage_name"]))

    accepted = results.filter((F.col("action") == "add") & (F.col("status") == "ingest"))
    pending = broadcast_small(accepted.select("storage_name").distinct()
                              .join(finished(), "storage_name", "left_anti"))
    clips = tables["clips"].join(pending, "storage_name", "left_semi")
    if not clips.select("storage_name").isEmpty():
        paths = ingest.write_ingest(spark, clips, tables["source_audio"], f"{out}/data", codec=codec,
                                    resume=True)
        (ingest.read_sink(spark, paths, "stats")
         .select("storage_name", "audio_files", "audio_bytes",
                 F.lit(paths["audio"]).alias("data_path"), F.lit(batch).cast("bigint").alias("batch"))
         .write.mode("append").parquet(log))
    return finished()


def entries_after(manifest_entries: DataFrame, adds: DataFrame | None = None,
                  removes: DataFrame | None = None) -> DataFrame:
    """The active list after decisions that were all taken at batch start.

    Added entries follow the old ones; of several for one storage key, the last
    stays. The columns are those that :func:`manifest_version` reads.
    """
    kept = manifest_entries.select("seq", "storage_name")
    if removes is not None:
        gone = removes.filter(F.col("status") == "removed").select(F.col("entry_seq").alias("seq"))
        kept = kept.join(gone, "seq", "left_anti")
    old = F.lit(0).alias("origin"), F.col("seq").alias("origin_seq")
    if adds is None:
        return kept.select(F.col("seq").alias("position"), *old)
    added = (adds.filter(F.col("status").isin("ingest", "skipped"))
             .groupBy("storage_name").agg(F.max("seq").alias("seq")))
    last = F.coalesce(manifest_entries.agg(F.max("seq")).scalar(), F.lit(-1))
    return (kept.join(added, "storage_name", "left_anti")
            .select(F.col("seq").alias("position"), *old)
            .unionByName(added.select((last + 1 + F.col("seq")).alias("position"),
                                      F.lit(1).alias("origin"), F.col("seq").alias("origin_seq"))))


def commit(results: DataFrame, final: DataFrame, scanned: DataFrame, manifest_entries: DataFrame,
           out: str, now: dt.datetime, batch: int | None, stats: DataFrame | None = None) -> str:
    """Append the history and write the manifest version of a batch; returns the version's path."""
    operations = materialize(history_operations(results, scanned, stats, now))
    append_history(operations, f"{out}/history")
    version = f"{out}/manifest/batch={batch}"
    if not path_exists(results.sparkSession, version):
        write_whole(manifest_version(final, manifest_entries, operations)
                    .withColumn("last_updated", F.lit(now).cast("timestamp")), version)
    return version


def _with_failures(adds: DataFrame, stats: DataFrame) -> DataFrame:
    done = stats.select("storage_name", F.lit(False).alias("ingest_failed"))
    return (adds.join(done, "storage_name", "left")
            .withColumn("ingest_failed", F.coalesce("ingest_failed", F.lit(True))))


def last_seq(requests_table: DataFrame) -> int | None:
    """The number of a batch: the ``seq`` of its last request."""
    return requests_table.agg(F.max("seq")).first()[0]


def run_batch(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
              now: dt.datetime, codec: str = "auto") -> DataFrame:
    """Apply a batch of request files to the catalog and storage; returns one row per request.

    ``tables`` holds ``request_files``, ``source_datasets``, ``manifest_entries``,
    ``stored_files``, ``clips`` and ``source_audio``. Output folders under
    ``out_dir``: ``data`` (ingested files), ``downloads``, ``history``,
    ``manifest/batch=<seq>`` and ``audit``.
    """
    out = out_dir.rstrip("/")
    scanned = materialize(requests.scan_requests(tables["request_files"]))
    results, final = sync.apply_requests(scanned, tables["source_datasets"],
                                         tables["manifest_entries"], tables["stored_files"])
    results = materialize(results)
    batch = last_seq(results)
    stats = download_accepted(results, tables, out, batch, codec)
    commit(results, final, scanned, tables["manifest_entries"], out, now, batch, stats)

    hf_ids = scanned.select("seq", F.col("hf_id").alias("request_hf_id"))
    adds = _with_failures(results.filter(F.col("action") == "add").join(hf_ids, "seq"), stats)
    removes = (results.filter(F.col("action") == "remove").join(hf_ids, "seq")
               .withColumnRenamed("request_hf_id", "hf_id"))
    sync.append_audit(sync.audit_events(adds, removes), f"{out}/audit")
    return results


def run_adds(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, now: dt.datetime,
             quota_bytes: int, codec: str = "auto") -> DataFrame:
    """Carry out the add requests, each judged at batch start; returns their decisions.

    ``tables`` are those of :func:`run_batch` and ``source_files``; the output
    folders are the same. Call it with another ``out_dir`` than a run of
    :func:`run_removes` over the same requests.
    """
    out = out_dir.rstrip("/")
    scanned = materialize(requests.scan_requests(tables["request_files"]))
    entries = tables["manifest_entries"]
    decisions = materialize(sync.add_decisions(
        scanned, tables["source_datasets"], tables["source_files"], entries,
        tables["stored_files"], quota_bytes).withColumn("action", F.lit("add")))
    batch = last_seq(scanned)
    stats = download_accepted(decisions, tables, out, batch, codec)
    commit(decisions, entries_after(entries, adds=decisions), scanned, entries, out, now, batch, stats)
    none = spark.createDataFrame([], "seq bigint, hf_id string, status string")
    sync.append_audit(sync.audit_events(_with_failures(decisions, stats), none), f"{out}/audit")
    return decisions


def run_removes(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                now: dt.datetime) -> DataFrame:
    """Carry out the remove requests, each judged at batch start; returns their decisions.

    Reads ``request_files``, ``manifest_entries`` and ``stored_files``. The
    audit log has each removal before the manifest drops it. The stored files
    stay until the storage operator deletes what the purge list names.
    """
    out = out_dir.rstrip("/")
    scanned = materialize(requests.scan_requests(tables["request_files"]))
    entries = tables["manifest_entries"]
    decisions = materialize(sync.remove_decisions(scanned, entries, tables["stored_files"])
                            .withColumn("action", F.lit("remove")))
    none = spark.createDataFrame([], "seq bigint, request_hf_id string, status string")
    sync.append_audit(sync.audit_events(none, decisions), f"{out}/audit")
    commit(decisions, entries_after(entries, removes=decisions), scanned, entries, out, now,
           last_seq(scanned))
    return decisions
