"""Batch synchronisation: decide add and remove requests and update the manifest.

``sync_adds`` and ``sync_removes`` judge every request against the tables as
they stand at batch start: a chain of joins against small catalog tables.
``apply_requests`` applies them in commit order instead, each request seeing
the effects of earlier ones. Requests interact only through shared dataset
ids and storage keys, so they are split into connected components of that
relation (an iterative label propagation over a small graph), and each
component is folded in ``seq`` order inside sorted partitions; unrelated
datasets fold in parallel and no component needs more memory than its
active entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.functions.columns import download_mode, to_gib
from audiolake.operators import admission
from audiolake.operators.indexing import dense_index
from audiolake.session import materialize, path_exists
from audiolake.sources.storage import directory_prefixes

ADD_STATUSES = ("invalid", "unknown", "duplicate", "skipped", "ingest")


def add_decisions(scanned: DataFrame, source_datasets: DataFrame, source_files: DataFrame,
                  manifest_entries: DataFrame, stored_files: DataFrame,
                  quota_bytes: int) -> DataFrame:
    """One row per add request with its status and warnings, judged at batch start.

    The status is the first of ``invalid``, ``unknown``, ``duplicate``,
    ``skipped`` (data already stored) and ``ingest``. Subset and quota findings
    are warnings on ``ingest`` rows and never change the status.
    """
    normalized = admission.normalize_adds(scanned)
    raw = scanned.filter(F.col("action") == "add").select("seq", F.col("hf_id").alias("raw_hf_id"))
    adds = admission.valid_adds(normalized)
    known = source_datasets.select("hf_id").distinct().withColumn("_known", F.lit(True))
    active = admission.active_names(manifest_entries).withColumn("_dup", F.lit(True))
    stored = admission.stored_names(stored_files).withColumn("_stored", F.lit(True))
    subsets = admission.check_subsets(adds, source_datasets).select("seq", "subset_missing")
    quota = admission.check_quota(adds, source_files, stored_files, quota_bytes).select(
        "seq", "over_quota")
    judged = (adds.join(known, "hf_id", "left")
              .join(active, "storage_name", "left")
              .join(stored, "storage_name", "left")
              .join(subsets, "seq", "left")
              .join(quota, "seq", "left"))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(F.col("_dup").isNotNull(), F.lit("duplicate"))
              .when(F.col("_stored").isNotNull(), F.lit("skipped"))
              .otherwise(F.lit("ingest")))
    is_ingest = status == "ingest"
    valid = judged.select(
        "seq", "storage_name", status.alias("status"),
        (is_ingest & F.coalesce(F.col("subset_missing"), F.lit(False))).alias("subset_warning"),
        (is_ingest & F.coalesce(F.col("over_quota"), F.lit(False))).alias("quota_warning"),
        "hf_id", "revision", "subset", "split", "download_mode")
    return (normalized.select("seq", "error").join(raw, "seq").join(valid, "seq", "left")
            .select("seq", F.col("raw_hf_id").alias("request_hf_id"),
                    F.col("hf_id").alias("hf_id"), "storage_name",
                    F.coalesce(F.col("status"), F.lit("invalid")).alias("status"),
                    F.coalesce(F.col("subset_warning"), F.lit(False)).alias("subset_warning"),
                    F.coalesce(F.col("quota_warning"), F.lit(False)).alias("quota_warning"),
                    "revision", "subset", "split", "download_mode", "error"))


def sync_adds(decisions: DataFrame) -> DataFrame:
    return decisions.select("seq", F.col("request_hf_id").alias("hf_id"), "storage_name",
                            "status", "subset_warning", "quota_warning")


def prefix_bytes(stored_files: DataFrame, names: DataFrame) -> DataFrame:
    """Bytes of every stored entry under ``<storage_name>/`` for each name in ``names``."""
    under = (stored_files
             .select(F.explode(directory_prefixes(F.col("path"))).alias("storage_name"),
                     "path", "length")
             .join(names.select("storage_name").distinct(), "storage_name", "left_semi"))
    return under.groupBy("storage_name").agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("space_freed_bytes"))


def remove_decisions(scanned: DataFrame, manifest_entries: DataFrame,
                     stored_files: DataFrame) -> DataFrame:
    """One row per remove request: ``invalid``, ``not_found`` (a no-op) or ``removed``."""
    removes = admission.validate_removes(scanned)
    first = admission.first_entry_by_id(manifest_entries)
    resolved = removes.join(first, "hf_id", "left")
    status = (F.when(F.col("error").isNotNull(), F.lit("invalid"))
              .when(F.col("entry_seq").isNull(), F.lit("not_found"))
              .otherwise(F.lit("removed")))
    judged = resolved.select(
        "seq", "hf_id", "reason", "error", status.alias("status"),
        F.when(status == "removed", F.col("storage_name")).alias("storage_name"),
        F.when(status == "removed", F.col("entry_seq")).alias("entry_seq"))
    freed = prefix_bytes(stored_files, judged.filter(F.col("status") == "removed"))
    out = judged.join(freed, "storage_name", "left")
    freed_bytes = F.when(F.col("status") == "removed",
                         F.coalesce(F.col("space_freed_bytes"), F.lit(0))).otherwise(F.lit(0))
    return out.select("seq", "hf_id", "storage_name", "status", "reason", "error", "entry_seq",
                      freed_bytes.cast("bigint").alias("space_freed_bytes"),
                      to_gib(freed_bytes).alias("space_freed_gb"))


def sync_removes(decisions: DataFrame) -> DataFrame:
    return decisions.select("seq", "hf_id", "storage_name", "status", "space_freed_bytes",
                            "space_freed_gb")


def purge_list(stored_files: DataFrame, removed: DataFrame) -> DataFrame:
    """Every stored entry, file or folder, inside the directories of removed datasets."""
    names = removed.select("storage_name").distinct()
    return (stored_files
            .select(F.explode(directory_prefixes(F.col("path"))).alias("storage_name"),
                    "path", "length", "entry_kind")
            .join(names, "storage_name", "left_semi")
            .dropDuplicates(["path"])
            .select("path", "storage_name", "length", "entry_kind"))


def audit_events(adds: DataFrame, removes: DataFrame) -> DataFrame:
    """The audit events of each request result, numbered per request from 0."""
    add_events = (
        F.when(F.col("status") == "invalid", F.array(F.lit("validation_error")))
        .when(F.col("status").isin("unknown", "duplicate"),
              F.array(F.lit("download_started"), F.lit("validation_error")))
        .when(F.col("status") == "ingest",
              F.array(F.lit("download_started"),
                      F.when(F.col("ingest_failed"), F.lit("download_failed"))
                      .otherwise(F.lit("download_completed"))))
        .otherwise(F.array(F.lit("download_started"))))
    remove_events = (
        F.when(F.col("status") == "removed",
               F.array(F.lit("dataset_removed"), F.lit("storage_changed")))
        .when(F.col("status") == "invalid", F.array(F.lit("validation_error")))
        .otherwise(F.array(F.lit("dataset_removed"))))
    if "ingest_failed" not in adds.columns:
        adds = adds.withColumn("ingest_failed", F.lit(False))
    a = adds.select("seq", F.col("request_hf_id").alias("dataset"), add_events.alias("_e"))
    r = removes.select("seq", F.col("hf_id").alias("dataset"), remove_events.alias("_e"))
    return (a.unionByName(r)
            .select("seq", "dataset", F.posexplode("_e").alias("ordinal", "event_type"))
            .select("seq", F.col("ordinal").cast("int"), "event_type", "dataset"))


def append_audit(events: DataFrame, log_path: str, existing: DataFrame | None = None) -> int:
    """Append events whose ``(seq, ordinal)`` is not yet in the log; returns how many.

    The log is only appended to, so a replayed batch adds nothing twice. A new
    log is created even with nothing to append, so it always reads back.
    """
    spark = events.sparkSession
    present = path_exists(spark, log_path)
    if existing is None and present:
        existing = spark.read.schema(events.schema).parquet(log_path)
    fresh = events if existing is None else events.join(
        existing.select("seq", "ordinal"), ["seq", "ordinal"], "left_anti")
    fresh = materialize(fresh)
    n = fresh.count()
    if n or not present:
        fresh.write.mode("append").parquet(log_path)
    return n


def merge_pull_requests(results: DataFrame, request_files: DataFrame) -> DataFrame:
    """Whether each pull request can be merged: none of its requests failed.

    ``results`` are those of :func:`apply_requests`. Invalid, unknown and
    duplicate requests fail; skipped adds and removals of absent data do not.
    """
    failed = F.col("status").isin("invalid", "unknown", "duplicate")
    return (results.join(request_files.select("seq", "pr_number"), "seq").groupBy("pr_number")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"),
                 F.min(F.when(failed, F.col("seq"))).alias("first_failed_seq"))
            .withColumn("merge", F.col("failed") == 0))


# Applying requests in order ---------------------------------------------------

def _components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)`` string edges.

    Each vertex ends with the smallest vertex id of its component. Every round
    moves labels one hop and is checkpointed; rounds stop when nothing changes.
    """
    both = materialize(edges.select("a", "b")
                       .unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    labels = materialize(both.select(F.col("a").alias("v")).distinct()
                         .withColumn("label", F.col("v")))
    while True:
        proposed = (both.join(labels.withColumnRenamed("v", "b"), "b")
                    .groupBy(F.col("a").alias("v")).agg(F.min("label").alias("_p")))
        new_label = F.least("label", F.coalesce("_p", "label"))
        labels = materialize(labels.join(proposed, "v", "left")
                             .select("v", new_label.alias("label"),
                                     (new_label != F.col("label")).alias("_changed")))
        if labels.filter("_changed").limit(1).count() == 0:
            return labels.drop("_changed")
        labels = labels.drop("_changed")


FOLD_SCHEMA = ("record string, seq bigint, action string, storage_name string, status string, "
               "origin int, origin_seq bigint, hf_id string, revision string, subset string, "
               "split string, download_mode string, skipped boolean")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record", "seq", "action", "storage_name", "status", "origin", "origin_seq",
             "hf_id", "revision", "subset", "split", "download_mode", "skipped"]
    comp, entries, stored = None, [], set()
    out = {n: [] for n in names}

    def emit(**row):
        for n in names:
            out[n].append(row.get(n))

    def flush():
        for e in entries:
            emit(record="entry", **e)

    for batch in batches:
        for r in batch.to_pylist():
            if r["component"] != comp:
                flush()
                comp, entries, stored = r["component"], [], set()
            kind = r["kind"]
            if kind == "stored":
                stored.add(r["storage_name"])
            elif kind == "entry":
                entries.append({k: r[k] for k in ("storage_name", "hf_id", "revision", "subset",
                                                  "split", "download_mode", "skipped")}
                               | {"origin": 0, "origin_seq": r["seq"]})
            elif r["action"] == "add":
                name = r["storage_name"]
                if any(e["storage_name"] == name for e in entries):
                    status = "duplicate"
                else:
                    status = "skipped" if name in stored else "ingest"
                    entries.append({"storage_name": name, "hf_id": r["hf_id"],
                                    "revision": r["revision"], "subset": r["subset"],
                                    "split": r["split"], "download_mode": r["download_mode"],
                                    "skipped": status == "skipped", "origin": 1,
                                    "origin_seq": r["seq"]})
                    stored.add(name)
                emit(record="result", seq=r["seq"], action="add", storage_name=name,
                     status=status)
            else:
                match = [e for e in entries if e["hf_id"] == r["hf_id"]]
                if not match:
                    emit(record="result", seq=r["seq"], action="remove", status="not_found")
                else:
                    first = min(match, key=lambda e: (e["origin"], e["origin_seq"]))
                    entries.remove(first)
                    stored.discard(first["storage_name"])
                    emit(record="result", seq=r["seq"], action="remove",
                         storage_name=first["storage_name"], status="removed")
        if len(out["record"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(out, schema=_FOLD_ARROW)
            out = {n: [] for n in names}
    flush()
    yield pa.RecordBatch.from_pydict(out, schema=_FOLD_ARROW)


_FOLD_ARROW = pa.schema([
    ("record", pa.string()), ("seq", pa.int64()), ("action", pa.string()),
    ("storage_name", pa.string()), ("status", pa.string()), ("origin", pa.int32()),
    ("origin_seq", pa.int64()), ("hf_id", pa.string()), ("revision", pa.string()),
    ("subset", pa.string()), ("split", pa.string()), ("download_mode", pa.string()),
    ("skipped", pa.bool_())])


def apply_requests(scanned: DataFrame, source_datasets: DataFrame, manifest_entries: DataFrame,
                   stored_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply routed requests in ``seq`` order; returns ``(results, final_entries)``.

    ``results`` has one row per request; ``final_entries`` is the active list
    after the batch with its 0-based ``position``; ``origin`` is 0 for an entry that was there
    before and 1 for one that a request added, ``origin_seq`` its ``seq`` there. Invalid and unknown adds and
    invalid removes depend on nothing that changes, so they are decided
    outside the fold; so is a remove whose id no entry or add ever carries.
    """
    adds = admission.normalize_adds(scanned)
    valid = admission.valid_adds(adds)
    known = source_datasets.select("hf_id").distinct().withColumn("_known", F.lit(True))
    adds_judged = (adds.select("seq", "error")
                   .join(valid.drop("error").join(known, "hf_id", "left"), "seq", "left"))
    static_add = (F.when(F.col("error").isNotNull(), F.lit("invalid"))
                  .when(F.col("_known").isNull(), F.lit("unknown")))
    adds_judged = adds_judged.withColumn("_static", static_add)
    removes = admission.validate_removes(scanned)

    entries = manifest_entries.select(
        "seq", "storage_name", "hf_id", "revision", "subset", "split", "download_mode", "skipped")
    live_adds = adds_judged.filter(F.col("_static").isNull())
    edges = (entries.select(F.concat(F.lit("h:"), "hf_id").alias("a"),
                            F.concat(F.lit("s:"), "storage_name").alias("b"))
             .unionByName(live_adds.select(F.concat(F.lit("h:"), "hf_id").alias("a"),
                                           F.concat(F.lit("s:"), "storage_name").alias("b"))))
    comps = _components(edges)
    by_name = comps.filter(F.col("v").startswith("s:")).select(
        F.expr("substring(v, 3)").alias("storage_name"), F.col("label").alias("component"))
    by_id = comps.filter(F.col("v").startswith("h:")).select(
        F.expr("substring(v, 3)").alias("hf_id"), F.col("label").alias("component"))

    cols = ["component", "kind", "o1", "seq", "action", "storage_name", "hf_id", "revision",
            "subset", "split", "download_mode", "skipped"]

    def shape(df, kind, o1, action=None):
        df = df.withColumn("kind", F.lit(kind)).withColumn("o1", F.lit(o1))
        df = df.withColumn("action", F.lit(action).cast("string"))
        for c in cols:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("boolean" if c == "skipped" else
                                                       "bigint" if c == "seq" else "string"))
        return df.select(*cols)

    stored_rows = admission.stored_names(stored_files).join(by_name, "storage_name")
    fold_in = (shape(stored_rows, "stored", -1)
               .unionByName(shape(entries.join(by_name, "storage_name"), "entry", 0))
               .unionByName(shape(live_adds.join(by_name, "storage_name")
                                  .select("component", "seq", "storage_name", "hf_id", "revision",
                                          "subset", "split", "download_mode"), "request", 1, "add"))
               .unionByName(shape(removes.filter(F.col("error").isNull())
                                  .join(by_id, "hf_id").select("component", "seq", "hf_id"),
                                  "request", 1, "remove")))
    folded = materialize(
        fold_in.repartition("component")
        .sortWithinPartitions("component", "o1", "seq")
        .mapInArrow(_fold, FOLD_SCHEMA))

    fold_results = folded.filter(F.col("record") == "result").select(
        "seq", "action", "storage_name", "status")
    static_adds = adds_judged.filter(F.col("_static").isNotNull()).select(
        "seq", F.lit("add").alias("action"), "storage_name", F.col("_static").alias("status"))
    static_removes = (removes.join(fold_results.select("seq"), "seq", "left_anti")
                      .select("seq", F.lit("remove").alias("action"),
                              F.lit(None).cast("string").alias("storage_name"),
                              F.when(F.col("error").isNotNull(), F.lit("invalid"))
                              .otherwise(F.lit("not_found")).alias("status")))
    results = fold_results.unionByName(static_adds).unionByName(static_removes)

    final = folded.filter(F.col("record") == "entry")
    positions = dense_index(final.select("origin", "origin_seq"), None, ["origin", "origin_seq"],
                            out="position")
    final_entries = final.join(positions, ["origin", "origin_seq"]).select(
        "position", "hf_id", "revision", "subset", "split",
        F.coalesce(F.col("download_mode"), download_mode(F.col("subset"))).alias("download_mode"),
        "storage_name", "skipped", "origin", "origin_seq")
    return results, final_entries
