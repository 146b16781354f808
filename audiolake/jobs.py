"""Named jobs over a folder of service tables.

Each job takes a session and the folder holding ``<table>.parquet`` files,
reads what it needs and returns the result as a lazy DataFrame. They are the
entry points a scheduler or notebook calls; the operators they compose live
in :mod:`audiolake.operators`, :mod:`audiolake.plans` and
:mod:`audiolake.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiolake.functions import columns
from audiolake.operators import (admission, audio, audit_reports, catalog, clip_reports,
                                 indexing, manifest, metadata, progress, usage)
from audiolake.plans import batch, export, ingest, refresh, sync
from audiolake.session import materialize, scratch_path
from audiolake.sources import audit_log, requests, storage
from audiolake.sources.tables import read_table

# Extra bytes allowed above current usage in the quota checks of these jobs.
QUOTA_HEADROOM_BYTES = 700 * (1 << 20)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Storage accounting -------------------------------------------------------

def scan_files(spark: SparkSession, root: str) -> DataFrame:
    return storage.scan_files(_t(spark, root, "stored_files")).drop("modified_at")


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.storage_usage(_t(spark, root, "stored_files"))


def largest_datasets(spark: SparkSession, root: str) -> DataFrame:
    return usage.largest_datasets(_t(spark, root, "stored_files"))


def storage_by_month(spark: SparkSession, root: str) -> DataFrame:
    return usage.storage_by_month(_t(spark, root, "stored_files"))


def manifest_storage_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return usage.manifest_storage_reconcile(_t(spark, root, "manifest_entries"),
                                            _t(spark, root, "stored_files"))


def orphan_storage_bytes(spark: SparkSession, root: str) -> DataFrame:
    return usage.orphan_storage_bytes(_t(spark, root, "manifest_entries"),
                                      _t(spark, root, "stored_files"))


def manifest_size_drift(spark: SparkSession, root: str) -> DataFrame:
    return usage.manifest_size_drift(_t(spark, root, "manifest_entries"),
                                     _t(spark, root, "stored_files"))


def stored_row_gaps(spark: SparkSession, root: str) -> DataFrame:
    return usage.stored_row_gaps(_t(spark, root, "stored_files"))


# Catalog ------------------------------------------------------------------

def source_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.source_summary(_t(spark, root, "source_datasets"),
                                  _t(spark, root, "source_files"))


def subset_names(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_subsets(_t(spark, root, "source_datasets"))


def catalog_status(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_status(_t(spark, root, "manifest_entries"))


# Requests -----------------------------------------------------------------

def route_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.route_requests(_t(spark, root, "request_files"))


def scan_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.scan_requests(_t(spark, root, "request_files"))


def requester_activity(spark: SparkSession, root: str) -> DataFrame:
    return requests.requester_activity(_t(spark, root, "request_files"))


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return admission.normalize_adds(requests.scan_requests(_t(spark, root, "request_files")))


def _valid_adds(spark: SparkSession, root: str) -> DataFrame:
    return admission.valid_adds(_normalized(spark, root))


def _removes(spark: SparkSession, root: str) -> DataFrame:
    return admission.validate_removes(requests.scan_requests(_t(spark, root, "request_files")))


def normalize_adds(spark: SparkSession, root: str) -> DataFrame:
    return _normalized(spark, root)


def validate_removes(spark: SparkSession, root: str) -> DataFrame:
    return _removes(spark, root)


def request_storage_names(spark: SparkSession, root: str) -> DataFrame:
    return admission.request_storage_names(_normalized(spark, root))


def unknown_datasets(spark: SparkSession, root: str) -> DataFrame:
    return admission.unknown_datasets(_valid_adds(spark, root), _t(spark, root, "source_datasets"))


def check_subsets(spark: SparkSession, root: str) -> DataFrame:
    return admission.check_subsets(_valid_adds(spark, root), _t(spark, root, "source_datasets"))


def duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    return admission.duplicate_requests(_valid_adds(spark, root),
                                        _t(spark, root, "manifest_entries"))


def already_stored(spark: SparkSession, root: str) -> DataFrame:
    return admission.already_stored(_valid_adds(spark, root), _t(spark, root, "stored_files"))


def quota_from_usage(spark: SparkSession, root: str,
                     headroom: int = QUOTA_HEADROOM_BYTES) -> int:
    """A quota of current usage plus ``headroom`` bytes (one aggregate)."""
    row = usage.total_usage_bytes(_t(spark, root, "stored_files")).first()
    return int(row["usage_bytes"]) + headroom


def check_quota(spark: SparkSession, root: str, quota_bytes: int | None = None) -> DataFrame:
    quota = quota_from_usage(spark, root) if quota_bytes is None else quota_bytes
    return admission.check_quota(_valid_adds(spark, root), _t(spark, root, "source_files"),
                                 _t(spark, root, "stored_files"), quota)


def resolve_removals(spark: SparkSession, root: str) -> DataFrame:
    return admission.resolve_removals(_removes(spark, root), _t(spark, root, "manifest_entries"))


def scan_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The clips behind every valid add request."""
    return admission.requested_rows(_normalized(spark, root), _t(spark, root, "clips"))


# Clips and audio --------------------------------------------------------------

def _clips(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "clips")


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    return indexing.index_rows(_clips(spark, root))


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    return audio.indexed_clips(_clips(spark, root))


def classify_audio(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.naming_inputs(clips, indexing.index_rows(clips)).select("storage_name", "row_idx", "kind")


def path_stem(spark: SparkSession, root: str) -> DataFrame:
    return (_clips(spark, root).select(F.col("audio_filename").alias("value")).distinct()
            .withColumn("stem", columns.path_stem(F.col("value"))))


def _names(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.name_audio(audio.naming_inputs(clips, indexing.index_rows(clips)))


def name_audio(spark: SparkSession, root: str) -> DataFrame:
    return _names(spark, root).select("storage_name", "row_idx", "stem", "file_path")


def filename_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audio.filename_collisions(_names(spark, root))


def resolve_audio_paths(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    inputs = audio.naming_inputs(clips, indexing.index_rows(clips))
    return audio.resolve_audio_paths(inputs, _t(spark, root, "source_audio"))


def decode_audio(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.decode_audio(audio.audio_files(clips, _t(spark, root, "source_audio")),
                              indexing.index_rows(clips))


def downmix_mono(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.downmix_mono(clips, indexing.index_rows(clips))


def quantize_pcm16(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.quantize_pcm16(clips, indexing.index_rows(clips))


def pack_wav(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return audio.pack_wav(clips, indexing.index_rows(clips))


def sanitize_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.sanitize_metadata(_indexed(spark, root))


def _ingest_sinks(spark: SparkSession, root: str, codec: str = "auto") -> dict[str, str]:
    """Run the ingest into a fresh folder under the checkpoint root; returns its sink paths."""
    out = scratch_path(spark, "ingest")
    return ingest.write_ingest(spark, _clips(spark, root), _t(spark, root, "source_audio"),
                               out, codec=codec)


def _ingested(spark: SparkSession, root: str, codec: str = "auto") -> DataFrame:
    """The stored audio table of a fresh ingest."""
    return ingest.read_sink(spark, _ingest_sinks(spark, root, codec), "audio")


def ingest_dataset(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root).select(*ingest.RESULT_COLUMNS)


def read_stored_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record with its audio file, read back from the files of a fresh ingest."""
    record = ("audio string, audio_filename string, text string, speaker_id string, locale string, "
              "recorded_at timestamp_ntz, extra struct<snr_db:double,device:string,tags:array<string>>, "
              "meta_blob string")
    stored = ingest.read_stored(spark, _ingest_sinks(spark, root), record)
    return stored.select("storage_name", "row_idx", "audio", "audio_bytes", "audio_filename", "text",
                         "speaker_id", "locale", "recorded_at", "extra.snr_db", "extra.device",
                         "extra.tags", F.col("meta_blob").alias("meta_text"))


def transcode_audio(spark: SparkSession, root: str) -> DataFrame:
    return (_ingested(spark, root).filter(F.col("status") == "converted")
            .select("storage_name", "row_idx", "codec", "sample_rate", "sample_count",
                    "size_bytes",
                    "audio_path"))


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    return ingest.read_sink(spark, _ingest_sinks(spark, root), "stats")


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each clip's ingest status and path, for questions that need no audio."""
    return ingest.ingest_outcomes(_clips(spark, root), _t(spark, root, "source_audio"))


def empty_extractions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.empty_extractions(ingest.ingest_stats(_outcomes(spark, root)))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine_rows(_outcomes(spark, root))


def externalize_audio(spark: SparkSession, root: str) -> DataFrame:
    return ingest.externalize_audio(_outcomes(spark, root))


def progress_checkpoints(spark: SparkSession, root: str, interval: int = 100) -> DataFrame:
    return ingest.progress_checkpoints(_outcomes(spark, root), interval)


# Progress events ---------------------------------------------------------------

# Notice interval of the throttle jobs, in rows.
NOTICE_INTERVAL = 1_000


def _events(spark: SparkSession, root: str) -> DataFrame:
    return progress.distinct_events(_t(spark, root, "progress_events"))


def progress_eta(spark: SparkSession, root: str) -> DataFrame:
    return progress.progress_eta(_events(spark, root))


def upsert_progress_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the events into the run records stored under ``out_dir``; returns the records."""
    return progress.store_progress_records(
        _events(spark, root), out_dir or scratch_path(spark, "progress-records")).drop("event_id")


def latest_progress(spark: SparkSession, root: str) -> DataFrame:
    return progress.latest_progress(_events(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return progress.run_summary(_events(spark, root))


def ingest_outcomes_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Progress of every run against what an ingest of the clips would store."""
    stats = ingest.ingest_stats(_outcomes(spark, root))
    return progress.run_outcomes(_events(spark, root), stats)


def stalled_runs(spark: SparkSession, root: str) -> DataFrame:
    return progress.stalled_runs(_events(spark, root))


def event_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return progress.event_lag_quantiles(_events(spark, root))


def throttle_by_count(spark: SparkSession, root: str) -> DataFrame:
    return progress.throttle_by_count(_events(spark, root), NOTICE_INTERVAL)


def throttle_by_milestone(spark: SparkSession, root: str) -> DataFrame:
    return progress.throttle_by_milestone(_events(spark, root), NOTICE_INTERVAL)


# Audit log -----------------------------------------------------------------------

def _audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_log.read_audit_log(_t(spark, root, "audit_lines"))


def read_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return audit_log.read_audit_log(_t(spark, root, "audit_lines"), extra_strings=False)


def audit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return audit_log.audit_quarantine(_t(spark, root, "audit_lines"))


def audit_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit_reports.audit_daily_counts(_audit(spark, root))


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return audit_reports.failure_breakdown(_audit(spark, root))


def dataset_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return audit_reports.dataset_lifecycle(_audit(spark, root))


def storage_change_timeline(spark: SparkSession, root: str) -> DataFrame:
    return audit_reports.storage_change_timeline(_audit(spark, root))


def retry_queue(spark: SparkSession, root: str, max_retries: int = 1) -> DataFrame:
    return audit_reports.retry_queue(_audit(spark, root), max_retries)


def request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    committed = _t(spark, root, "request_files").select("seq", "committed_at")
    adds = _normalized(spark, root).filter(F.col("error").isNull()).join(committed, "seq")
    return audit_reports.request_turnaround(adds, _audit(spark, root))


# Clip reports ------------------------------------------------------------------

def check_audio_column(spark: SparkSession, root: str, audio_column: str = "audio") -> DataFrame:
    clips = _clips(spark, root)
    audio.check_audio_column(clips, audio_column)
    return clip_reports.check_audio_rows(clips.withColumnRenamed(audio_column, "audio"))


def capped_count(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.capped_count(_clips(spark, root))


def clip_durations(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.clip_durations(_clips(spark, root))


def duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.duration_quantiles(_clips(spark, root))


def audio_kind_mix(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.audio_kind_mix(_clips(spark, root))


def duplicate_audio(spark: SparkSession, root: str) -> DataFrame:
    clips = _clips(spark, root)
    return clip_reports.duplicate_audio(clips, indexing.index_rows(clips))


def speaker_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.speaker_counts_approx(_clips(spark, root))


def metadata_locale_mix(spark: SparkSession, root: str) -> DataFrame:
    return clip_reports.metadata_locale_mix(_clips(spark, root))


# Manifest and batch sync ---------------------------------------------------------

def history_churn(spark: SparkSession, root: str) -> DataFrame:
    return manifest.history_churn(_t(spark, root, "manifest_history"))


def rebuild_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest.rebuild_manifest(_t(spark, root, "manifest_history"))


def manifest_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which dataset versions were active at which times."""
    return manifest.manifest_periods(_t(spark, root, "manifest_history"))


def _add_decisions(spark: SparkSession, root: str) -> DataFrame:
    return sync.add_decisions(
        requests.scan_requests(_t(spark, root, "request_files")),
        _t(spark, root, "source_datasets"), _t(spark, root, "source_files"),
        _t(spark, root, "manifest_entries"), _t(spark, root, "stored_files"),
        quota_from_usage(spark, root))


def _remove_decisions(spark: SparkSession, root: str) -> DataFrame:
    return sync.remove_decisions(requests.scan_requests(_t(spark, root, "request_files")),
                                 _t(spark, root, "manifest_entries"),
                                 _t(spark, root, "stored_files"))


def _batch_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: _t(spark, root, t) for t in ("request_files", "source_datasets", "source_files",
                                            "manifest_entries", "stored_files", "clips",
                                            "source_audio")}


def _batch_time(spark: SparkSession, root: str) -> dt.datetime:
    """The time recorded for a batch: its latest commit, the same however often it runs."""
    latest = _t(spark, root, "request_files").agg(F.max("committed_at")).first()[0]
    return latest or dt.datetime(1970, 1, 1)


def sync_adds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest and record the accepted add requests under ``out_dir``; one result per request.

    Like the other jobs that commit, it uses a new folder under the checkpoint
    root when no ``out_dir`` is given.
    """
    return sync.sync_adds(batch.run_adds(
        spark, _batch_tables(spark, root), out_dir or scratch_path(spark, "sync-adds"),
        _batch_time(spark, root), quota_from_usage(spark, root)))


def sync_removes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Record the removals under ``out_dir``; one result per request with the space it frees."""
    return sync.sync_removes(batch.run_removes(
        spark, _batch_tables(spark, root), out_dir or scratch_path(spark, "sync-removes"),
        _batch_time(spark, root)))


def purge_removed(spark: SparkSession, root: str) -> DataFrame:
    removed = _remove_decisions(spark, root).filter(F.col("status") == "removed")
    return sync.purge_list(_t(spark, root, "stored_files"), removed)


def space_freed(spark: SparkSession, root: str) -> DataFrame:
    removed = _remove_decisions(spark, root).filter(F.col("status") == "removed")
    return usage.space_freed(_t(spark, root, "stored_files"), removed)


def append_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append the audit events of all requests to the log ``out_dir/audit``; returns the log."""
    log = f"{out_dir or scratch_path(spark, 'audit')}/audit"
    events = sync.audit_events(_add_decisions(spark, root), _remove_decisions(spark, root))
    sync.append_audit(events, log)
    return spark.read.schema(events.schema).parquet(log)


def _applied(spark: SparkSession, scanned: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    return sync.apply_requests(scanned, _t(spark, root, "source_datasets"),
                               _t(spark, root, "manifest_entries"),
                               _t(spark, root, "stored_files"))


def _committed(spark: SparkSession, root: str, out_dir: str | None) -> tuple[DataFrame, str]:
    """Apply the requests in order and commit them; returns the results and the new manifest's path."""
    scanned = materialize(requests.scan_requests(_t(spark, root, "request_files")))
    results, final = _applied(spark, scanned, root)
    results = materialize(results)
    return results, batch.commit(results, final, scanned, _t(spark, root, "manifest_entries"),
                                 out_dir or scratch_path(spark, "commit"),
                                 _batch_time(spark, root), batch.last_seq(scanned))


def apply_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply all requests in commit order, writing history and manifest; one result per request."""
    return _committed(spark, root, out_dir)[0]


def merge_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    scanned = materialize(requests.scan_requests(_t(spark, root, "request_files")))
    return sync.merge_pull_requests(_applied(spark, scanned, root)[0], _t(spark, root, "request_files"))


def commit_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The active list as written after all requests were applied."""
    entries = spark.read.parquet(_committed(spark, root, out_dir)[1])
    return entries.select(F.col("seq").alias("position"), "hf_id", "revision", "subset", "split",
                          "download_mode", "storage_name", "skipped")


def admit_within_quota(spark: SparkSession, root: str, quota_bytes: int | None = None) -> DataFrame:
    """Which accepted datasets fit into the quota, in commit order.

    Without ``quota_bytes`` there is room for half of what they need together.
    """
    decisions = _add_decisions(spark, root).filter(F.col("status") == "ingest")
    candidates = materialize(admission.quota_candidates(decisions, _t(spark, root, "source_files")))
    used = quota_from_usage(spark, root, headroom=0)
    if quota_bytes is None:
        quota_bytes = used + (candidates.agg(F.sum("source_bytes")).first()[0] or 0) // 2
    return admission.admit_within_quota(candidates, used, quota_bytes)


def refresh_datasets(spark: SparkSession, root: str, out_dir: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Ingest the datasets whose source has changed anew; one row per active dataset."""
    return refresh.refresh_datasets(
        spark, _batch_tables(spark, root), out_dir or scratch_path(spark, "refresh"),
        now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def export_clip_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then export the file-per-row layout; returns the written files."""
    out = scratch_path(spark, "export")
    paths = ingest.write_ingest(spark, _clips(spark, root), _t(spark, root, "source_audio"),
                                f"{out}/ingest")
    listing = export.export_clip_files(ingest.read_audio(spark, paths),
                                       ingest.read_sink(spark, paths, "metadata"),
                                       f"{out}/files")
    listing.write.parquet(f"{out}/listing")
    return spark.read.parquet(f"{out}/listing")


def batch_sync(spark: SparkSession, root: str) -> DataFrame:
    """Apply the request batch end to end into a fresh folder; one outcome per request."""
    out = scratch_path(spark, "batch")
    batch.run_batch(spark, _batch_tables(spark, root), out, _batch_time(spark, root))
    return spark.read.parquet(f"{out}/history")
