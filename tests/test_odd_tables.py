"""Every job on the small tables with nulls, repeated rows and repeated keys.

Each result must be unique on its key, whatever the copies in the input.
"""

import os

import pytest
from pyspark.sql import functions as F

from audiolake import jobs

KEYS = {
    "ingest_stats": ["storage_name"], "scan_files": ["path"],
    "storage_usage": ["storage_name", "is_total"], "source_summary": ["hf_id", "revision"],
    "capped_count": ["storage_name"], "catalog_status": ["seq"],
    "manifest_storage_reconcile": ["storage_name"], "manifest_size_drift": ["storage_name"],
    "orphan_storage_bytes": ["owner"],
    "stored_row_gaps": ["storage_name", "first_idx"], "retry_queue": ["dataset"],
    "request_turnaround": ["seq"], "merge_pull_requests": ["pr_number"],
    "scan_dataset": ["hf_id", "revision", "subset", "split", "source_file", "file_row"],
    "largest_datasets": ["rank"], "storage_by_month": ["month", "section"],
    "route_requests": ["seq"], "normalize_adds": ["seq"], "validate_removes": ["seq"],
    "request_storage_names": ["seq"], "subset_names": ["hf_id", "revision"],
    "unknown_datasets": ["seq"], "check_subsets": ["seq"], "duplicate_requests": ["seq"],
    "already_stored": ["seq"], "check_quota": ["seq"], "resolve_removals": ["seq"],
    "index_rows": ["storage_name", "source_file", "file_row"],
    "classify_audio": ["storage_name", "row_idx"], "path_stem": ["value"],
    "name_audio": ["storage_name", "row_idx"], "resolve_audio_paths": ["storage_name", "row_idx"],
    "decode_audio": ["storage_name", "row_idx"], "downmix_mono": ["storage_name", "row_idx"],
    "quantize_pcm16": ["storage_name", "row_idx"], "pack_wav": ["storage_name", "row_idx"],
    "sanitize_metadata": ["storage_name", "row_idx"],
    "quarantine_rows": ["storage_name", "row_idx"],
    "externalize_audio": ["storage_name", "row_idx"], "check_audio_column": ["storage_name"],
    "read_audit_log": ["line_no"], "audit_quarantine": ["line_no"],
    "append_audit": ["seq", "ordinal"], "audit_daily_counts": ["day", "event_type"],
    "failure_breakdown": ["event_type", "error_type", "error"], "dataset_lifecycle": ["dataset"],
    "storage_change_timeline": ["line_no"], "requester_activity": ["requested_by"],
    "history_churn": ["storage_name"], "clip_durations": ["storage_name"],
    "audio_kind_mix": ["storage_name", "kind", "sample_rate"],
    "duplicate_audio": ["first_storage_name", "first_row_idx"],
    "filename_collisions": ["storage_name", "name"], "speaker_counts_approx": ["storage_name"],
    "duration_quantiles": ["storage_name"], "metadata_locale_mix": ["storage_name", "locale_key"],
    "ingest_dataset": ["storage_name", "row_idx"], "scan_requests": ["seq"],
    "sync_adds": ["seq"], "sync_removes": ["seq"], "apply_requests": ["seq"],
    "commit_manifest": ["position"], "rebuild_manifest": ["storage_name"], "manifest_periods": ["seq"],
    "purge_removed": ["path"], "progress_checkpoints": ["storage_name", "row_idx"],
    "progress_eta": ["event_id"], "upsert_progress_records": ["run_id"],
    "latest_progress": ["storage_name"], "throttle_by_count": ["event_id"],
    "throttle_by_milestone": ["event_id"], "run_summary": ["run_id"],
    "ingest_outcomes_by_run": ["run_id"], "stalled_runs": ["run_id"],
    "event_lag_quantiles": ["status"], "admit_within_quota": ["seq"],
    "refresh_datasets": ["storage_name"], "read_stored_datasets": ["storage_name", "row_idx"],
}


@pytest.fixture(scope="module")
def odd_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, "odd")):
        pytest.skip("no odd tables")
    return os.path.join(root, "odd")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_unique_keys_on_odd_tables(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    keys = KEYS[name]
    total = df.count()
    distinct = df.select(*[F.col(k) for k in keys]).distinct().count()
    assert total == distinct
