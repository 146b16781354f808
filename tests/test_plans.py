"""Physical plans: relational jobs stay in the JVM, narrow jobs never read audio payloads."""

import re

import pytest

from audiolake import jobs

PYTHON_NODES = re.compile(r"MapInArrow|MapInPandas|ArrowEvalPython|BatchEvalPython|"
                          r"FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|AggregateInPandas|"
                          r"WindowInPandas|PythonUDF")

# Jobs fully expressed in Spark SQL expressions: no Python worker takes part.
NATIVE = ["scan_files", "storage_usage", "largest_datasets", "storage_by_month",
          "manifest_storage_reconcile", "manifest_size_drift", "orphan_storage_bytes",
          "source_summary", "subset_names",
          "catalog_status", "route_requests", "requester_activity", "index_rows",
          "classify_audio", "path_stem", "name_audio", "filename_collisions",
          "resolve_audio_paths", "downmix_mono", "quantize_pcm16", "audit_daily_counts",
          "failure_breakdown", "dataset_lifecycle", "storage_change_timeline", "read_audit_log",
          "progress_eta", "upsert_progress_records", "latest_progress", "run_summary",
          "stalled_runs", "event_lag_quantiles", "history_churn", "rebuild_manifest",
          "clip_durations", "audio_kind_mix", "metadata_locale_mix", "check_audio_column",
          "capped_count", "duplicate_audio", "speaker_counts_approx", "duration_quantiles",
          "sanitize_metadata"]

# Jobs that must not read the audio payload (embedded bytes or float samples) at all,
# and the one that reads only the embedded bytes.
NO_PAYLOAD = ["capped_count", "metadata_locale_mix", "speaker_counts_approx",
              "sanitize_metadata", "path_stem"]


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _clip_read_schemas(plan):
    return [m.group(1) for line in plan.split("\n") if "clips.parquet" in line
            for m in [re.search(r"ReadSchema: (\S+)", line)] if m]


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_operator(spark, data_root, name):
    plan = _executed(getattr(jobs, name)(spark, data_root))
    assert not PYTHON_NODES.findall(plan)


@pytest.mark.parametrize("name", NO_PAYLOAD)
def test_narrow_jobs_skip_payload(spark, data_root, name):
    schemas = _clip_read_schemas(_executed(getattr(jobs, name)(spark, data_root)))
    assert schemas
    for schema in schemas:
        assert "bytes:" not in schema and "samples:" not in schema


def test_duplicate_audio_reads_only_bytes(spark, data_root):
    schemas = _clip_read_schemas(_executed(jobs.duplicate_audio(spark, data_root)))
    assert schemas
    for schema in schemas:
        assert "samples:" not in schema and "path:" not in schema


@pytest.mark.parametrize("name", ["classify_audio", "clip_durations", "duration_quantiles",
                                  "duplicate_audio", "decode_audio"])
def test_payload_stays_out_of_shuffles(spark, data_root, name):
    df = getattr(jobs, name)(spark, data_root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    sorts = [line for line in plan.toString().split("\n")
             if re.search(r"HashAggregate|SortAggregate|ObjectHashAggregate", line)]
    assert sorts
    assert not [line for line in sorts if re.search(r"first\((audio|samples|bytes|data)\b", line)]
