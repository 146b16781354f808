"""Jobs that write: commits of adds and removals, refreshes, quota admission, stored records."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from audiolake import jobs
from audiolake.operators import admission
from audiolake.plans import batch, refresh

from .compare import spark_rows


@pytest.fixture(scope="module")
def small_root(data_root):
    return os.path.join(os.path.dirname(data_root), "sf0.001")


def _one_by_one(sizes, used, quota):
    out = []
    for seq, size in enumerate(sizes):
        fits = quota <= 0 or used + size <= quota
        out.append((seq, size, used, fits))
        used += size if fits else 0
    return out


@pytest.mark.parametrize("case", range(6))
def test_quota_admission_equals_judging_one_by_one(spark, case):
    rng = random.Random(case)
    sizes = [rng.choice([0, 1, rng.randrange(20), rng.randrange(1000)]) for _ in range(60)]
    used, quota = [(10, 2000), (0, 0), (50, 40), (7, 7), (0, 1), (3, 10**6)][case]
    rows = spark.createDataFrame([(i, f"d{i}", s) for i, s in enumerate(sizes)],
                                 "seq bigint, storage_name string, source_bytes bigint")
    found = admission.admit_within_quota(rows, used, quota).orderBy("seq").collect()
    assert [(r.seq, r.source_bytes, r.used_bytes, r.admitted) for r in found] == _one_by_one(sizes, used, quota)


def test_adds_are_committed_once(spark, small_root, scratch_dir):
    results = jobs.sync_adds(spark, small_root, scratch_dir).collect()
    clips = {r[0] for r in jobs._t(spark, small_root, "clips").select("storage_name").distinct().collect()}
    done = {r.seq for r in results if r.status == "skipped" or (r.status == "ingest" and r.storage_name in clips)}
    history = spark.read.parquet(f"{scratch_dir}/history")
    assert {r.seq for r in history.collect()} == done
    version = spark.read.parquet(f"{scratch_dir}/manifest")
    names = [r.storage_name for r in version.orderBy("seq").collect()]
    old = [r.storage_name for r in jobs._t(spark, small_root, "manifest_entries").orderBy("seq").collect()]
    added = {r.storage_name for r in results if r.seq in done}
    assert names[:len(old)] == old and set(names[len(old):]) == added and len(names) == len(old) + len(added)
    runs = os.listdir(f"{scratch_dir}/data") if os.path.isdir(f"{scratch_dir}/data") else []
    events = spark.read.parquet(f"{scratch_dir}/audit").count()

    # A second run ingests nothing again and records nothing twice.
    assert sorted(jobs.sync_adds(spark, small_root, scratch_dir).collect()) == sorted(results)
    assert spark.read.parquet(f"{scratch_dir}/history").count() == len(done)
    assert spark.read.parquet(f"{scratch_dir}/audit").count() == events
    assert (os.listdir(f"{scratch_dir}/data") if runs else []) == runs


def test_removals_leave_the_manifest(spark, small_root, scratch_dir):
    results = jobs.sync_removes(spark, small_root, scratch_dir).collect()
    removed = {r.seq: r.storage_name for r in results if r.status == "removed"}
    history = spark.read.parquet(f"{scratch_dir}/history").collect()
    assert {r.seq: r.storage_name for r in history} == removed and all(r.reason for r in history)
    first = admission.first_entry_by_id(jobs._t(spark, small_root, "manifest_entries"))
    gone = {r.entry_seq for r in first.collect() if r.storage_name in removed.values()}
    kept = {r.seq for r in spark.read.parquet(f"{scratch_dir}/manifest").collect()}
    assert kept == {r.seq for r in jobs._t(spark, small_root, "manifest_entries").collect()} - gone


def test_later_add_replaces_earlier(spark):
    entries = spark.createDataFrame([(0, "a"), (4, "b")], "seq bigint, storage_name string")
    adds = spark.createDataFrame([(1, "c", "ingest"), (2, "d", "skipped"), (3, "c", "ingest"), (5, "a", "duplicate")],
                                 "seq bigint, storage_name string, status string")
    final = batch.entries_after(entries, adds=adds).orderBy("position").collect()
    assert [(r.origin, r.origin_seq) for r in final] == [(0, 0), (0, 4), (1, 2), (1, 3)]


def test_refresh_until_nothing_changes(spark, small_root, scratch_dir):
    day = dt.datetime(2025, 1, 2)
    clips = jobs._t(spark, small_root, "clips")
    name = clips.select(F.min("storage_name")).first()[0]
    rows = [(0, name, "o/a", "main", day, 1), (1, "gone", "o/a", "v2", day, 2), (2, "same", "o/b", "main", day, None),
            (3, "unknown time", "o/c", "main", day, 4), (4, "no clips", "o/a", "main", day, 5)]
    entries = spark.createDataFrame(rows, "seq bigint, storage_name string, hf_id string, revision string, "
                                          "added_at timestamp_ntz, file_count bigint").withColumn(
        "size_bytes", F.lit(9).cast("bigint"))
    later = day + dt.timedelta(microseconds=1)
    sources = spark.createDataFrame([("o/a", "main", later), ("o/a", "main", later), ("o/b", "main", day),
                                     ("o/c", "main", None)], "hf_id string, revision string, last_modified timestamp_ntz")
    tables = {"manifest_entries": entries, "source_datasets": sources, "clips": clips,
              "source_audio": jobs._t(spark, small_root, "source_audio")}
    files = {r.storage_name: r.downloaded_files for r in jobs.ingest_stats(spark, small_root).collect()}
    found = {r.storage_name: (r.state, r.file_count) for r in
             refresh.refresh_datasets(spark, tables, scratch_dir, dt.datetime(2026, 1, 1), "wav").collect()}
    assert found == {name: ("refreshed", files[name]), "gone": ("gone", 2), "same": ("current", None),
                     "unknown time": ("current", 4), "no clips": ("failed", 5)}
    assert [r.storage_name for r in spark.read.parquet(f"{scratch_dir}/history").collect()] == [name]

    tables["manifest_entries"] = spark.read.parquet(f"{scratch_dir}/manifest").select(*entries.columns)
    again = refresh.refresh_datasets(spark, tables, scratch_dir, dt.datetime(2026, 1, 2), "wav").collect()
    assert {r.storage_name: (r.state, r.file_count) for r in again} == {**found, name: ("current", files[name])}


def test_stored_records_come_back_unchanged(spark, data_root):
    stored = jobs.read_stored_datasets(spark, data_root)
    kept = jobs.externalize_audio(spark, data_root).select("storage_name", "row_idx", "audio")
    clips = jobs._t(spark, data_root, "clips").dropDuplicates(["storage_name", "source_file", "file_row"])
    want = (clips.drop("audio").join(jobs.index_rows(spark, data_root), ["storage_name", "source_file", "file_row"])
            .join(kept, ["storage_name", "row_idx"])
            .join(jobs.sanitize_metadata(spark, data_root), ["storage_name", "row_idx"])
            .select("storage_name", "row_idx", "audio", "audio_filename", "text", "speaker_id", "locale", "recorded_at",
                    "extra.snr_db", "extra.device", "extra.tags", "meta_text"))
    assert spark_rows(stored.drop("audio_bytes")) == spark_rows(want)
    assert stored.filter(F.col("audio").isNull() != F.col("audio_bytes").isNull()).isEmpty()
