"""A whole request batch applied to the smallest tables, then replayed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from audiolake.operators import manifest
from audiolake.plans import batch
from audiolake.sources.tables import read_table

NOW = dt.datetime(2026, 12, 31, 12, 0, 0)
TABLES = ["request_files", "source_datasets", "manifest_entries", "stored_files", "clips",
          "source_audio"]


def test_batch_commits_once(spark, data_root, scratch_dir):
    root = os.path.join(os.path.dirname(data_root), "sf0.001")
    tables = {t: read_table(spark, root, t) for t in TABLES}
    out = os.path.join(scratch_dir, "batch")
    results = {r.seq: r for r in batch.run_batch(spark, tables, out, NOW, codec="wav").collect()}
    history = spark.read.parquet(f"{out}/history")
    sources = {r.storage_name for r in tables["clips"].select("storage_name").distinct().collect()}
    failed = {s for s, r in results.items() if r.status == "ingest" and r.storage_name not in sources}
    changes = [s for s, r in results.items() if s not in failed and r.status in ("ingest", "skipped", "removed")]
    assert sorted(r.seq for r in history.select("seq").collect()) == sorted(changes)
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.select("seq").distinct().count() == len(results)
    # An accepted dataset without clips is a failed download and stops no other.
    assert {r.seq for r in audit.filter("event_type = 'download_failed'").collect()} == failed

    # Replaying the same batch appends nothing to the history or the audit log.
    batch.run_batch(spark, tables, out, NOW, codec="wav")
    assert spark.read.parquet(f"{out}/history").count() == history.count()
    assert spark.read.parquet(f"{out}/audit").count() == audit.count()

    # The written manifest version lists exactly the active entries after the batch.
    versions = spark.read.parquet(f"{out}/manifest")
    last = versions.agg(F.max("batch")).first()[0]
    active = versions.filter(F.col("batch") == last)
    keys = {r.storage_name for r in active.select("storage_name").collect()}
    # Entries this batch added and kept are in it, and in the order they were added.
    replayed = [r.storage_name for r in manifest.rebuild_manifest(history)
                .orderBy("position").collect()]
    assert set(replayed) <= keys
    order = [r.storage_name for r in active.orderBy("seq").collect()
             if r.storage_name in set(replayed)]
    assert order == replayed

    # Entries that the batch left alone keep every value, and the next batch can start from the version.
    before = {tuple(r) for r in tables["manifest_entries"].select(*batch.MANIFEST_FIELDS).collect()}
    added = {r.dataset.storage_name for r in history.filter("action = 'add'").collect()}
    after = active.select(*batch.MANIFEST_FIELDS).collect()
    assert after and all(tuple(r) in before for r in after if r.storage_name not in added)
    assert all(r.description is not None and r.added_at is not None for r in after)
    assert set(tables["manifest_entries"].columns) <= set(active.columns)
