"""Manifest replay, ordered request application and batch-start decisions."""

import datetime as dt

from audiolake import jobs
from audiolake.operators import manifest
from audiolake.plans import sync
from audiolake.sources import requests

T = dt.datetime(2025, 6, 1)
FILES_SCHEMA = ("seq bigint, path string, body string, requested_by string, pr_number bigint, "
                "committed_at timestamp")
ENTRY_SCHEMA = ("seq bigint, hf_id string, description string, revision string, subset string, "
                "split string, download_mode string, storage_name string, added_at timestamp, "
                "file_count bigint, size_bytes bigint, download_time_seconds double, "
                "skipped boolean, reason string")
STORED_SCHEMA = "path string, length bigint, modified_at timestamp, entry_kind string"
CATALOG_SCHEMA = ("hf_id string, revision string, sha string, last_modified timestamp, "
                  "card_data string")


def _add(seq, hf_id, extra=""):
    return (seq, f"requests/add/{seq}.yaml", f"hf_id: {hf_id}\ndescription: d\n{extra}", "@u",
            seq, T)


def _remove(seq, hf_id):
    return (seq, f"requests/remove/{seq}.yaml", f"hf_id: {hf_id}\nreason: r\n", "@u", seq, T)


def _entry(seq, hf_id, name, subset=None):
    return (seq, hf_id, "d", "main", subset, "train", "full" if subset is None else "specific",
            name, T, 1, 10, 1.0, None, None)


def _apply(spark, files, entries, stored, catalog):
    scanned = requests.scan_requests(spark.createDataFrame(files, FILES_SCHEMA))
    return sync.apply_requests(scanned, spark.createDataFrame(catalog, CATALOG_SCHEMA),
                               spark.createDataFrame(entries, ENTRY_SCHEMA),
                               spark.createDataFrame(stored, STORED_SCHEMA))


def test_add_add_remove_add(spark):
    catalog = [("org/x", "main", "s", T, None), ("org/y", "main", "s", T, None)]
    files = [_add(1, "org/x"), _add(2, "org/x"), _remove(3, "org/x"), _add(4, "org/x"),
             _add(5, "org/nope"), _remove(6, "org/never")]
    results, final = _apply(spark, files, [], [], catalog)
    got = {r.seq: r.status for r in results.collect()}
    assert got == {1: "ingest", 2: "duplicate", 3: "removed", 4: "ingest", 5: "unknown",
                   6: "not_found"}
    entries = [(r.position, r.storage_name, r.skipped) for r in final.collect()]
    assert entries == [(0, "org__x__rev_main", False)]


def test_remove_takes_first_variant_and_stored_add_is_skipped(spark):
    catalog = [("org/x", "main", "s", T, None)]
    entries = [_entry(0, "org/x", "org__x__subset_en__split_train__rev_main", "en"),
               _entry(1, "org/x", "org__x__rev_main"), _entry(2, "org/z", "org__z__rev_main")]
    stored = [("org__x__rev_main/audio/1.mp3", 5, T, "file")]
    files = [_remove(10, "org/x"), _remove(11, "org/x"), _add(12, "org/x")]
    results, final = _apply(spark, files, entries, stored, catalog)
    got = {r.seq: (r.status, r.storage_name) for r in results.collect()}
    assert got[10] == ("removed", "org__x__subset_en__split_train__rev_main")
    assert got[11] == ("removed", "org__x__rev_main")
    assert got[12] == ("ingest", "org__x__rev_main")
    assert [(r.position, r.storage_name) for r in final.orderBy("position").collect()] == [
        (0, "org__z__rev_main"), (1, "org__x__rev_main")]


def test_batch_start_decisions(spark):
    catalog = [("org/x", "main", "s", T, '{"configs": [{"config_name": "en"}]}')]
    entries = [_entry(0, "org/x", "org__x__rev_main")]
    stored = [("org__x__subset_en__split_train__rev_main/json/0.json", 3, T, "file"),
              ("org__x__subset_fr__split_train__rev_main/audio/", 0, T, "dir")]
    files = [_add(1, "org/x"), _add(2, "org/x", "subset: en\n"), _add(3, "org/x", "subset: fr\n"),
             _add(4, "' org/x '"), _add(5, "a/b/c"), _remove(6, "org/x"), _remove(7, "org/x")]
    scanned = requests.scan_requests(spark.createDataFrame(files, FILES_SCHEMA))
    adds = sync.add_decisions(scanned, spark.createDataFrame(catalog, CATALOG_SCHEMA),
                              spark.createDataFrame([("org/x", "main", "a", 0)],
                                                    "hf_id string, revision string, "
                                                    "rfilename string, size bigint"),
                              spark.createDataFrame(entries, ENTRY_SCHEMA),
                              spark.createDataFrame(stored, STORED_SCHEMA), quota_bytes=0)
    got = {r.seq: (r.status, r.subset_warning) for r in adds.collect()}
    assert got == {1: ("duplicate", False), 2: ("skipped", False), 3: ("ingest", True),
                   4: ("duplicate", False), 5: ("invalid", False)}
    removes = sync.remove_decisions(scanned, spark.createDataFrame(entries, ENTRY_SCHEMA),
                                    spark.createDataFrame(stored, STORED_SCHEMA))
    # Judged at batch start, both removals resolve to the same entry.
    assert {r.seq: r.status for r in removes.collect()} == {6: "removed", 7: "removed"}


def _replay(rows):
    active = []
    for r in sorted({r.seq: r for r in rows}.values(), key=lambda r: r.seq):
        key = r.dataset.storage_name if r.action == "add" else r.storage_name
        active = [a for a in active if a[0] != key]
        if r.action == "add":
            active.append((key, r.dataset.hf_id))
    return [(i, k, h) for i, (k, h) in enumerate(active)]


def test_rebuild_matches_replay(spark, data_root):
    history = spark.read.parquet(f"{data_root}/manifest_history.parquet")
    got = [(r.position, r.storage_name, r.hf_id)
           for r in manifest.rebuild_manifest(history).orderBy("position").collect()]
    assert got == _replay(history.collect())


def _fold_reference(scanned, catalog_ids, entries, stored):
    """Apply requests one at a time to a Python list."""
    active = [dict(seq=e.seq, hf_id=e.hf_id, name=e.storage_name) for e in
              sorted(entries, key=lambda e: e.seq)]
    stored = set(stored)
    out = {}
    for r in sorted(scanned, key=lambda r: r.seq):
        if r.action == "add":
            if r.error is not None:
                out[r.seq] = "invalid"
            elif r.hf_id not in catalog_ids:
                out[r.seq] = "unknown"
            elif any(a["name"] == r.storage_name for a in active):
                out[r.seq] = "duplicate"
            else:
                out[r.seq] = "skipped" if r.storage_name in stored else "ingest"
                active.append(dict(seq=None, hf_id=r.hf_id, name=r.storage_name))
                stored.add(r.storage_name)
        else:
            if r.error is not None:
                out[r.seq] = "invalid"
                continue
            match = [a for a in active if a["hf_id"] == r.hf_id]
            if not match:
                out[r.seq] = "not_found"
            else:
                active.remove(match[0])
                stored.discard(match[0]["name"])
                out[r.seq] = "removed"
    return out, [a["name"] for a in active]


def test_apply_requests_matches_sequential_fold(spark, data_root):
    from audiolake.operators import admission

    scanned = requests.scan_requests(spark.read.parquet(f"{data_root}/request_files.parquet"))
    adds = {r.seq: r for r in admission.valid_adds(admission.normalize_adds(scanned)).collect()}
    norm = {r.seq: r for r in admission.normalize_adds(scanned).collect()}
    removes = {r.seq: r for r in admission.validate_removes(scanned).collect()}

    class Req:
        def __init__(self, **kw):
            self.__dict__.update(kw)

    reqs = []
    for seq, r in norm.items():
        a = adds.get(seq)
        reqs.append(Req(seq=seq, action="add", error=r.error, hf_id=a.hf_id if a else None,
                        storage_name=a.storage_name if a else None))
    for seq, r in removes.items():
        reqs.append(Req(seq=seq, action="remove", error=r.error, hf_id=r.hf_id,
                        storage_name=None))
    catalog_ids = {r.hf_id for r in spark.read.parquet(
        f"{data_root}/source_datasets.parquet").collect()}
    entries = spark.read.parquet(f"{data_root}/manifest_entries.parquet").collect()
    stored = {r.storage_name for r in admission.stored_names(
        spark.read.parquet(f"{data_root}/stored_files.parquet")).collect()}
    want, want_final = _fold_reference(reqs, catalog_ids, entries, stored)
    got = {r.seq: r.status for r in jobs.apply_requests(spark, data_root).collect()}
    assert got == want
    final = [r.storage_name for r in jobs.commit_manifest(spark, data_root)
             .orderBy("position").collect()]
    assert final == want_final
