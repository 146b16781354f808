"""Request admission and removal jobs against plain-Python versions over whole tables.

The parsed requests come from the library (they have tests of their own);
every decision after that is recomputed here from the raw tables.
"""

from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from audiolake import jobs

GIB = 1 << 30


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _gb(n):
    return float(Decimal(repr(n / GIB)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def _storage_name(a):
    safe = a["hf_id"].replace("/", "__")
    if a["subset"] is None:
        return f"{safe}__rev_{a['revision']}"
    return f"{safe}__subset_{a['subset']}__split_{a['split']}__rev_{a['revision']}"


@pytest.fixture(scope="module")
def tables(data_root):
    return {t: _rows(data_root, t) for t in ("manifest_entries", "stored_files",
                                             "source_datasets", "source_files")}


@pytest.fixture(scope="module")
def adds(spark, data_root):
    return [r.asDict() for r in jobs.normalize_adds(spark, data_root).collect()
            if r.error is None]


@pytest.fixture(scope="module")
def removes(spark, data_root):
    return [r.asDict() for r in jobs.validate_removes(spark, data_root).collect()]


def _by_seq(df):
    return {r.seq: r.asDict() for r in df.collect()}


def test_add_checks(spark, data_root, tables, adds):
    active = {e["storage_name"] for e in tables["manifest_entries"]}
    known = {d["hf_id"] for d in tables["source_datasets"]}
    paths = [f["path"] for f in tables["stored_files"]]

    def stored(name):
        prefixes = (f"{name}/audio/", f"{name}/json/")
        return any(p.startswith(x) and len(p) > len(x) for p in paths for x in prefixes)

    names = _by_seq(jobs.request_storage_names(spark, data_root))
    dup = _by_seq(jobs.duplicate_requests(spark, data_root))
    unknown = _by_seq(jobs.unknown_datasets(spark, data_root))
    kept = _by_seq(jobs.already_stored(spark, data_root))
    assert set(names) == set(dup) == set(kept) == {a["seq"] for a in adds}
    for a in adds:
        name = _storage_name(a)
        assert names[a["seq"]]["storage_name"] == name
        assert dup[a["seq"]]["duplicate"] == (name in active)
        assert kept[a["seq"]]["stored"] == stored(name)
    assert set(unknown) == {a["seq"] for a in adds if a["hf_id"] not in known}


def test_subset_check(spark, data_root, adds):
    available = {(r.hf_id, r.revision): list(r.subsets or [])
                 for r in jobs.subset_names(spark, data_root).collect()}
    got = _by_seq(jobs.check_subsets(spark, data_root))
    want = {}
    for a in adds:
        if a["subset"] is None:
            continue
        names = available.get((a["hf_id"], a["revision"]), [])
        want[a["seq"]] = bool(names) and a["subset"] not in names
    assert {s: r["subset_missing"] for s, r in got.items()} == want


def test_quota(spark, data_root, tables, adds):
    usage = sum(f["length"] for f in tables["stored_files"]
                if f["entry_kind"] == "file" and "/" in f["path"])
    sizes = {}
    for f in tables["source_files"]:
        key = (f["hf_id"], f["revision"])
        sizes[key] = sizes.get(key, 0) + (f["size"] or 0)
    quota = usage + 700 * (1 << 20)
    got = _by_seq(jobs.check_quota(spark, data_root, quota))
    assert set(got) == {a["seq"] for a in adds}
    for a in adds:
        source = sizes.get((a["hf_id"], a["revision"]), 0)
        assert got[a["seq"]]["source_bytes"] == source
        assert got[a["seq"]]["over_quota"] == (usage + source > quota)
    unlimited = jobs.check_quota(spark, data_root, 0).filter("over_quota").count()
    assert unlimited == 0


def test_removals_purge_and_space(spark, data_root, tables, removes):
    entries = sorted(tables["manifest_entries"], key=lambda e: e["seq"])
    stored = tables["stored_files"]

    def first_entry(hf_id):
        return next((e for e in entries if e["hf_id"] == hf_id), None)

    resolved = _by_seq(jobs.resolve_removals(spark, data_root))
    decided = _by_seq(jobs.sync_removes(spark, data_root))
    assert set(decided) == {r["seq"] for r in removes}
    assert set(resolved) == {r["seq"] for r in removes if r["error"] is None}
    purged = set()
    for r in removes:
        got = decided[r["seq"]]
        if r["error"] is not None:
            assert (got["status"], got["storage_name"], got["space_freed_bytes"]) == \
                ("invalid", None, 0)
            continue
        match = first_entry(r["hf_id"])
        assert resolved[r["seq"]]["entry_seq"] == (match["seq"] if match else None)
        if match is None:
            assert (got["status"], got["storage_name"], got["space_freed_bytes"]) == \
                ("not_found", None, 0)
            continue
        name = match["storage_name"]
        freed = sum(f["length"] for f in stored if f["path"].startswith(f"{name}/"))
        assert (got["status"], got["storage_name"]) == ("removed", name)
        assert got["space_freed_bytes"] == freed
        assert got["space_freed_gb"] == _gb(freed)
        purged.add(name)

    listed = {r.path: r.storage_name for r in jobs.purge_removed(spark, data_root).collect()}
    want = {f["path"]: n for f in stored for n in purged if f["path"].startswith(f"{n}/")}
    assert listed == want

    def usage(skip):
        return sum(f["length"] for f in stored if f["entry_kind"] == "file" and "/" in f["path"]
                   and f["path"].split("/", 1)[0] not in skip)

    row = jobs.space_freed(spark, data_root).first()
    before, after = usage(set()), usage(purged)
    assert (row.before_bytes, row.after_bytes, row.freed_bytes) == (before, after, before - after)
    assert row.freed_gb == _gb(before - after)


def test_sync_adds_order_of_decisions(spark, data_root, tables):
    everything = [r.asDict() for r in jobs.normalize_adds(spark, data_root).collect()]
    unknown = set(_by_seq(jobs.unknown_datasets(spark, data_root)))
    dup = _by_seq(jobs.duplicate_requests(spark, data_root))
    kept = _by_seq(jobs.already_stored(spark, data_root))
    subsets = _by_seq(jobs.check_subsets(spark, data_root))
    quota = _by_seq(jobs.check_quota(spark, data_root))
    got = _by_seq(jobs.sync_adds(spark, data_root))
    assert set(got) == {a["seq"] for a in everything}
    for a in everything:
        s = a["seq"]
        if a["error"] is not None:
            status = "invalid"
        elif s in unknown:
            status = "unknown"
        elif dup[s]["duplicate"]:
            status = "duplicate"
        elif kept[s]["stored"]:
            status = "skipped"
        else:
            status = "ingest"
        row = got[s]
        assert row["status"] == status
        assert row["storage_name"] == (None if a["error"] else _storage_name(a))
        ingest = status == "ingest"
        assert row["subset_warning"] == (ingest and s in subsets and subsets[s]["subset_missing"])
        assert row["quota_warning"] == (ingest and quota[s]["over_quota"])
