"""Storage listing and manifest readers on files the test writes."""

import json
import os

from audiolake.operators import usage
from audiolake.sources import listing


def _touch(path, data=b""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_listing_keeps_hidden_empty_and_underscore(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    _touch(os.path.join(root, "ds1", "audio", "a.mp3"), b"12345")
    _touch(os.path.join(root, "ds1", "audio", "_a.mp3"), b"12")
    _touch(os.path.join(root, "ds1", "json", ".DS_Store"))
    os.makedirs(os.path.join(root, "ds2", "audio"))
    _touch(os.path.join(root, "loose.txt"), b"xyz")
    rows = {r.path: r for r in listing.list_storage(spark, root).collect()}
    assert rows["ds1/audio/_a.mp3"].length == 2
    assert rows["ds1/json/.DS_Store"].length == 0
    assert rows["ds2/audio/"].entry_kind == "dir"
    assert rows["loose.txt"].entry_kind == "file"
    sizes = {r.storage_name: (r.size_bytes, r.file_count) for r in
             usage.storage_usage(listing.list_storage(spark, root)).collect()}
    assert sizes == {"ds1": (7, 3), "ds2": (0, 0), None: (7, 3)}


def test_request_dir_reads_whole_files(spark, scratch_dir):
    from audiolake.sources import requests

    root = os.path.join(scratch_dir, "repo")
    _touch(os.path.join(root, "requests", "add", "a.yaml"), b"hf_id: org/a\ndescription: d\n")
    _touch(os.path.join(root, "requests", "remove", "b.yml"), b"hf_id: org/b\nreason: r\n")
    _touch(os.path.join(root, "requests", "add", "notes.txt"), b"x")
    files = requests.read_request_dir(spark, root)
    path_of = {r.seq: r.path for r in files.collect()}
    assert sorted(path_of) == [0, 1, 2]
    scanned = {path_of[r.seq]: r for r in requests.scan_requests(files).collect()}
    assert scanned["requests/add/a.yaml"].hf_id == "org/a"
    assert scanned["requests/remove/b.yml"].action == "remove"
    assert "requests/add/notes.txt" not in scanned


def test_orphan_storage_bytes_counts_unnamed_directories(spark):
    files = spark.createDataFrame([
        ("own__a__rev_main/", 0, "dir"),
        ("own__a__rev_main/audio/0.mp3", 10, "file"),
        ("own__b__rev_main/", 0, "dir"),
        ("own__b__rev_main/audio/0.mp3", 7, "file"),
        ("own__b__rev_main/json/0.json", 3, "file"),
        ("own__c__rev_main/", 0, "dir"),
        ("other__d__rev_main/audio/1.mp3", 5, "file"),
        ("other__d__rev_main/audio/1.mp3", 5, "file"),
        ("loose.txt", 99, "file"),
    ], "path string, length bigint, entry_kind string")
    entries = spark.createDataFrame(
        [(0, "own__a__rev_main"), (1, "own__a__rev_main"), (2, None)],
        "seq bigint, storage_name string")
    got = {tuple(r) for r in usage.orphan_storage_bytes(entries, files).collect()}
    # Directory c has no files and still counts; the repeated listing row counts twice,
    # as the listing is taken as given; the loose root file belongs to no owner.
    assert got == {("own", 2, 2, 10), ("other", 1, 2, 10)}
