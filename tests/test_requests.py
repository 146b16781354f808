"""Request files: routing, YAML parsing and validation, on hand-written files."""

import datetime as dt

import pytest

from audiolake.operators import admission
from audiolake.sources import requests

SCHEMA = ("seq bigint, path string, body string, requested_by string, pr_number bigint, "
          "committed_at timestamp")
T = dt.datetime(2025, 1, 1)

# Request files made up for the test, including malformed ones.
FILES = [
    (1, "requests/add/a.yaml", 'hf_id: "org/a"\ndescription: "first"\n', "@u", 1, T),
    (2, "requests/add/remove_noise.yaml", "hf_id: org/b\r\ndescription: x\r\nsubset: ''\r\n",
     "@u", 2, T),
    (3, "requests/add/c.yml", "hf_id: '  org/c  '\ndescription: d\nrevision: null\nsplit: yes\n"
                               "priority: 1\n", None, 3, T),
    (4, "requests/add/d.yaml", "", "@v", 4, T),
    (5, "requests/add/e.yaml", "- hf_id: org/e\n", "@v", 5, T),
    (6, "requests/add/f.yaml", "hf_id: [unclosed\n", "@v", 6, T),
    (7, "requests/add/g.yaml", "hf_id: org/too/many\ndescription: d\n", "@v", 7, T),
    (8, "requests/add/h.yaml", "hf_id: '   '\ndescription: d\n", "@v", 8, T),
    (9, "requests/add/i.yaml", "hf_id: org/i\n", "@v", 9, T),
    (10, "requests/remove/a.yaml", "hf_id: org/a\nreason: gone\n", "@u", 10, T),
    (11, "requests/remove/b.yml", "hf_id: org/b\nreason: '  '\n", "@u", 11, T),
    (12, "requests/remove/c.yaml", "reason: r\n", "@u", 12, T),
    (13, "requests/add/notes.txt", "hf_id: org/z\n", "@u", 13, T),
    (14, "docs/readme.md", "", "@u", 14, T),
    (15, "Requests/add/upper.yaml", "hf_id: org/q\ndescription: d\n", "@u", 15, T),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, SCHEMA)


def test_routing_by_directory(files):
    got = {r.seq: r.action for r in requests.route_requests(files).collect()}
    assert got[2] == "add"
    assert got[3] == "add" and got[11] == "remove"
    assert got[13] is None and got[14] is None and got[15] is None


def test_scan_parses_values_as_text(files):
    rows = {r.seq: r for r in requests.scan_requests(files).collect()}
    assert set(rows) == set(range(1, 13))
    assert rows[2].subset == "" and rows[2].hf_id == "org/b"
    assert rows[3].hf_id == "  org/c  " and rows[3].revision is None and rows[3].split == "yes"
    assert rows[3].requested_by is None
    for seq in (4, 5, 6):
        assert rows[seq].error == "unparsable" and rows[seq].hf_id is None
    assert rows[1].error is None


def test_normalize_adds(files):
    rows = {r.seq: r for r in admission.normalize_adds(requests.scan_requests(files)).collect()}
    assert rows[1].revision == "main" and rows[1].split == "train"
    assert rows[1].audio_column == "audio" and rows[1].text_column == "text"
    assert rows[1].subset is None and rows[1].error is None
    assert rows[2].subset == ""
    assert rows[3].hf_id == "org/c" and rows[3].revision == "main" and rows[3].split == "yes"
    assert rows[4].error == "unparsable" and rows[4].hf_id is None
    assert rows[7].error == "hf_id" and rows[7].description is None
    assert rows[8].error == "hf_id"
    assert rows[9].error == "description"


def test_validate_removes(files):
    rows = {r.seq: r for r in admission.validate_removes(requests.scan_requests(files)).collect()}
    assert rows[10].error is None
    assert rows[11].error == "reason" and rows[11].reason == "  "
    assert rows[12].error == "hf_id" and rows[12].hf_id is None


def test_storage_names_of_valid_adds(files):
    rows = {r.seq: r for r in admission.request_storage_names(
        admission.normalize_adds(requests.scan_requests(files))).collect()}
    assert rows[1].storage_name == "org__a__rev_main" and rows[1].download_mode == "full"
    assert rows[2].storage_name == "org__b__subset___split_train__rev_main"
    assert rows[2].download_mode == "specific"
    assert set(rows) == {1, 2, 3}
