"""Reports on what became of requests and stored rows, on small tables with rows worked out by hand."""

import datetime as dt

from audiolake.operators import admission, audit_reports, usage
from audiolake.plans import sync


def _at(hour):
    return dt.datetime(2025, 1, 1, hour)


# Audit events made up for the test.
EVENTS = [(0, _at(1), "download_failed", "a"), (1, _at(2), "download_completed", "a"),
          (2, _at(3), "download_failed", "a"), (4, _at(4), "download_failed", "a"),
          (3, _at(4), "download_completed", "b"), (5, _at(4), "download_failed", "b"),
          (7, _at(5), "download_failed", "c"), (8, _at(5), "dataset_removed", "c"),
          (9, None, "download_completed", "a"), (10, _at(9), "download_failed", None)]
EVENT_SCHEMA = "line_no bigint, timestamp timestamp_ntz, event_type string, dataset string"


def test_retry_queue(spark):
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    found = {tuple(r) for r in audit_reports.retry_queue(events, max_retries=1).collect()}
    assert found == {("a", 2, _at(3), _at(4), False), ("b", 1, _at(4), _at(4), True)}


def test_request_turnaround(spark):
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    adds = spark.createDataFrame([(1, "a", _at(0)), (2, "a", _at(2)), (3, "a", _at(3)), (4, "b", _at(4)),
                                  (5, "A", _at(0)), (6, "c", _at(0))],
                                 "seq bigint, hf_id string, committed_at timestamp_ntz")
    found = {tuple(r) for r in audit_reports.request_turnaround(adds, events).collect()}
    assert found == {(1, "a", _at(2), 7200.0, 1), (2, "a", _at(2), 0.0, 0), (3, "a", None, None, 2),
                     (4, "b", _at(4), 0.0, 0), (5, "A", None, None, 0), (6, "c", None, None, 1)}


def test_stored_row_gaps_across_blocks(spark):
    paths = [f"d/json/{i}.json" for i in (2, 3, 6, 25)] + ["e/json/0.json", "d/json/04.json", "d/json/x/5.json",
                                                          "f/json/1.json"]
    files = spark.createDataFrame([(p, 0 if p.startswith("f") else 9, "file") for p in paths],
                                  "path string, length bigint, entry_kind string")
    for block in (1, 4, 1000):
        found = {tuple(r) for r in usage.stored_row_gaps(files, block).collect()}
        assert found == {("d", 0, 1, 2), ("d", 4, 5, 2), ("d", 7, 24, 18)}


def test_requested_rows(spark):
    adds = spark.createDataFrame(
        [("o/a", "1.1", None, "train", None), ("o/a", "1.1", "", "train", None), ("o/a", "1.10", None, "test", None),
         ("o/a", "1.10", "s", "test", None), (None, None, None, None, "hf_id")],
        "hf_id string, revision string, subset string, split string, error string")
    clips = spark.createDataFrame(
        [("o__a__rev_1.1", "f", 0, " x"), ("o__a__rev_1.1", "f", 0, " x"), ("o__a__rev_1.10", "f", 0, "no"),
         ("o__a__subset_s__split_test__rev_1.10", "g", 3, None)],
        "storage_name string, source_file string, file_row int, text string")
    found = sorted(map(tuple, admission.requested_rows(adds, clips).collect()))
    assert found == [("o/a", "1.1", None, "train", "f", 0, " x"), ("o/a", "1.10", "s", "test", "g", 3, None)]


def test_merge_pull_requests(spark):
    results = spark.createDataFrame([(1, "ingest"), (2, "duplicate"), (3, "skipped"), (4, "not_found"), (5, "invalid")],
                                    "seq bigint, status string")
    files = spark.createDataFrame([(1, 7), (2, 7), (5, 7), (3, 8), (4, 8), (6, 9)], "seq bigint, pr_number bigint")
    found = {tuple(r) for r in sync.merge_pull_requests(results, files).collect()}
    assert found == {(7, 3, 2, 2, False), (8, 2, 0, None, True)}
