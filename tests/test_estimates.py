"""Sketch-based estimates against exact values over whole tables, within their stated bounds."""

import bisect

from audiolake import jobs
from audiolake.operators.clip_reports import clip_durations_rows


def _rank_ok(values, q, p, slack):
    """True when some rank of ``q`` among sorted ``values`` is within ``slack`` of ``p * n``."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack + 1


def test_speakers_within_five_percent(spark, data_root, duck):
    exact = dict(duck.sql("SELECT storage_name, count(DISTINCT speaker_id) FROM clips "
                          "GROUP BY storage_name").fetchall())
    rows = dict(duck.sql("SELECT storage_name, count(*) FROM (SELECT DISTINCT storage_name, "
                         "source_file, file_row FROM clips) GROUP BY storage_name").fetchall())
    got = {r.storage_name: r for r in jobs.speaker_counts_approx(spark, data_root).collect()}
    assert set(got) == set(exact)
    for name, want in exact.items():
        assert got[name].rows == rows[name]
        if want == 0:
            assert got[name].speakers == 0
        else:
            assert abs(got[name].speakers - want) <= 0.05 * want


def test_duration_quartiles_by_rank(spark, data_root):
    clips = spark.read.parquet(f"{data_root}/clips.parquet")
    per = {}
    for r in clip_durations_rows(clips).collect():
        per.setdefault(r.storage_name, []).append(r.seconds)
    got = {r.storage_name: r for r in jobs.duration_quantiles(spark, data_root).collect()}
    assert set(got) == set(per)
    for name, values in per.items():
        values.sort()
        row = got[name]
        assert row.clips == len(values)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(values, q, p, 0.01 * len(values)), (name, p, q)


def test_event_lag_quantiles_by_rank(spark, data_root, duck):
    lags = duck.sql("SELECT status, epoch_us(received_at) - epoch_us(event_time) FROM "
                    "(SELECT DISTINCT ON (event_id) * FROM progress_events)").fetchall()
    per = {}
    for status, us in lags:
        per.setdefault(status, []).append(us / 1e6)
    got = {r.status: r for r in jobs.event_lag_quantiles(spark, data_root).collect()}
    assert set(got) == set(per)
    for status, values in per.items():
        values.sort()
        row = got[status]
        assert row.events == len(values)
        for p, q in ((0.5, row.p50), (0.99, row.p99)):
            assert _rank_ok(values, q, p, 0.01 * len(values)), (status, p, q)
