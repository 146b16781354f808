"""Silence alerts from a stream against a plain pass over all events."""

import datetime as dt

import numpy as np

from audiolake.streaming.silence_alerts import LOG_SCHEMA, event_spells, silences, start_silence_alerts

T0, HOUR = dt.datetime(2026, 1, 1), dt.timedelta(hours=1)
MAX_DELAY = 8 * HOUR
SCHEMA = ("event_id long, run_id long, storage_name string, status string, rows_done long, "
          "event_time timestamp_ntz, received_at timestamp_ntz")


def made_up_events(runs=40):
    """Made-up reports with gaps of up to two hours, some late, some too late, some twice."""
    rng, rows = np.random.default_rng(4), []
    for run in range(runs):
        at = T0 + dt.timedelta(minutes=int(rng.integers(0, 3000)))
        for n in range(int(rng.integers(1, 15))):
            late = dt.timedelta(minutes=int(rng.choice([0, 1, 59, 400, 480, 500], p=[.5, .2, .1, .1, .05, .05])))
            status = "failed" if rng.random() < 0.05 else "running"
            rows.append((len(rows), run, f"set{run % 3}", status, n, at, at + late))
            at += dt.timedelta(minutes=int(rng.choice([0, 5, 30, 59, 60, 61, 120])))
        if rng.random() < 0.5:
            rows.append((len(rows), run, f"set{run % 3}", "completed", 99, at, at))
    return rows + rows[::9]


def one_by_one(rows, max_delay):
    counted = sorted({r for r in rows if r[6] - r[5] <= max_delay}, key=lambda r: (r[1], r[5], r[0]))
    now, found = max(r[5] for r in counted), set()
    for r, after in zip(counted, [*counted[1:], None]):
        resumed = after[5] if after and after[1] == r[1] else None
        if r[3] not in ("completed", "failed") and (resumed or now) - r[5] >= HOUR:
            found.add((r[1], r[2], r[5], resumed, r[4]))
    return found


def test_stream_equals_one_by_one_and_restarts(spark, scratch_dir):
    rows = sorted(made_up_events(), key=lambda r: (r[6], r[0]))
    source, log, state = (f"{scratch_dir}/{name}" for name in ("source", "log", "checkpoint"))
    for part in range(3):  # the query is started anew for each part
        own = rows[part * len(rows) // 3:(part + 1) * len(rows) // 3]
        spark.createDataFrame(own, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        query = start_silence_alerts(stream, log, state, max_delay=MAX_DELAY)
        query.awaitTermination()
        seen = rows[:(part + 1) * len(rows) // 3]
        found = [tuple(r) for r in silences(spark, log).collect()]
        assert len(found) == len(set(found)) and set(found) == one_by_one(seen, MAX_DELAY)
    changes = spark.read.schema(LOG_SCHEMA).parquet(log)
    assert changes.count() == changes.select("run_id", "silent_us", "revision").distinct().count()
    assert changes.filter("withdrawn").count() > 0

    # Runs that finished long ago have no state left; the others have one row each.
    last = (len(rows), 1000, "set0", "completed", 1, T0 + 100 * HOUR, T0 + 100 * HOUR)
    spark.createDataFrame([last], SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = start_silence_alerts(spark.readStream.schema(SCHEMA).parquet(source), log, state, max_delay=MAX_DELAY)
    query.awaitTermination()
    ends = {}
    for r in sorted((r for r in [*rows, last] if r[6] - r[5] <= MAX_DELAY), key=lambda r: (r[5], r[0])):
        ends[r[1]] = r[3]
    kept = spark.read.format("statestore").option("stateVarName", "run").load(state).count()
    assert kept == sum(status == "running" for status in ends.values()) + 1


def test_events_that_arrive_together_are_joined(spark):
    """The stream's state gets a row for each spell, not for each event; odd events count as they are."""
    minutes = lambda n: T0 + dt.timedelta(minutes=n)
    rows = [(i, 1, "set1", "running", i, minutes(i), minutes(i)) for i in range(100)]  # made-up events
    rows += rows[::3] + [
        (200, 1, None, None, None, minutes(159), minutes(160)),  # an hour later, without name, status and rows
        (201, 1, "set1", "completed", 7, minutes(159), minutes(160)),  # at the same time
        (300, 2, "set2", "failed", 1, minutes(5), minutes(5)),
        (301, 2, None, None, None, minutes(65), minutes(65)),
        (400, None, "set3", "running", 1, minutes(5), minutes(5)),
        (401, 3, "set3", "running", 1, None, minutes(5)),
        (402, 3, "set3", "running", 1, minutes(5), None),
        (403, 3, "set3", "running", 1, minutes(5), minutes(6) + MAX_DELAY)]
    events = spark.createDataFrame(rows[::-1], SCHEMA).coalesce(1)
    us = lambda n: (minutes(n) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    columns = ["run_id", "first", "last", "event_id", "storage_name", "rows_done", "finished"]
    spells = event_spells(events, HOUR, MAX_DELAY).select(*columns)
    assert [tuple(r) for r in spells.orderBy("run_id", "first").collect()] == [
        (1, us(0), us(99), 99, "set1", 99, False), (1, us(159), us(159), 201, "set1", 7, True),
        (2, us(5), us(5), 300, "set2", 1, True), (2, us(65), us(65), 301, None, None, False)]
    assert event_spells(events.limit(0), HOUR, MAX_DELAY).collect() == []
