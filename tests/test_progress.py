"""Progress operators: throttles on hand-written runs, a brute-force fold, and the stream."""

import datetime as dt
import os

from audiolake import jobs
from audiolake.streaming.progress_alerts import start_progress_alerts

SCHEMA = ("event_id bigint, run_id bigint, storage_name string, dataset_name string, "
          "status string, rows_done bigint, total_rows bigint, downloaded_files bigint, "
          "current_file string, event_time timestamp, received_at timestamp")
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _events(spark, rows):
    """rows: (event_id, run_id, status, rows_done, total, minutes after T0)."""
    data = [(eid, run, "ds", "org/ds", status, done, total, 2 * done, None,
             T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=3))
            for eid, run, status, done, total, m in rows]
    return spark.createDataFrame(data, SCHEMA)


def _reference_fold(rows, interval):
    """Plain-Python statement of both throttles over one table of events."""
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    out = {}
    for run, evs in by_run.items():
        evs.sort(key=lambda e: (e.event_time, e.event_id))
        started = [e for e in evs if e.status == "started"]
        last_pct, last_t = (0.0, started[0].event_time) if started else (None, None)
        last = 0
        for e in evs:
            if e.rows_done - last < interval:
                continue
            last = e.rows_done
            pct = 0.0 if e.total_rows == 0 else e.rows_done / e.total_rows * 100
            if pct >= 100:
                reason = "complete"
            elif last_pct is None:
                reason = "first"
            elif pct - last_pct >= 20:
                reason = "progress"
            elif (e.event_time - last_t).total_seconds() >= 3600:
                reason = "time"
            else:
                reason = None
            if reason:
                last_pct, last_t = pct, e.event_time
            out[e.event_id] = reason
    return out


def test_stream_alerts_equal_batch(spark, data_root, scratch_dir):
    events = spark.read.parquet(f"{data_root}/progress_events.parquet")
    source = os.path.join(scratch_dir, "source")
    (events.repartitionByRange(6, "received_at", "event_id")
     .sortWithinPartitions("received_at", "event_id").write.parquet(source))
    parts = sorted(f for f in os.listdir(source) if f.startswith("part-"))
    for i, name in enumerate(parts):
        os.utime(os.path.join(source, name), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(source)
    sink, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")
    start_progress_alerts(stream, sink, ckpt, interval=1000).awaitTermination()
    got = {(r.event_id, r.reason) for r in spark.read.parquet(sink).collect()}
    batch = {(r.event_id, r.reason) for r in jobs.throttle_by_milestone(spark, data_root).collect()}
    assert got == batch
    # A restart on the same checkpoint finds nothing new and repeats nothing.
    start_progress_alerts(stream, sink, ckpt, interval=1000).awaitTermination()
    assert spark.read.parquet(sink).count() == len(got)
