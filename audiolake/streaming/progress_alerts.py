"""Progress notices computed continuously as progress events arrive.

Events are grouped by run in every micro-batch and folded with
``applyInPandasWithState``: the state of a run is the last accepted event
and the two throttles' state, a handful of numbers, kept in the checkpoint.
Late or repeated events, those not after the run's last accepted
``(event_time, event_id)``, are dropped. The sink is Spark's file sink, whose
commit log makes output exactly-once across restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from audiolake.functions.columns import epoch_micros, percent_complete
from audiolake.operators.progress import NoticeState

ALERT_SCHEMA = "run_id bigint, event_id bigint, percent double, reason string"
STATE_SCHEMA = ("last_t bigint, last_id bigint, last_count bigint, last_percent double, "
                "last_time bigint")


def _fold_run(interval: int):
    def fold(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id = key[0]
        if state.exists:
            last_t, last_id, last_count, last_pct, last_time = state.get
        else:
            last_t, last_id, last_count, last_pct, last_time = None, None, 0, None, None
        notices = NoticeState(None)
        notices.last_count = int(last_count)
        notices.last_percent = None if last_pct is None or pd.isna(last_pct) else float(last_pct)
        notices.last_time = None if last_time is None or pd.isna(last_time) else int(last_time)
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["arrival_us", "event_id"])
        out = {"run_id": [], "event_id": [], "percent": [], "reason": []}
        for r in rows.itertuples(index=False):
            t, eid = int(r.t_us), int(r.event_id)
            if last_t is not None and (t, eid) <= (int(last_t), int(last_id)):
                continue
            last_t, last_id = t, eid
            if r.status == "started" and notices.last_percent is None:
                notices.last_percent, notices.last_time = 0.0, t
            emitted, reason = notices.step(int(r.rows_done), float(r.percent), t, interval)
            if emitted and reason is not None:
                out["run_id"].append(run_id)
                out["event_id"].append(eid)
                out["percent"].append(float(r.percent))
                out["reason"].append(reason)
        state.update((last_t, last_id, notices.last_count, notices.last_percent,
                      notices.last_time))
        yield pd.DataFrame(out, columns=["run_id", "event_id", "percent", "reason"])
    return fold


def progress_alerts(events: DataFrame, interval: int = 10_000) -> DataFrame:
    """Milestone notices of a (streaming) progress event DataFrame."""
    prepared = events.select(
        "run_id", "event_id", "status", "rows_done",
        percent_complete(F.col("rows_done"), F.col("total_rows")).alias("percent"),
        epoch_micros(F.col("event_time")).alias("t_us"),
        epoch_micros(F.col("received_at")).alias("arrival_us"))
    return prepared.groupBy("run_id").applyInPandasWithState(
        _fold_run(interval), ALERT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def start_progress_alerts(events: DataFrame, sink_path: str, checkpoint_path: str,
                          interval: int = 10_000, available_now: bool = True) -> StreamingQuery:
    """Run :func:`progress_alerts` into a Parquet sink with its own checkpoint."""
    writer = (progress_alerts(events, interval).writeStream
              .format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
