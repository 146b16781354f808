"""Alerts for running ingests that report nothing for an hour, while events still arrive.

The clock is the latest event time seen. A run's events are kept as spells: times
without an hour's silence between reports, of which only the two ends matter.
There are no more of them than hours in which late events count, and a repeated
event falls into one. Events that arrive together are joined to spells before the
shuffle, so a run that reports often sends few rows. What changes in a run's
silences is appended to a log: a silence when it is noticed, again when it ends,
and its withdrawal when a late event falls into it. :func:`silences` reads the
current state from there.

A finished run's state is removed as soon as no event can come that would
count. An unfinished one may still resume, so its last spell stays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from audiolake.functions.columns import epoch_micros

LOG_SCHEMA = ("run_id bigint, silent_us bigint, resumed_us bigint, storage_name string, rows_done bigint, "
              "withdrawn boolean, revision bigint")
STATE_SCHEMA = ("spells array<struct<first:bigint, last:bigint, event_id:bigint, finished:boolean, "
                "storage_name:string, rows_done:bigint>>, clock bigint, revision bigint, wake bigint")
SPELL_SCHEMA = ("run_id bigint, event_id bigint, storage_name string, rows_done bigint, finished boolean, last bigint, "
                "first bigint")
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def add_spell(spells: list[tuple], spell: tuple, silence: int) -> list[tuple]:
    """The spells with one more, which joins those less than ``silence`` microseconds away."""
    near = [s for s in spells if spell[0] - s[1] < silence and s[0] - spell[1] < silence]
    ends = max([*near, spell], key=lambda s: (s[1], s[2]))
    joined = (min(s[0] for s in [*near, spell]), *ends[1:])
    return sorted([s for s in spells if s not in near] + [joined])


def found_silences(spells: list[tuple], clock: int, silence: int) -> dict[int, tuple]:
    """By its beginning, each silence after an unfinished spell: its end if it has one, name and rows."""
    nexts = [s[0] for s in spells[1:]] + [None]
    return {last: (after, name, rows) for (_, last, _, finished, name, rows), after in zip(spells, nexts)
            if not finished and (after is not None or clock >= (last + silence) // 1000)}


class _Silences(StatefulProcessor):
    """Follows one run. The clock and the watermark, which lies ``delay`` behind it, are in milliseconds."""

    def __init__(self, silence: int, delay: int):
        self.silence, self.delay = silence, delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._follow(key, [(r.first, r.last, r.event_id, r.finished, r.storage_name, r.rows_done) for r in rows],
                            timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._follow(key, [], timerValues, expiredTimerInfo.getExpiryTimeInMs())

    def close(self) -> None:
        pass

    def _follow(self, key, arrived: list[tuple], timer_values, expired: int | None = None) -> Iterator[Row]:
        if self.run.exists():
            stored, clock, revision, wake = self.run.get()
            spells = [tuple(s) for s in stored]
        elif arrived:
            spells, clock, revision, wake = [], 0, 0, None
        else:
            return
        told = found_silences(spells, clock, self.silence)
        for spell in arrived:
            spells = add_spell(spells, spell, self.silence)
        watermark = timer_values.getCurrentWatermarkInMs()
        clock = watermark + self.delay
        now = found_silences(spells, clock, self.silence)
        for since in sorted(told.keys() | now.keys()):
            if told.get(since) != now.get(since):
                revision += 1
                resumed, name, done = now.get(since, (None, None, None))
                yield Row(run_id=key[0], silent_us=since, resumed_us=resumed, storage_name=name, rows_done=done,
                          withdrawn=since not in now, revision=revision)

        # No event that counts can fall before the watermark any more.
        spells = [s for s, after in zip(spells, [*spells[1:], None]) if after is None or after[0] > watermark * 1000]
        _, last, _, finished, *_ = spells[-1]
        if wake is not None and wake != expired:
            self.handle.deleteTimer(wake)
        if finished and last < watermark * 1000:
            self.run.clear()
            return
        if finished:
            wake = last // 1000 + 1
        elif last in now:
            wake = None
        else:
            wake = max((last + self.silence) // 1000 - self.delay - 1, watermark)
        if wake is not None:
            self.handle.registerTimer(wake)
        self.run.update((spells, clock, revision, wake))


def _joiner(silence: int):
    """Turns Arrow batches of events into spells, each the row of its last event with the time of its ``first``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            events = batch.sort_by([(c, "ascending") for c in ("run_id", "last", "event_id")])
            run, at = events["run_id"].to_numpy(), events["last"].to_numpy()
            begins = np.ones(len(at), bool)
            begins[1:] = (run[1:] != run[:-1]) | (at[1:] - at[:-1] >= silence)
            ends = np.roll(begins, -1)
            yield events.filter(pa.array(ends)).append_column("first", pa.array(at[begins]))

    return join


def event_spells(events: DataFrame, silence: dt.timedelta, max_delay: dt.timedelta) -> DataFrame:
    """The events that count, those of a run joined to spells as far as they lie in the same Arrow batch.

    A spell has the times of its first and last event in microseconds, and the last one's other values.
    """
    micros = dt.timedelta(microseconds=1)
    counted = events.filter(F.col("run_id").isNotNull() & (
        epoch_micros(F.col("received_at")) - epoch_micros(F.col("event_time")) <= max_delay // micros))
    return counted.select(
        "run_id", "event_id", "storage_name", "rows_done",
        F.coalesce(F.col("status").isin("completed", "failed"), F.lit(False)).alias("finished"),
        epoch_micros(F.col("event_time")).alias("last")).mapInArrow(_joiner(silence // micros), SPELL_SCHEMA)


def silence_changes(events: DataFrame, silence: dt.timedelta = dt.timedelta(hours=1),
                    max_delay: dt.timedelta = dt.timedelta(hours=24),
                    disorder: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """What changes in the silences of a stream of progress events.

    Events received more than ``max_delay`` after their time are ignored, and so
    are those without a run or time. The stream may deliver events up to
    ``disorder`` out of the order in which they were received.
    """
    delay = max_delay + disorder
    followed = event_spells(events, silence, max_delay).withColumn("at", F.timestamp_micros("last"))
    return (followed.withWatermark("at", f"{delay // dt.timedelta(milliseconds=1)} milliseconds").groupBy("run_id")
            .transformWithState(_Silences(silence // dt.timedelta(microseconds=1), delay // dt.timedelta(milliseconds=1)),
                                LOG_SCHEMA, "append", "eventTime"))


def start_silence_alerts(events: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True,
                         **limits: dt.timedelta) -> StreamingQuery:
    """Run :func:`silence_changes` into a log of Parquet files, each change once, also across restarts."""
    writer = (silence_changes(events, **limits).writeStream.format("parquet").option("path", log_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf, setting = events.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting)
    conf.set(setting, ROCKSDB)  # the one that has timers; the query keeps its settings from the start
    try:
        return writer.start()
    finally:
        conf.set(setting, before)


def silences(spark: SparkSession, log_path: str) -> DataFrame:
    """The silences in a log as they are known now; ``resumed_at`` is null while one lasts."""
    newest = F.max_by(F.struct("storage_name", "resumed_us", "rows_done", "withdrawn"), F.col("revision"))
    at = lambda c: F.timestamp_micros(F.col(c)).cast("timestamp_ntz")
    return (spark.read.schema(LOG_SCHEMA).parquet(log_path).groupBy("run_id", "silent_us").agg(newest.alias("s"))
            .filter("NOT s.withdrawn")
            .select("run_id", "s.storage_name", at("silent_us").alias("silent_since"),
                    at("s.resumed_us").alias("resumed_at"), "s.rows_done"))
