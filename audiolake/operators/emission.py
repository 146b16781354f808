"""Choosing events that are far enough from the last chosen one, for runs of any length.

Which event comes next depends on the last one chosen, so a run looks like a
chain to be followed in order. But the event that would follow each one can be
told for all of them at once: the first later one whose measures reach its
limits. Runs are cut into blocks of consecutive events, one per partition. Each
block finds the followers inside itself and, for every event, where the chain
would leave the block and enter a later one. These jumps from block to block are
doubled until they span the whole run; then every block knows its first chosen
event and follows the chain from there by itself.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.session import materialize

NONE = -1


def followers(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For every event the first later one with any value at or over its limit, NONE without one.

    Both are arrays of events by measures.
    """
    n = len(values)
    out = np.full(n, n)
    for value, limit in zip(values.T.tolist(), limits.T.tolist()):
        # Of the later events only those above all before them can follow. They are kept from
        # the highest and farthest to the nearest; as negative heights they ascend.
        heights, places = [], []
        for i in range(n - 1, -1, -1):
            at = bisect_right(heights, -limit[i])
            if at:
                out[i] = min(out[i], places[at - 1])
            while heights and -heights[-1] <= value[i]:
                heights.pop()
                places.pop()
            heights.append(-value[i])
            places.append(i)
    return np.where(out == n, NONE, out)


def first_at(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For every row of ``limits`` the first event with any value at or over it, or the number of events."""
    best = np.full(len(limits), len(values))
    for value, limit in zip(values.T, limits.T):
        best = np.minimum(best, np.searchsorted(np.maximum.accumulate(value), limit, side="left"))
    return best


def _segments(table: pa.Table, group: str):
    """Start, end and name of every run in rows sorted by run."""
    names = table[group].to_numpy()
    cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
    return [(a, b, int(names[a])) for a, b in zip(cuts, cuts[1:]) if b > a]


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.stack([table[c].to_numpy().astype(float) for c in columns], axis=1)


def _whole(batches) -> pa.Table | None:
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held) if held else None


def choose_events(events: DataFrame, run: str, order: list[str], measures: int) -> DataFrame:
    """The rows of ``events`` on each run's chain.

    Columns ``value<k>``, ``limit<k>`` and ``start<k>`` hold the measures: a run's
    first chosen event is the first with any value at or over its start, and each
    next one the first later event with any value at or over the limit of the
    last. None of them may be null. ``run`` is a whole number and ``order`` tells a run's events apart. A
    task holds the measures of one partition; a run may span any number.
    """
    value, limit, start = ([f"{kind}{k}" for k in range(measures)] for kind in ("value", "limit", "start"))
    placed = materialize(events.repartitionByRange(run, *order).sortWithinPartitions(run, *order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    # Runs in more than one partition: at most one for each border between two.
    blocks = placed.groupBy(run, "_part").agg(*[F.max(v).alias(v) for v in value], *[F.first(s).alias(s) for s in start])
    spread = blocks.join(blocks.groupBy(F.col(run).alias("_run")).count().filter("count > 1"),
                         F.col(run) == F.col("_run"), "left_semi").collect()
    later: dict[int, list] = {}
    for b in sorted(spread, key=lambda b: b["_part"]):
        later.setdefault(b[run], []).append(b)
    entries = _entries(placed, run, value, limit, start, later) if later else {}
    columns = events.columns

    def walk(batches):
        table = _whole(batches)
        if table is None:
            return
        chosen = np.zeros(table.num_rows, bool)
        part, first = table["_part"][0].as_py(), table["_pos"][0].as_py()
        values, limits, starts = (_matrix(table, c) for c in (value, limit, start))
        for a, b, name in _segments(table, run):
            at = entries.get((name, part), NONE) - first - a if name in later else int(
                first_at(values[a:b], starts[a:a + 1])[0])
            if not 0 <= at < b - a:
                continue
            follow = followers(values[a:b], limits[a:b]).tolist()
            while at != NONE:
                chosen[a + at] = True
                at = follow[at]
        yield from table.select(columns).filter(pa.array(chosen)).to_batches()

    return placed.mapInArrow(walk, events.schema)


def _entries(placed: DataFrame, run: str, value: list[str], limit: list[str], start: list[str],
             later: dict[int, list]) -> dict[tuple[int, int], int]:
    """The first chosen event of every block of the runs in ``later``, by run and partition."""
    limits_ddl = ", ".join(f"{c} double" for c in limit)
    heights = {name: (np.array([b["_part"] for b in found]), np.array([[b[v] for v in value] for b in found], float))
               for name, found in later.items()}

    def aims(name: int, part: int, limits: np.ndarray) -> np.ndarray:
        """The block after ``part`` in which each limit is first reached, NONE without one."""
        parts, tops = heights[name]
        after = int(np.searchsorted(parts, part, side="right"))
        at = first_at(tops[after:], limits) + after
        return np.where(at < len(parts), parts[np.minimum(at, len(parts) - 1)], NONE)

    def leave(batches):
        table = _whole(batches)
        if table is None:
            return
        part, pos = table["_part"][0].as_py(), table["_pos"].to_numpy()
        values, limits = _matrix(table, value), _matrix(table, limit)
        for a, b, name in _segments(table, run):
            if name not in heights:
                continue
            last = followers(values[a:b], limits[a:b])
            for i in range(b - a - 1, -1, -1):
                last[i] = i if last[i] == NONE else last[last[i]]
            ends = limits[a:b][last]
            aim = aims(name, part, ends)
            yield pa.RecordBatch.from_pydict({
                "run": np.full(b - a, name), "at": pos[a:b], "aim": aim,
                **{c: ends[:, k] for k, c in enumerate(limit)}}).filter(pa.array(aim != NONE))

    def enter(jumps: pa.Table, events: pa.Table) -> pa.Table:
        events = events.sort_by("_pos")
        found = np.zeros(0, np.int64)
        if jumps.num_rows and events.num_rows:
            found = events["_pos"].to_numpy()[first_at(_matrix(events, value), _matrix(jumps, limit))]
        return pa.table({"run": jumps["run"].slice(0, len(found)), "at": jumps["at"].slice(0, len(found)),
                         "to": pa.array(found, pa.int64())})

    # Every chain begins before its run's first event, at a place below all of theirs.
    begin = []
    for name, found in later.items():
        limits = np.array([[found[0][s] for s in start]], float)
        aim = int(aims(name, NONE, limits)[0])
        if aim != NONE:
            begin.append((name, -1 - len(begin), aim, *limits[0].tolist()))
    schema = f"run long, at long, aim long, {limits_ddl}"
    spark = placed.sparkSession
    jumps = placed.mapInArrow(leave, schema).unionByName(spark.createDataFrame(begin, schema))
    inside = placed.filter(F.col(run).isin(list(later))).select(
        F.col(run).alias("run"), F.col("_part").cast("long").alias("aim"), "_pos", *value)
    step = materialize(jumps.groupBy("run", "aim").cogroup(inside.groupBy("run", "aim")).applyInArrow(
        enter, "run long, at long, to long").select("at", "to"))

    # After n doublings the jumps lead over 2^n blocks, and all entries up to there are known.
    reached = {b[1] for b in begin}
    longest = max(map(len, later.values()))
    span = 1
    while True:
        known = spark.createDataFrame([(r,) for r in reached], "at long")
        reached |= {r["to"] for r in step.join(F.broadcast(known), "at").collect()}  # one per block at most
        if 2 * span > longest:
            break
        step = materialize(step.join(step.select(F.col("at").alias("to"), F.col("to").alias("_next")), "to")
                           .select("at", F.col("_next").alias("to")))
        span *= 2
    at = spark.createDataFrame([(r,) for r in reached if r >= 0], "_pos long")
    return {(r[run], r["_part"]): r["_pos"] for r in placed.join(F.broadcast(at), "_pos").select(
        run, "_part", "_pos").collect()}
