"""The prefix trie of all conversations: which openings they share, and how many tokens that saves.

Every conversation becomes a path with one step per turn. The paths are sorted
and cut into shards of consecutive ones. Only a node that lies on the border of
two shards can have members in both; these nodes are the common starts of the
neighbouring paths at each border, and their trie, the skeleton, goes to every
task. A shard finishes all its other nodes alone. Of the skeleton's nodes the
shards give partial sums, which are added up afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.session import materialize

# A step is the digest of a turn's role and text (16 bytes) and its number of words (4 bytes).
STEP = 20
WORD = r"[^\x20\x09-\x0D]+"

NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")
SHARD_SCHEMA = f"{NODE_SCHEMA}, border int, parent_border int, shard int, ends string"
RESULT = [c.split()[0] for c in NODE_SCHEMA.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                       turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, path``: the steps of each conversation in the order of its turns.

    See :func:`prefix_trie` for odd rows.
    """
    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary"))
    words = F.lpad(F.hex(F.regexp_count(said, F.lit(WORD)).cast("long")), 8, "0")
    steps = turns.select(F.col(conv_id).cast("long").alias("conv_id"),
                         F.struct(F.col(turn).alias("turn"), F.concat(digest, words).alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(
            F.col(conv_id).cast("long").alias("conv_id"), F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    ordered = F.sort_array(F.collect_list("step"))
    return (steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("steps"))
            .select("conv_id", F.unhex(F.array_join(F.col("steps.step"), "")).alias("path")))


def shared_steps(a: bytes, b: bytes) -> int:
    """How many steps two paths have in common from their start."""
    n = min(len(a), len(b)) // STEP
    x, y = (np.frombuffer(p, np.uint8, n * STEP).reshape(n, STEP) for p in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else n


class Skeleton:
    """The trie of the nodes that several shards share; node 0 is the root."""

    def __init__(self, borders: list[tuple[bytes, bytes]]):
        """``borders``: the first and last path of every shard, in order."""
        self.children: dict[tuple[int, bytes], int] = {}
        self.parent, self.words = [-1], [0]
        for (_, before), (after, _) in zip(borders, borders[1:]):
            node = 0
            for i in range(shared_steps(before, after)):
                step = after[i * STEP:(i + 1) * STEP]
                if (node, step) not in self.children:
                    self.children[node, step] = len(self.parent)
                    self.parent.append(node)
                    self.words.append(int.from_bytes(step[-4:], "big"))
                node = self.children[node, step]

    def walk(self, path: bytes) -> list[int]:
        """The skeleton's nodes along a path, without the root."""
        node, out = 0, []
        for i in range(0, len(path), STEP):
            node = self.children.get((node, path[i:i + STEP]))
            if node is None:
                break
            out.append(node)
        return out

    def finish(self, sums: dict[int, tuple]) -> list[tuple]:
        """Rows ``border`` and the node columns but for the last, from the added partial sums.

        ``sums`` has ``conv_id, n_convs, n_children, n_leaves, saved_tokens`` by node.
        """
        total = [list(sums[i]) for i in range(len(self.parent))]
        depth = [0] * len(total)
        for i, p in enumerate(self.parent[1:], 1):
            depth[i] = depth[p] + 1
            total[p][2] += 1
        for i in range(len(total) - 1, -1, -1):  # children have higher numbers than their parents
            own = total[i]
            own[3] += own[2] == 0
            own[4] += (own[1] - 1) * self.words[i]
            if i:
                total[self.parent[i]][3] += own[3]
                total[self.parent[i]][4] += own[4]
        return [(i, t[0], depth[i], total[self.parent[i]][0] if i else None, *t[1:]) for i, t in enumerate(total)]


def _joined_ids(ids: np.ndarray, starts: np.ndarray) -> list[str]:
    names = list(map(str, ids.tolist()))
    return [",".join(names[a:b]) for a, b in zip(starts, [*starts[1:], len(names)])]


def shard_nodes(shard: int, ids: np.ndarray, paths: list[bytes], skeleton: Skeleton) -> pa.Table:
    """The nodes of consecutive sorted paths; ``border`` marks partial ones of the skeleton."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // STEP
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, STEP)
    row = np.repeat(np.arange(len(paths)), lengths)
    depth = np.arange(len(flat)) - starts[row]

    # A step continues a node of the path before if all steps up to it are the same.
    before = np.where((row > 0) & (depth < lengths[row - 1]), starts[row - 1] + depth, -1)
    differs = (before < 0) | (flat != flat[before]).any(axis=1)
    shared = lengths.copy()
    filled = np.flatnonzero(lengths)
    if len(filled):
        shared[filled] = np.minimum.reduceat(np.where(differs, depth, lengths[row]), starts[filled])
    order = np.argsort(depth, kind="stable")
    opens = (depth >= shared[row])[order]
    node = np.empty(len(flat), np.int64)
    node[order] = np.cumsum(opens)  # 0 is the root; deeper nodes have higher numbers
    first = order[opens]
    n = len(first) + 1
    parent = np.concatenate([[-1], np.where(depth[first] > 0, node[first - 1], 0)]).astype(np.int64)
    level = np.concatenate([[0], depth[first] + 1])

    border = np.full(n, -1, np.int64)
    border[0] = 0
    for r in (0, len(paths) - 1):
        along = skeleton.walk(paths[r])
        border[node[starts[r]:starts[r] + len(along)]] = along
    members = np.bincount(node, minlength=n)
    members[0] = len(paths)
    lowest = np.full(n, ids.min())
    if len(first):
        lowest[1:] = np.minimum.reduceat(ids[row[order]], np.flatnonzero(opens))
    own = border < 0
    children = np.bincount(parent[own], minlength=n)
    words = np.concatenate([[0], flat[first, -4:].copy().view(">u4").ravel()]).astype(np.int64)
    leaves, saved = (own & (children == 0)).astype(np.int64), np.where(own, (members - 1) * words, 0)
    levels = np.searchsorted(level, np.arange(level[-1] + 2))
    for a, b in zip(levels[-2:0:-1], levels[:1:-1]):
        up = np.arange(a, b)[own[a:b]]
        np.add.at(leaves, parent[up], leaves[up])
        np.add.at(saved, parent[up], saved[up])

    last = np.where(lengths > 0, node[np.minimum(starts + lengths - 1, max(len(flat) - 1, 0))] if len(flat) else 0, 0)
    groups = np.flatnonzero(np.diff(last, prepend=-1))
    ends = np.full(n, "", object)
    ends[last[groups]] = _joined_ids(ids, groups)
    digests = [None if b >= 0 else hashlib.sha256(e.encode()).hexdigest() for e, b in zip(ends, border.tolist())]
    open_parent = np.where(parent >= 0, border[parent], -1)
    return pa.table({
        "conv_id": lowest, "depth": level, "parent_conv_id": pa.array(lowest[parent], mask=(parent < 0) | (open_parent >= 0)),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(digests, pa.string()), "border": pa.array(border.astype(np.int32), mask=own),
        "parent_border": pa.array(open_parent.astype(np.int32), mask=open_parent < 0),
        "shard": np.full(n, shard, np.int32),
        "ends": pa.array([e if b >= 0 else None for e, b in zip(ends, border.tolist())], pa.string())})


def _digest_ends(batches):
    """SHA-256 of each border node's ids; its rows come in the order of the shards."""
    node, digest, empty = None, None, True
    for batch in batches:
        done = []
        for border, ends in zip(batch.column("border").to_pylist(), batch.column("ends")):
            if border != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest, empty = border, hashlib.sha256(), True
            part = ends.as_py()
            if part:
                digest.update(part.encode() if empty else b"," + part.encode())
                empty = False
        yield pa.RecordBatch.from_pydict({"border": pa.array([b for b, _ in done], pa.int32()),
                                          "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"border": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct start of a conversation: a sequence of first turns by role and text.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` the
    number of turns, so the two name the node's last turn; the root has depth 0
    and no parent. ``n_convs`` counts the conversations that begin so,
    ``n_children`` the different next turns, ``n_leaves`` the nodes without any
    in the subtree. ``saved_tokens`` adds up, over the subtree, the words of each
    node's last turn for every conversation but one: what a cache of prefixes
    needn't read again. ``ends_sha256`` is the SHA-256 of the ids of those that
    end here, in ascending order and joined by commas.

    Turns are ordered by ``turn``, nulls first; a null role or text is empty.
    Turns with equal numbers are ordered by a digest of what they say, and a
    repeated row is a turn of its own. Turns without a conversation id are left
    out. ``conversations`` may name ids that count even without a turn. Empty
    tables give no rows. A conversation's path, 20 bytes a turn, is held in one
    piece; texts of any length are reduced to it where they are read.
    """
    spark = turns.sparkSession
    paths = materialize(conversation_paths(turns, conversations, conv_id, turn, role, text))
    # The shards are fixed by the checkpoint: nodes on their borders are looked up below.
    shards = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .withColumn("shard", F.spark_partition_id()))
    # Two paths per shard, however many conversations there are.
    borders = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    if not borders:
        return spark.createDataFrame([], NODE_SCHEMA)
    skeleton = Skeleton([(bytes(b["first"]), bytes(b["last"])) for b in sorted(borders, key=lambda b: b["shard"])])
    shared = spark.sparkContext.broadcast(skeleton)

    def finish_shard(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            yield from shard_nodes(table["shard"][0].as_py(), table["conv_id"].to_numpy(), table["path"].to_pylist(),
                                   shared.value).to_batches(max_chunksize=50_000)

    nodes = materialize(shards.mapInArrow(finish_shard, SHARD_SCHEMA))
    partial = nodes.filter("border IS NOT NULL")
    sums = partial.groupBy("border").agg(F.min("conv_id"), *[F.sum(c) for c in (
        "n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    finished = spark.createDataFrame(
        skeleton.finish({r[0]: tuple(r[1:]) for r in sums}),
        "border int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long")
    ends = (partial.select("border", "shard", "ends").repartition("border").sortWithinPartitions("border", "shard")
            .mapInArrow(_digest_ends, "border int, ends_sha256 string"))
    # As many rows as the skeleton has nodes; every task has just had that trie.
    above = F.broadcast(finished.select(F.col("border").alias("parent_border"), F.col("conv_id").alias("_above")))
    inner = (nodes.filter("border IS NULL").join(above, "parent_border", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return inner.select(*RESULT).unionByName(finished.join(ends, "border").select(*RESULT))
