"""The prefix trie of conversations against a plain version that lists every start."""

import hashlib
import re

import numpy as np
import pytest

from audiolake.llm.conversation_trie import RESULT, STEP, Skeleton, prefix_trie, shard_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, found in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = {m for m in below if len(m) == len(node) + 1}
        leaves = [m for m in below if not any(k[:-1] == m for k in below if k)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(node))))
        out.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children),
                 len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats from few different turns, so that many share a start; a third are copies of one."""
    rng = np.random.default_rng(seed)
    says = ["hello there", "", "what is  this\tthing", "été", "x" * 500]
    chat = {c: [("user" if i % 2 else "bot", says[rng.integers(len(says))]) for i in range(rng.integers(0, 6))]
            for c in range(n)}
    return chat | {c: chat[1] for c in range(0, n, 3)}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_equals_plain_trie(spark, partitions):
    chats = made_up_conversations(int(partitions), 200)
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    conf = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(chats)


def test_any_cut_into_shards_adds_up():
    """Borders inside a group of copies, between a path and its continuation, and at the root."""
    steps = [bytes([i]) * 16 + (i + 1).to_bytes(4, "big") for i in range(3)]
    paths = sorted((b"".join(steps[i] for i in p), c) for c, p in enumerate(
        [(), (), (0,), (0,), (0, 1), (0, 1), (0, 1), (0, 1, 2), (1,), (1, 0), (2, 2, 2, 2)]))
    whole = None
    for cut in range(1, len(paths)):
        for other in range(cut, len(paths)):
            parts = [p for p in (paths[:cut], paths[cut:other], paths[other:]) if p]
            skeleton = Skeleton([(p[0][0], p[-1][0]) for p in parts])
            rows = [r for i, p in enumerate(parts) for r in shard_nodes(
                i, np.array([c for _, c in p]), [x for x, _ in p], skeleton).to_pylist()]
            sums = {}
            for r in rows:
                if r["border"] is not None:
                    own = [r[k] for k in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
                    old = sums.get(r["border"])
                    sums[r["border"]] = own if old is None else [min(old[0], own[0]), *map(sum, zip(old[1:], own[1:]))]
            done = skeleton.finish(sums)
            above = {d[0]: d[1] for d in done}
            nodes = {tuple(d[1:]) for d in done} | {
                (r["conv_id"], r["depth"], above.get(r["parent_border"], r["parent_conv_id"]), r["n_convs"],
                 r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in rows if r["border"] is None}
            whole = whole or nodes
            assert nodes == whole
    assert len(paths[0][0]) == 0 and len(steps[0]) == STEP


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, null ids are left out, extra columns don't clash."""
    turns = spark.createDataFrame(
        [(5, 1, "user", "b"), (5, None, None, None), (6, 0, "", ""), (6, 2, "user", "b"), (None, 0, "user", "b")],
        SCHEMA).selectExpr("*", "'x' AS path", "1 AS depth", "2 AS shard", "3 AS step")
    found = {(r["conv_id"], r["depth"]): r for r in prefix_trie(turns).collect()}
    assert {k: r["n_convs"] for k, r in found.items()} == {(5, 0): 2, (5, 1): 2, (5, 2): 2}
    assert found[5, 2]["ends_sha256"] == hashlib.sha256(b"5,6").hexdigest()
    assert found[5, 0]["parent_conv_id"] is None and found[5, 0]["saved_tokens"] == 1


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b")] * 2, SCHEMA)
    assert {(r["depth"], r["saved_tokens"]) for r in prefix_trie(turns).collect()} == {(0, 0), (1, 0), (2, 0)}
    empty = prefix_trie(turns.limit(0))
    assert empty.columns == RESULT and not empty.collect()
