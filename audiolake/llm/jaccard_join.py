"""Exact n-gram Jaccard join with pivots and triangle-inequality windows.

Documents are sets of word shingles under the Jaccard distance, which is a
metric. Two sets within the threshold can differ in few shingles only, so when
all shingles are dealt by hash into more parts than that, some parts of the two
are identical: identical parts bring documents together. A document on the edge of a
size band also enters the next band, so that no border separates a link.

In a larger table more parts agree by chance. So documents that meet first
compare sketches of about a bit a shingle, which tell how many shingles two sets
differ in at least. What may still link is a region, its first document the
pivot; only documents in regions send their shingles.

Inside a region, distances to the pivot settle most pairs by the triangle
inequality. A region too large for one task is cut into blocks that all meet the
pivot. What links to it is connected; only documents farther away are compared
once more, with those of the other blocks that their window reaches.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.llm.batches import with_text_columns
from audiolake.llm.graph import components
from audiolake.llm.words import mix, shingle_set
from audiolake.session import materialize, store

# A block of a region holds about this many shingles.
BLOCK_SHINGLES = 400_000
# Where more sets than this meet, their sketches are compared in blocks of about this many.
SKETCH_BLOCK = 8_000
# Bits of the smallest and the largest sketch.
SKETCH_BITS = (64, 1 << 15)
# Regions are compared in this many turns.
TURNS = 4
# Parts added for each shingle that linked sets may differ in; as many of the smallest are left out.
SPARE_PARTS = 0.5
# A task remembers up to this many sets that it has dealt out.
SEEN_NODES = 500_000
# Bits of the filter for sets that are in a region, and bits set for each of them.
FILTER_BITS = 1 << 26
FILTER_MARKS = 4
# Up to this many ids of removed documents (8 bytes each) are sent to every task.
BROADCAST_IDS = 1_000_000


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """The size bands a set enters, as (band, largest size in it).

    A link joins a set to one of at least ``percent`` of its size; the pair
    meets in the smaller one's band.
    """
    lowest, low, out = -(-size * percent // 100), 1, []
    while low <= size:
        high = max(low, low * 3 // 2)
        if high >= lowest:
            out.append((low, high))
        low = high + 1
    return out


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts such that any two linked, different sets share one.

    In a band with sets of up to ``n`` shingles before growth, linked sets
    differ in at most ``d = (100 - percent) * n / percent`` shingles. Of
    ``d + spare + 1`` parts more than ``spare`` are then identical. Parts with
    few shingles say little, as passages shared by many texts fill them too. So each
    set leaves out its first ``spare`` parts in one order for all sets, smallest
    first: the last of the identical parts has ``spare`` others before it in
    both sets and stays. Empty parts say nothing and are never used. If a set
    has so many that they might be all that agrees, it also uses its lowest
    shingles by themselves: linked sets share one of those.
    """
    out, sparse = [], False
    spread, content = mix(shingles) >> np.uint64(32), mix(~shingles)
    for low, high in _bands(len(shingles), percent):
        differ = (100 - percent) * high // percent
        if not differ:
            continue  # only identical sets link
        spare = int(differ * SPARE_PARTS)
        parts = differ + spare + 1
        part = ((spread * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        sizes = np.bincount(part, minlength=parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, content)
        name = np.arange(parts, dtype=np.uint64) + (np.uint64(low) << np.uint64(32))
        keys = mix(mix(sums + sizes.astype(np.uint64)) ^ mix(name))
        used = np.lexsort((keys, sizes))[spare:]
        sparse |= not sizes[used[0]]
        out.append(keys[used[sizes[used] > 0]])
    if sparse:
        most = len(shingles) - -(-len(shingles) * percent // 100) + 1
        out.append(mix(~shingles[:most]))
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name shared by equal sets only."""
    if not len(shingles):
        return 0
    value = mix(np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64), len(shingles)],
                         np.uint64))
    return int(mix(value[:1] + value[1:2] * np.uint64(3) + value[2:] * np.uint64(7)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """Bits that tell for each bucket of shingles whether it holds an odd number of them.

    There is at least a bit for each shingle, up to the largest sketch. Two sketches differ in
    no more bits than their sets in shingles. Both halves of one combined by XOR are the sketch of half the size.
    """
    smallest, largest = SKETCH_BITS
    bits = min(max(smallest, 1 << (max(len(shingles), 1) - 1).bit_length()), largest)
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """A group number for each set; sets in different groups have no link.

    The number is the place of the group's first set. Larger sketches are folded
    to the size of the smaller ones that they are compared with.
    """
    group = np.arange(len(sizes))
    widths = np.fromiter(map(len, sketches), np.int64, len(sketches))
    rows, at = np.zeros((0, widths.max() // 8), np.uint64), np.zeros(0, np.int64)
    for width in np.unique(widths)[::-1]:
        while rows.shape[1] > width // 8:
            half = rows.shape[1] // 2
            rows = rows[:, :half] ^ rows[:, half:]
        own = np.flatnonzero(widths == width)
        rows = np.concatenate([np.frombuffer(b"".join(sketches[i] for i in own), "<u8").reshape(len(own), -1), rows])
        at = np.concatenate([own, at])
        for i, mine in enumerate(own):
            # Sets before this one have been compared with it.
            others = at[i + 1:]
            room = np.flatnonzero((group[others] != group[mine]) & (
                100 * np.minimum(sizes[others], sizes[mine]) >= percent * np.maximum(sizes[others], sizes[mine])))
            if len(room):
                differ = np.bitwise_count(rows[i + 1 + room] ^ rows[i]).sum(axis=1, dtype=np.int64)
                others = others[room]
                hits = others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[mine])]
                if len(hits):
                    joined = np.append(group[hits], group[mine])
                    group[np.isin(group, joined)] = joined.min()
    return group


class Region:
    """Sets to be compared, the first of which is their pivot."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        _, self._flat = np.unique(np.concatenate(sets), return_inverse=True)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._marks = np.zeros(self._flat.max() + 1, bool)
        self.percent = percent
        shared = self.overlap(0)
        self.distance = 1 - shared / (self.sizes + self.sizes[0] - shared)
        self.near = self.linked(0, shared)

    def overlap(self, i: int) -> np.ndarray:
        """How many shingles each set has in common with set ``i``."""
        own = self._flat[self._starts[i]:self._starts[i] + self.sizes[i]]
        self._marks[own] = True
        shared = np.add.reduceat(self._marks[self._flat], self._starts, dtype=np.int64)
        self._marks[own] = False
        return shared

    def linked(self, i: int, shared: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (self.sizes + self.sizes[i] - shared)

    def links(self, waiting: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect what the threshold connects between ``waiting`` and ``others``.

        Sets linked to the pivot are settled among themselves. Each waiting
        one is compared with those whose distance to the pivot leaves room for
        a link and which it isn't yet connected to.
        """
        group = np.where(self.near, 0, np.arange(len(self.sizes)))
        open_, out = others | waiting, []
        window = 1 - self.percent / 100 + 1e-9
        for i in np.flatnonzero(waiting):
            size = self.sizes[i]
            room = (open_ & (group != group[i]) & (np.abs(self.distance - self.distance[i]) <= window)
                    & (100 * np.minimum(self.sizes, size) >= self.percent * np.maximum(self.sizes, size)))
            if room.any():
                hits = np.flatnonzero(room & self.linked(i, self.overlap(i)))
                for g in np.unique(group[hits]):
                    out.append((int(i), int(hits[group[hits] == g][0])))
                group[np.isin(group, np.append(group[hits], group[i]))] = min([group[i], *group[hits]])
            open_[i] = False
        return out


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what the Jaccard threshold connects among ``sets``."""
    region = Region(sets, percent)
    return [(0, int(i)) for i in np.flatnonzero(region.near) if i] + region.links(
        ~region.near, np.ones(len(sets), bool))


def _pack(shingles: np.ndarray) -> bytes:
    """Six bytes of each hash: enough to tell the shingles of one region apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    six = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return np.pad(six, ((0, 0), (0, 2))).view("<u8").ravel()


LINKS = "a long, b long, far double"


def _block_links(percent: int):
    """Links inside one block and to its region's pivot, which comes first.

    In a region of several blocks, sets that don't link to the pivot also give a
    row of their own, with their distance to it.
    """
    def run(table: pa.Table) -> pa.Table:
        pivot, blocks = table["pivot"][0].as_py(), table["blocks"][0].as_py()
        rows = sorted(zip(table["node"].to_pylist(), table["shingles"].to_pylist()), key=lambda r: (r[0] != pivot, r[0]))
        names, a, b, far = [n for n, _ in rows], [], [], []
        if len(rows) > 1:
            region = Region([_unpack(s) for _, s in rows], percent)
            found = [(0, int(i)) for i in np.flatnonzero(region.near) if i] + region.links(
                ~region.near, np.ones(len(rows), bool))
            a, b, far = [names[i] for i, _ in found], [names[j] for _, j in found], [None] * len(found)
            if blocks > 1:
                away = np.flatnonzero(~region.near)
                a += [pivot] * len(away)
                b += [names[i] for i in away]
                far += region.distance[away].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "far": pa.array(far, pa.float64())})
    return run


def _far_links(percent: int):
    """Links between the far sets of a region and those of one of its blocks; the pivot comes first."""
    def run(table: pa.Table) -> pa.Table:
        pivot = table["pivot"][0].as_py()
        rows = sorted(set(zip(table["node"].to_pylist(), table["is_far"].to_pylist(), table["shingles"].to_pylist())),
                      key=lambda r: (r[0] != pivot, r[0], not r[1]))
        rows = [r for i, r in enumerate(rows) if not i or r[0] != rows[i - 1][0]]
        far = np.array([r[1] for r in rows], bool)
        found = Region([_unpack(r[2]) for r in rows], percent).links(far, ~far) if far.any() else []
        return pa.table({"a": pa.array([rows[i][0] for i, _ in found], pa.int64()),
                         "b": pa.array([rows[j][0] for _, j in found], pa.int64())})
    return run


def _filter_places(node, i: int):
    """The place of a node's ``i``-th mark; ``node`` is a number, or a column's name for an expression."""
    if isinstance(node, str):
        return F.pmod(F.expr(f"({node} & {FILTER_BITS - 1}) + {i} * (shiftrightunsigned({node}, 26) | 1)"),
                      F.lit(FILTER_BITS))
    node &= (1 << 64) - 1
    return ((node & (FILTER_BITS - 1)) + i * (node >> 26 | 1)) & (FILTER_BITS - 1)


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets every ``node`` pass, and few others."""
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    flags = nodes.select(F.explode(F.array(*[_filter_places("node", i) for i in range(FILTER_MARKS)])).alias("bit"))
    words = flags.groupBy(F.expr("bit DIV 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))
    # At most FILTER_BITS / 64 rows, however many nodes there are.
    for at, value in zip(*(c.to_numpy() for c in words.toArrow().columns)):
        bits[at] = np.int64(value).view(np.uint64)
    return bits


def _meetings(docs: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """``first, node`` of every set that has a part in common with others, the smallest of which is the first.

    Every set also has a row with its ``n_shingles`` and ``sketch``, which are null in the others.
    """
    seen = set()

    def parts(texts):
        found = []
        for t in texts:
            s = shingle_set(t, words)
            node = set_name(s)
            # Copies in one partition enter once, or a few times if it has very many texts.
            known = node in seen
            found.append({"node": node, "meets": [] if known else meeting_keys(s, percent),
                          "own": None if known else {"n_shingles": len(s), "sketch": sketch(s)}})
            if len(seen) >= SEEN_NODES:
                seen.clear()
            seen.add(node)
        return {"_set": found}

    met = Window.partitionBy("meet").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = "struct<n_shingles:long,sketch:binary>"
    # A set's sketch travels with its keys, in a row of its own, so that texts are read once.
    rows = F.expr(f"""concat(transform(_set.meets, m -> struct(m AS meet, CAST(NULL AS {own}) AS own)),
                             IF(_set.own IS NULL, array(), array(struct(_set.node AS meet, _set.own AS own))))""")
    return store(with_text_columns(docs, text, f"_set struct<node:long,meets:array<long>,own:{own}>", parts, [])
                 .select(F.col("_set.node").alias("node"), F.explode(rows).alias("row"))
                 .select("node", "row.meet", "row.own.n_shingles", "row.own.sketch")
                 .select(F.first("node").over(met).alias("first"), "node", "n_shingles", "sketch")
                 .filter("node != first OR sketch IS NOT NULL").distinct(), "meetings")


def _group_sketches(percent: int):
    """``pivot, node`` of the sets in one task that may link, the pivot being the smallest of them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        nodes = table["node"].to_numpy()
        group = may_link(table["n_shingles"].to_numpy(), table["sketch"].to_pylist(), percent)
        inside = group != np.arange(len(group))
        return pa.table({"pivot": nodes[group[inside]], "node": nodes[inside]})
    return run


def _regions(docs: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """``pivot, node`` of the sets that met and whose sketches leave room for links; the pivot is the smallest.

    Any two linked, different sets are in one region. Where very many sets met, they
    are cut into blocks, and each two blocks are compared in a task of their own.
    """
    rows = _meetings(docs, words, percent, text)
    sketches = rows.filter("sketch IS NOT NULL").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    met = rows.filter("sketch IS NULL").select("first", "node")
    met = met.unionByName(met.select("first", F.col("first").alias("node")).distinct())
    # So many sets meet in few places only.
    blocks = F.broadcast(met.groupBy("first").agg(
        F.ceil(F.count(F.lit(1)) / SKETCH_BLOCK).cast("int").alias("blocks")).filter("blocks > 1"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = met.join(blocks, "first", "left").select(
        "first", "node", F.coalesce(block, F.lit(0)).alias("block"),
        F.explode(F.expr("IF(blocks IS NULL, array(0), sequence(0, blocks - 1))")).alias("other"), "blocks").filter(
        "blocks IS NULL OR block != other").select(
        "first", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return store(placed.join(sketches, "node").groupBy("first", "low", "high").applyInArrow(
        _group_sketches(percent), "pivot long, node long").distinct(), "regions")


def _members(docs: DataFrame, regions: DataFrame, words: int, text: str, keep: list[str]) -> DataFrame:
    """Every document's ``node, n_shingles``, and its ``shingles`` where the set is in a region."""
    nodes = regions.select("node").unionByName(regions.select(F.col("pivot").alias("node")))
    wanted = docs.sparkSession.sparkContext.broadcast(_node_filter(nodes))

    def describe(texts):
        out = {"n_shingles": [], "node": [], "shingles": []}
        for t in texts:
            s = shingle_set(t, words)
            node = set_name(s)
            places = [_filter_places(node, i) for i in range(FILTER_MARKS)]
            met = all(int(wanted.value[at >> 6]) >> (at & 63) & 1 for at in places)
            for name, value in zip(out, (len(s), node, _pack(s) if met else None)):
                out[name].append(value)
        return out

    return materialize(with_text_columns(docs, text, "n_shingles long, node long, shingles binary", describe, keep))


def _placed(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each region's number of blocks, and all of its sets with their block; the pivot is in every one."""
    blocks = materialize(regions.groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    inside = regions.join(blocks, "pivot").select(
        "pivot", "node", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    pivots = blocks.select("pivot", F.col("pivot").alias("node"), "blocks",
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return blocks, materialize(inside.unionByName(pivots))


def _compare(rows: DataFrame, shingles: DataFrame, groups: list[str], links, schema: str) -> DataFrame:
    """What ``links`` finds in each of the ``groups`` of ``rows``, given the sets' shingles.

    The regions take turns, as a set travels once for each region it is in: only
    the sets of one turn lie in shuffle files at a time.
    """
    turns = [store(rows.filter(F.pmod(F.xxhash64("pivot"), F.lit(TURNS)) == turn).join(shingles, "node")
                   .groupBy(*groups).applyInArrow(links, schema), "region-links") for turn in range(TURNS)]
    return reduce(DataFrame.unionByName, turns)


def _links(members: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """The links ``a, b`` found inside all regions."""
    met = members.filter("shingles IS NOT NULL")
    regions = materialize(regions.join(met.select("node", "n_shingles").distinct(), "node"))
    shingles = met.select("node", "shingles").dropDuplicates(["node"])
    blocks, placed = _placed(regions)
    first = _compare(placed, shingles, ["pivot", "block"], _block_links(percent), LINKS)
    far = first.filter("far IS NOT NULL")
    links = first.filter("far IS NULL").select("a", "b")
    if far.isEmpty():
        return links
    # Far sets meet every block of their region, in groups of a block's size.
    away = far.select(F.col("a").alias("pivot"), F.col("b").alias("node")).join(regions, ["pivot", "node"])
    groups = away.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("groups"))
    waiting = away.join(groups, "pivot").join(blocks, "pivot").select(
        "pivot", "node", F.pmod(F.xxhash64("node"), F.col("groups")).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_far"))
    others = placed.join(groups, "pivot").select(
        "pivot", "node", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "block",
        F.lit(False).alias("is_far"))
    return links.unionByName(_compare(waiting.unionByName(others), shingles, ["pivot", "group", "block"],
                                      _far_links(percent), "a long, b long"))


def _grouped(docs: DataFrame, words: int, percent: int, text: str, keep: list[str]) -> DataFrame:
    """``keep``, ``n_shingles`` and ``_group``, a number for each group of linked documents."""
    regions = _regions(docs, words, percent, text)
    members = _members(docs, regions, words, text, keep)
    links = components(_links(members, regions, percent))
    return members.select(*keep, "n_shingles", "node").join(
        links.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        *keep, "n_shingles", F.coalesce("component", "node").alias("_group"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document's own included. A text with
    fewer words is one shingle; texts without words, and null texts, link with
    nothing. Repeated ids keep a row each; a null id never names a component
    unless all its members' ids are null. An empty table gives no rows. The
    result tells groups only, not which or how many documents each one links to.
    """
    named = materialize(_grouped(docs, words, percent, text, [doc_id]))
    lowest = named.filter("n_shingles > 0").groupBy("_group").agg(F.min(doc_id).alias("_lowest"))
    return named.join(lowest.withColumnRenamed("_group", "_of"),
                      (F.col("_group") == F.col("_of")) & (F.col("n_shingles") > 0), "left").select(
        doc_id, "n_shingles", F.coalesce("_lowest", doc_id).alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Null ids rank behind all others. Rows are told apart by id and text: of
    rows that agree in both, all stay or none does. Texts without words stay.
    """
    keys = ["_id", "_digest"]
    marked = docs.select(F.col(text).alias("_said"), F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_digest"))
    named = materialize(_grouped(marked, words, percent, "_said", keys).filter("n_shingles > 0"))
    kept = named.groupBy("_group").agg(F.min(F.struct(F.col("_id").isNull(), *keys)).alias("_kept"),
                                       F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    gone = materialize(named.join(kept, "_group").filter(~F.struct(*keys).eqNullSafe(F.struct("_kept._id", "_kept._digest")))
                       .select(F.col("_id").alias("_gone"), F.col("_digest").alias("_text")).distinct())
    if gone.count() <= BROADCAST_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, F.col(doc_id).eqNullSafe(F.col("_gone")) & (F.xxhash64(text) == F.col("_text")), "left_anti")
