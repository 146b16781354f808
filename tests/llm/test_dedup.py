"""Exact and near duplicates against brute force, on small tables made up for the tests."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiolake.llm import exact_dedup, graph, jaccard_join
from audiolake.session import store

SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(4000)]
    base = [" ".join(rng.choice(words, n)) for n in (3, 8, 40, 120, 400)]
    out = [None, "", "  \n ", "one", "ONE", "one two three", "x " * 3000]
    for text in base:
        own = text.split(" ")
        for changes in (0, 0, 1, 2, 5, 9, 20):
            new = list(own)
            for at in rng.integers(0, len(own), changes):
                new[at] = rng.choice(words)
            out.append(" ".join(new))
    return list(enumerate(out, 10))


def plain_shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()


def brute_groups(texts, words, percent):
    sets = {i: plain_shingles(t, words) for i, t in texts}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize("words,percent", [(5, 80), (4, 85), (1, 50)])
def test_similar_groups_equal_brute_force(spark, texts, words, percent):
    docs = spark.createDataFrame([(i, t, None) for i, t in texts], SCHEMA)
    rows = jaccard_join.similar_groups(docs, words, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(texts, words, percent)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(plain_shingles(t, words)) for i, t in texts}


def test_blocks_of_a_large_region_give_the_same_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 300)
    docs = spark.createDataFrame([(i, t, None) for i, t in texts], SCHEMA)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == brute_groups(texts, 5, 80)


def test_far_sets_of_a_large_region_find_each_other(spark, monkeypatch):
    """All texts share half of their words; groups among them lie in other blocks than their pivot."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 250)
    rng = np.random.default_rng(8)
    shared = " ".join(f"s{i}" for i in range(60))
    texts = []
    for group in range(12):
        own = [f"g{group}w{i}" for i in range(50)]
        for _ in range(6):
            own[rng.integers(50)] = f"n{rng.integers(1 << 30)}"
            texts.append(f"{shared} {' '.join(own)}")
    texts = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None) for i, t in texts], SCHEMA).repartition(4)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == brute_groups(texts, 5, 80)
    assert len(set(found.values())) > 5


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_linked_sets_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 100, 300, 1000]:
        whole = np.unique(rng.integers(0, 1 << 63, size, np.int64).view(np.uint64))
        for _ in range(6):
            n = int(rng.integers(0, len(whole) * (100 - percent) // 100 + 1))
            cut = int(rng.integers(0, n + 1))
            other = np.unique(np.concatenate([np.delete(whole, rng.choice(len(whole), cut, replace=False)),
                                              rng.integers(0, 1 << 63, n - cut, np.int64).view(np.uint64)]))
            both = len(np.intersect1d(whole, other))
            if n and 100 * both >= percent * (len(whole) + len(other) - both) and not np.array_equal(whole, other):
                assert len(np.intersect1d(*(jaccard_join.meeting_keys(s, percent) for s in (whole, other))))


def test_unrelated_short_texts_never_meet(spark):
    """Texts of a few words have many empty parts; those bring no two of them together."""
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{w}" for w in rng.integers(0, 10 ** 9, rng.integers(1, 45)))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    regions = jaccard_join._regions(docs, 5, 80, "text")
    members = jaccard_join._members(docs, regions, 5, "text", ["doc_id"])
    assert members.count() == 4000 and regions.isEmpty()
    assert members.filter("shingles IS NOT NULL").isEmpty()


@pytest.mark.parametrize("percent", [40, 80])
def test_linked_sets_stay_together_by_their_sketches(percent):
    """Linked sets of all sizes are in one group, sets without a common shingle are not."""
    rng = np.random.default_rng(percent)
    sets = []
    for size in (1, 2, 5, 63, 64, 65, 130, 500, 1020, 3000, 40000):
        whole = np.unique(rng.integers(0, 1 << 63, size, np.int64).view(np.uint64))
        gone = len(whole) * (100 - percent) // 100
        sets += [whole, whole[gone:], np.append(whole[:len(whole) - gone // 3], np.arange(gone // 3, dtype=np.uint64))]
    order = rng.permutation(len(sets))
    group = jaccard_join.may_link(np.array([len(sets[i]) for i in order]),
                                  [jaccard_join.sketch(sets[i]) for i in order], percent)
    place = np.argsort(order)
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[i], sets[j]))
        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            assert group[place[i]] == group[place[j]]
    if percent == 80:
        assert len({group[place[i]] for i in range(9, 30, 3)}) == 7


@pytest.mark.parametrize("block", [8000, 7])
def test_a_common_passage_alone_makes_no_region(spark, monkeypatch, block):
    """Texts that share a passage but don't link send no shingles, however many share it."""
    monkeypatch.setattr(jaccard_join, "SKETCH_BLOCK", block)
    rng = np.random.default_rng(6)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{passage} {' '.join(f'w{w}' for w in rng.integers(0, 10 ** 9, 60))}" for _ in range(60)]
    texts = list(enumerate([*texts, f"{texts[3]} end", f"{texts[40]} end"]))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    regions = jaccard_join._regions(docs, 5, 80, "text")
    assert regions.count() == 2
    members = jaccard_join._members(docs, regions, 5, "text", ["doc_id"])
    assert {r.doc_id for r in members.filter("shingles IS NOT NULL").collect()} == {3, 40, 60, 61}
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()}
    assert found == brute_groups(texts, 5, 80)


def test_sets_use_no_more_keys_than_needed():
    """One part more than linked sets can differ in, for each size band."""
    rng = np.random.default_rng(5)
    for size in (100, 350, 2000):
        shingles = np.unique(rng.integers(0, 1 << 63, size, np.int64).view(np.uint64))
        most = sum(20 * high // 80 + 1 for _, high in jaccard_join._bands(len(shingles), 80))
        assert 0 < len(jaccard_join.meeting_keys(shingles, 80)) <= most


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffled():
        env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
        names = env.blockManager().diskBlockManager().getAllFiles().mkString(" ").split(" ")
        return {n for n in names if "/shuffle_" in n}

    before = shuffled()
    rows = store(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffled() - before
    assert rows.count() == 7


def test_near_copies_are_removed_by_row(spark):
    """Repeated and null ids: only the near copies go, whatever shares their id."""
    one, two = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(3, one), (5, f"{one} more"), (5, two), (None, f"{one} end"), (None, "alone"), (None, None), (7, ""),
            (9, f"{two} x"), (5, f"{two} y")]
    left = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in spark.createDataFrame(
        [(3, one), (5, min((two, f"{two} y"), key=lambda t: _digest(spark, t))), (None, "alone"), (None, None), (7, "")],
        "doc_id long, text string").collect())


def _digest(spark, text):
    return spark.range(1).select(F.xxhash64(F.lit(text)).alias("d")).first().d


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_groups(docs).collect() == [] and jaccard_join.drop_similar(docs).collect() == []
    assert exact_dedup.mark_exact_copies(docs).collect() == []


def test_one_of_each_similar_group_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts], SCHEMA)
    left = jaccard_join.drop_similar(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(brute_groups(texts, 5, 80).values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_with_a_hot_text(spark, keep):
    rows = [(i, "hot", "own") for i in range(500)] + [(600, None, None), (601, "", None), (602, "a", None),
                                                      (602, "a", None), (None, "a", None), (603, "A", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_dedup.mark_exact_copies(docs, keep=keep).collect()
    assert len(found) == len(rows)
    pick = min if keep == "smallest" else max
    for text, ids in (("hot", range(500)), ("", (600, 601)), ("a", (602,)), ("A", (603,))):
        group = [r for r in found if (r.text or "") == text]
        assert {r.keep_id for r in group} == {pick(ids)}
        assert {r.group_size for r in group} == {len(group)}
        assert [r.doc_id for r in group if r.kept] == [pick(ids)]
    left = exact_dedup.drop_exact_copies(docs, keep=keep)
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == ["", "A", "a", "hot"]


def test_exact_copies_equal_sql(spark, data_root):
    import duckdb

    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    found = exact_dedup.mark_exact_copies(docs.select("doc_id", "text"), keep="largest").drop("text")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/documents.parquet'")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
