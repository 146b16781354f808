"""Distributed numbering and running sums against single-task references."""

import random

from pyspark.sql import functions as F

from audiolake.operators.indexing import dense_index, index_rows, prefix_sum


def _keys(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    # One hot group with most of the rows, several small ones and an odd empty-string file name.
    for g, n in (("hot", 3000), ("a", 5), ("b", 1), ("c", 40)):
        for i in range(n):
            rows.append((g, rng.choice(["f0", "f1", "f2", ""]), rng.randrange(10_000)))
    return spark.createDataFrame(rows, "g string, f string, r int").distinct()


def test_dense_index_matches_row_number(spark):
    keys = _keys(spark)
    got = {(r.g, r.f, r.r): r.idx for r in
           dense_index(keys, "g", ["f", "r"], out="idx", partitions=7).collect()}
    want = {}
    for row in sorted(keys.collect(), key=lambda x: (x.g, x.f, x.r)):
        want[(row.g, row.f, row.r)] = sum(1 for k in want if k[0] == row.g)
    assert got == want


def test_dense_index_with_adaptive_ranges(spark):
    """Without a fixed count, merged neighbouring ranges still number each group exactly."""
    keys = _keys(spark, seed=11)
    conf = {"spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        got = {(r.g, r.f, r.r): r.idx for r in
               dense_index(keys, "g", ["f", "r"], out="idx").collect()}
        parts = (keys.repartitionByRange("g", "f", "r")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert parts > 1
    rank = {}
    for row in sorted(keys.collect(), key=lambda x: (x.g, x.f, x.r)):
        rank[(row.g, row.f, row.r)] = sum(1 for k in rank if k[0] == row.g)
    assert got == rank


def test_index_does_not_depend_on_file_split(spark, data_root):
    clips = spark.read.parquet(f"{data_root}/clips.parquet")
    a = {tuple(r[:3]): r.row_idx for r in index_rows(clips).collect()}
    b = {tuple(r[:3]): r.row_idx for r in index_rows(clips.repartition(13)).collect()}
    assert a == b
    per_dataset = {}
    for (name, _, _), idx in a.items():
        per_dataset.setdefault(name, []).append(idx)
    for idx in per_dataset.values():
        assert sorted(idx) == list(range(len(idx)))


def test_prefix_sum_global_and_grouped(spark):
    rows = [(i, i % 3, (i * 37) % 11 - 5) for i in range(500)]
    df = spark.createDataFrame(rows, "i bigint, g int, v bigint")
    got = {r.i: r.s for r in prefix_sum(df, None, ["i"], "v", "s", partitions=5).collect()}
    running, want = 0, {}
    for i, _, v in rows:
        running += v
        want[i] = running
    assert got == want
    grouped = {r.i: r.s for r in prefix_sum(df, "g", ["i"], "v", "s", partitions=4).collect()}
    totals, want_g = {}, {}
    for i, g, v in rows:
        totals[g] = totals.get(g, 0) + v
        want_g[i] = totals[g]
    assert grouped == want_g
    assert df.agg(F.count("*")).first()[0] == 500
