"""Shards and mixtures of small tables made up for the tests."""

import collections

import pytest

import corpus_pipeline
from audiolake.llm import mixing, sharding


def test_every_shard_matches_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}", "own") for i in range(1000)] + [(7, None, None)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    found = sharding.interleave_into_shards(docs, 16).collect()
    assert len(found) == len(rows)
    sizes = collections.Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}
    total = collections.Counter(r.source for r in found)
    for (source, _), n in collections.Counter((r.source, r.shard) for r in found).items():
        assert abs(n - total[source] / 16) <= 2


def test_raked_cells_meet_their_targets(spark):
    cells = spark.createDataFrame([("a", "en", 800), ("a", "de", 100), ("b", "en", 50), (None, "de", 50)],
                                  "source string, lang string, tokens long")
    want = {"source": {"a": 0.5, "b": 0.2, None: 0.3}, "lang": {"en": 0.6, "de": 0.4}}
    targets = {d: spark.createDataFrame(list(t.items()), "value string, share double") for d, t in want.items()}
    rows = mixing.rake(cells, targets).collect()
    for d, shares in want.items():
        for value, share in shares.items():
            assert sum(r.tokens * r.factor for r in rows if r[d] == value) / 1000 == pytest.approx(share, abs=2e-3)


def test_sample_keeps_the_asked_share(spark):
    rows = [(i, "word " * (1 + i % 9), "big" if i % 3 else "small", "en" if i % 4 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(5000, None, "big", "en")], "doc_id long, text string, source string, lang string")
    found = mixing.mix_to_targets(mixing.weigh(docs)).collect()
    assert len(found) == 3001
    assert sum(r.tokens for r in found if r.sampled) / sum(r.tokens for r in found) == pytest.approx(0.5, abs=0.05)
    empty = mixing.mix_to_targets(mixing.weigh(docs.limit(0)))
    assert empty.count() == 0


def test_pipeline_drops_only_what_the_targets_demand(spark):
    schema = "doc_id long, text string, source string, lang string"
    even = spark.createDataFrame([(i, "some plain words", f"s{i % 2}", "en") for i in range(400)], schema)
    assert corpus_pipeline.mixed_sources(spark, even, "").count() == 400
    rows = [(i, "some plain words", "small" if i % 4 == 0 else "big", "en") for i in range(4000)]
    left = collections.Counter(r.source for r in corpus_pipeline.mixed_sources(
        spark, spark.createDataFrame(rows, schema), "").collect())
    assert left["small"] == 1000
    assert left["big"] / left["small"] == pytest.approx(3 ** 0.7, rel=0.05)


def test_words_count_however_they_are_separated(spark):
    texts = ["one two three", "one\ntwo\r\nthree\n", "one\ttwo\t three", "  ", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.tokens for r in mixing.weigh(docs).orderBy("doc_id").collect()] == [3, 3, 3, 0, 0, 0]
