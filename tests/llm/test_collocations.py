"""Phrase counts and collocations against plain counting of every phrase."""

import re
from collections import Counter

import numpy as np
import pytest

from audiolake.llm import collocations as module
from audiolake.llm.collocations import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string"


def plain_counts(rows) -> dict[str, Counter]:
    out = {}
    for _, text, lang in rows:
        counts = out.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[()] += len(words)
            counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return out


def plain_collocations(rows, least, inside, top):
    out = []
    for lang, f in plain_counts(rows).items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and any(
                    q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, f[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return out


def made_up_rows(seed: int, n: int):
    """Made-up texts of few words, one of which is a third of all, with odd blanks and piece ends."""
    rng = np.random.default_rng(seed)
    words = ["the", "The", "été", "É", "a\x1fb", "x y", "-", "12", "don't", *(f"w{i}" for i in range(12))]
    odds = np.array([1 / 3, *[2 / 3 / (len(words) - 1)] * (len(words) - 1)])
    gaps = [" "] * 12 + [", ", ".", "\t", "  ", "\n", "\x0b", "! "]
    rows = [(i, "".join(w + g for w, g in zip(rng.choice(words, k, p=odds), rng.choice(gaps, k))),
             [None, "en", "de", "und"][rng.integers(4)]) for i, k in enumerate(rng.integers(0, 80, n))]
    return rows + [(n, None, "en"), (n, "", None), (n, "...", "fr"), (None, "new york city hall " * 40, "en")] + rows[:9]


@pytest.mark.parametrize("partitions", ["2", "9"])
def test_equals_plain_counting(spark, monkeypatch, partitions):
    """Few partitions leave no word too frequent for one; more make several words so."""
    monkeypatch.setattr(module, "CHUNK_BYTES", 500)
    rows = made_up_rows(int(partitions), 150)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'n' AS node", "1 AS words", "2 AS count")
        counted = {(r["lang"], r["phrase"]): r["count"] for r in frequent_phrases(docs.repartition(3), 5).collect()}
        found = [tuple(r) for r in collocations(docs.repartition(3), 5, 80, 40).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counted == {(lang, " ".join(p)): c for lang, f in plain_counts(rows).items() for p, c in f.items()
                       if (c >= 5 or not p) and (p or c)}
    assert sorted(found) == sorted(plain_collocations(rows, 5, 80, 40))


def test_edges_of_one_node_travel_together():
    nodes, paths = module.edge_rows(b"b c d e. b c d e. a b", {b"a"})
    assert dict(zip(nodes.to_pylist(), paths.to_pylist())) == {
        b"a b ": b". ", b"b ": b". c d e .2 ", b"c ": b"d e .2 ", b"d ": b"e .2 ", b"e ": b".2 "}


def test_large_counts_stay_exact(spark, monkeypatch):
    """2,000,000 times these counts doesn't fit into 64 bits."""
    big = 9_000_000_000_000_000
    rows = [("en", "", 0, 5 * big), ("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", "a b", 2, big)]
    monkeypatch.setattr(module, "frequent_phrases", lambda *a: spark.createDataFrame(
        rows, "lang string, phrase string, words int, count long"))
    assert [tuple(r) for r in collocations(spark.range(1)).collect()] == [
        ("en", 1, "a b", big, big + 1, big, 5 * big, 2_000_000 * big // (2 * big + 1))]


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, "en"), (2, ".", None)], SCHEMA)).collect() == []
