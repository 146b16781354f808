"""Held-out accuracy of the text models and exact checks of their statistics."""

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiolake.llm import fingerprints, language_id, lm_scoring, queries, recurrent


def test_languages_of_held_out_documents(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/documents.parquet").collect()}
    found = [r for r in queries.document_languages(spark, data_root).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_have_no_language(spark):
    # Sentences made up for the test.
    known = spark.createDataFrame([(i, t, lang, "own") for i, (t, lang) in enumerate(
        [("the cat sat on the mat and the dog ran", "en"), ("der Hund und die Katze sind nicht hier", "de")] * 20)],
        "doc_id long, text string, lang string, lang_pred string")
    models = language_id.fit_languages(known)
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "123 ..."), (4, "the dog sat"), (5, "漢字" * 400)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify_languages(asked, models).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert [found[i].lang_rejected for i in (1, 2, 3, 4, 5)] == [True, True, True, False, True]
    assert language_id.identify_languages(asked.limit(0), models).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/labels.parquet").collect()}
    found = [r for r in queries.document_quality(spark, data_root).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in found]) > 0.9


def test_edits_follow_the_order_of_ids(spark):
    texts = {1: "abcdefghi", 2: None, 5: "xyz", 9: "é" * 30 + "q" * 30, 12: "xyz"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        own, third = texts[i] or "", len(texts[i] or "") // 3
        edited = own[:len(own) - third] + (texts[after] or "")[:third]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(own)
    assert found[5].fingerprint == found[12].fingerprint != found[1].fingerprint


def test_span_hashes_find_common_extensions():
    one, other = fingerprints.hashes_of("xxhello world!"), fingerprints.hashes_of("hello wonder")
    assert one.common_extension(2, other, 0) == len("hello wo")
    assert not one.same(0, other, 0, 3)


def test_count_scores_equal_plain_python(spark):
    texts = {i: " ".join(f"w{(i * j) % 17}" for j in range(i % 40)) for i in range(200)} | {200: None, 201: "New Word new"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = lm_scoring.score_documents(docs, F.col("doc_id") % 7 != 2).collect()
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in found if not r.learn]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_network_scores_do_not_depend_on_batching():
    rng = np.random.default_rng(1)
    network = recurrent.GatedNetwork(np.ones(9))
    network.output = rng.normal(0, 1, network.output.shape).astype(np.float32)
    texts = [np.append(rng.integers(0, 8, n), 8).astype(np.uint8) for n in (0, 3, 700, 50, 3)]
    assert np.allclose(network.score(texts), [network.score([t])[0] for t in texts], rtol=1e-4)


def test_network_learns_from_every_training_document_once(spark):
    class Tally:
        """Weights that count how often each text was learned from."""

        def __init__(self):
            self.times = np.zeros(200)

        def weights(self):
            return self.times.copy()

        def set_weights(self, flat):
            self.times = flat.copy()

        def train(self, texts):
            for t in texts:
                self.times[t[0]] += 1
            return len(texts)

    rows = [(i, i % 7 != 2, 1, bytes([i])) for i in range(200)]
    coded = spark.createDataFrame(rows, "doc_id long, learn boolean, n_tokens long, classes binary").coalesce(1)
    network = Tally()
    lm_scoring._train(coded, network)
    assert network.times.tolist() == [float(i % 7 != 2) for i in range(200)]


def test_network_learns_from_texts_of_any_length():
    for length in (1, 40, 200):
        network = recurrent.GatedNetwork(np.ones(9))
        before = network.weights()
        assert network.train([np.append(np.zeros(length - 1), 8).astype(np.uint8)]) == length
        assert not np.array_equal(network.weights(), before)


def test_gradient_equals_numerical_one():
    """A window over several texts: each weight's slope is that of the mean loss."""
    rng = np.random.default_rng(5)
    network = recurrent.GatedNetwork(rng.integers(1, 50, 7))
    network.set_weights(rng.normal(0, 0.5, len(network.weights())))
    tokens, targets = rng.integers(0, 7, (5, 3)), rng.integers(0, 7, (5, 3))
    begin = rng.normal(0, 0.5, (3, recurrent.HIDDEN)).astype(np.float32)

    def run():
        h, tape = begin, []
        for t in tokens:
            h = h * (t != 6)[:, None]
            tape.append((t, h, *network._step(h, t)))
            h = tape[-1][2]
        found = network._log_probability_of(np.concatenate([x[2] for x in tape]), targets.ravel())
        return tape, -found.astype(float).mean()

    slope, weights = network._gradient(run()[0], targets), network.weights()
    for i in rng.choice(len(weights), 150, replace=False):
        loss = []
        for step in (0.01, -0.01):
            moved = weights.copy()
            moved[i] += step
            network.set_weights(moved)
            loss.append(run()[1])
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(slope[i], abs=2e-4)


def test_probabilities_of_all_texts_add_up():
    """Over all texts of up to two tokens and the starts of longer ones, with any weights."""
    rng = np.random.default_rng(6)
    network = recurrent.GatedNetwork(rng.integers(1, 50, 5))
    network.set_weights(rng.normal(0, 0.5, len(network.weights())))
    ended = [np.array(t, np.uint8) for t in [[4], *([a, 4] for a in range(4))]]
    going_on = [np.array([a, b], np.uint8) for a in range(4) for b in range(4)]
    assert np.exp(network.score(ended + going_on)).sum() == pytest.approx(1, abs=1e-5)
