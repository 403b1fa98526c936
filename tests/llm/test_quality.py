import random

import numpy as np
import pyarrow as pa

from optlake.llm import quality
from optlake.llm.quality import fit, score_quality, train


def rows(n, seed):
    """Invented prose. Texts of poor quality use another set of words or repeat theirs."""
    rng = random.Random(seed)
    for k in range(n):
        good, kind = int(k % 3 > 0), k % 2
        letters = "abcdefghij" if good or kind else "qrstuvwxyz"
        words = [rng.choice(letters) + rng.choice("lmnop") for _ in range(rng.randrange(20, 200))]
        if not good and kind:
            words = [w for w in words for _ in range(3)]
        yield k, " ".join(words), good


def test_learns_from_labels_and_scores_held_out_texts(spark, odd_docs, no_docs):
    table = spark.createDataFrame(list(rows(900, 1)), "doc_id long, text string, quality int").repartition(3)
    model = fit(table, table.where("doc_id < 700").select("doc_id", "quality"))
    got = score_quality(table.where("doc_id >= 700"), model).join(table, "doc_id").collect()
    scores, truth = np.array([r.score for r in got]), np.array([r.quality for r in got])
    assert np.mean((scores >= 0.7) == truth) > 0.95
    assert abs(scores.mean() - truth.mean()) < 0.05
    found = score_quality(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert score_quality(no_docs, model).count() == 0


def test_without_both_labels_nothing_is_learned(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert fit(odd_docs, labels) is None
    assert {r.score for r in score_quality(odd_docs, None).collect()} == {0.5}


def test_contexts_equal_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "PART_BYTES", 40)
    texts = ["a b c, a b!", "", "x", "今天 tea", "a b c d e f g"]
    words = [["a", "b", "c", ",", "a", "b", "!"], [], ["x"], ["今", "天", "tea"], list("abcdefg")]
    sums, counts = np.zeros(quality.ROWS * quality.WIDTH), np.zeros(quality.ROWS, np.int64)
    quality.add_contexts(sums, counts, pa.array(texts))
    row = lambda w: int(quality._hashed(pa.array([w], pa.large_string()))[0])
    spots, signs = quality.random_vectors()
    want, seen = np.zeros((quality.ROWS, quality.WIDTH)), np.zeros(quality.ROWS)
    for text in words:
        for i, word in enumerate(text):
            seen[row(word)] += 1
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(text):
                    other = row(text[j])
                    np.add.at(want[row(word)], spots[:, other], signs[:, other])
    assert (counts == seen).all() and np.allclose(sums.reshape(want.shape), want)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    inputs, truth = rng.normal(size=(9, 5)), np.array([0, 1, 1, 0, 1, 1, 0, 0, 1.0])
    network = train(inputs, truth, steps=3)
    loss = lambda: np.mean(np.logaddexp(0, z := network.layers(inputs)[2]) - truth * z)
    for weight, grad in zip(network.weights, network.gradients(inputs, truth), strict=True):
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weight[place] += 1e-5
        up = loss()
        weight[place] -= 2e-5
        assert abs((up - loss()) / 2e-5 - grad[place]) < 1e-6
        weight[place] += 1e-5
