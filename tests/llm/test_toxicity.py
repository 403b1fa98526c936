import random

import numpy as np

from optlake.llm.toxicity import drop_toxic, fit, pieces_of, score_toxicity, scores, train, word_windows, worst_logits


def rows(n, seed):
    """Invented prose in which a third of the texts holds one made-up swear word."""
    rng = random.Random(seed)
    for k in range(n):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 5) + rng.choice("lmnop") for _ in range(rng.randrange(20, 200))]
        if toxic := k % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grumbledork")
        yield k, " ".join(words), int(toxic)


def test_learns_from_labels_and_scores_held_out_texts(spark, odd_docs, no_docs):
    table = spark.createDataFrame(list(rows(600, 1)), "doc_id long, text string, toxic int")
    network = fit(table, table.where("doc_id < 450").select("doc_id", "toxic"))
    test = table.where("doc_id >= 450")
    got = score_toxicity(test, network).join(test, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.95
    assert sorted(r.doc_id for r in drop_toxic(test, network).collect()) == sorted(r.doc_id for r in got if not r.predicted)
    scored = score_toxicity(odd_docs, network).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    network.threshold = -1e3  # a network that calls everything toxic
    assert scores(network, [b"", b" .,!\n", b"word"]).tolist() == [0, 0, 1]
    assert drop_toxic(odd_docs, network).columns == odd_docs.columns
    assert score_toxicity(no_docs, network).count() == 0


def test_without_labels_nothing_is_toxic(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert fit(odd_docs, none) is None
    assert {r.predicted for r in score_toxicity(odd_docs, None).collect()} == {0}


def test_gradients_match_differences():
    texts = [text.encode() for _, text, _ in rows(12, 2)]
    network = train(texts, [k % 3 == 0 for k in range(12)], epochs=1)
    rng = np.random.default_rng(0)
    words, chars = rng.integers(0, len(network.vocabulary), (32, 5)), rng.integers(0, 2048, (32, 5, 8))
    mask, truth = np.ones((32, 5, 1), np.float32), np.array([0, 1, 0, 1, 1], np.float32)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}

    def loss():
        w = network.weights
        x = w["word"][words] + w["char"][chars].sum(axis=2)
        logits = network.logits({s: x @ w[f"in_{s}"] + w[f"bias_{s}"] for s in "fb"}, mask)
        return np.mean(np.logaddexp(0, logits) - truth * logits)

    for name, grad in network.gradients(words, chars, mask, truth).items():
        weight = network.weights[name]
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weight[place] += 1e-2
        up = loss()
        weight[place] -= 2e-2
        down = loss()
        weight[place] += 1e-2
        assert abs((up - down) / 2e-2 - grad[place]) < 1e-3 + 0.05 * abs(grad[place]), name


def test_every_character_is_read():
    texts = ["short extraordinarily größenordnungsmäßig", "", "今天天气很好我们去公园散步吧" * 9, "don’t x" + "é" * 99]
    words, owner, first, rows = word_windows([t.encode() for t in texts])
    assert max(map(len, words)) <= 8
    for k, text in enumerate(texts):
        read = {}
        for start, row in zip(first[owner == k], rows[owner == k], strict=True):
            read |= {start + n: words[number - 1] for n, number in enumerate(row) if number}
        assert b"".join(read[n] for n in sorted(read)).decode() == text.replace(" ", "")
    assert pieces_of("a今天b".encode()) == [b"a", "今".encode(), "天".encode(), b"b"]


def test_finds_toxic_passages_in_text_without_spaces():
    # Invented strings of characters; the pair that marks a text as toxic is arbitrary.
    rng = random.Random(3)
    texts, labels = [], []
    for k in range(600):
        run = [rng.choice("山川木林花草鳥魚石田雨雪") for _ in range(rng.randrange(30, 90))]
        if k % 3 == 0:
            run[rng.randrange(10, len(run) - 10)] = "毒悪"
        texts.append("".join(run).encode())
        labels.append(int(k % 3 == 0))
    network = train(texts[:450], labels[:450])
    found = worst_logits(network, texts[450:]) > network.threshold
    assert np.mean(found == np.array(labels[450:], bool)) > 0.95
