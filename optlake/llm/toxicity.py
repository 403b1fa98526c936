"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of pieces: short words, and longer ones or runs without
spaces in several parts, so that every character is read. Each piece enters as a learned vector of
its own, if it is in the vocabulary, plus vectors of its characters. The network is
trained in numpy on a bounded sample of labelled texts, then scores every window of every text;
a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.llm.words import WORD_BYTES, id_and_text, split_words, texts_as_bytes

WINDOW, STRIDE = 32, 24
HIDDEN, WIDTH = 8, 12
CHARS = 8  # bytes of a piece, at most
# Labelled texts of either class that the network is fitted on, at most.
SAMPLE_PER_CLASS = 1000
VOCABULARY = 20_000
# Text that is split and scored at once, and rows that are filtered at once. An idle worker keeps
# the most memory it ever needed, so both are small.
PART_BYTES = 1 << 20
PART_ROWS = 256


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def pieces_of(word: bytes) -> list[bytes]:
    """The word in parts of up to CHARS bytes that together hold all its characters.

    Letters of three bytes or more stand alone: most of their scripts write no spaces, and a word
    within a run then looks the same wherever the run starts.
    """
    if len(word) <= CHARS and max(word) < 0xE0:
        return [word]
    parts, joins = [b""], True
    for letter in word.decode("utf-8", "replace"):
        raw = letter.encode()
        alone = len(raw) > 2 and letter.isalpha()
        if alone or not joins or len(parts[-1]) + len(raw) > CHARS:
            parts.append(b"")
        parts[-1] += raw
        joins = not alone
    return [part for part in parts if part]


def char_codes(words: list[bytes]) -> np.ndarray:
    """Rows of CHARS indexes into the table of characters by place: the first five bytes of each
    piece, then the last three."""
    parts = [np.array(words, "S5"), np.array([w[-3:] for w in words], "S3")]
    codes = np.concatenate([p.view(np.uint8).reshape(len(words), p.itemsize) for p in parts], axis=1)
    return codes + 256 * np.arange(CHARS)


@dataclass
class Network:
    """Weights by name, and the words that have a vector of their own."""

    vocabulary: dict[bytes, int]
    weights: dict[str, np.ndarray]
    threshold: float = 0.0

    @classmethod
    def fresh(cls, vocabulary: dict[bytes, int], rng: np.random.Generator) -> Network:
        shapes = {"word": (len(vocabulary) + 1, WIDTH), "char": (256 * CHARS, WIDTH), "attend": (2 * HIDDEN,),
                  "out": (2 * HIDDEN,), "bias": (1,)}
        for side in "fb":
            shapes |= {f"in_{side}": (WIDTH, 3 * HIDDEN), f"gate_{side}": (HIDDEN, 2 * HIDDEN),
                       f"new_{side}": (HIDDEN, HIDDEN), f"bias_{side}": (3 * HIDDEN,)}
        scale = {"word": 0.3, "char": 0.1, "bias": 0, "attend": 0.3, "out": 0.3, "bias_f": 0, "bias_b": 0}
        return cls(vocabulary, {name: rng.normal(0, scale.get(name, 0.35), shape).astype(np.float32)
                                for name, shape in shapes.items()})

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """Input vectors of words."""
        own = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        return self.weights["word"][own] + self.weights["char"][char_codes(words)].sum(axis=1)

    def recur(self, side: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of one direction; inputs are (step, window, 3 * HIDDEN), already projected."""
        w, h = self.weights, np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)) if side == "f" else reversed(range(len(inputs))):
            gates = _sigmoid(inputs[t, :, :2 * HIDDEN] + h @ w[f"gate_{side}"])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(inputs[t, :, 2 * HIDDEN:] + (reset * h) @ w[f"new_{side}"])
            step = update * mask[t]
            if keep is not None:
                keep.append((t, h, reset, update, new))
            h = h + step * (new - h)
            states[t] = h
        return states

    def pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention weights over the steps of each window, and the weighted sum of states."""
        raw = np.where(mask[..., 0] > 0, states @ self.weights["attend"], -1e9)
        weights = np.exp(raw - raw.max(axis=0))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("tb,tbh->bh", weights, states)

    def logits(self, inputs: dict[str, np.ndarray], mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.recur(side, inputs[side], mask) for side in "fb"], axis=2)
        return self.pooled(states, mask)[1] @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, words: np.ndarray, chars: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy of (step, window) word and character indexes."""
        w, steps, size = self.weights, *words.shape
        x = w["word"][words] + w["char"][chars].sum(axis=2)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.recur(s, x @ w[f"in_{s}"] + w[f"bias_{s}"], mask, kept[s]) for s in "fb"], axis=2)
        weights, pooled = self.pooled(states, mask)
        error = (_sigmoid(pooled @ w["out"] + w["bias"][0]) - truth) / size
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = np.outer(error, w["out"])
        d_weights = np.einsum("tbh,bh->tb", states, d_pooled)
        d_raw = weights * (d_weights - (weights * d_weights).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_raw, states)
        d_states = weights[..., None] * d_pooled + d_raw[..., None] * w["attend"]
        d_x = np.zeros_like(x)
        for n, side in enumerate("fb"):
            gate, new_w = w[f"gate_{side}"], w[f"new_{side}"]
            d_inputs = np.zeros((steps, size, 3 * HIDDEN), np.float32)
            d_gate, d_new_w = np.zeros_like(gate), np.zeros_like(new_w)
            d_h = np.zeros((size, HIDDEN), np.float32)
            for t, h, reset, update, new in reversed(kept[side]):
                d_h = d_h + d_states[t, :, n * HIDDEN:(n + 1) * HIDDEN]
                step = update * mask[t]
                d_new = d_h * step * (1 - new * new)
                d_update = d_h * mask[t] * (new - h) * update * (1 - update)
                back = d_new @ new_w.T
                d_both = np.concatenate([back * h * reset * (1 - reset), d_update], axis=1)
                d_new_w += (reset * h).T @ d_new
                d_gate += h.T @ d_both
                d_inputs[t] = np.concatenate([d_both, d_new], axis=1)
                d_h = d_h * (1 - step) + back * reset + d_both @ gate.T
            grads |= {f"gate_{side}": d_gate, f"new_{side}": d_new_w, f"bias_{side}": d_inputs.sum(axis=(0, 1)),
                      f"in_{side}": np.tensordot(x, d_inputs, ([0, 1], [0, 1]))}
            d_x += d_inputs @ w[f"in_{side}"].T
        for name, places in (("word", words[..., None]), ("char", chars)):
            grads[name] = np.zeros_like(w[name])
            for k in range(places.shape[2]):
                np.add.at(grads[name], places[..., k].ravel(), d_x.reshape(-1, WIDTH))
        return grads


def word_windows(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pieces, then the text, first piece and piece numbers of every window.

    Windows overlap and cover all pieces; the numbers count from 1 and 0 pads. A text without
    words has one window, all padding.
    """
    clean = pa.array([raw.translate(WORD_BYTES).strip() for raw in texts], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(clean)
    coded = split.flatten().dictionary_encode()
    parts = [pieces_of(w) if w else [] for w in coded.dictionary.cast(pa.binary()).to_pylist()]
    known: dict[bytes, int] = {}
    row = np.array([known.setdefault(p, len(known) + 1) for part in parts for p in part], np.int64)
    words, sizes = list(known), np.array([len(part) for part in parts], np.int64)
    indices = coded.indices.to_numpy()
    ends = np.append(0, np.cumsum(sizes[indices]))  # pieces before each word of the texts
    inside = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes[indices])
    numbers = np.append(row[np.repeat((np.cumsum(sizes) - sizes)[indices], sizes[indices]) + inside], 0)
    bounds = ends[split.offsets.to_numpy()]
    count = 1 + np.maximum(0, -(-(np.diff(bounds) - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(texts)), count)
    first = STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    places = (bounds[owner] + first)[:, None] + np.arange(WINDOW)
    return words, owner, first, numbers[np.where(places < bounds[owner + 1][:, None], places, len(numbers) - 1)]


def window_logits(network: Network, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first piece, logit) of every window."""
    words, owner, first, rows = word_windows(texts)
    x, w = network.vectors(words), network.weights
    table = np.zeros((len(words) + 1, 6 * HIDDEN), np.float32)
    for k, side in enumerate("fb"):
        table[1:, 3 * HIDDEN * k:3 * HIDDEN * (k + 1)] = x @ w[f"in_{side}"] + w[f"bias_{side}"]
    logits = np.empty(len(rows), np.float32)
    for start in range(0, len(rows), 2048):
        part = np.ascontiguousarray(rows[start:start + 2048].T)
        inputs = table[part]
        mask = (part > 0).astype(np.float32)[..., None]
        logits[start:start + 2048] = network.logits(
            {"f": inputs[..., :3 * HIDDEN], "b": inputs[..., 3 * HIDDEN:]}, mask)
    return owner, first, logits


def worst_logits(network: Network, texts: list[bytes]) -> np.ndarray:
    """The logit of each text's most toxic window; texts are read in parts of bounded size."""
    worst = np.full(len(texts), -np.inf)
    start, held = 0, 0
    for k, raw in enumerate(texts):
        held += len(raw)
        if held > PART_BYTES or k == len(texts) - 1:
            owner, _, logits = window_logits(network, texts[start:k + 1])
            np.maximum.at(worst, owner + start, logits)
            start, held = k + 1, 0
    return worst


def scores(network: Network, texts: list[bytes]) -> np.ndarray:
    """0 to 1 for each text; 0.5 at the network's threshold, and 0 for a text without words."""
    has_words = np.array([bool(raw.translate(WORD_BYTES).strip()) for raw in texts], bool)
    return has_words / (1 + np.exp(network.threshold - worst_logits(network, texts)))


def train(texts: list[bytes], labels: list[int], epochs: int = 9, seed: int = 7) -> Network:
    """Fits a network to labelled texts.

    The first rounds take windows at random with the label of their text. Later rounds take each
    text's most toxic window, since a toxic text needs only one, and more windows of clean texts.
    The threshold is set midway between nearly all clean and nearly all toxic texts.
    """
    rng, truth = np.random.default_rng(seed), np.array(labels, np.float32)
    common = Counter(
        p for raw in texts for p in {p for w in set(split_words(raw)) for p in pieces_of(w)}).most_common(VOCABULARY)
    network = Network.fresh({w: k for k, w in enumerate(sorted(w for w, n in common if n > 2), 1)}, rng)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.weights.items()}
    words, owner, _, rows = word_windows(texts)
    own = np.array([0] + [network.vocabulary.get(w, 0) for w in words])
    chars = np.concatenate([np.zeros((1, CHARS), np.int64), char_codes(words)])
    step = 0
    for epoch in range(epochs):
        shuffled = rng.permutation(len(rows))
        if epoch >= epochs // 3:
            logits = window_logits(network, texts)[2]
            worst = shuffled[np.lexsort((-logits[shuffled], owner[shuffled]))]
            worst = worst[np.unique(owner[worst], return_index=True)[1]]
            chosen = np.concatenate([worst, shuffled[truth[owner[shuffled]] == 0][:len(worst)]])
        else:
            chosen = shuffled[:4 * len(texts)]
        chosen = rng.permutation(chosen)
        for batch in np.array_split(chosen, max(1, len(chosen) // 128)):
            part = rows[batch].T
            mask = (part > 0).astype(np.float32)[..., None]
            step += 1
            for name, grad in network.gradients(own[part], chars[part], mask, truth[owner[batch]]).items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                rate = 0.01 * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step)
                network.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    worst = worst_logits(network, texts)
    network.threshold = float(np.quantile(worst[truth == 0], 0.995) + np.quantile(worst[truth == 1], 0.02)) / 2
    return network


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Network | None:
    """Trains on up to ``per_class`` labelled texts of either class, chosen by a hash of the id.

    Without labelled texts of both classes there is nothing to learn, and the result is None.
    """
    chosen = None
    for label in (0, 1):
        part = (labels.where((F.col(label_col) == label) & F.col(id_col).isNotNull()).select(id_col).distinct()
                .orderBy(F.xxhash64(id_col), id_col).limit(per_class).withColumn("label", F.lit(label)))
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), id_col)
    rows = sorted((r[id_col], r["text"].encode(), r["label"]) for r in sample.dropDuplicates([id_col]).collect())
    if len({label for *_, label in rows}) < 2:
        return None
    return train([raw for _, raw, _ in rows], [label for *_, label in rows])


def score_toxicity(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score, predicted) of every row, from the whole text alone.

    The score runs from 0 to 1; a text is predicted toxic from 0.5. An empty or null text, or one
    without words, scores 0. Without a network every score is 0.
    """
    chosen = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = T.StructType([chosen.schema[0], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in texts_as_bytes(batches):
            found = scores(shared.value, texts) if shared.value else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found)], names=schema.names)

    return chosen.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that the network doesn't predict to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PART_ROWS):
                part = batch.slice(start, PART_ROWS)
                if shared.value:
                    texts = part.column(text_col).cast(pa.binary()).to_pylist()
                    part = part.filter(pa.array(scores(shared.value, [raw or b"" for raw in texts]) < 0.5))
                yield part

    return docs.mapInArrow(clean, docs.schema)
