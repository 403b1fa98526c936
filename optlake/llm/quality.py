"""Text quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector. Its context vector adds up those of its neighbours at
all its places in the corpus, so words of like use get like vectors. A text is the mean of its
words' context vectors, with frequent words weighted down. A two-layer network learns quality from
labelled texts, and a temperature fitted on texts that it was not trained on turns its output into
a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.llm.words import id_and_text

# Rows of the table of word vectors. Words share them by hash, which bounds the table's size
# whatever the corpus holds; no word is left out.
ROWS = 1 << 15
WIDTH, SPOTS = 32, 2  # components of a vector, and how many of them a random vector sets to 1 or -1
REACH = 2  # neighbours on either side
LAGS = 4  # distances at which words are compared, which shows repetition
RARE = 1e-3  # share of all words from which on a word counts less than half
HIDDEN = 24
# Labelled texts that the network is fitted on, at most.
SAMPLE = 20_000
PART_BYTES = 1 << 20

# Runs of punctuation are words of their own, and so is each letter of scripts without spaces.
APART = r"([!-/:-@\[-`{-~]+|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each spot and row, the component that the row's random vector sets, and its sign."""
    rng = np.random.default_rng(13)
    return rng.integers(0, WIDTH, (SPOTS, ROWS)), rng.choice(np.array([-1.0, 1.0]), (SPOTS, ROWS))


def _hashed(words: pa.LargeStringArray) -> np.ndarray:
    """The table row of each word, from a sum of its bytes times powers by place."""
    _, offsets, data = words.buffers()
    if data is None or not len(words):
        return np.zeros(len(words), np.int64)
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].astype(np.uint64) + np.uint64(1)
    bounds = bounds - bounds[0]
    place = np.arange(len(raw)) - np.repeat(bounds[:-1], np.diff(bounds))
    powers = np.multiply.accumulate(np.full(int(place.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    code, filled = np.zeros(len(words), np.uint64), np.diff(bounds) > 0
    if len(raw):
        code[filled] = np.add.reduceat(raw * powers[place], bounds[:-1][filled])
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (code >> np.uint64(32)).astype(np.int64) % ROWS


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words in order, and where each text's words start and end."""
    spaced = pc.replace_substring_regex(texts.cast(pa.large_string()), APART, r" \1 ")
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    kept = (pc.binary_length(coded.dictionary).to_numpy() > 0)[codes]  # an empty text splits into one empty word
    return _hashed(coded.dictionary)[codes[kept]], np.concatenate([[0], np.cumsum(kept)])[split.offsets.to_numpy()]


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of a bounded amount of text, one text at least."""
    sizes, start = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PART_BYTES, "right")))
        yield texts.slice(start, end - start)
        start = end


def add_contexts(sums: np.ndarray, counts: np.ndarray, texts: pa.Array) -> None:
    """Adds the words of some texts to the context sums and word counts."""
    spots, signs = random_vectors()
    for part in _parts(texts):
        rows, bounds = word_rows(part)
        counts += np.bincount(rows, minlength=ROWS)
        text, base = np.repeat(np.arange(len(part)), np.diff(bounds)), rows * WIDTH
        for spot, sign in zip(spots, signs, strict=True):
            component, value = spot[rows], sign[rows]
            for reach in range(1, REACH + 1):
                value_near = np.where(text[reach:] == text[:-reach], 1.0, 0.0)
                sums += np.bincount(np.concatenate([base[:-reach] + component[reach:], base[reach:] + component[:-reach]]),
                                    np.concatenate([value[reach:] * value_near, value[:-reach] * value_near]),
                                    minlength=ROWS * WIDTH)


@dataclass
class WordVectors:
    """Weighted context vectors by table row; the last column holds the weights."""

    table: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray, counts: np.ndarray) -> WordVectors:
        """Unit vectors, less what all words have in common, times weights that fall with frequency."""
        share = counts / max(1, counts.sum())
        vectors = sums.reshape(ROWS, WIDTH) / np.maximum(1, counts)[:, None]
        vectors = (vectors - share @ vectors) * (counts > 0)[:, None]
        vectors /= np.maximum(1e-9, np.linalg.norm(vectors, axis=1))[:, None]
        weights = (RARE / (RARE + share))[:, None]
        return cls(np.concatenate([vectors * weights, weights], axis=1).astype(np.float32))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the weighted mean of its words' vectors, then the mean likeness of
        words 1 to LAGS places apart. Zeros without words."""
        found = [np.zeros((0, WIDTH + LAGS))]
        for part in _parts(texts):
            rows, bounds = word_rows(part)
            values, filled = self.table[rows], np.diff(bounds) > 0
            result = np.zeros((len(part), WIDTH + LAGS))
            if len(rows):
                starts = bounds[:-1][filled]
                sums = np.add.reduceat(values, starts, axis=0)
                result[filled, :WIDTH] = sums[:, :WIDTH] / sums[:, WIDTH:]
                text, vectors, weight = np.repeat(np.arange(len(part)), np.diff(bounds)), values[:, :WIDTH], values[:, WIDTH]
                for lag in range(1, LAGS + 1):
                    alike = np.zeros(len(rows), np.float32)
                    alike[lag:] = np.einsum("ij,ij->i", vectors[lag:], vectors[:-lag]) / (weight[lag:] * weight[:-lag])
                    alike[lag:][text[lag:] != text[:-lag]] = 0
                    result[filled, WIDTH + lag - 1] = np.add.reduceat(alike, starts) / np.diff(bounds)[filled]
            found.append(result)
        return np.concatenate(found)


def corpus_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Context vectors from every text of the corpus.

    Each task sends its sums in slices of the table. They are added up in two steps, so that no
    task receives one from every other.
    """
    width = ROWS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(ROWS * WIDTH), np.zeros(ROWS, np.int64)
        for batch in batches:
            add_contexts(sums, counts, batch.column(0))
        table = np.concatenate([sums.reshape(ROWS, WIDTH).astype(np.int64), counts[:, None]], axis=1)
        parts = [k for k in range(64) if table[k * width:(k + 1) * width, -1].any()]
        yield pa.RecordBatch.from_arrays([
            pa.array(parts, pa.int32()), pa.array([TaskContext.get().partitionId() % 64] * len(parts), pa.int32()),
            pa.array([table[k * width:(k + 1) * width].tobytes() for k in parts], pa.binary())], names=["part", "turn", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for part, turn, sums in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[part, turn] = totals.get((part, turn), 0) + np.frombuffer(sums, np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array([part for part, _ in totals], pa.int32()), pa.array([turn for _, turn in totals], pa.int32()),
            pa.array([total.tobytes() for total in totals.values()], pa.binary())], names=["part", "turn", "sums"])

    schema = "part int, turn int, sums binary"
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    some = texts.mapInArrow(count, schema).repartition("part", "turn").mapInArrow(add_up, schema)
    total = some.withColumn("turn", F.lit(0)).repartition("part").mapInArrow(add_up, schema)
    table = np.zeros((ROWS, WIDTH + 1), np.int64)
    for part, _, sums in total.collect():
        table[part * width:(part + 1) * width] = np.frombuffer(sums, np.int64).reshape(width, -1)
    return WordVectors.from_sums(table[:, :-1], table[:, -1])


@dataclass
class Network:
    """Two layers over standardised inputs, and the temperature of the output."""

    center: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Standardised inputs, hidden values and logits."""
        w1, b1, w2, b2 = self.weights
        x = (inputs - self.center) / self.spread
        hidden = np.tanh(x @ w1 + b1)
        return x, hidden, hidden @ w2 + b2[0]

    def gradients(self, inputs: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy."""
        x, hidden, logits = self.layers(inputs)
        error = (_sigmoid(logits) - truth) / len(truth)
        back = np.outer(error, self.weights[2]) * (1 - hidden * hidden)
        return [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(inputs)[2] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def train(inputs: np.ndarray, truth: np.ndarray, steps: int = 3000, seed: int = 5) -> Network:
    """Fits the network to four fifths of the texts and its temperature to the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(truth))
    cut = max(1, len(truth) // 5)
    rest, used = order[:cut], order[cut:] if len(truth) > cut else order
    network = Network(inputs[used].mean(axis=0), inputs[used].std(axis=0) + 1e-3, [
        rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        batch = used[rng.integers(0, len(used), 128)]
        for k, grad in enumerate(network.gradients(inputs[batch], truth[batch])):
            grad = grad + 1e-4 * network.weights[k]
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.001 * (grad * grad - square[k])
            rate = 0.01 * (1 - step / (steps + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            network.weights[k] -= rate * mean[k] / (np.sqrt(square[k]) + 1e-8)
    logits = network.layers(inputs[rest])[2]
    choices = np.geomspace(0.2, 20, 200)
    losses = [np.mean(np.logaddexp(0, logits / t) - truth[rest] * logits / t) for t in choices]
    network.temperature = float(choices[int(np.argmin(losses))])
    return network


@dataclass
class QualityModel:
    """Word vectors of a corpus and the network that reads them."""

    vectors: WordVectors
    network: Network


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample: int = SAMPLE) -> QualityModel | None:
    """Word vectors from all texts, and a network from up to ``sample`` labelled ones.

    The sample is chosen by a hash of the id. Labels other than 0 and 1, and those without an id
    or a text row, are ignored; of repeated ids one row counts. Without both labels there is
    nothing to learn, and the result is None.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    if {row.label for row in chosen.select("label").distinct().collect()} != {0, 1}:
        return None
    vectors = corpus_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.pooled(batch.column("text"))
            pooled = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pooled], names=["id", "label", "pooled"])

    texts = id_and_text(docs, id_col, text_col).toDF("id", "text").join(F.broadcast(chosen), "id").select("id", "label", "text")
    schema = T.StructType([*texts.schema.fields[:2], T.StructField("pooled", T.ArrayType(T.DoubleType()))])
    known = {row.id: row for row in sorted(texts.mapInArrow(pool, schema).collect())}
    truth = np.array([row.label for row in known.values()], np.float64)
    if len(set(truth)) < 2:
        return None
    return QualityModel(vectors, train(np.array([row.pooled for row in known.values()]), truth))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability that its whole text has label 1.

    Null and empty texts are scored as texts without words. Without a model every score is 0.5.
    """
    chosen = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([chosen.schema[0], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            found = model.network.probabilities(model.vectors.pooled(batch.column(1))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=schema.names)

    return chosen.mapInArrow(score, schema)
