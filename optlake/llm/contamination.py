"""Benchmark decontamination with suffix arrays over the training text.

Each batch of documents is a shard. The shard's word suffixes are sorted, every suffix of the
benchmark items is looked up by binary search, and the words under the matches are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from optlake.llm.storage import saved
from optlake.llm.words import id_and_text, split_words

WINDOW = 13
# Benchmark text sent to the executors at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 32 << 20

class Queries:
    """Every window of a block of benchmark items, grouped by length and ready to look up."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        coded = [np.array([number(w) for w in split_words(raw)], dtype=np.uint32) for _, raw in items]
        grouped: dict[int, dict[bytes, list[int]]] = {}
        pairs = [np.empty(0, np.uint64)]
        for item, codes in enumerate(coded):
            if size := min(len(codes), window):
                for key in {x.tobytes() for x in _windows(codes, size)}:
                    grouped.setdefault(size, {}).setdefault(key, []).append(item)
            pairs.append(_pairs(codes))
        self.pairs = np.unique(np.concatenate(pairs))
        self.by_size = {size: (np.array(sorted(keys), dtype=f"S{4 * size}"), [keys[k] for k in sorted(keys)])
                        for size, keys in grouped.items()}


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    """All runs of ``size`` codes as rows of big-endian bytes, so that byte order is code order."""
    return np.lib.stride_tricks.sliding_window_view(codes.astype(">u4"), size)


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:].astype(np.uint64)


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def search_shard(codes: np.ndarray, queries: Queries) -> Iterator[tuple[np.ndarray, int, list[int]]]:
    """(positions in the shard, window length, items) of every benchmark window found.

    ``codes`` holds the shard's words by their number in the benchmark's vocabulary, 0 for a
    word no item has. Only suffixes that start with neighbouring word pairs of the benchmark all
    the way through a window can match, so only those enter the suffix array.
    """
    known = np.flatnonzero(codes[:-1]) if len(codes) > 1 else np.empty(0, int)
    good = np.zeros(len(codes) + 1, np.int64)
    good[known[_member(_pairs(codes)[known], queries.pairs)] + 1] = 1
    good = np.cumsum(good)  # word pairs of the benchmark before each position
    for size, (keys, items) in queries.by_size.items():
        last = len(codes) - size + 1
        if last <= 0:
            continue
        starts = np.flatnonzero((good[size - 1:size - 1 + last] - good[:last] == size - 1) & (codes[:last] > 0))
        if not len(starts):
            continue
        suffixes = np.ascontiguousarray(_windows(codes, size)[starts]).view(f"S{4 * size}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes, starts = suffixes[order], starts[order]
        low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        for k in np.flatnonzero(high > low):
            yield starts[low[k]:high[k]], size, items[k]


def merged_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted disjoint (start, end) runs that cover the same words."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def _search(schema: T.StructType, queries):
    """Marks the words of (id, text, earlier findings) batches that a block of items covers."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Queries = queries.value
        number = block.vocabulary.get
        for batch in batches:
            coded, sizes = [], []
            for raw in batch.column("text").cast(pa.binary()).to_pylist():
                words = split_words(raw)
                sizes.append(len(words))
                coded.append(np.fromiter((number(w, 0) for w in words), np.uint32, len(words)))
                coded.append(np.zeros(1, np.uint32))  # no match crosses into the next document
            if not sizes:
                continue
            offsets = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
            runs = [[tuple(r) for r in x] for x in batch.column("runs").to_pylist()]
            items = [set(x) for x in batch.column("items").to_pylist()]
            for places, size, matched in search_shard(np.concatenate(coded), block):
                owners = np.searchsorted(offsets, places, "right") - 1
                for doc, start in zip(owners.tolist(), (places - offsets[owners]).tolist(), strict=True):
                    runs[doc].append((start, start + size))
                    items[doc].update(block.names[i] for i in matched)
            made = {"n_words": sizes, "runs": [merged_runs(r) for r in runs], "items": [sorted(x) for x in items]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], to_arrow_type(f.dataType)) if f.name in made else batch.column(f.name)
                 for f in schema], names=schema.names)

    return search


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of bounded size; only one block is held at a time."""
    block, held = [], 0
    chosen = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    for name, text in chosen.toLocalIterator():
        block.append((name, raw := text.encode()))
        held += len(raw)
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the words that benchmark items cover.

    A document word is hit where ``window`` consecutive words of an item stand, or the whole of
    a shorter item. ``runs`` holds the hit [start, end) word ranges, ``longest`` the length of
    the longest one, ``items`` the ids of the items found and ``n_hit`` the number of words hit.
    A document is ``contaminated`` if at least a twentieth of its words are hit. Empty and null
    texts have no words and are clean, as is everything when there are no items.

    A benchmark beyond ``block_bytes`` is searched block by block, each over all documents; the
    findings so far are checkpointed in between.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("text", T.StringType()),
                           *FOUND.fields])
    found = id_and_text(docs, id_col, text_col).toDF("id", "text").withColumns({
        "n_words": F.lit(0).cast("long"), "runs": F.array().cast(FOUND["runs"].dataType),
        "items": F.array().cast(FOUND["items"].dataType)})
    blocks = item_blocks(items, item_id_col, text_col, block_bytes)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        kept = schema if following else T.StructType([f for f in schema if f.name != "text"])
        queries = docs.sparkSession.sparkContext.broadcast(Queries(block, window))
        found = found.mapInArrow(_search(kept, queries), kept)
        if not following:
            break
        found, block = saved(found), following
    lengths = F.transform("runs", lambda r: r[1] - r[0])
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        F.col("id").alias(id_col), "n_words", hit.alias("n_hit"),
        F.coalesce(F.array_max(lengths), F.lit(0).cast("long")).alias("longest"), "runs", "items",
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))
