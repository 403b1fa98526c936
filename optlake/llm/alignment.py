"""Where two tokenizers cut the same texts, and which of their tokens end together.

Tokens are placed by byte. Each token start of one side looks up the other side's token that
covers it, with an as-of merge keyed by document. Both directions together give all overlaps, and
overlapping tokens with equal ends close a group: the smallest stretch that both sides cut out.

How often two ids end together counts over the whole corpus. A block of documents sends each of
its distinct id pairs once, whatever its length, and gets the counts back.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.llm.bpe import PATTERN
from optlake.llm.words import id_and_text
from optlake.session import run_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Bytes of text that send their id pairs together, and that are aligned at once. A longer text
# stands alone.
BLOCK_BYTES, PART_BYTES = 2 << 20, 256 << 10
# Blocks in a stored file, and about as many in a task that adds up their counts. Spark reads and sends
# thousands of rows at once, and a block is a row of several megabytes.
BLOCKS_AT_ONCE = 8


def _bytes_by_letter() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for
    themselves, and the others take the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokenizers:
    """A byte-level and a sentence-piece tokenizer with the bytes of all their tokens.

    Built from the contents of their files, so that it can travel to the executors; the encoders
    are made where they are first used.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.byte_level, self.piece_model = byte_level, pieces

    @classmethod
    def load(cls, folder: str | None = None) -> Tokenizers:
        """Reads both files from a folder, which defaults to the one in TOKENIZER_DIR."""
        contents = []
        for name in (BYTE_FILE, PIECE_FILE):
            with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
                contents.append(file.read())
        return cls(*contents)

    def __reduce__(self):
        return Tokenizers, (self.byte_level, self.piece_model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """Token bytes by id of the byte-level side."""
        parsed, letters = json.loads(self.byte_level), _bytes_by_letter()
        special = {token["id"] for token in parsed["added_tokens"]}
        ordered = sorted((i, t) for t, i in parsed["model"]["vocab"].items() if i not in special)
        return [bytes(map(letters.__getitem__, token)) for _, token in ordered]

    @cached_property
    def a_encoder(self) -> tiktoken.Encoding:
        # Ids follow the order of merges, so they serve as ranks.
        return tiktoken.Encoding("a", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={token: rank for rank, token in enumerate(self.a_bytes)})

    @cached_property
    def b_encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """Token bytes by id of the sentence-piece side."""
        model = self.b_encoder
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(list(map(len, tokens)), np.int64) for tokens in (self.a_bytes, self.b_bytes))

    @cached_property
    def numbers(self) -> list[bytes]:
        """Every id as text: A's before "," and "|", then B's before "," and ";"."""
        return [b"%d%s" % (i, mark) for tokens, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                for mark in (marks[:1], marks[1:]) for i in range(len(tokens))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides, or none if the pieces don't give back a space and the text; the
        byte-level side always does."""
        whole, ids = f" {text}", self.b_encoder.encode(text)
        if not text or b"".join(map(self.b_bytes.__getitem__, ids)) != whole.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.array(self.a_encoder.encode_ordinary(whole), np.int64), np.array(ids, np.int64)


def ending_together(a_size: np.ndarray, a_doc: np.ndarray, b_size: np.ndarray,
                    b_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the A and B tokens that end at the same byte.

    Sizes and documents are given token by token; a document has equally many bytes on both sides.
    """
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    a = pd.DataFrame({"start": a_end - a_size, "doc": a_doc, "a": np.arange(len(a_end))})
    b = pd.DataFrame({"start": b_end - b_size, "doc": b_doc, "b": np.arange(len(b_end))})
    partner = np.full(len(a_end), -1)
    for left, right in ((a, b), (b, a)):
        overlap = pd.merge_asof(left, right, on="start", by="doc")
        first, second = overlap["a"].to_numpy(), overlap["b"].to_numpy()
        equal = a_end[first] == b_end[second]
        partner[first[equal]] = second[equal]
    links = np.flatnonzero(partner >= 0)
    return links, partner[links]


def align_texts(tools: Tokenizers, texts: list[str]) -> tuple[list[tuple[int, int, int, str]], np.ndarray, np.ndarray]:
    """(A tokens, B tokens, groups, groups as text) of every text, and the ids on both sides of all
    links in order; a text has as many links as groups."""
    if not texts:
        return [], np.empty(0, np.int64), np.empty(0, np.int64)
    a_ids, b_ids = zip(*map(tools.encode, texts), strict=True)
    n_a, n_b = (np.array(list(map(len, side))) for side in (a_ids, b_ids))
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    docs, (a_size, b_size) = np.arange(len(texts)), tools.sizes
    a_doc = np.repeat(docs, n_a)
    a_last, b_last = ending_together(a_size[a], a_doc, b_size[b], np.repeat(docs, n_b))

    # Groups in order, A's ids before B's: a token comes after its own side's earlier tokens and
    # after those of the other side whose groups are written first.
    order = np.empty(len(a) + len(b), np.int64)
    a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_ends[a_last] = b_ends[b_last] = 1
    a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    order[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a + len(a_size) * a_ends
    order[np.arange(len(b)) + (a_last + 1)[b_group]] = 2 * len(a_size) + b + len(b_size) * b_ends
    n_groups, upto = np.bincount(a_doc[a_last], minlength=len(texts)), np.cumsum(n_a + n_b)
    rows = []
    for k, (size_a, size_b, groups) in enumerate(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), strict=True)):
        part = order[upto[k] - size_a - size_b:upto[k]].tolist()
        rows.append((size_a, size_b, groups, b"".join(map(tools.numbers.__getitem__, part))[:-1].decode()))
    return rows, a[a_last], b[b_last]


def _slices(rows: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of (id, text) rows with up to ``size`` bytes of text, one row at least."""
    sizes, start = np.cumsum(pc.binary_length(rows.column(1)).to_numpy()), 0
    while start < rows.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
        yield rows.slice(start, end - start)
        start = end


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None,
                 keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row per document: (id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum).

    A is the byte-level tokenizer and B the sentence-piece one, read from ``folder``. ``groups``
    lists the ids of every group as ``a1,a2|b1;a3|b2,b3``; ``keep`` may turn it into a shorter
    value before it is stored. A link is a pair of tokens that end together, and its count is how
    many links of the corpus join the same two ids. ``n_best`` counts the links whose count is the
    highest of their B id, ties included, and ``count_sum`` adds up the counts.

    Null and empty texts, and texts that either tokenizer changes, have no tokens: their numbers
    are 0 and ``groups`` is what ``keep`` makes of an empty string. Repeated rows count each.
    """
    spark = docs.sparkSession
    chosen = id_and_text(docs, id_col, text_col)
    tools = spark.sparkContext.broadcast(Tokenizers.load(folder))
    document = T.StructType([
        T.StructField("id", chosen.schema[0].dataType), *(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups")),
        T.StructField("groups", T.StringType())])
    pair = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                         T.StructField("links", T.LongType())])
    block = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("documents", T.ArrayType(document)),
        T.StructField("pairs", T.ArrayType(pair)), T.StructField("order", T.ArrayType(T.IntegerType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per block; ``order`` names the pair of every link by its place in ``pairs``."""
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        held = (part for batch in batches for part in _slices(batch, BLOCK_BYTES))
        for number, part in enumerate(held, TaskContext.get().partitionId() << 32):
            rows, codes = [], []
            for texts in _slices(part, PART_BYTES):
                found, a, b = align_texts(tools.value, texts.column(1).to_pylist())
                rows += found
                codes.append(a << 32 | b)
            codes, order, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
            documents = pa.StructArray.from_arrays(
                [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.string()], strict=True))],
                names=document.names)
            pairs = pa.StructArray.from_arrays(
                [pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()), pa.array(count, pa.int64())],
                names=pair.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), one(documents), one(pairs), one(pa.array(order, pa.int32()))], names=block.names)

    stored = run_dir(spark, "alignment")
    kept = F.transform("documents", lambda d: d.withField("groups", keep(d["groups"])))
    chosen.mapInArrow(align, block).withColumn("documents", kept).write.option("compression", "zstd").option(
        "maxRecordsPerFile", BLOCKS_AT_ONCE).parquet(stored)
    blocks = spark.read.parquet(stored)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_AT_ONCE)

    pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("links").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = pairs.join(rated, ["a", "b"]).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("rated"))
    kept_type = blocks.schema["documents"].dataType.elementType["groups"].dataType
    result = T.StructType([
        T.StructField(id_col, document[0].dataType), *document.fields[1:4], T.StructField("groups", kept_type),
        *(T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum"))])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, order, rated in zip(*(batch.column(c) for c in ("documents", "order", "rated")), strict=True):
                field = documents.values.field
                links = field("n_groups").to_numpy()
                found = [np.zeros(len(links), np.int64)] * 2
                if rated.values is not None:
                    places = order.values.to_numpy()
                    upto = np.concatenate([[0], np.cumsum(links)])
                    found = []
                    for name in ("best", "count"):
                        value = rated.values.field(name).cast(pa.int64()).to_numpy()[places]
                        sums = np.concatenate([[0], np.cumsum(value)])
                        found.append(sums[upto[1:]] - sums[upto[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [*map(field, ("id", "n_a", "n_b", "n_groups", "groups", "n_groups")), *map(pa.array, found)],
                    names=result.names)

    return blocks.select("block", "documents", "order").repartition(tasks, "block").join(returned, "block", "left").select(
        "documents", "order", "rated").mapInArrow(total, result)
