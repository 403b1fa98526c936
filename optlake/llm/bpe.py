"""Byte-level BPE with a global shuffle of distinct words.

Documents are cut into pre-tokens, block by block. A block keeps the order of its pre-tokens as
small numbers and sends each distinct word once to the task that owns it, where all blocks'
copies meet and are encoded once. The ids return to the block and are put in place by position.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from optlake.llm.words import id_and_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 8 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ids, from a rank file or the folder in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of unsigned integers as one compressed value, byte planes apart."""
    head = np.array([len(a) for a in arrays], "<u4").tobytes()
    planes = b"".join(a.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=3).compress(len(arrays).to_bytes(4, "little") + head + planes)


def _unpack(packed: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    count = int.from_bytes(raw[:4], "little")
    at, arrays = 4 + 4 * count, []
    for size in np.frombuffer(raw, "<u4", count, 4).tolist():
        planes = np.frombuffer(raw, np.uint8, 4 * size, at).reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<u4").ravel())
        at += 4 * size
    return arrays


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Slices of (id, text) batches with a bounded amount of text, one document at least."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        start, held = 0, 0
        for k, text in enumerate(texts):
            held += len(text)
            if held >= BLOCK_CHARS or k == len(texts) - 1:
                yield batch.column(0).slice(start, k + 1 - start), texts[start:k + 1]
                start, held = k + 1, 0


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """(id, tokens) of every row: the token ids of the whole text, without special tokens.

    ``ranks`` is the path of a rank file. An empty or null text has no tokens; repeated rows are
    each encoded.
    """
    spark = docs.sparkSession
    chosen = id_and_text(docs, id_col, text_col)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = chosen.schema[0].dataType
    table = spark.sparkContext.broadcast(read_ranks(ranks))
    travelling = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("packed", T.BinaryType()),
        T.StructField("words", T.BinaryType())])
    encoded = T.StructType([chosen.schema[0], T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def record(schema: T.StructType, *columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, schema, strict=True)], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the order of a block's pre-tokens, and one for its words in each bucket."""
        pieces = regex.compile(PATTERN).findall
        base = TaskContext.get().partitionId() << 32
        for block, (ids, texts) in enumerate(_blocks(batches), base):
            numbers: dict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            order, sizes = [], []
            for text in texts:
                found = pieces(text)
                sizes.append(len(found))
                order.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
            order, words = np.concatenate(order), [w.encode() for w in numbers]
            frequent = np.argsort(-np.bincount(order, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[frequent] = np.arange(len(words))
            words = [words[k] for k in frequent.tolist()]
            owner = np.fromiter((zlib.crc32(w) % buckets for w in words), np.uint32, len(words))
            yield record(travelling, [block], [block % buckets], [ids.to_pylist()],
                         [_pack(np.array(sizes), rank[order], owner)], [None])
            groups: dict[int, list[bytes]] = defaultdict(list)
            for bucket, word in zip(owner.tolist(), words, strict=True):
                groups[bucket].append(word)
            squeeze = zstandard.ZstdCompressor(level=3).compress
            yield record(travelling, [block] * len(groups), list(groups), [None] * len(groups),
                         [_pack(np.array([len(w) for w in g])) for g in groups.values()],
                         [squeeze(b"".join(g)) for g in groups.values()])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Swaps words for their ids; the rows of a bucket follow each other."""
        whole = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=table.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        bucket = None
        for batch in batches:
            packed = []
            for row in batch.select(["bucket", "packed", "words"]).to_pylist():
                if row["words"] is None:
                    packed.append(row["packed"])
                    continue
                if row["bucket"] != bucket:
                    bucket, known = row["bucket"], {}
                text, at, found = zstandard.ZstdDecompressor().decompress(row["words"]), 0, []
                for size in _unpack(row["packed"])[0].tolist():
                    word = text[at:at + size]
                    at += size
                    if (ids := known.get(word)) is None:
                        ids = known[word] = whole.encode_ordinary(word.decode())
                    found.append(ids)
                packed.append(_pack(np.array([len(x) for x in found]), np.array([i for x in found for i in x])))
            yield batch.select(["block", "bucket", "ids"]).append_column("packed", pa.array(packed, pa.binary()))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each block by position; a block's order row comes before its words."""
        order_row, returned = None, {}

        def tokens() -> Iterator[pa.RecordBatch]:
            sizes, order, owner = _unpack(order_row["packed"])
            lengths, starts = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
            flat, at = [np.empty(0, np.uint32)], 0
            for bucket, packed in returned.items():
                counts, ids = _unpack(packed)
                mine = np.flatnonzero(owner == bucket)
                lengths[mine], starts[mine] = counts, at + np.cumsum(counts, dtype=np.int64) - counts
                flat.append(ids)
                at += len(ids)
            flat = np.concatenate(flat)
            ends = np.cumsum(sizes, dtype=np.int64)
            for first in range(0, len(sizes), 512):
                docs_here = sizes[first:first + 512]
                begin = ends[first] - sizes[first]
                here = order[begin:ends[min(first + 512, len(sizes)) - 1]]
                length = lengths[here]
                upto = np.concatenate([[0], np.cumsum(length)])
                values = flat[np.repeat(starts[here] - upto[:-1], length) + np.arange(upto[-1])]
                offsets = upto[np.concatenate([[0], np.cumsum(docs_here, dtype=np.int64)])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(order_row["ids"][first:first + 512], to_arrow_type(id_type)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32))),
                ], names=encoded.names)

        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] is not None:
                    if order_row:
                        yield from tokens()
                    order_row, returned = row, {}
                else:
                    returned[row["bucket"]] = row["packed"]
        if order_row:
            yield from tokens()

    words = chosen.mapInArrow(cut, travelling).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    back = T.StructType([f for f in travelling if f.name != "words"])
    blocks = words.mapInArrow(encode_words, back).repartition(buckets, "block")
    return blocks.sortWithinPartitions("block", F.col("ids").isNull()).mapInArrow(assemble, encoded)


def decode(encoded: DataFrame, id_col: str = "doc_id", token_col: str = "tokens",
           ranks: str | None = None) -> DataFrame:
    """(id, bytes) of every row, from the table of each token's bytes. No or null tokens give
    empty bytes."""
    chosen = encoded.select(id_col, F.coalesce(F.col(token_col), F.array().cast("array<int>")).alias("tokens"))
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    schema = T.StructType([chosen.schema[0], T.StructField("bytes", T.BinaryType())])

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: token for token, rank in table.value.items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # ids take much room as Python numbers
                part = batch.slice(start, 256)
                texts = [b"".join(map(pieces.__getitem__, ids)) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], names=schema.names)

    return chosen.mapInArrow(join_bytes, schema)
