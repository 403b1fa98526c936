"""Document fingerprints as invertible Bloom lookup sketches.

A text is cut into its paragraphs' sentences. Each piece's digest is added to one cell in each of
three rows. The cells of two stored fingerprints subtract, which cancels all they share, and peeling
single digests out of the rest recovers the pieces that differ. Where peeling gets stuck, the pair is
tried again with larger sketches, made from the texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = 3
# Cells in a row of a published fingerprint, and of the first sketch that a comparison tries.
CELLS = 8
STORED = np.dtype([("count", "<i4", ROWS * CELLS), ("key", "<u8", ROWS * CELLS), ("check", "<u8", ROWS * CELLS)])
PIECES = re.compile(rb"[^\n.!?]*(?:\n|[.!?]+[ \n]*|$)")


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit value for each value and seed."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def digests(raw: bytes) -> np.ndarray:
    """Digests of a text's pieces; the nth copy of a piece has a digest of its own."""
    seen: dict[bytes, int] = {}
    found = []
    for piece in PIECES.findall(raw):
        if piece:
            seen[piece] = copy = seen.get(piece, -1) + 1
            found.append(xxhash.xxh64_intdigest(piece, copy))
    return np.array(found, np.uint64)


class Sketches:
    """One sketch for each of many texts: counts, digests and checks that were added up."""

    def __init__(self, owners: np.ndarray, keys: np.ndarray, texts: int, cells: int):
        self.cells, shape = cells, texts * ROWS * cells
        self.count, self.key, self.check = np.zeros(shape, np.int32), np.zeros(shape, np.uint64), np.zeros(
            shape, np.uint64)
        self.add(owners, keys, np.ones(len(keys), np.int32))

    def places(self, owners: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(ROWS):
            spread = (_mix(keys, self.cells * ROWS + row) % np.uint64(self.cells)).astype(np.int64)
            yield (owners * ROWS + row) * self.cells + spread

    def add(self, owners: np.ndarray, keys: np.ndarray, signs: np.ndarray) -> None:
        checks = _mix(keys, 1)
        for place in self.places(owners, keys):
            np.add.at(self.count, place, signs)
            np.bitwise_xor.at(self.key, place, keys)
            np.bitwise_xor.at(self.check, place, checks)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.key ^= other.key
        self.check ^= other.check

    def peel(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The differing digests recovered for each text, and whether all of them were."""
        size = ROWS * self.cells
        texts, found, whose = len(self.count) // size, [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[_mix(self.key[single], 1) == self.check[single]]
            keys, owners = self.key[single], single // size
            order = np.lexsort((keys, owners))
            keys, owners, single = keys[order], owners[order], single[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
            if not new.any():
                break
            found.append(keys[new])
            whose.append(owners[new])
            self.add(owners[new], keys[new], -self.count[single[new]])
        owners, stuck = np.concatenate(whose), (self.count != 0) | (self.key != 0)
        by_text = np.concatenate(found)[np.argsort(owners, kind="stable")]
        ends = np.cumsum(np.bincount(owners, minlength=texts))
        return np.split(by_text, ends[:-1]) if texts else [], ~stuck.reshape(-1, size).any(axis=1)

    def fingerprints(self) -> list[str]:
        """Each sketch as text; only for sketches of CELLS cells a row."""
        rows = np.empty(len(self.count) // (ROWS * CELLS), STORED)
        for name in STORED.names:
            rows[name] = getattr(self, name).reshape(-1, ROWS * CELLS)
        return [base64.b64encode(row.tobytes()).decode() for row in rows]

    @classmethod
    def stored(cls, fingerprints: list[str]) -> Sketches:
        """The sketches that fingerprints were made from."""
        rows = np.frombuffer(b"".join(map(base64.b64decode, fingerprints)), STORED)
        sketches = cls(np.empty(0, np.int64), np.empty(0, np.uint64), len(rows), CELLS)
        for name in STORED.names:
            setattr(sketches, name, rows[name].ravel().copy())
        return sketches


def sketch(pieces: list[np.ndarray], cells: int = CELLS) -> Sketches:
    """Sketches of texts, given the digests of each."""
    owners = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    return Sketches(owners, np.concatenate([np.empty(0, np.uint64), *pieces]), len(pieces), cells)


def compare_fingerprints(left: list[str], right: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For each pair of stored fingerprints: the pieces of both texts together, the digests of those
    that only one has, and whether these are all. Pairs with more differences need larger sketches."""
    mine, other = Sketches.stored(left), Sketches.stored(right)
    total = (mine.count + other.count).reshape(-1, ROWS * CELLS).sum(axis=1) // ROWS
    mine.subtract(other)
    return total, *mine.peel()


def differences(prints: tuple[list[str], list[str]], pieces: tuple[list[np.ndarray], list[np.ndarray]],
                ) -> tuple[np.ndarray, list[np.ndarray]]:
    """The likeness of each pair of texts, which is the shared part of all pieces (1 for two empty
    texts), and the digests of the pieces that only one of them has.

    Both come from the fingerprints where these tell enough, else from larger sketches of the pieces.
    """
    total, found, whole = compare_fingerprints(*prints)
    open_pairs, cells = np.flatnonzero(~whole), CELLS
    while len(open_pairs):
        cells *= 4
        mine, other = (sketch([side[k] for k in open_pairs], cells) for side in pieces)
        mine.subtract(other)
        recovered, whole = mine.peel()
        for k, keys in zip(open_pairs, recovered, strict=True):
            found[k] = keys
        open_pairs = open_pairs[~whole]
    differing = np.array([len(keys) for keys in found], np.int64)
    return np.where(total > 0, (total - differing) / np.maximum(total + differing, 1), 1.0), found


def compare_versions(texts: DataFrame, id_col: str, text_col: str, others: list[str]) -> DataFrame:
    """The id, the fingerprint of every text column, and how the first differs from the others.

    Columns: ``fingerprint`` and, for each name in ``others``, ``fingerprint_<name>``,
    ``near_<name>`` (likeness, 0 to 1) and ``differing_<name>`` (digests of the pieces that only one
    of the two has, as signed numbers). Equal texts have equal fingerprints and likeness 1. A null text
    counts as an empty one, whose likeness is 1 to an empty text and 0 to any other.
    """
    columns = [text_col, *others]
    chosen = texts.select(F.col(id_col).alias("id"), *(F.coalesce(F.col(c), F.lit("")).alias(f"t{k}") for k, c in enumerate(columns)))
    schema = T.StructType([
        T.StructField(id_col, texts.schema[id_col].dataType), T.StructField("fingerprint", T.StringType()),
        *(T.StructField(f"fingerprint_{c}", T.StringType()) for c in others),
        *(T.StructField(f"near_{c}", T.DoubleType()) for c in others),
        *(T.StructField(f"differing_{c}", T.ArrayType(T.LongType())) for c in others)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                cut = [[digests(raw) for raw in c.cast(pa.binary()).to_pylist()] for c in part.columns[1:]]
                prints = [sketch(c).fingerprints() for c in cut]
                found = [differences((prints[0], p), (cut[0], c)) for p, c in zip(prints[1:], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, prints), *(pa.array(near) for near, _ in found),
                     *(pa.array([keys.view(np.int64) for keys in lists], pa.list_(pa.int64())) for _, lists in found)],
                    names=schema.names)

    return chosen.mapInArrow(compare, schema)
