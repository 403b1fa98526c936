"""SimHash near-duplicates by anchor-point covering.

The 64 bits of a fingerprint split into two words of the binary Golay code and 18 further bits.
Every 23-bit string lies within three bits of exactly one Golay codeword, so the pairs of
codewords are anchors that cover all fingerprints. A fingerprint lives at its own anchor and also
visits every anchor that can be home to a fingerprint at most two bits away. Linked fingerprints
thus meet at an anchor, where their exact distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.llm.components import connected_components
from optlake.llm.storage import saved
from optlake.llm.words import id_and_text, texts_as_bytes

SHINGLE = 3
MAX_DISTANCE = 2

# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) Golay code.
GOLAY = 0b101011100011
LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def fingerprint(raw: bytes, size: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingle hashes set it."""
    words = raw.translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(size)), strict=False) if len(words) >= size else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE) -> DataFrame:
    """(id, fingerprint) of every row; the 64 bits are held in a signed long. A text without
    words has fingerprint zero."""
    chosen = id_and_text(docs, id_col, text_col)
    schema = T.StructType([chosen.schema[0], T.StructField("fingerprint", T.LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in texts_as_bytes(batches):
            prints = np.array([fingerprint(raw, size) for raw in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints)], names=schema.names)

    return chosen.mapInArrow(hashed, schema)


def _remainder(word: int) -> int:
    """Remainder of a 23-bit word modulo the generator polynomial."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << bit - 11
    return word


@cache
def golay_tables() -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """The nearest error pattern of each remainder, and what leads to codewords near by.

    ``near[d][r]`` holds the patterns that turn a word with remainder r into the codeword of some
    word exactly d flipped bits away, without those that fewer flips reach already.
    """
    flips = [[sum(1 << b for b in bits) for bits in combinations(range(23), n)] for n in range(4)]
    leader = np.zeros(2048, np.int64)
    for pattern in (p for group in flips for p in group):
        leader[_remainder(pattern)] = pattern
    near: list[list[np.ndarray]] = []
    reached: list[set[int]] = [set() for _ in range(2048)]
    for group in flips[:MAX_DISTANCE + 1]:
        rests = np.array([_remainder(p) for p in group])
        near.append([])
        for r in range(2048):
            new = set((np.array(group) ^ leader[r ^ rests]).tolist()) - reached[r]
            reached[r] |= new
            near[-1].append(np.array(sorted(new), np.int64))
    return leader, near


@cache
def _remainders() -> np.ndarray:
    """Remainders of all 12-bit heads shifted above the 11 low bits."""
    return np.array([_remainder(head << 11) for head in range(4096)])


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, home?) for every anchor that each fingerprint lives at or visits."""
    _, near = golay_tables()
    bits = prints.view(np.uint64)
    halves = [(bits >> np.uint64(s) & np.uint64(0x7FFFFF)).astype(np.int64) for s in (0, 23)]
    rests = [_remainders()[h >> 11] ^ h & 0x7FF for h in halves]
    rows, found, home = [], [], []
    for a in range(MAX_DISTANCE + 1):
        for b in range(MAX_DISTANCE + 1 - a):
            low, high = ([near[n][r] for r in rest.tolist()] for n, rest in ((a, rests[0]), (b, rests[1])))
            n_low, n_high = (np.array([len(x) for x in side], np.int64) for side in (low, high))
            total = n_low * n_high
            row = np.repeat(np.arange(len(prints)), total)
            if not len(row):
                continue
            place = np.arange(len(row)) - np.repeat(np.cumsum(total) - total, total)
            first = np.concatenate(low)[(np.cumsum(n_low) - n_low)[row] + place // n_high[row]]
            second = np.concatenate(high)[(np.cumsum(n_high) - n_high)[row] + place % n_high[row]]
            rows.append(row)
            found.append((halves[0][row] ^ first) << 23 | halves[1][row] ^ second)
            home.append(np.full(len(row), a + b == 0))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


ANCHORED = "fingerprint long, anchor long, home boolean"


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(prints), 4096):
            part = prints[start:start + 4096]
            row, anchor, home = anchors(part)
            yield pa.RecordBatch.from_arrays([pa.array(part[row]), pa.array(anchor), pa.array(home)],
                                             names=["fingerprint", "anchor", "home"])


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most two bits apart, each pair once.

    A fingerprint has at most 2,080 others so near, so the pairs grow in proportion to the
    distinct fingerprints, however many documents share one.
    """
    dealt = prints.select("fingerprint").distinct().mapInArrow(_anchored, ANCHORED)
    homes = dealt.where("home").select("anchor", F.col("fingerprint").alias("a"))
    visits = dealt.select("anchor", F.col("fingerprint").alias("b"))
    near = F.expr(f"a < b and bit_count(a ^ b) <= {MAX_DISTANCE}")
    return visits.join(homes, "anchor").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE) -> DataFrame:
    """(id, fingerprint, component_id) of every row; the component is named by its smallest id.

    Documents are linked if their fingerprints differ in two bits or fewer, and a component holds
    all that links reach. Equal texts share a fingerprint; texts without words are all linked with
    each other. A row without an id belongs to its component but never names it.
    """
    prints = saved(fingerprints(docs, id_col, text_col, size))
    roots = connected_components(near_links(prints)).select(F.col("node").alias("fingerprint"), "root")
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(id_col, "fingerprint", "component_id")
