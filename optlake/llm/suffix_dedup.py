"""Removal of long byte strings that an earlier document holds, by suffix sorting.

Every string of LENGTH bytes has an anchor, the 16 bytes in it with the least hash, so equal
strings have equal anchors. Documents are cut into pieces of neighbouring strings that share an
anchor, and pieces meet by anchor. There the suffixes of all pieces are sorted column-wise: each
round adds one symbol of every piece to the collection's Burrows-Wheeler transform. Neighbours
in the sorted order whose common prefix is long enough are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from optlake.llm.words import id_and_text

LENGTH = 50
ANCHOR = 16
# Bytes that are compared beside an anchor; at most half of what a string holds beside it.
SIDE = 16
BLOCK_BYTES = 4 << 20
# Pieces whose suffixes are sorted together; pieces of one anchor always are.
COLLECTION = 4_000
# Pieces whose strings are looked at one by one at the same time.
SPREAD = 20_000
# Entries of the transform whose symbols are counted together.
RUN = 256
# The half of a number that holds a place in the joined texts of a block; the other one holds a hash.
PLACES = np.uint64(0xFFFFFFFF)
# A null id counts as the smallest.
NO_ID = -(1 << 63)


def _u64_at_every_byte(raw: np.ndarray) -> np.ndarray:
    return np.ndarray((len(raw) - 7,), "<u8", buffer=raw, strides=(1,))


def _mixed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of 16 bytes, given as two numbers."""
    x = low * np.uint64(0x9E3779B97F4A7C15)
    x ^= high * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def cut_pieces(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, size, place of the anchor, hash of the anchor) of the pieces of joined documents.

    ``ends`` are the documents' ends in ``raw``. Documents shorter than LENGTH have no piece.
    """
    none = np.empty(0, np.int64)
    if len(raw) < LENGTH:
        return none, none, none, none.view(np.uint64)
    eight = _u64_at_every_byte(raw)
    least = _mixed(eight[:-8], eight[8:]) & ~PLACES
    least |= np.arange(len(least), dtype=np.uint64)  # where a string holds its anchor twice, the first counts
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    valid = np.ones(len(least) + 1, bool)
    for back in range(1, LENGTH):  # a string may not cross a document's end
        late = ends - back
        valid[late[(late >= 0) & (late < len(least))]] = False
    starts_of = np.concatenate([[0], ends[:-1]])
    for start, end in zip(starts_of[ends - starts_of < LENGTH], ends[ends - starts_of < LENGTH], strict=True):
        valid[start:end] = False
    valid[-1] = False
    changed = np.ones(len(least), bool)
    changed[1:] = (least[1:] != least[:-1]) | ~valid[:-2]
    first = np.flatnonzero(changed & valid[:-1])
    breaks = np.flatnonzero(np.concatenate([changed | ~valid[:-1], [True]]))
    last = breaks[np.searchsorted(breaks, first, "right")]
    value = least[first]
    place = (value & PLACES).astype(np.int64) - first
    return first, last - first + LENGTH - 1, place, value & ~PLACES


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of all suffixes of all pieces in sorted order, empty ones first.

    Column-wise construction: after each round the transform holds the symbol before every
    suffix so far. The suffixes made by putting those symbols in front are, in sorted order, the
    same entries sorted by symbol, which gives the place of each new suffix by counting.
    """
    bases = np.cumsum(sizes + 1) - sizes - 1  # a slot for each suffix of each piece
    before = np.zeros(int((sizes + 1).sum()), np.uint8)
    inner = np.ones(len(before), bool)
    inner[bases] = False
    symbols = text[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    alphabet = np.unique(symbols)
    before[inner] = np.searchsorted(alphabet, symbols) + 1
    width = len(alphabet) + 1
    row = np.arange(len(before)) // RUN * width
    suffix = (bases + sizes).astype(np.int32)
    transform = before[suffix]
    ahead = np.tri(RUN, k=-1, dtype=bool)  # the places of a run before each of them
    newest = np.arange(len(starts))  # where the last round's suffixes stand
    while len(newest := newest[transform[newest] > 0]):
        front, n = transform[newest], len(transform)
        runs = np.zeros((-(-n // RUN), RUN), np.uint8)
        runs.ravel()[:n] = transform
        counts = np.bincount(row[:n] + transform, minlength=len(runs) * width).reshape(-1, width)
        earlier = np.cumsum(counts, axis=0) - counts
        totals = counts.sum(axis=0)
        totals[0] = 0
        run = newest // RUN
        same = np.packbits((runs[run] == front[:, None]) & ahead[newest % RUN], axis=1).view(np.uint64)
        inside = np.bitwise_count(same).sum(axis=1, dtype=np.int64)
        place = len(starts) + (np.cumsum(totals) - totals)[front] + earlier[run, front] + inside
        longer = suffix[newest] - 1
        old = np.ones(n + len(place), bool)
        old[place] = False
        merged, symbols = np.empty(len(old), np.int32), np.empty(len(old), np.uint8)
        merged[old], symbols[old] = suffix, transform
        merged[place], symbols[place] = longer, before[longer]
        suffix, transform, newest = merged, symbols, place
    piece = np.searchsorted(bases, suffix, "right") - 1
    return piece, suffix - bases[piece]


def earliest_owner(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes, piece by piece, the smallest owner of an equal one."""
    piece, offset = sorted_suffixes(text, starts, sizes)
    whole = sizes[piece] - offset >= LENGTH
    piece, offset = piece[whole], offset[whole]
    strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[starts[piece] + offset]
    new = np.ones(len(piece), bool)
    new[1:] = (strings[1:] != strings[:-1]).any(axis=1)
    least = np.minimum.reduceat(owner[piece], np.flatnonzero(new))[np.cumsum(new) - 1]
    count = sizes - LENGTH + 1
    found = np.empty(count.sum(), np.int64)
    found[(np.cumsum(count) - count)[piece] + offset] = least
    return found


def may_share(text: np.ndarray, anchors: np.ndarray, before: np.ndarray, after: np.ndarray,
              group: np.ndarray) -> np.ndarray:
    """Which distinct pieces can have a string in common with another one of their group.

    ``before`` and ``after`` count the bytes of a piece on either side of its anchor. A string
    reaches at least SIDE bytes beyond the anchor on one side, so pieces that share one have those
    bytes in common.
    """
    able = np.zeros(len(anchors), bool)
    salt = group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for there, offset in ((before, -SIDE), (after, ANCHOR)):
        long = np.flatnonzero(there >= SIDE)
        at = anchors[long] + offset
        eight = _u64_at_every_byte(text)
        _, kind, count = np.unique(_mixed(eight[at] ^ salt[long], eight[at + 8]), return_inverse=True, return_counts=True)
        able[long] |= count[kind] > 1
    return able


def repeated_runs(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, place: np.ndarray, anchor: np.ndarray,
                  owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of the bytes in each piece that smaller owners hold."""
    order = np.argsort(anchor, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(anchor[order]) != 0]))
    shared = np.minimum.reduceat(owner[order], first) < np.maximum.reduceat(owner[order], first)
    group = np.cumsum(np.isin(np.arange(len(order)), first)) - 1
    order, group = order[shared[group]], group[shared[group]]
    if not len(order):
        return order, order, order
    seen: dict[bytes, int] = {}
    raw = memoryview(text)
    distinct = np.fromiter((seen.setdefault(bytes(raw[a:a + n]), len(seen)) for a, n in zip(
        starts[order].tolist(), sizes[order].tolist(), strict=True)), np.int64, len(order))
    leader = np.unique(distinct, return_index=True)[1]  # in the order of groups
    least = np.full(len(leader), np.iinfo(np.int64).max)
    np.minimum.at(least, distinct, owner[order])
    a, n, kinds = starts[order[leader]], sizes[order[leader]], group[leader]
    count = n - LENGTH + 1
    upto = np.concatenate([[0], np.cumsum(count)])
    found = np.repeat(least, count)  # right where an anchor has a single piece
    before = place[order[leader]].astype(np.int64)
    several = np.flatnonzero(may_share(text, a + before, before, n - before - ANCHOR, kinds))
    at = 0
    while at < len(several):
        end = int(np.searchsorted(kinds[several], kinds[several[min(at + COLLECTION, len(several)) - 1]], "right"))
        part = several[at:end]
        size = count[part]
        slots = np.repeat(upto[part] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        found[slots] = earliest_owner(text, a[part], n[part], least[part])
        at = end
    runs = []
    for at in range(0, len(order), SPREAD):  # a row for each string of the pieces takes much room
        here, kind = order[at:at + SPREAD], distinct[at:at + SPREAD]
        size = count[kind]
        row = np.repeat(np.arange(len(here)), size)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        gone = found[upto[kind][row] + offset] < owner[here][row]
        begins, ends = gone.copy(), gone.copy()
        begins[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
        ends[:-1] &= ~gone[1:] | (row[1:] != row[:-1])
        runs.append((here[row[begins]], offset[begins], offset[ends] + LENGTH))
    piece, begins, ends = map(np.concatenate, zip(*runs, strict=True))
    return piece, begins, ends


def _squeeze(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(b"".join(a.tobytes() for a in arrays))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[bytes]]]:
    """(name, ids, texts) of slices with a bounded amount of text. The name follows from the
    content, so that a block read twice has the same."""
    for batch in batches:
        texts, start, held = batch.column(1).cast(pa.binary()).to_pylist(), 0, 0
        for k, raw in enumerate(texts):
            held += len(raw)
            if held >= BLOCK_BYTES or k == len(texts) - 1:
                name = xxhash.xxh3_64(repr(batch.column(0).slice(start, k + 1 - start).to_pylist()))
                for part in texts[start:k + 1]:
                    name.update(len(part).to_bytes(8, "little") + part)
                yield name.intdigest() - (1 << 63), batch.column(0).slice(start, k + 1 - start), texts[start:k + 1]
                start, held = k + 1, 0


PIECE = np.dtype([("size", "u1"), ("place", "u1"), ("doc", "<u4"), ("start", "<u4")])


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) of every row.

    Removed is each byte covered by a string of 50 bytes that also starts in a document with a
    smaller id, judged on the texts as given. ``kept`` holds the remaining bytes, ``n_spans``
    counts the maximal removed runs. Ids must be whole numbers; a null id counts as the smallest.
    Rows of equal id don't remove each other's strings. A null text counts as an empty one.

    The texts are read twice and must be the same both times; if not, the job fails.
    """
    chosen = id_and_text(docs, id_col, text_col)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = chosen.schema[0].dataType
    travelling = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.BinaryType()),
        T.StructField("packed", T.BinaryType())])

    def record(*rows: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(
            zip(*rows, strict=True), travelling, strict=True)], names=travelling.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in _blocks(batches):
            sizes = np.array([len(raw) for raw in texts], "<i8").tobytes()
            yield record((block, -1, ids.to_pylist(), sizes, zstandard.ZstdCompressor(level=3).compress(b"".join(texts))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts in _blocks(batches):
            raw, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts])
            first, size, place, anchor = cut_pieces(raw, ends)
            owner = (anchor >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(owner, kind="stable")
            first, size, place, owner = first[order], size[order], place[order], owner[order]
            doc = np.searchsorted(ends, first, "right")
            begin = ends - [len(x) for x in texts]
            names = ids.to_pylist()
            bounds = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1], [True]])) if len(owner) else [0]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                n = size[a:b]
                text = raw[np.repeat(first[a:b] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                near = [n.astype("u1"), place[a:b].astype("u1"), doc[a:b].astype("<u2" if len(texts) < 65536 else "<u4"),
                        (first[a:b] - begin[doc[a:b]]).astype("<u4")]
                yield record((block, int(owner[a]), names, len(n).to_bytes(8, "little"), _squeeze(*near, text)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs to remove, for each block; the rows of a bucket follow each other."""
        held: list[dict] = []

        def found() -> Iterator[pa.RecordBatch]:
            parts, texts = [], []
            for k, row in enumerate(held):
                n, small = int.from_bytes(row["sizes"], "little"), len(row["ids"]) < 65536
                raw = zstandard.ZstdDecompressor().decompress(row["packed"])
                wide = 2 if small else 4
                size, place = np.frombuffer(raw, "u1", n), np.frombuffer(raw, "u1", n, n)
                doc = np.frombuffer(raw, f"<u{wide}", n, 2 * n).astype(np.int64)
                start = np.frombuffer(raw, "<u4", n, (2 + wide) * n)
                ids = np.array([NO_ID if x is None else x for x in row["ids"]], np.int64)
                parts.append((size, place, doc.astype(np.int32), start, ids[doc], np.full(n, k, np.int32)))
                texts.append(np.frombuffer(raw, np.uint8, -1, (6 + wide) * n))
            size, place, doc, start, owner, block = map(np.concatenate, zip(*parts, strict=True))
            text, size, start = np.concatenate(texts), size.astype(np.int64), start.astype(np.int64)
            parts.clear()
            texts.clear()
            begin = np.cumsum(size) - size
            eight = _u64_at_every_byte(text)
            anchor = _mixed(eight[begin + place], eight[begin + place + 8])
            piece, a, b = repeated_runs(text, begin, size, place, anchor, owner)
            order = np.argsort(block[piece], kind="stable")
            piece, a, b = piece[order], a[order], b[order]
            for k in np.unique(block[piece]).tolist():
                here = slice(*np.searchsorted(block[piece], [k, k + 1]))
                at = start[piece[here]]
                runs = [doc[piece[here]], at + a[here], at + b[here]]
                yield record((held[k]["block"], held[k]["bucket"], None, None, _squeeze(*(r.astype("<u4") for r in runs))))

        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["bucket"] != row["bucket"]:
                    yield from found()
                    held = []
                held.append(row)
        if held:
            yield from found()

    result = T.StructType([chosen.schema[0], T.StructField("kept", T.BinaryType()), *(
        T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cuts the runs out of each block; a block's texts come before its runs."""
        texts, runs = [], []

        def rest() -> Iterator[pa.RecordBatch]:
            found = np.concatenate([np.empty((3, 0), np.int64), *runs], axis=1)
            doc, start, end = found[:, np.lexsort((found[1], found[0]))]
            for row in texts:
                sizes = np.frombuffer(row["sizes"], "<i8").tolist()
                raw, at, out = zstandard.ZstdDecompressor().decompress(row["packed"]), 0, []
                bounds = np.searchsorted(doc, np.arange(len(sizes) + 1)).tolist()
                for k, size in enumerate(sizes):
                    kept, upto, removed, spans = [], 0, 0, 0
                    for a, b in zip(start[bounds[k]:bounds[k + 1]].tolist(), end[bounds[k]:bounds[k + 1]].tolist(), strict=True):
                        if a > upto or not spans:
                            kept.append(raw[at + upto:at + a])
                            spans, removed, upto = spans + 1, removed + b - a, b
                        elif b > upto:
                            removed, upto = removed + b - upto, b
                    out.append((row["ids"][k], b"".join([*kept, raw[at + upto:at + size]]), size, removed, spans))
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(
                    zip(*out, strict=True), result, strict=True)], names=result.names)

        block = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    yield from rest()
                    block, texts, runs = row["block"], [], []
                if row["bucket"] < 0:
                    texts.append(row)
                elif not texts:
                    raise RuntimeError("the documents changed between two reads; write them to a table first")
                else:
                    runs.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(row["packed"]), "<u4")
                                .reshape(3, -1).astype(np.int64))
        yield from rest()

    pieces = chosen.mapInArrow(cut, travelling).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    both = chosen.mapInArrow(pack, travelling).unionByName(pieces.mapInArrow(find, travelling))
    return both.repartition(buckets, "block").sortWithinPartitions("block", "bucket").mapInArrow(remove, result)
