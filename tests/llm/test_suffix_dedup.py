import random

import numpy as np

from optlake.llm import suffix_dedup
from optlake.llm.suffix_dedup import LENGTH, drop_repeated_strings, sorted_suffixes


def plain(rows):
    """(id, kept, removed, runs) with every string of LENGTH bytes looked up in a table."""
    least = {}
    for doc, raw in rows:
        for k in range(len(raw) - LENGTH + 1):
            key = raw[k:k + LENGTH]
            least[key] = min(least.get(key, doc), doc)
    for doc, raw in rows:
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - LENGTH + 1):
            if least[raw[k:k + LENGTH]] < doc:
                gone[k:k + LENGTH] = True
        yield (doc, bytes(c for c, g in zip(raw, gone) if not g), len(raw), int(gone.sum()),
               int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(raw) else 0)


def test_suffixes_are_sorted():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab\0c") for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    piece, offset = sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8), starts, sizes)
    suffixes = [texts[p][o:] for p, o in zip(piece, offset)]
    assert suffixes == sorted(t[k:] for t in texts for k in range(len(t) + 1))


def test_removes_what_a_plain_search_removes(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "été", "\U0001F600", "x"]
    pool = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 80))) for _ in range(40)]
    made = [(1000 - k, "".join(rng.choice(pool) + rng.choice(["", "\n", "!"]) for _ in range(rng.randrange(6)))) for k in range(150)]
    made += [(5000, "q" * 49), (5001, "q" * 49), (5002, "w" * 50), (5003, "w" * 50), (5004, "w" * 51 + "v")]
    docs = odd_docs.where("doc_id is null or doc_id != 12").select("doc_id", "text").union(
        spark.createDataFrame(made, "doc_id long, text string"))
    rows = [(-(1 << 63) if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    got = [(-(1 << 63) if r.doc_id is None else r.doc_id, bytes(r.kept), *r[2:]) for r in drop_repeated_strings(docs).collect()]
    assert sorted(got) == sorted(plain(rows))
    assert drop_repeated_strings(no_docs).count() == 0


def test_only_pieces_with_common_strings_are_sorted(monkeypatch):
    """Invented pieces around one anchor: two share a string before it, two after it, the rest none."""
    rng = np.random.default_rng(4)
    noise = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    anchor, left, right = b"sixteen letters.", noise(34), noise(34)
    pieces = [noise(34) + anchor + noise(34) for _ in range(200)]
    pieces += [left + anchor + end + noise(33) for end in (b"a", b"b")] + [noise(33) + end + anchor + right for end in (b"a", b"b")]
    text, starts = np.frombuffer(b"".join(pieces), np.uint8), np.arange(len(pieces)) * 84
    sorted_pieces, sort = [], suffix_dedup.sorted_suffixes
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", lambda text, starts, sizes: (
        sorted_pieces.append(len(starts)) or sort(text, starts, sizes)))
    piece, begin, end = suffix_dedup.repeated_runs(
        text, starts, np.full(204, 84), np.full(204, 34), np.full(204, 64, np.uint64), np.arange(204))
    assert [*zip(piece.tolist(), begin.tolist(), end.tolist(), strict=True)] == [(201, 0, 50), (203, 34, 84)]
    assert sum(sorted_pieces) == 4
