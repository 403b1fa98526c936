import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from optlake.llm import alignment
from optlake.llm.alignment import align_tokens


def brute_force(rows):
    """Reads token bytes off both libraries and compares every end."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment._bytes_by_letter()
    assert len(letters) == 256 and letters["Ġ"] == 32

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(sizes):
        return np.cumsum(sizes).tolist()

    found, corpus = [], Counter()
    for doc, text in rows:
        whole = f" {text or ''}"
        a = a_side.encode(whole, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        pieces = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a], [b_bytes(i) for i in b]
        if any(b"".join(side) != whole.encode() for side in pieces):
            a, b, pieces = [], [], ([], [])
        a_ends, b_ends = (ends([len(p) for p in side]) for side in pieces)
        a_at = dict(zip(a_ends, a, strict=True))
        links = [(a_at[end], j) for j, end in zip(b, b_ends, strict=True) if end in a_at]
        corpus.update(links)
        groups, low = [], 0
        for high in sorted(set(a_ends) & set(b_ends)):
            sides = [",".join(str(i) for i, e in zip(ids, at, strict=True) if low < e <= high)
                     for ids, at in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(sides))
            low = high
        found.append((doc, len(a), len(b), len(groups), ";".join(groups), links))
    best = Counter()
    for (_, j), n in corpus.items():
        best[j] = max(best[j], n)
    return [(*head, len(links), sum(corpus[p] == best[p[1]] for p in links), sum(corpus[p] for p in links))
            for *head, links in found]


def test_equals_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(alignment, "PART_BYTES", 1000)
    extra = spark.createDataFrame(
        [(100 + k, t, 0.0, "x") for k, t in enumerate(["<|endoftext|> and </s>", "odd ▁ mark", "\x00 \x01", "  two  spaces ",
                                                       "今天天气很好", "don't stop", "ﬁne ½", " ", "end ", "end   ", "a\n  b\t"])], odd_docs.schema)
    docs = odd_docs.where("length(text) < 20000 or text is null").unionByName(extra)
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(map(tuple, align_tokens(docs).collect()), key=str) == sorted(want, key=str)
    assert align_tokens(no_docs).count() == 0


def test_very_long_text_and_shortened_groups(spark, odd_docs):
    got = align_tokens(odd_docs.where("length(text) > 20000"), keep=F.length).first()
    assert got.n_groups == got.n_links > 0 and got.groups > got.n_a


def test_stored_files_hold_few_blocks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    monkeypatch.setattr(alignment, "run_dir", lambda spark, label: f"{tmp_path}/{label}")
    docs = spark.range(0, 30, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words " * 40), "id").alias("text"))
    assert align_tokens(docs).count() == 30
    held = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "alignment").glob("*.parquet")]
    assert sum(held) > max(held) == alignment.BLOCKS_AT_ONCE
