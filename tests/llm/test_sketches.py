from optlake.llm.sketches import compare_fingerprints, compare_versions, differences, digests, sketch


def jaccard(a, b):
    a, b = set(digests(a).tolist()), set(digests(b).tolist())
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_the_share_of_common_pieces():
    base = "".join(f"Sentence {k} of it. " + "\n" * (k % 3 == 0) for k in range(400)).encode()
    texts = [b"", b"one", base, base[:4000], base[4000:], base.replace(b"7", b"seven"), b"same\n" * 300, b"same\n" * 299]
    pairs = [(a, b) for a in texts for b in texts]
    pieces = [digests(a) for a, _ in pairs], [digests(b) for _, b in pairs]
    prints = tuple(sketch(side).fingerprints() for side in pieces)
    near, differing = differences(prints, pieces)
    assert near.tolist() == [jaccard(a, b) for a, b in pairs]
    only_one = [set(a.tolist()) ^ set(b.tolist()) for a, b in zip(*pieces, strict=True)]
    assert [set(keys.tolist()) for keys in differing] == only_one
    _, stored, whole = compare_fingerprints(*prints)  # without the texts
    assert all(set(keys.tolist()) == want for keys, want, done in zip(stored, only_one, whole, strict=True) if done)
    assert sum(len(want) > 0 for want, done in zip(only_one, whole, strict=True) if done) >= 4


def test_columns_and_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("row", "other")
    got = compare_versions(docs, "doc_id", "text", ["other"]).collect()
    assert len(got) == docs.count()
    by_text = {}
    for r in got:
        by_text.setdefault(r.fingerprint, set()).add(r.doc_id)
    assert {0, 1} in by_text.values() and {3, 4} in by_text.values() and {6, None} in by_text.values()
    assert compare_versions(no_docs, "doc_id", "text", ["row"]).count() == 0
