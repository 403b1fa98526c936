import random

import xxhash

from optlake.llm.components import connected_components
from optlake.llm.simhash import near_duplicates, near_links


def plain_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_links_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(4)]
    prints += [p ^ 1 << 63 for p in prints[:20]]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    got = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    want = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    assert sorted(map(tuple, got)) == want


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    links += [(7, 7), links[0], links[0][::-1]]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == roots(nodes, [x for x in links if x[0] != x[1]])


def test_documents_group_by_fingerprint_distance(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").select("doc_id", "text", "score")
    prints = {r.doc_id: plain_print(r.text) for r in docs.collect()}
    near = [(a, b) for a in prints for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 2]
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    want = roots(prints, near)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got)
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(no_docs).count() == 0
