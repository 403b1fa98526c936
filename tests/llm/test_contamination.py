import re

from optlake.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    own, hit, found = words(text), set(), set()
    for name, other in items:
        other = words(other)
        n = min(size, len(other))
        for j in range(len(other) - n + 1) if n else ():
            for i in range(len(own) - n + 1):
                if own[i:i + n] == other[j:j + n]:
                    hit.update(range(i, i + n))
                    found.add(str(name))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def data(spark, odd_docs):
    passage = " ".join(f"q{k}" for k in range(30))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([
        (50, "lead " + passage.upper() + " end"), (51, " ".join(passage.split()[4:17])),
        (52, " ".join(passage.split()[4:16])), (53, "filler " * 900 + passage), (54, "Short, item? short item")],
        "doc_id long, text string"))
    items = [(1, passage), (10, "short item"), (2, passage + " q1"), (3, ""), (4, None), (5, "q1 q2 q1 q2 " * 8)]
    return docs, items, spark.createDataFrame(items, "item_id long, text string")


def test_marks_what_a_plain_search_marks(spark, odd_docs):
    docs, items, table = data(spark, odd_docs)
    for block_bytes in (1 << 20, 1):
        got = find_contamination(docs, table, block_bytes=block_bytes).collect()
        want = [(r.doc_id, *plain(r.text, items, 13)) for r in docs.collect()]
        assert sorted(repr((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated)) for r in got) == sorted(
            map(repr, want))


def test_no_items_and_no_documents(odd_docs, no_docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in find_contamination(odd_docs, none).collect()} == {0}
    assert find_contamination(no_docs, none).count() == 0
