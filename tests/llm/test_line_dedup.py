from optlake.llm.line_dedup import drop_repeated_lines


def plain(rows, size=3):
    """Texts by document, later windows that an earlier document or place holds removed."""
    seen, out = {}, {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = set()
        for start in range(max(len(lines) - size, 0) + 1):
            window = "\n".join(lines[start:start + size])
            if window.strip() and seen.setdefault(window, (doc, start)) != (doc, start):
                gone.update(range(start, start + size))
        out[doc] = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_later_windows_go(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null")
    want = plain(sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: r[0]))
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert len(rows) == docs.count()
    assert [(r.doc_id, r.text) for r in rows if want[r.doc_id] != r.text] == []
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert drop_repeated_lines(no_docs).count() == 0
