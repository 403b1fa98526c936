import re

import pytest

from optlake.llm.licenses import evaluate, expression_of, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain(text):
    words = WORD.findall(lower(text))
    hits = [(k, label) for k in range(len(words)) for p, label in NAMES.items() if tuple(words[k:k + len(p)]) == p]
    places = [k for k, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({x for _, x in hits})))


def test_mentions_equal_a_plain_search(spark, odd_docs):
    texts = ["MIT License mit\nLICENSE general public license license", "GNU General Public License, Apache-License",
             "admit license", "mit licenses", "éMIT license", "general general public license"]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    got = scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    want = [(r.doc_id, *plain(r.text)) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_tags_and_notices_add_labels(spark):
    docs = spark.createDataFrame([
        (0, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\ncode"),
        (1, "Licensed under CC BY-NC 4.0."), (2, "SPDX-License-Identifier: AND"), (3, "nothing")],
        "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score, r.obligation) for r in scan_licenses(docs).collect()}
    assert got == {0: ("bsd,gpl,mit", 1.0, 0), 1: ("cc-by,cc-by-nc", 0.9, 3), 2: ("", 0.5, None), 3: ("", 0.0, None)}


@pytest.mark.parametrize(("text", "value"), [
    ("MIT", 0), ("GPL-3.0", 2), ("MIT OR GPL-3.0 AND LGPL-2.1", 0), ("(MIT OR GPL-3.0) AND LGPL-2.1", 1),
    ("GPL-2.0 WITH Classpath-exception-2.0", 1), ("unheard-of", 3),
    ("", None), ("MIT OR", None), ("MIT GPL-2.0", None), ("(MIT", None), ("MIT)", None), ("AND MIT", None)])
def test_expressions(text, value):
    assert (None if (got := evaluate(text)) is None else got[0]) == value


@pytest.mark.parametrize(("line", "expression"), [
    ("Apache-2.0 -->", "Apache-2.0"), ("MIT-->", "MIT"), ("GPL-2.0+ */ int x;", "GPL-2.0+"), ("MIT. See LICENSE.", "MIT"),
    ("MIT License", "MIT"), ("MIT and see the file", "MIT"), ("mit or apache-2.0 at your choice", "mit or apache-2.0"),
    ("(MIT OR GPL-2.0-only) AND BSD-3-Clause #}", "(MIT OR GPL-2.0-only) AND BSD-3-Clause"), ("MIT)", "MIT"),
    ('"MIT" OR "ISC",', 'MIT" OR "ISC'), ("GPL-2.0 WITH Classpath-exception-2.0 -->", "GPL-2.0 WITH Classpath-exception-2.0"),
    ("-->", ""), ("", "")])
def test_expressions_end_where_other_text_starts(line, expression):
    assert expression_of(line) == expression


def test_tags_in_comments_are_evaluated(spark):
    docs = spark.createDataFrame([(0, "<!-- SPDX-License-Identifier: Apache-2.0 -->")], "doc_id long, text string")
    found = scan_licenses(docs).first()
    assert (found.labels, found.score, found.obligation, found.expressions) == ("apache", 1.0, 0, ["Apache-2.0"])


def test_a_notice_outweighs_the_name_inside_it(spark):
    docs = spark.createDataFrame([(0, "GNU Lesser General Public License"), (1, "GNU General Public License"),
                                  (2, "GNU Lesser General Public License or General Public License")], "doc_id long, text string")
    got = {r.doc_id: (r.base_labels, r.labels, r.obligation) for r in scan_licenses(docs).collect()}
    assert got == {0: ("gpl", "gpl,lgpl", 1), 1: ("gpl", "gpl", 2), 2: ("gpl", "gpl,lgpl", 2)}


def test_no_rows(no_docs):
    assert scan_licenses(no_docs).count() == 0
