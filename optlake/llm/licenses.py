"""Licence scan: an Aho-Corasick automaton finds licence names, notice phrases and identifier
tags, and a shunting-yard parser evaluates the and/or/with expression behind a tag."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from optlake.llm.words import WORD_BYTES, id_and_text, texts_as_bytes

# Licence names; every place where their words stand in a row counts as a mention.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Phrases of licence notices, as lower-case words, and the licence they announce.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license": "apache",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

TAG = "spdx license identifier"
TAG_TEXT = re.compile(r"(?i)spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)")

# Obligations of a licence family: 0 permissive, 1 weak copyleft, 2 strong copyleft,
# 3 use restricted.  A family the table lacks counts as restricted.
OBLIGATION = {
    "mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc0": 0, "unlicense": 0, "zlib": 0,
    "public-domain": 0, "cc-by": 0, "lgpl": 1, "mpl": 1, "epl": 1, "cc-by-sa": 1,
    "gpl": 2, "agpl": 2, "cc-by-nc": 3, "proprietary": 3,
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# A bracket, operator or identifier, which may stand in quotes or emphasis.
TOKEN = re.compile(r"""[ \t"'`*_]*([()]|[A-Za-z0-9]+(?:[.:+-][A-Za-z0-9]+)*\+?)""")


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``Apache-2.0`` or ``GPL-3.0-or-later``."""
    name = identifier.lower()
    known = [f for f in OBLIGATION if name == f or name.startswith(f + "-")]
    return max(known, key=len, default=name)


def expression_of(line: str) -> str:
    """The licence expression at the start of a line, without the comment end or prose behind it.

    It ends before the first token that cannot continue it. If that is a word of prose, a phrase
    such as ``and see`` before it is prose as well.
    """
    first = re.search("[A-Za-z0-9(]", line)
    start = end = first.start() if first else len(line)
    depth, operand_next, before, prose_from = 0, True, None, None
    while token := TOKEN.match(line, end):
        word = token[1].lower()
        if word in "()":
            fits = operand_next if word == "(" else not operand_next and depth > 0
            depth += 1 if word == "(" else -1
        elif word in PRECEDENCE:
            fits, operand_next = not operand_next, True
            before = end if token[1].islower() else None
        else:
            if not operand_next:
                end = end if prose_from is None else prose_from
                break
            fits, operand_next = True, False
            prose_from = before if word.isalpha() and word not in OBLIGATION else None
        if not fits:
            break
        end = token.end()
    return line[start:end]


def evaluate(expression: str) -> tuple[int, list[str]] | None:
    """Obligation and licence families of an expression, or None if it is malformed.

    ``or`` lets the user pick the lighter side, ``and`` binds them to the heavier one, and
    ``with`` an exception lightens a copyleft licence by one step.
    """
    output: list[tuple[int, list[str]]] = []
    operators: list[str] = []

    def apply(op: str) -> bool:
        if len(output) < 2:
            return False
        (right, names), (left, kept) = output.pop(), output.pop()
        if op == "with":
            output.append((left - 1 if left in (1, 2) else left, kept))
        else:
            output.append(((min if op == "or" else max)(left, right), kept + names))
        return True

    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+", expression):
        word = token.lower()
        if token == "(" or word not in PRECEDENCE and token != ")":
            if not operand_next:
                return None
            if token == "(":
                operators.append(token)
            else:
                name = family(token)
                output.append((OBLIGATION.get(name, 3), [name]))
                operand_next = False
            continue
        if operand_next:
            return None
        while operators and operators[-1] != "(" and (
                token == ")" or PRECEDENCE[operators[-1]] >= PRECEDENCE[word]):
            if not apply(operators.pop()):
                return None
        if token == ")":
            if not operators:
                return None
            operators.pop()
        else:
            operators.append(word)
            operand_next = True
    if operand_next:
        return None
    while operators:
        op = operators.pop()
        if op == "(" or not apply(op):
            return None
    return output[0] if len(output) == 1 else None


def _automaton() -> ahocorasick.Automaton:
    """Phrases between spaces, so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in {*NAMES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


SCAN = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("obligation", T.IntegerType()),
    T.StructField("expressions", T.ArrayType(T.StringType())),
])


def scan_text(raw: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """The SCAN columns of one text."""
    words = raw.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base, named, notices, burdens, expressions = [], set(), set(), {}, [], []
    counted, spaces, tagged = 0, 0, False
    for end, phrase in automaton.iter(line):
        spaces += line.count(" ", counted, end)  # words before the phrase's closing space
        counted = end
        if phrase in NAMES:
            starts.append(spaces - phrase.count(" ") - 1)
            base.add(NAMES[phrase])
            named.add((end, NAMES[phrase]))
        if phrase in NOTICES:
            notices[end] = NOTICES[phrase]
        tagged |= phrase == TAG
    parsed, labels = False, set(notices.values())
    # A name that ends a notice, as in the "lesser general public license", states no licence of its own.
    stated_labels = labels | {label for end, label in named if end not in notices}
    for match in TAG_TEXT.finditer(raw.decode("utf-8", "replace")) if tagged else ():
        stated = expression_of(match[1])
        expressions.append(stated or match[1].strip())
        if value := evaluate(stated):
            parsed = True
            burdens.append(value[0])
            labels.update(value[1])
    labels |= base
    burdens += [OBLIGATION.get(x, 3) for x in stated_labels] if not burdens else []
    score = 1.0 if parsed else 0.9 if notices else 0.5 if base or tagged else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, max(burdens, default=None), expressions)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence mentions.

    ``n_base`` counts the places where a licence name stands; ``first_word`` and ``last_word``
    are the smallest and largest word index of such a place. ``labels`` adds the families of
    notices and identifier tags. ``score`` says how surely the text states its licence: 1 for a
    tag with a valid expression, 0.9 for a notice, 0.5 for a mere name, 0 for none.
    ``obligation`` is the heaviest one found (0 permissive to 3 restricted). Empty and null
    texts have no words, null positions and empty labels. Repeated rows are each reported.
    """
    chosen = id_and_text(docs, id_col, text_col)
    schema = T.StructType([chosen.schema[0], *SCAN.fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for ids, texts in texts_as_bytes(batches):
            columns = zip(*(scan_text(raw, automaton) for raw in texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, SCAN, strict=True))],
                names=schema.names)

    return chosen.mapInArrow(scan, schema)
