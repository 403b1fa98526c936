"""The earnings feed's text rules as Spark expressions.

The feed sends every value as text and its parsing follows Python's ``str.strip``, ``float``
and ``int``; these expressions reproduce those grammars so results do not depend on Spark's
more lenient casts (Spark reads ``'1d'`` as 1.0 and trims only spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII whitespace, the information separators
# 0x1c-0x1f, NEL, no-break space and the Unicode space separators and line/paragraph breaks.
PY_WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Python float() and int() literals after stripping (digit groups may use single underscores).
_DIGITS = r"\d(?:_?\d)*"
PY_FLOAT = rf"^[+-]?(?:(?:{_DIGITS})(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
PY_INT = rf"^[+-]?{_DIGITS}$"

# Month abbreviations and weekday abbreviations of the feed's "Mon, Sep 29, 2025" dates.
AS_OF = r"(?i)^(?:mon|tue|wed|thu|fri|sat|sun),\s+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\s+(\d{1,2}),\s+(\d{4})$"


def py_strip(c: Column) -> Column:
    """``str.strip()``: remove leading and trailing whitespace as Python defines it."""
    return F.regexp_replace(c, rf"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def py_float(c: Column) -> Column:
    """The finite decimal number a text holds, else null."""
    s = py_strip(c)
    value = F.when(s.rlike(PY_FLOAT), F.regexp_replace(s, "_", "").cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def py_int(c: Column) -> Column:
    """``int(text)`` for integer text only (``'3.0'`` is null); null beyond 64 bits."""
    s = py_strip(c)
    return F.when(s.rlike(PY_INT), F.regexp_replace(s, "_", "").try_cast("bigint"))


def _blank_or_na(c: Column) -> Column:
    return c.isNull() | (c == "") | (c == "N/A")


def parse_currency(c: Column) -> Column:
    """``$0.56`` is 0.56, ``($2.55)`` is -2.55, ``$1,234.5`` is 1234.5; empty, ``N/A`` and
    anything unparsable are null."""
    s = F.translate(py_strip(c), "$,", "")
    neg = s.startswith("(") & s.endswith(")") & (F.length(s) >= 2)
    inner = F.substring(s, F.lit(2), F.length(s) - 2)
    s = F.when(neg, F.concat(F.lit("-"), inner)).otherwise(s)
    return F.when(~_blank_or_na(c), py_float(s))


def parse_plain_number(c: Column) -> Column:
    """A plain decimal number, not divided by 100; ``12%`` and ``1d`` are null."""
    return F.when(~_blank_or_na(c), py_float(c))


def parse_market_cap(c: Column) -> Column:
    """Drop ``$`` and ``,``, read as a decimal and truncate toward zero; no parenthesis rule."""
    v = py_float(F.translate(py_strip(c), "$,", ""))
    return F.when(~_blank_or_na(c), v.try_cast("bigint"))


def parse_count(c: Column) -> Column:
    """Integer text only."""
    return F.when(~_blank_or_na(c), py_int(c))


def parse_time(c: Column) -> Column:
    """Null when missing, empty or ``time-not-supplied`` (tested before stripping), else stripped."""
    return F.when(c.isNotNull() & (c != "") & (c != "time-not-supplied"), py_strip(c))


def text_or_empty(c: Column) -> Column:
    """Stripped text; missing or null is the empty string."""
    return F.coalesce(py_strip(c), F.lit(""))


def text_or_null(c: Column) -> Column:
    """Stripped text; missing, null or blank is null."""
    return F.nullif(py_strip(c), F.lit(""))


def parse_as_of(c: Column) -> Column:
    """``Mon, Sep 29, 2025`` as the ISO date text ``2025-09-29``; null when it is not such a date."""
    m, d, y = (F.regexp_extract(c, AS_OF, i) for i in (1, 2, 3))
    parsed = F.try_to_date(F.concat_ws(" ", m, d, y), "MMM d yyyy")
    return F.when(c.rlike(AS_OF), F.date_format(parsed, "yyyy-MM-dd"))
