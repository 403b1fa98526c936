"""Index membership: member symbols from saved index pages, and the symbol universe expanded
into per-symbol end-of-day coverage.

Pages are parsed where they are stored: each Spark task reads its pages' HTML with the standard
library's ``html.parser`` inside ``mapInPandas``, one page at a time, and emits member rows.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.dates import is_trading_day, to_date, to_yyyymmdd

# Where each index page keeps its member table: the table's position among the page's tables
# (from 0) and the symbol column headings to try, in order.
INDEX_TABLES = {
    "sp500": (0, ("Symbol",)),
    "dow": (1, ("Symbol",)),
    "nasdaq100": (4, ("Ticker",)),
    "russell1000": (0, ("Symbol", "Ticker", "Stock Symbol")),
    "sp400": (0, ("Symbol", "Ticker", "Stock Symbol")),
    "sp600": (0, ("Symbol", "Ticker", "Stock Symbol")),
}

MEMBER_SCHEMA = "index_name string, position int, symbol string"
ERROR_SCHEMA = "index_name string, error string"


class _Cell:
    """A table cell while its page is read."""

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]]):
        spans = dict(attrs)
        self.is_header = tag == "th"
        self.across, self.down = _span(spans.get("colspan")), _span(spans.get("rowspan"))
        self.text: list[str] = []


def _span(value: str | None) -> int:
    """A cell's colspan or rowspan; anything but a positive number counts as 1.  HTML itself
    limits a span to 1,000 columns, which also keeps a broken page from filling the memory."""
    return min(max(int(value), 1), 1000) if value and value.isascii() and value.isdigit() else 1


class _Tables(HTMLParser):
    """Collects every table of a page, in order of their opening tags, as rows of cells.  Text
    belongs to the innermost open cell, so a table inside a cell leaves the outer row whole."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[_Cell]]] = []
        self._open: list[tuple[list[list[_Cell]], list[_Cell]]] = []  # rows, and the open cell if any

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
            self._open.append((self.tables[-1], []))
        elif self._open and tag in ("tr", "td", "th"):
            rows, cell = self._open[-1]
            cell.clear()
            if tag == "tr" or not rows:
                rows.append([])
            if tag != "tr":
                cell.append(_Cell(tag, attrs))
                rows[-1].append(cell[0])

    def handle_endtag(self, tag):
        if self._open and tag in ("td", "th", "tr"):
            self._open[-1][1].clear()
        elif self._open and tag == "table":
            self._open.pop()

    def handle_data(self, data):
        if self._open and self._open[-1][1]:
            self._open[-1][1][0].text.append(data)


def _grid(rows: list[list[_Cell]]) -> list[list[tuple[bool, str]]]:
    """Rows of (is header, text) by column, a spanning cell repeated in each place it covers."""
    grid, below = [], {}
    for row in rows:
        line = {column: value for column, (_, value) in below.items()}
        below = {column: (left - 1, value) for column, (left, value) in below.items() if left > 1}
        at = 0
        for cell in row:
            while at in line:
                at += 1
            value = (cell.is_header, "".join(cell.text))
            for column in range(at, at + cell.across):
                line[column] = value
                if cell.down > 1:
                    below[column] = (cell.down - 1, value)
        if line:
            grid.append([line.get(column, (False, "")) for column in range(max(line) + 1)])
    return grid


def member_symbols(index_name: str, html: str | None) -> list[str | None]:
    """The symbol of each data row of a saved page's member table, in page order, without
    surrounding whitespace and line breaks.  A row too short to have one gives null; no matching
    table or column gives no rows."""
    table_no, headings = INDEX_TABLES[index_name]
    parser = _Tables()
    parser.feed(html or "")
    parser.close()
    if table_no >= len(parser.tables):
        return []
    rows = _grid(parser.tables[table_no])
    header_at = next((i for i, r in enumerate(rows) if all(h for h, _ in r)), None)
    if header_at is None:
        return []
    names = [" ".join(text.split()) for _, text in rows[header_at]]
    col = next((names.index(h) for h in headings if h in names), None)
    if col is None:
        return []
    body = [r for r in rows[header_at + 1:] if any(not h for h, _ in r)]
    return [r[col][1].strip() if col < len(r) else None for r in body]


def _members_of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"index_name": [], "position": [], "symbol": []}
        for name, html in zip(pdf["index_name"], pdf["html"]):
            if name not in INDEX_TABLES:
                continue
            for pos, sym in enumerate(member_symbols(name, html)):
                out["index_name"].append(name)
                out["position"].append(pos)
                out["symbol"].append(sym)
        if out["symbol"]:
            yield pd.DataFrame({"index_name": pd.Series(out["index_name"], dtype=object),
                                "position": pd.Series(out["position"], dtype="int32"),
                                "symbol": pd.Series(out["symbol"], dtype=object)})


def index_constituents(pages: DataFrame) -> DataFrame:
    """``(index_name, position, symbol)`` for every page of a known index; symbols are not
    deduplicated.  Pages of unknown indexes give no rows (see :func:`index_page_errors`)."""
    return pages.select("index_name", "html").mapInPandas(_members_of_pages, MEMBER_SCHEMA)


def index_page_errors(pages: DataFrame) -> DataFrame:
    """One row per unknown index name among the pages."""
    known = F.col("index_name").isin(*INDEX_TABLES)
    return (pages.where(~known | F.col("index_name").isNull()).select("index_name").distinct()
            .withColumn("error", F.concat(F.lit("index not supported: "), F.coalesce(F.col("index_name"), F.lit("null")))))


def build_universe(members: DataFrame, index_name: str, start_date: int, end_date: int) -> DataFrame:
    """Members of ``index_name`` expanded to one row per member position, trading day in
    ``[start_date, end_date]`` and leg (``stock`` and ``option``), each with its end-of-day
    partition (``ivl`` '1d', year, month).  Each member row generates its own days, so there
    is no join.  An unknown index raises."""
    if index_name not in INDEX_TABLES:
        raise ValueError(f"index not supported: {index_name}")
    if start_date > end_date:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    days = F.explode(F.sequence(to_date(F.lit(start_date)), to_date(F.lit(end_date)))).alias("d")
    m = members.where(F.col("index_name") == index_name).select("index_name", "position", "symbol", days)
    return (m.where(is_trading_day("d"))
            .select("index_name", "position", "symbol", to_yyyymmdd("d").alias("trade_date"),
                    F.explode(F.array(F.lit("stock"), F.lit("option"))).alias("leg"),
                    F.lit("1d").alias("ivl"), F.year("d").alias("year"), F.month("d").alias("month")))


# Functions of this module run inside Python workers; ship them by value so tasks do not
# depend on the package being importable on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
