import re

import pytest
from pyspark.sql import Row

from optlake.operators.universe import build_universe, index_constituents, index_page_errors, member_symbols
from optlake.plans import jobs

# A made-up index page for the test: a first table that is not the member list, then members
# with a repeated symbol, a symbol split by a line break and padding, and an entity in a name.
PAGE = """<html><body><table><tr><th>Date</th><th>Added</th></tr><tr><td>2023</td><td>X</td></tr></table>
<table class="wikitable"><tr><th>Company</th><th> Symbol </th></tr>
<tr><td>A &amp; Co</td><td><a href="/q/AAA">AAA</a></td></tr>
<tr><td>B</td><td>
  BRK B
</td></tr>
<tr><td>A &amp; Co</td><td>AAA</td></tr></table></body></html>"""


def test_member_symbols_of_a_page():
    assert member_symbols("dow", PAGE) == ["AAA", "BRK B", "AAA"]
    assert member_symbols("sp500", PAGE) == []  # table 0 has no Symbol column
    assert member_symbols("nasdaq100", PAGE) == []  # no fifth table


def test_spanning_cells_and_tables_inside_cells():
    # A made-up member table: one company with two share classes, and a cell that holds a table.
    html = """<table><tr><th>Company</th><th>Symbol</th><th>Sector</th></tr>
    <tr><td rowspan="2">Two Classes</td><td>TC.A</td><td rowspan=2>Retail</td></tr>
    <tr><td>TC.B</td></tr>
    <tr><td>Notes<table><tr><th>Symbol</th></tr><tr><td>OLD</td></tr></table></td><td>NEW</td><td>Energy</td></tr>
    <tr><td colspan="2">BOTH</td><td>Energy</td></tr>
    <tr><td>Short row</td></tr></table>"""
    assert member_symbols("sp500", html) == ["TC.A", "TC.B", "NEW", "BOTH", None]


def test_unknown_index_gives_no_rows_and_one_error(spark):
    pages = spark.createDataFrame([Row(index_name="dow", html=PAGE), Row(index_name="ftse", html=PAGE)])
    got = [tuple(r) for r in index_constituents(pages).orderBy("position").collect()]
    assert got == [("dow", 0, "AAA"), ("dow", 1, "BRK B"), ("dow", 2, "AAA")]
    assert [tuple(r) for r in index_page_errors(pages).collect()] == [("ftse", "index not supported: ftse")]
    with pytest.raises(ValueError):
        build_universe(index_constituents(pages), "ftse", 20240102, 20240105)


def _regex_members(html, table_no, headings):
    tables = re.findall(r"<table.*?</table>", html, flags=re.S)
    if table_no >= len(tables):
        return []
    rows = re.findall(r"<tr>(.*?)</tr>", tables[table_no], flags=re.S)
    head = [re.sub(r"<.*?>", "", h).strip() for h in re.findall(r"<th>(.*?)</th>", rows[0], flags=re.S)]
    col = next((head.index(h) for h in headings if h in head), None)
    if col is None:
        return []
    cells = [re.findall(r"<td>(.*?)</td>", r, flags=re.S) for r in rows[1:]]
    return [re.sub(r"<.*?>", "", c[col]).replace("&amp;", "&").strip() for c in cells if c]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_against_a_regex_reading(spark, data_root, folder):
    from optlake.operators.universe import INDEX_TABLES
    pages = spark.read.parquet(f"{data_root}/{folder}/index_pages.parquet").collect()
    want = sorted((p.index_name, i, s) for p in pages if p.index_name in INDEX_TABLES
                  for i, s in enumerate(_regex_members(p.html, *INDEX_TABLES[p.index_name])))
    got = sorted(tuple(r) for r in jobs.index_constituents(spark, f"{data_root}/{folder}").collect())
    assert got == want


def test_universe_expands_members_over_trading_days(spark, sf001):
    u = jobs.build_universe(spark, sf001)
    members = jobs.index_constituents(spark, sf001).where("index_name = 'sp500'").count()
    # 126 trading days from Jan 2 to Jun 28, 2024 under the standard rule (Good Friday and
    # Juneteenth open), two legs each
    assert u.count() == members * 126 * 2
    assert u.select("trade_date").distinct().count() == 126
