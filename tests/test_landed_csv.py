"""Headered vendor CSV files under the landing layout read into the declared types."""

import os
import tempfile

import pytest

from optlake.sources.landed import read_landed_csv

HEADER = "ms_of_day,bid_size,bid_exchange,bid,bid_condition,ask_size,ask_exchange,ask,ask_condition,date"


def _write(root, dataset, ivl, symbol, day, text):
    folder = os.path.join(root, dataset, f"ivl={ivl}", f"symbol={symbol}", f"trade_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "data.csv"), "w") as fh:
        fh.write(text)


def test_stock_quote_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="optlake-csv-test-")
    _write(root, "stock_quote", "1h", "0788", 20240102,
           HEADER + "\n36000000,5,1,99.5,0,7,2,100.5,0,20240102\n39600000,0,1,,0,7,2,100.0,0,20240102\n")
    # A header-only file is a landed day without rows.
    _write(root, "stock_quote", "1h", "0788", 20240103, HEADER + "\n")
    df = read_landed_csv(spark, root, "stock_quote")
    assert dict(df.dtypes) == {"symbol": "string", "ms_of_day": "bigint", "bid_size": "int",
                               "bid_exchange": "smallint", "bid": "double", "bid_condition": "smallint",
                               "ask_size": "int", "ask_exchange": "smallint", "ask": "double",
                               "ask_condition": "smallint", "date": "int", "ivl": "string", "trade_date": "int"}
    rows = sorted(df.collect(), key=lambda r: r.ms_of_day)
    assert [(r.symbol, r.ivl, r.trade_date, r.bid, r.ask_size) for r in rows] == [
        ("0788", "1h", 20240102, 99.5, 7), ("0788", "1h", 20240102, None, 7)]


def test_reordered_header_fails_unless_declared(spark):
    root = tempfile.mkdtemp(prefix="optlake-csv-test-")
    cols = HEADER.split(",")
    swapped = [cols[3], cols[0], cols[1], cols[2]] + cols[4:]
    _write(root, "stock_quote", "1m", "AAA", 20240102,
           ",".join(swapped) + "\n99.5,36000000,5,1,0,7,2,100.5,0,20240102\n")
    with pytest.raises(Exception):
        read_landed_csv(spark, root, "stock_quote").collect()
    row = read_landed_csv(spark, root, "stock_quote", column_order=swapped).first()
    assert (row.bid, row.ms_of_day, row.bid_size) == (99.5, 36000000, 5)


def test_column_order_must_be_a_permutation(spark):
    with pytest.raises(ValueError):
        read_landed_csv(spark, "/nonexistent", "stock_quote", column_order=["ms_of_day"])
