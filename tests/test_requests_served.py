"""Serving option chains and earnings months to requests; all rows are invented."""

import datetime as dt
import json

from optlake import schemas as S
from optlake.plans.earnings_lake import serve_earnings_requests
from optlake.plans.retrieval import retrieve_chain, retrieve_earnings

REQUEST = ("request_id long, dataset string, root string, start_date int, end_date int, interval_ms long, "
           "granularity string, force_refresh boolean, requested_at timestamp")


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def request(number, dataset, start, end, root=None, interval=None, force=False, when=at(1)):
    return number, dataset, root, start, end, interval, "monthly", force, when


def table(spark, dataset, rows):
    fields = S.lake_fields(dataset)
    return spark.createDataFrame([tuple(r.get(name) for name, _ in fields) for r in rows], S.struct(fields))


def test_chain_holds_both_legs(spark):
    quote = dict(root="0788", expiration=20240315, strike=40000, right="C", date=20240105, ivl="1h", bid=1.0)
    bar = dict(root="0788", date=20240105, ivl="1d", close=40.0, volume=7)
    lakes = {
        "option_quote": table(spark, "option_quote", [quote, quote, quote | {"root": "788"}, quote | {"ivl": "1m"}]),
        "stock_quote": table(spark, "stock_quote", [dict(root="0788", date=20240106, ivl="1h", bid=39.5)]),
        "option_eod": table(spark, "option_eod", []), "stock_eod": table(spark, "stock_eod", [bar])}
    requests = spark.createDataFrame([
        request(1, "option_quote", 20240105, 20240106, "0788", 3_600_000),
        request(2, "option_quote", 20240106, 20240106, "0788", 3_600_000),
        request(3, "option_eod", 20240101, 20240131, "0788", 0),
        request(4, "option_quote", 20240106, 20240105, "0788", 3_600_000),
        request(5, "option_quote", 20240101, 20240131, "0788", 90_000),
        request(6, "stock_eod", 20240101, 20240131, "0788", 0)], REQUEST)
    got = retrieve_chain(lakes, requests)
    rows = sorted((r.request_id, r.expiration, r.strike, r.right, r.date, r.bid, r.close, r.volume) for r in got.collect())
    option = (1, 20240315, 40000, "C", 20240105, 1.0, None, None)
    assert rows == [(1, 0, None, None, 20240106, 39.5, None, None), option, option,
                    (2, 0, None, None, 20240106, 39.5, None, None), (3, 0, None, None, 20240105, None, 40.0, 7)]


def test_earnings_by_whole_months(spark):
    fields = [*S.EARNINGS, ("year", "int"), ("month", "int")]
    stored = [("2024-01-31", "AA", 2024, 1), ("2024-02-01", "BB", 2024, 2), ("2024-02-01", "BB", 2024, 2), ("2024-04-01", "CC", 2024, 4)]
    lake = spark.createDataFrame([(d, s, *[None] * 8, y, m) for d, s, y, m in stored], S.struct(fields))
    requests = spark.createDataFrame([
        request(1, "earnings", 20240115, 20240202), request(2, "earnings", 20240229, 20240229),
        request(3, "earnings", 20240301, 20240301), request(4, "earnings", 20240202, 20240115)], REQUEST)
    got = sorted((r.request_id, r.symbol) for r in retrieve_earnings(lake, requests).collect())
    assert got == [(1, "AA"), (1, "BB"), (1, "BB"), (2, "BB"), (2, "BB")]


def payload(number, day, fetched, symbol):
    rows = [{"symbol": symbol}] if symbol else []
    as_of = dt.datetime.strptime(str(day), "%Y%m%d").strftime("%a, %b %-d, %Y")
    return number, day, fetched, json.dumps({"data": {"asOf": as_of, "rows": rows}})


def test_earnings_requests_in_order(spark, tmp_path):
    payloads = spark.createDataFrame([
        payload(1, 20240102, at(2), "OLD"), payload(2, 20240102, at(4), "NEW"), payload(3, 20240106, at(2), "SATURDAY"),
        payload(4, 20240201, at(2), "FEB"), payload(5, 20240201, at(6), None), payload(6, 20240402, at(9), "APR"),
        (7, 20240103, at(2), "not json")], "payload_id long, fetch_date int, fetched_at timestamp, body string")

    def serve(*rows):
        made = spark.createDataFrame([request(n, "earnings", a, b, force=f, when=w) for n, a, b, f, w in rows], REQUEST)
        return sorted((r.request_id, r.fetch_date, r.symbol) for r in
                      serve_earnings_requests(spark, made, payloads, str(tmp_path)).collect())

    # Request 1 comes before any payload and loads nothing; 3 finds January held; 4 refreshes it, but
    # finds February's latest payload empty, which leaves that month as it was.
    got = serve((1, 20240101, 20240131, False, at(1)), (2, 20240115, 20240202, False, at(3)),
                (3, 20240101, 20240131, False, at(5)), (4, 20240101, 20240229, True, at(7)),
                (5, 20240131, 20240101, True, at(8)))
    assert got == [(2, 20240201, "FEB"), (4, 20240102, "NEW")]
    later = serve((8, 20240101, 20240430, False, at(10)))
    assert later == [(2, 20240201, "FEB"), (4, 20240102, "NEW"), (8, 20240402, "APR")]
    assert spark.read.parquet(f"{tmp_path}/_quarantine/earnings").select("payload_id").distinct().collect() == [(7,)]
