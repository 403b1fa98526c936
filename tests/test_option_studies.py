"""Hedged returns, smiles and earnings moves; small rows are invented."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from optlake.operators.hedging import hedged_returns
from optlake.operators.moves import earnings_moves
from optlake.operators.surface import smile_fit
from optlake.plans import jobs


def test_hedged_returns(spark):
    rows = [("AA", 20240105, 100, "C", 20240102, 2.0, 50.0, 0.5), ("AA", 20240105, 100, "C", 20240102, 1.0, 60.0, 0.9),
            ("AA", 20240105, 100, "C", 20240105, 3.0, 53.0, None), ("AA", 20240105, 100, "C", 20240108, 9.0, 59.0, 0.5),
            ("AA", 20240105, 100, "P", 20240105, 1.0, 53.0, -0.5), ("AA", 20240105, 100, "P", 20240108, 1.0, 53.0, -0.5)]
    history = spark.createDataFrame(rows, "root string, expiration int, strike long, right string, date int, mid double, "
                                          "mid_right double, delta double")
    assert [tuple(r) for r in hedged_returns(history).collect()] == [
        ("AA", 20240105, 100, "C", 20240102, 20240105, 3, 0.5, 1.0, -1.5, -0.5)]


def test_smile_matches_polyfit(spark, sf0001):
    enriched = jobs.enrich_eod_chain(spark, sf0001).cache()
    groups = defaultdict(list)
    for r in enriched.collect():
        if r.implied_volatility and r.implied_volatility > 0:
            strike, forward = r.strike / 1000, r.mid_right * np.exp(r.risk_free_rate * r.days_between / 365)
            if strike >= forward if r.right == "C" else strike < forward:
                groups[r.root, r.date, r.expiration].append((r.strike, np.log(strike / forward), r.implied_volatility))
    got = {(r.root, r.date, r.expiration): r for r in smile_fit(enriched).collect()}
    enriched.unpersist()
    assert set(got) == set(groups)
    fitted = 0
    for key, rows in groups.items():
        r, (strikes, x, y) = got[key], map(np.array, zip(*rows))
        assert (r.contracts, r.strikes) == (len(rows), len(set(strikes.tolist())))
        if r.strikes < 3:
            assert (r.level, r.skew, r.curvature) == (None, None, None)
        else:
            fitted += 1
            assert np.polyfit(x, y, 2) == pytest.approx([r.curvature, r.skew, r.level], rel=1e-6, abs=1e-8)
    assert fitted


def test_earnings_moves(spark):
    earnings = spark.createDataFrame([
        ("AA", "2024-01-03", "time-after-hours"), ("AA", "2024-01-03", "time-after-hours"), ("AA", "2024-01-03", "time-pre-market"),
        ("AA", "2024-01-03", None), ("AA", "2024-01-05", None), ("ZZ", "2024-01-03", None)], "symbol string, date string, time string")
    bars = spark.createDataFrame([
        ("AA", 20240102, 100.0), ("AA", 20240102, 90.0), ("AA", 20240103, 110.0), ("AA", 20240104, 99.0), ("AA", 20240105, 0.0)],
        "symbol string, date int, close double")
    option = lambda date, expiration, strike, right, price, size=1: ("AA", date, expiration, strike, right, price, price, size, size)
    options = spark.createDataFrame([
        option(20240102, 20240103, 99000, "C", 4.0), option(20240102, 20240103, 99000, "P", 5.0), option(20240102, 20240103, 99000, "P", 6.0),
        option(20240102, 20240103, 101000, "C", 1.0), option(20240102, 20240103, 101000, "P", 1.0),
        option(20240102, 20240103, 100000, "C", 1.0), option(20240102, 20240103, 100000, "P", 1.0, 0),
        option(20240102, 20240119, 100000, "C", 7.0), option(20240102, 20240119, 100000, "P", 8.0)],
        "root string, date int, expiration int, strike long, right string, bid double, ask double, bid_size int, ask_size int")
    got = {r.time: tuple(r)[3:] for r in earnings_moves(earnings, bars, options).collect()}
    assert got == {
        "time-pre-market": (20240102, 20240103, 20240103, 99000, 0.10, pytest.approx(0.1)),
        "time-after-hours": (20240103, 20240104, None, None, None, pytest.approx(0.1)),
        None: (20240102, 20240104, 20240119, 100000, 0.15, pytest.approx(0.01))}
    assert {r.earnings_date for r in earnings_moves(earnings, bars, options).collect()} == {dt.date(2024, 1, 3)}
