"""Forwards, arbitrage-free prices and the underlying's latest quote; small rows are invented."""

import itertools

import numpy as np
import pytest

from optlake.operators.asof import join_underlying_asof
from optlake.operators.curves import arbitrage_free_prices, nearest_convex, parity_line
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from tests.helpers import assert_same, duck

OPTION = "root string, expiration int, strike long, right string, date int, ms_of_day long"
STOCK = "symbol string, date int, ms_of_day long, bid_size int, bid double, ask_size int, ask double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_underlying_quotes(spark, data_root, folder):
    assert_same(jobs.join_underlying_asof(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"),
                R.OPTION_QUOTES_WITH_LATEST_UNDERLYING)


def test_latest_quote_is_carried_over_the_day_and_may_be_too_old(spark):
    hour = 3_600_000
    times = [0, hour, hour + 1, 9 * hour, 24 * hour - 1]
    options = spark.createDataFrame([("A", 20240105, 1, "C", d, t) for d in (20240102, 20240103) for t in times], OPTION)
    stock = spark.createDataFrame([
        ("A", 20240102, hour, 1, 1.0, 1, 3.0), ("A", 20240102, hour, 1, 2.0, 1, 2.0), ("A", 20240102, hour, 1, 1.0, 1, 2.0),
        ("A", 20240102, 8 * hour, 0, 5.0, 1, 6.0), ("A", 20240102, 8 * hour, 1, None, 1, 6.0),
        ("B", 20240103, 0, 1, 1.0, 1, 1.0)], STOCK)
    got = {(r.date, r.ms_of_day): (r.bid_right, r.ask_right, r.age_ms) for r in join_underlying_asof(options, stock).collect()}
    none = (None, None, None)
    assert got == {(20240103, t): none for t in times} | {
        (20240102, 0): none, (20240102, hour): (2.0, 2.0, 0), (20240102, hour + 1): (2.0, 2.0, 1),
        (20240102, 9 * hour): (2.0, 2.0, 8 * hour), (20240102, 24 * hour - 1): (2.0, 2.0, 23 * hour - 1)}
    fresh = join_underlying_asof(options, stock, max_age_ms=1).where("age_ms is not null").collect()
    assert sorted(r.age_ms for r in fresh) == [0, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forward_curves(spark, data_root, folder):
    assert_same(jobs.implied_forward_curve(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), R.PARITY_FORWARDS, 8)


def test_one_bad_quote_does_not_move_the_forward():
    strikes = np.arange(80.0, 121, 5)
    gaps = 0.97 * (101 - strikes)
    gaps[3] += 40
    assert parity_line(strikes, gaps) == pytest.approx((0.97, 101))
    assert np.isnan(parity_line(strikes[:1], gaps[:1])).all()


def brute_force(strikes, prices, low, high):
    """The best curve over all choices of conditions that hold with equality."""
    n = len(strikes)
    slopes = np.array([[(k == i + 1) - (k == i) for k in range(n)] / (strikes[i + 1] - strikes[i]) for i in range(n - 1)], float)
    rows = np.vstack([slopes[:1], np.diff(slopes, axis=0), -slopes[-1:]])
    bounds = np.array([low] + [0] * (n - 2) + [-high])
    best = None
    for size in range(n + 1):
        for held in map(list, itertools.combinations(range(n), size)):
            a = rows[held]
            curve = prices + (np.linalg.pinv(a) @ (bounds[held] - a @ prices) if held else 0)
            if (rows @ curve >= bounds - 1e-9).all():
                cost = ((curve - prices) ** 2).sum()
                if best is None or cost < best[0]:
                    best = cost, curve
    return best[1]


def test_nearest_curve_equals_brute_force():
    rng = np.random.default_rng(4)
    for case in range(60):
        n = int(rng.integers(2, 8))
        strikes = np.cumsum(rng.choice([0.5, 1, 5, 10], n))
        prices = np.maximum(strikes.mean() - strikes, 0) + rng.normal(0, 1, n) * (case % 4)
        got = nearest_convex(strikes, prices, -1.0, 0.0)
        assert got == pytest.approx(brute_force(strikes, prices, -1.0, 0.0), abs=1e-6)
        assert nearest_convex(strikes, got, -1.0, 0.0) == pytest.approx(got, abs=1e-7)


def test_long_noisy_curve_meets_all_conditions():
    rng = np.random.default_rng(8)
    strikes = np.arange(1000.0, 7000, 25)
    prices = np.maximum(4500 - strikes, 0) + rng.normal(0, 20, len(strikes))
    slopes = np.diff(nearest_convex(strikes, prices, -1.0, 0.0)) / 25
    assert slopes.min() > -1 - 1e-6 and slopes.max() < 1e-6 and np.diff(slopes).min() > -1e-6


def test_corrected_prices_of_all_contracts(spark, sf0001, data_root):
    rows = jobs.arbitrage_free_prices(spark, sf0001).collect()
    curves = {}
    for r in rows:
        curves.setdefault((r.root, r.date, r.expiration, r.right), []).append((r.strike / 1000, r.mid, r.price))
    assert len(rows) == len({(r.root, r.date, r.expiration, r.right, r.strike) for r in rows}) > 1000
    for (*_, right), curve in curves.items():
        k, _, price = np.array(sorted(curve)).T
        slopes = np.diff(price) / np.diff(k)
        if len(slopes):
            low, high = (-1, 0) if right == "C" else (0, 1)
            assert slopes.min() > low - 1e-5 and slopes.max() < high + 1e-5 and np.diff(slopes).min(initial=0) > -1e-5
    assert any(abs(r.price - r.mid) > 1e-3 for r in rows)
    assert arbitrage_free_prices(spark.read.parquet(f"{data_root}/odd/option_eod.parquet")).count() > 0
