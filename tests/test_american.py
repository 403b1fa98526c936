"""American options against a fine lattice of one option at a time; all options are invented."""

import numpy as np
import pytest

from optlake.operators import american
from optlake.operators.american import american_implied_volatility, american_vol_np
from optlake.plans import jobs


def fine_value(spot, strike, years, rate, call, sigma, dividends, steps=1500):
    """Value of one option; ``dividends`` are (years, amount), and steps fall on the ex-dates' days."""
    step = years / steps
    up = np.exp(sigma * np.sqrt(step))
    p, discount = (np.exp(rate * step) - 1 / up) / (up - 1 / up), np.exp(-rate * step)
    clean = spot - sum(a * np.exp(-rate * t) for t, a in dividends)
    sign = 1 if call else -1
    values = None
    for n in reversed(range(steps + 1)):
        s = clean * up ** (2.0 * np.arange(n + 1) - n)
        coming = sum(a * np.exp(-rate * (t - n * step)) for t, a in dividends if t > n * step + 1e-12)
        worth = sign * (s + coming - strike)
        values = np.maximum(worth, 0) if values is None else np.maximum(discount * (p * values[1:] + (1 - p) * values[:-1]), worth)
    return values[0]


def test_volatility_reproduces_the_value():
    rng = np.random.default_rng(3)
    cases = []
    for k in range(60):
        spot, years = rng.uniform(20, 500), rng.integers(5, 500) / 365
        dividends = [(d / 365, spot * rng.uniform(0.002, 0.02)) for d in range(int(rng.integers(1, 90)), int(years * 365) + 1, 91)]
        cases.append((spot, spot * np.exp(rng.normal(0, 0.15)), years, rng.uniform(0, 0.06), k % 2 == 0,
                      rng.uniform(0.1, 0.9), dividends if k % 3 else []))
    mids = np.array([fine_value(*c) for c in cases])
    spot, strike, years, rate, call, sigma, dividends = (list(x) for x in zip(*cases, strict=True))
    times, amounts = ([np.array([d[i] for d in row]) for row in dividends] for i in (0, 1))
    got = american_vol_np(mids, *map(np.array, (spot, strike, years, rate, call)), times, amounts)
    now = np.maximum(np.where(call, 1, -1) * (np.array(spot) - strike), 0)
    for k, case in enumerate(cases):
        if mids[k] <= now[k] + 0.005:
            continue
        again = fine_value(*case[:5], got[k], case[6])
        assert abs(again - mids[k]) <= max(0.005 * mids[k], 0.005), (case, mids[k], got[k], again)


def test_an_option_is_valued_a_few_times(monkeypatch):
    rng = np.random.default_rng(5)
    n, valued, value = 300, [], american.american_value
    spot, years, rate = rng.uniform(20, 500, n), rng.uniform(0.05, 1.5, n), rng.uniform(0, 0.06, n)
    strike, put = spot * rng.uniform(0.8, 1.2, n), np.zeros(n, bool)
    mid = american.european_value(spot, strike, years, rate, -1.0, rng.uniform(0.1, 0.9, n)) + np.maximum(strike - spot, 0) * 0.02
    monkeypatch.setattr(american, "american_value", lambda spot, *rest: valued.append(len(spot)) or value(spot, *rest))
    none = [np.empty(0)] * n
    assert np.isfinite(american_vol_np(mid, spot, strike, years, rate, put, none, none)).mean() > 0.8
    assert sum(valued) < 7 * n


def test_rows_without_a_volatility_and_repeated_dividends(spark):
    rows = [("A", 20240705, 100_000, right, 20240105, mid, 100.0, 182, rate) for right, mid, rate in
            [("P", 6.0, 0.05), ("P", 100.5, 0.05), ("P", None, 0.05), ("P", 6.0, None), ("C", 6.0, 0.05)]]
    rows += [("A", 20240105, 90_000, "C", 20240105, 12.0, 100.0, 0, 0.05), ("B", 20240705, 110_000, "P", 20240105, 10.0, 100.0, 182, 0.0),
             ("B", 20240705, 100_000, "C", 20240105, 6.0, 100.0, 182, 0.05)]
    priced = spark.createDataFrame(rows, "root string, expiration int, strike long, right string, date int, mid double, "
                                         "mid_right double, days_between long, risk_free_rate double")
    dividends = spark.createDataFrame([("A", 20240105, 9.0), ("A", 20240405, 1.0), ("A", 20240405, 1.0), ("A", 20240705, 1.0),
                                       ("A", 20240706, 9.0)], "root string, ex_date int, amount double")
    got = american_implied_volatility(priced, dividends).collect()
    assert len(got) == len(rows)
    by = {(r.root, r.strike, r.right, r.mid, r.risk_free_rate): r for r in got}
    whole = by["A", 100_000, "P", 6.0, 0.05]
    assert whole.pv_dividends == pytest.approx(np.exp(-0.05 * 91 / 365) + np.exp(-0.05 * 182 / 365))
    assert by["A", 100_000, "P", 6.0, None].pv_dividends is None
    assert by["B", 100_000, "C", 6.0, 0.05].pv_dividends == 0
    assert {(r.root, r.mid) for r in got if r.implied_volatility} == {("A", 6.0), ("B", 6.0)}


def test_calls_without_dividends_match_the_european_volatility(spark, sf0001):
    history = jobs.eod_greeks_history(spark, sf0001).where("right = 'C' and implied_volatility > 0")
    key = ["root", "expiration", "strike", "right", "date", "mid", "mid_right"]
    american = jobs.american_implied_volatility(spark, sf0001)
    assert american.count() == jobs.eod_greeks_history(spark, sf0001).count()
    rows = american.where("pv_dividends = 0").withColumnRenamed("implied_volatility", "iv").join(history, key).collect()
    assert rows and all(r.iv is None or r.iv == pytest.approx(r.implied_volatility, rel=1e-9) for r in rows)
    assert sum(r.iv is None for r in rows) < 0.05 * len(rows)
