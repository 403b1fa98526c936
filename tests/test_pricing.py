"""Pricing: the normal CDF, implied volatility and Greeks, checked against known values,
math.erfc, repricing, put-call parity and finite differences."""

import math

import numpy as np
import pytest
from pyspark.sql import Row

from optlake.functions.normal import norm_cdf_np
from optlake.operators.pricing import greeks, implied_vol_np, implied_volatility, volatility_and_greeks
from optlake.plans import jobs


def black(f, k, t, s, call):
    v = s * math.sqrt(t)
    d1 = math.log(f / k) / v + v / 2
    d2 = d1 - v
    def n(x):
        return 0.5 * math.erfc(-x / math.sqrt(2))
    return f * n(d1) - k * n(d2) if call else k * n(-d2) - f * n(-d1)


def test_cdf_against_erfc():
    xs = np.linspace(-37, 37, 20001)
    ref = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in xs])
    got = norm_cdf_np(xs)
    assert np.max(np.abs(got - ref)) < 1e-15
    left = xs <= 0
    assert np.max(np.abs(got[left] - ref[left]) / ref[left]) < 1e-12


def test_spark_cdf_matches_numpy(spark):
    from pyspark.sql import functions as F
    from optlake.functions.normal import norm_cdf
    xs = [-40.0, -8.0, -3.0001, -2.9999, -1.0, 0.0, 0.5, 2.0, 3.5, 9.0, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.n for r in df.select(norm_cdf(F.col("x")).alias("n")).collect()]
    assert got[-1] is None
    assert np.allclose(got[:-1], norm_cdf_np(np.array(xs[:-1])), rtol=1e-8, atol=1e-15)


def test_known_implied_volatilities():
    p = np.array([7.9655674554, 10.9863964497, 5.0, 101.0, 0.0, 5.0])
    f = np.array([100, 105.1271096376, 110, 100, 100, 100.0])
    k = np.array([100, 100, 100, 100, 100, 105.0])
    t = np.array([1, 1, 1, 1, 1, 1.0])
    c = np.array([True, True, True, True, True, False], dtype=object)
    iv = implied_vol_np(p, f, k, t, c)
    assert iv[0] == pytest.approx(0.2, abs=1e-9)
    assert iv[1] == pytest.approx(0.2, abs=1e-9)
    assert math.isnan(iv[2]) and math.isnan(iv[3])  # below intrinsic; above the forward
    assert iv[4] == 0.0  # a zero price equals the at-the-money call's intrinsic value
    assert iv[5] == 0.0  # exactly intrinsic
    bad = implied_vol_np(np.array([5.0, 5.0, np.nan]), np.array([100, 100, 100.0]), np.array([100, 100, 100.0]),
                         np.array([0.0, 1.0, 1.0]), np.array([True, None, True], dtype=object))
    assert np.isnan(bad).all()


def test_round_trip_reprices():
    rng = np.random.default_rng(7)
    n = 50000
    f = rng.uniform(5, 5000, n)
    k = f * np.exp(rng.normal(0, 0.4, n))
    t = rng.uniform(1 / 365, 2.5, n)
    s = rng.uniform(0.02, 2.5, n)
    call = rng.random(n) < 0.5
    price = np.array([black(*a) for a in zip(f, k, t, s, call)])
    iv = implied_vol_np(price, f, k, t, call.astype(object))
    intrinsic = np.where(call, np.maximum(f - k, 0), np.maximum(k - f, 0))
    ok = (price > intrinsic) & (price < np.where(call, f, k)) & (price > 1e-200)
    assert not np.isnan(iv[ok]).any()
    back = np.array([black(a, b, c, d, e) for a, b, c, d, e in zip(f[ok], k[ok], t[ok], iv[ok], call[ok])])
    assert np.max(np.abs(back - price[ok]) / price[ok]) < 1e-9


def test_greeks_known_values_and_finite_differences(spark):
    rows = [Row(spot=100.0, strike=100.0, dte=1.0, implied_volatility=0.2, risk_free_rate=0.05, is_call=c)
            for c in (True, False)]
    rows.append(Row(spot=100.0, strike=100.0, dte=0.0, implied_volatility=0.2, risk_free_rate=0.05, is_call=True))
    rows.append(Row(spot=100.0, strike=100.0, dte=1.0, implied_volatility=0.0, risk_free_rate=0.05, is_call=True))
    out = greeks(spark.createDataFrame(rows)).collect()
    call, put = out[0], out[1]
    assert (call.delta, call.gamma, call.theta, call.vega, call.rho) == pytest.approx(
        (0.6368306512, 0.0187620173, -0.0175726782, 0.3752403469, 0.5323248155), abs=1e-9)
    assert (put.delta, put.gamma, put.theta, put.vega, put.rho) == pytest.approx(
        (-0.3631693488, 0.0187620173, -0.0045421381, 0.3752403469, -0.4189046090), abs=1e-9)
    for r in out[2:]:
        assert (r.delta, r.gamma, r.theta, r.vega, r.rho) == (None,) * 5

    def bs(s, k, t, v, r, c):
        return black(s * math.exp(r * t), k, t, v, c) * math.exp(-r * t)
    h = 1e-4
    d = (bs(100 + h, 100, 1, 0.2, 0.05, True) - bs(100 - h, 100, 1, 0.2, 0.05, True)) / (2 * h)
    assert call.delta == pytest.approx(d, abs=1e-7)
    v = (bs(100, 100, 1, 0.2 + h, 0.05, False) - bs(100, 100, 1, 0.2 - h, 0.05, False)) / (2 * h) / 100
    assert put.vega == pytest.approx(v, abs=1e-7)


def test_put_call_parity_of_volatility(spark):
    f, k, t = 105.0, 100.0, 0.5
    c = black(f, k, t, 0.3, True)
    p = c - (f - k)
    df = spark.createDataFrame([Row(price=c, forward=f, strike=k, dte=t, is_call=True),
                                Row(price=p, forward=f, strike=k, dte=t, is_call=False)])
    iv = [r.implied_volatility for r in implied_volatility(df).collect()]
    assert iv[0] == pytest.approx(0.3, abs=1e-10) and iv[1] == pytest.approx(0.3, abs=1e-10)


def test_flagship_plan_has_one_python_step_and_reprices(spark, sf001):
    df = jobs.enrich_option_chain(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    rows = jobs.implied_volatility(spark, sf001).where("implied_volatility > 0").collect()
    assert rows
    worst = max(abs(black(r.forward, r.strike, r.dte, r.implied_volatility, r.right == "C") - r.price) / r.price
                for r in rows)
    assert worst < 1e-9


def test_greeks_job_has_no_python_step_beyond_solver(spark, sf001):
    plan = jobs.greeks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_on_error_raise_fails_the_job_and_null_keeps_going(spark):
    rows = [Row(price=5.0, forward=100.0, strike=100.0, dte=0.5, is_call=True),
            # Below intrinsic value: no volatility reproduces it.
            Row(price=1.0, forward=110.0, strike=100.0, dte=0.5, is_call=True)]
    df = spark.createDataFrame(rows)
    got = [r.implied_volatility for r in implied_volatility(df).collect()]
    assert got[0] > 0 and got[1] is None
    with pytest.raises(Exception, match="no implied volatility"):
        implied_volatility(df, on_error="raise").collect()
    assert len(implied_volatility(df.limit(1), on_error="raise").collect()) == 1
    with pytest.raises(ValueError):
        implied_volatility(df, on_error="skip")


def test_combined_step_equals_solver_then_greeks(spark, sf0001):
    snap = jobs._priced_snapshot(spark, sf0001).limit(3000).checkpoint()
    apart = greeks(implied_volatility(snap)).collect()
    together = volatility_and_greeks(snap).collect()
    key = lambda r: str(r[:12])
    for a, b in zip(sorted(apart, key=key), sorted(together, key=key), strict=True):
        for c in ("implied_volatility", "delta", "gamma", "theta", "vega", "rho"):
            assert b[c] == (None if a[c] is None else pytest.approx(a[c], rel=1e-10, abs=1e-12)), (c, a, b)


def test_greeks_on_error_raise_on_missing_input(spark):
    df = spark.createDataFrame(
        [(100.0, 100.0, 0.5, 0.2, 0.05, True), (100.0, 100.0, 0.5, None, 0.05, False)],
        "spot double, strike double, dte double, implied_volatility double, risk_free_rate double, is_call boolean")
    assert [r.delta is None for r in greeks(df).collect()] == [False, True]
    with pytest.raises(Exception, match="missing Greek input"):
        greeks(df, on_error="raise").collect()
