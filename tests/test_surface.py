"""At-the-money term structure against a plain-Python brute force over the enriched chain."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import Row

from optlake.operators.surface import atm_term_structure
from optlake.plans import jobs


def _brute(rows, scale=1000.0):
    per = defaultdict(list)
    for r in rows:
        if r.implied_volatility is None or r.strike is None or r.mid_right is None:
            continue
        per[(r.root, r.date, r.expiration, r.strike)].append(r)
    strikes = defaultdict(list)
    for (root, date, exp, strike), rs in per.items():
        spot = sum(r.mid_right for r in rs) / len(rs)
        calls = [r.implied_volatility for r in rs if r.right == "C"]
        puts = [r.implied_volatility for r in rs if r.right == "P"]
        strikes[(root, date, exp)].append((abs(strike / scale - spot), strike, spot,
                                           sum(calls) / len(calls) if calls else None,
                                           sum(puts) / len(puts) if puts else None,
                                           rs[0].days_between))
    out = {}
    for key, cands in strikes.items():
        _, strike, spot, c, p, days = min(cands, key=lambda x: (x[0], x[1]))
        atm = (c + p) / 2.0 if c is not None and p is not None else (c if c is not None else p)
        out[key] = (days, spot, strike, c, p, atm)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _compare(got_rows, want):
    got = {(r.root, r.date, r.expiration): (r.days_between, r.spot, r.atm_strike, r.call_iv, r.put_iv, r.atm_iv)
           for r in got_rows}
    assert len(got) == len(got_rows)
    assert set(got) == set(want)
    for k in want:
        assert all(_close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_hand_written_ties_and_repeats(spark):
    base = dict(root="AAA", date=20240102, expiration=20240119, days_between=17)
    rows = [
        # 99 and 101 are equally far from 100: the lower strike wins.
        Row(strike=99000, right="C", mid_right=100.0, implied_volatility=0.30, **base),
        Row(strike=99000, right="P", mid_right=100.0, implied_volatility=0.32, **base),
        Row(strike=101000, right="C", mid_right=100.0, implied_volatility=0.25, **base),
        # A repeated row counts twice in the mean.
        Row(strike=99000, right="C", mid_right=100.0, implied_volatility=0.36, **base),
        # No volatility: not a candidate, even though it is at the money.
        Row(strike=100000, right="C", mid_right=100.0, implied_volatility=None, **base),
        # Another expiry with only a put.
        Row(root="AAA", date=20240102, expiration=20240216, days_between=45, strike=100000, right="P",
            mid_right=100.0, implied_volatility=0.4),
    ]
    cols = ["root", "date", "expiration", "days_between", "strike", "right", "mid_right", "implied_volatility"]
    df = spark.createDataFrame([tuple(r.asDict()[c] for c in cols) for r in rows], "root string, date int, expiration int, days_between bigint, strike bigint, "
                                     "right string, mid_right double, implied_volatility double")
    got = {r.expiration: r for r in atm_term_structure(df).collect()}
    assert got[20240119].atm_strike == 99000
    assert got[20240119].call_iv == pytest.approx(0.33)
    assert got[20240119].atm_iv == pytest.approx((0.33 + 0.32) / 2)
    assert (got[20240216].call_iv, got[20240216].atm_iv) == (None, 0.4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    enriched = jobs.enrich_eod_chain(spark, base).cache()
    try:
        want = _brute(enriched.collect())
        _compare(atm_term_structure(enriched).collect(), want)
    finally:
        enriched.unpersist()
