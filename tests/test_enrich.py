"""Enriched chains: every column but the volatility and Greeks against DuckDB reference SQL;
the volatility by repricing and the Greeks by an independent closed form built on math.erfc."""

import math

import pytest

from optlake.plans import jobs
from optlake.plans import reference_sql as R
from tests.helpers import assert_same, duck

INPUT_COLS = {
    "enrich_option_chain": (["root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask", "mid",
                             "spread", "mid_right", "days_between", "risk_free_rate"], R.ENRICHED_CHAIN_INPUTS),
    "enrich_eod_chain": (["root", "expiration", "strike", "right", "date", "close", "volume", "mid", "spread",
                          "mid_right", "days_between", "risk_free_rate"], R.ENRICHED_EOD_CHAIN_INPUTS),
    "sampled_chain_enrich": (["root", "expiration", "strike", "right", "date", "ms_of_day", "mid", "spread",
                              "mid_right", "days_between", "risk_free_rate"], R.SAMPLED_CHAIN_INPUTS),
}


def _n(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))


def _pdf(x):
    return math.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def _black(f, k, t, s, call):
    v = s * math.sqrt(t)
    d1 = math.log(f / k) / v + v / 2
    d2 = d1 - v
    return f * _n(d1) - k * _n(d2) if call else k * _n(-d2) - f * _n(-d1)


def _greeks(spot, k, t, s, r, call):
    v = s * math.sqrt(t)
    d1 = (math.log(spot / k) + (r + s * s / 2) * t) / v
    d2 = d1 - v
    disc = math.exp(-r * t)
    decay = -spot * _pdf(d1) * s / (2 * math.sqrt(t))
    return {
        "delta": _n(d1) if call else _n(d1) - 1,
        "gamma": _pdf(d1) / (spot * v),
        "theta": (decay - r * k * disc * _n(d2) if call else decay + r * k * disc * _n(-d2)) / 365,
        "vega": spot * math.sqrt(t) * _pdf(d1) / 100,
        "rho": (k * t * disc * _n(d2) if call else -k * t * disc * _n(-d2)) / 100,
    }


@pytest.mark.parametrize("job", sorted(INPUT_COLS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inputs_match_reference_sql(spark, data_root, job, folder):
    base = f"{data_root}/{folder}"
    cols, sql = INPUT_COLS[job]
    assert_same(getattr(jobs, job)(spark, base).select(*cols), duck(base), sql)


@pytest.mark.parametrize("job", sorted(INPUT_COLS))
def test_volatility_reprices_and_greeks_agree(spark, sf001, job):
    rows = getattr(jobs, job)(spark, sf001).collect()
    solved = checked = 0
    for r in rows:
        t = r.days_between / 365 if r.days_between is not None else None
        if r.implied_volatility is None or r.implied_volatility <= 0:
            assert r.delta is None
            continue
        solved += 1
        g = math.exp(r.risk_free_rate * t)
        f, price, k, call = r.mid_right * g, r.mid * g, r.strike / 1000, r.right == "C"
        assert abs(_black(f, k, t, r.implied_volatility, call) - price) <= 1e-9 * price
        want = _greeks(r.mid_right, k, t, r.implied_volatility, r.risk_free_rate, call)
        for name, value in want.items():
            assert getattr(r, name) == pytest.approx(value, rel=1e-7, abs=1e-12), (name, r)
        checked += 1
    assert solved > 0 and checked == solved


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_earnings_against_brute_force(spark, data_root, folder):
    import datetime as dt
    from collections import Counter, defaultdict

    from optlake.operators import earnings as EARN
    from optlake.sources.landed import read_table

    base = f"{data_root}/{folder}"
    dates = defaultdict(list)
    for r in EARN.earnings_table(read_table(spark, base, "earnings_payloads")).collect():
        if r.date is not None:
            dates[r.symbol].append(dt.date.fromisoformat(r.date))

    def day(x):
        return dt.datetime.strptime(str(x), "%Y%m%d").date()

    chain = jobs.enrich_option_chain(spark, base).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "implied_volatility").collect()
    want = Counter()
    for r in chain:
        later = [d for d in dates.get(r.root, []) if d >= day(r.date)]
        nxt = min(later) if later else None
        want[(r.root, r.expiration, r.strike, r.right, r.date, r.ms_of_day,
              nxt, (nxt - day(r.date)).days if nxt else None, (nxt <= day(r.expiration)) if nxt else None)] += 1
    got = Counter(
        (r.root, r.expiration, r.strike, r.right, r.date, r.ms_of_day, r.next_earnings, r.days_to_earnings,
         r.before_expiry)
        for r in jobs.chain_days_to_earnings(spark, base).collect())
    assert got == want
    assert any(k[6] is not None for k in want)
