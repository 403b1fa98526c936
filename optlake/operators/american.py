"""Implied volatility of options that can be exercised early, on underlyings that pay dividends.

The underlying less the present value of dividends still to come moves lognormally. Values come from
a binomial lattice over many options at once. Its error on the European option, whose value is known,
is taken off the American one.
"""

from __future__ import annotations

import sys
from math import comb

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from optlake.functions.dates import to_date
from optlake.functions.normal import norm_cdf_np
from optlake.operators.pricing import DAYS_PER_YEAR, implied_vol_np

STEPS = 160
AT_ONCE = 256  # options in one lattice, which keeps its arrays in the processor's cache
TOGETHER = 8192  # options solved side by side
# Chance of each end of the lattice.
LAST_STEP = np.array([comb(STEPS, k) / 2 ** STEPS for k in range(STEPS + 1)])
# The solver stops when the value is this near the price, as a share of it or in dollars.
NEAR = 2e-4
LOWEST, HIGHEST = 1e-3, 50.0


def european_value(spot, strike, years, rate, sign, sigma) -> np.ndarray:
    """Black-Scholes value; ``sign`` is 1 for a call and -1 for a put."""
    total = sigma * np.sqrt(years)
    d1 = (np.log(spot / strike) + rate * years) / total + total / 2
    return sign * (spot * norm_cdf_np(sign * d1) - strike * np.exp(-rate * years) * norm_cdf_np(sign * (d1 - total)))


def exercise_levels(strike, years, rate, sign, times, amounts) -> np.ndarray:
    """For every step and option, the level that the underlying without its dividends to come must
    pass for exercise to pay.

    ``times`` and ``amounts`` hold a row of dividends per option, padded with zero amounts. Where an
    ex-date falls between two steps, exercise right before it (call) or after it (put) counts too.
    """
    step = years / STEPS
    now = np.arange(STEPS + 1)[:, None] * step
    levels, between = np.repeat(strike[None], STEPS + 1, axis=0), []
    for k in np.flatnonzero(amounts.any(axis=0)):
        wait = times[:, k] - now
        levels -= np.where(wait > 0, amounts[:, k] * np.exp(-rate * np.maximum(wait, 0)), 0)
        between.append((k, *np.nonzero((amounts[:, k] > 0) & (wait[:-1] > 0) & (wait[:-1] <= step))))
    for k, n, row in between:
        when, call, r = times[row], sign[row] > 0, rate[row]
        value = amounts[row] * np.exp(-r[:, None] * np.maximum(when - now[n, row][:, None], 0))
        kept = np.where(call[:, None], when >= when[:, k:k + 1], when > when[:, k:k + 1])
        other = strike[row] * np.exp(-r * (when[:, k] - now[n, row])) - np.where(kept, value, 0).sum(axis=1)
        levels[n, row] = np.where(call, np.minimum(levels[n, row], other), np.maximum(levels[n, row], other))
    return levels


def american_value(spot, strike, years, rate, sign, sigma, levels) -> np.ndarray:
    """Value of each option; ``spot`` is without the dividends to come.

    Both moves of a step are equally likely, so the European value on the lattice is a weighted sum
    over its last step. Levels and prices of the underlying carry the option's sign.
    """
    step = years / STEPS
    width, drift = sigma * np.sqrt(step), (rate - sigma * sigma / 2) * step
    s = sign * spot * np.exp(STEPS * drift + (2 * np.arange(STEPS + 1) - STEPS)[:, None] * width)
    late = np.exp(-rate * years) * (LAST_STEP @ np.maximum(s - sign * strike, 0))
    levels = sign * levels
    early, other = np.maximum(s - levels[STEPS], 0), np.empty_like(s)
    half, back = np.exp(-rate * step) / 2, np.exp(width - drift)
    for n in reversed(range(STEPS)):
        s, held, now = s[:n + 1], other[:n + 1], early[:n + 1]
        s *= back
        np.add(early[1:n + 2], now, out=held)
        held *= half
        np.subtract(s, levels[n], out=now)
        np.maximum(held, now, out=now)
    return early[0] - late + european_value(spot, strike, years, rate, sign, sigma)


def _solve(mid, spot, strike, years, rate, sign, times, amounts) -> np.ndarray:
    """Volatilities by secants inside a bracket; NaN where none gives the price."""
    parts = [slice(k, k + AT_ONCE) for k in range(0, len(mid), AT_ONCE)]
    levels = np.concatenate([exercise_levels(*(x[part] for x in (strike, years, rate, sign, times, amounts)))
                             for part in parts], axis=1)

    def gap(rows, sigma):
        """Rows still unsolved share lattices, so that these stay full until the last few."""
        value = np.empty(len(rows))
        for part in parts[:-(-len(rows) // AT_ONCE)]:
            some = rows[part]
            value[part] = american_value(*(x[some] for x in (spot, strike, years, rate, sign)), sigma[part], levels[:, some])
        return value - mid[rows]

    # An American option is worth no less than the European one, so the volatility of the latter is
    # a bound, and mostly a near one. Where there is none, the search for a bound starts at 1.
    growth = np.exp(rate * years)
    bound = implied_vol_np(mid * growth, spot * growth, strike, years, sign > 0)
    bound = np.where((bound > 2 * LOWEST) & (bound < HIGHEST), bound, 1.0)
    found, near = np.full(len(mid), np.nan), np.maximum(NEAR * mid, NEAR)
    low, high, rows = np.full(len(mid), LOWEST), bound, np.arange(len(mid))
    below, above = gap(rows, low), gap(rows, high)
    while (short := (above < -near) & (high < HIGHEST)).any():
        high[short] *= 3
        above[short] = gap(np.flatnonzero(short), high[short])
    for side, off in ((low, below), (high, above)):
        hit = np.isnan(found) & (np.abs(off) <= near)
        found[hit] = side[hit]
    rows = np.flatnonzero(np.isnan(found) & (below < 0) & (above > 0))
    last, off = high[rows], above[rows]
    value = [european_value(*(x[rows] for x in (spot, strike, years, rate, sign)), last * k) for k in (0.99, 1)]
    slope = (value[1] - value[0]) / (0.01 * last)
    for turn in range(60):
        if not len(rows):
            break
        a, b = low[rows], high[rows]
        sigma = last - off / np.where(slope > 0, slope, np.nan)
        sigma = np.where((sigma > a) & (sigma < b) & (turn % 4 < 3), sigma, (a + b) / 2)
        now = gap(rows, sigma)
        low[rows], high[rows] = np.where(now < 0, sigma, a), np.where(now < 0, b, sigma)
        slope, last, off = (now - off) / (sigma - last), sigma, now
        done = np.abs(off) <= near[rows]
        found[rows[done]] = sigma[done]
        rows, slope, last, off = (x[~done] for x in (rows, slope, last, off))
    return found


def american_vol_np(mid, spot, strike, years, rate, is_call, times, amounts) -> np.ndarray:
    """The volatility that makes each American option worth ``mid``; NaN where there is none.

    ``spot`` is the full price, and ``times`` and ``amounts`` list each option's dividends up to
    expiration. Early exercise of a call without dividends never pays, so it is solved as European.
    """
    sign = np.where(is_call, 1.0, -1.0)
    most = max([1, *map(len, times)])
    when, paid = np.zeros((len(mid), most)), np.zeros((len(mid), most))
    for k, (t, a) in enumerate(zip(times, amounts, strict=True)):
        when[k, :len(t)], paid[k, :len(a)] = t, a
    with np.errstate(invalid="ignore"):
        clean = spot - (paid * np.exp(-rate[:, None] * when)).sum(axis=1)
        ok = (years > 0) & (strike > 0) & (clean > 0) & (mid > np.maximum(sign * (spot - strike), 0)) & np.isfinite(mid + rate)
    found = np.full(len(mid), np.nan)
    plain = ok & is_call & (paid == 0).all(axis=1)
    growth = np.exp(rate * years)
    found[plain] = implied_vol_np(mid[plain] * growth[plain], clean[plain] * growth[plain], strike[plain], years[plain],
                                  np.ones(plain.sum(), bool))
    # No put is worth more than its strike, and no call more than the underlying.
    rest = np.flatnonzero(ok & ~plain & (mid < np.where(is_call, spot, strike)))
    for start in range(0, len(rest), TOGETHER):
        part = rest[start:start + TOGETHER]
        found[part] = _solve(*(x[part] for x in (mid, clean, strike, years, rate, sign, when, paid)))
    return np.where(found > 0, found, np.nan)


@pandas_udf(T.DoubleType())
def _american_vol(mid: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series, rate: pd.Series,
                  is_call: pd.Series, times: pd.Series, amounts: pd.Series) -> pd.Series:
    numbers = (x.to_numpy(dtype=np.float64, na_value=np.nan) for x in (mid, spot, strike, years, rate))
    return pd.Series(american_vol_np(*numbers, is_call.to_numpy(dtype=bool), times, amounts))


def american_implied_volatility(priced: DataFrame, dividends: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Adds ``pv_dividends`` and ``implied_volatility`` to rows with contract, ``date``, ``mid``,
    ``mid_right``, ``days_between`` and ``risk_free_rate``.

    Dividends with an ex-date after the date and up to expiration count, repeated rows once.
    ``pv_dividends`` is null without a rate. The volatility is null on and after expiration, where
    exercising at once is worth as much as the option, and where none reproduces ``mid``. Any right
    but "C" is priced as a put.
    """
    paid = (dividends.where(F.col("amount").isNotNull() & F.col("ex_date").isNotNull())
            .groupBy(F.col("root").alias("payer")).agg(F.collect_set(F.struct("ex_date", "amount")).alias("paid")))
    due = F.filter("paid", lambda d: (d["ex_date"] > F.col("date")) & (d["ex_date"] <= F.col("expiration")))
    years = F.transform(due, lambda d: F.struct(
        (F.datediff(to_date(d["ex_date"]), to_date("date")) / DAYS_PER_YEAR).alias("years"), d["amount"].alias("amount")))
    rows = priced.join(paid, priced["root"] == paid["payer"], "left").withColumn(
        "due", F.array_sort(F.coalesce(years, F.array().cast("array<struct<years:double,amount:double>>"))))
    rate = F.col("risk_free_rate")
    value = F.aggregate("due", F.lit(0.0), lambda total, d: total + d["amount"] * F.exp(-rate * d["years"]))
    # A row takes about 0.2 milliseconds, so dealing the rows evenly over all cores pays for a shuffle.
    # An explicit number of partitions also keeps adaptive execution from merging small ones.
    spark = priced.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.repartition(cores, "root", "expiration", "strike", "right", "date")
    # Non-deterministic only so that the optimizer runs the solver once per row.
    solved = _american_vol.asNondeterministic()(
        F.col("mid"), F.col("mid_right"), F.col("strike") / strike_scale, F.col("days_between") / DAYS_PER_YEAR, rate,
        F.coalesce(F.col("right") == "C", F.lit(False)), F.col("due.years"), F.col("due.amount"))
    return rows.withColumn("pv_dividends", F.when(rate.isNotNull(), value)).withColumn(
        "implied_volatility", solved).drop("payer", "paid", "due")


# Ship the solver by value, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
