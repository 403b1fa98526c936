"""What the option prices of one expiry say together: its forward and discount factor, and prices
that no strike contradicts.

A curve holds one expiry's strikes on one day. Its size is set by the exchange's list of strikes,
not by the length of the history or the number of symbols, so each is solved as one array.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from optlake.operators.chain import two_sided


def contract_mids(option_eod: DataFrame) -> DataFrame:
    """(root, date, expiration, right, strike, mid) with one row per contract and date: the largest
    mid of its two-sided reports. Reports without strike or expiration, or that are neither call nor
    put, are left out."""
    rows = two_sided(option_eod, require_prices=True).where(
        F.col("strike").isNotNull() & F.col("expiration").isNotNull() & F.col("right").isin("C", "P"))
    return rows.groupBy("root", "date", "expiration", "right", "strike").agg(
        F.max((F.col("bid") + F.col("ask")) / 2.0).alias("mid"))


def parity_line(strikes: np.ndarray, gaps: np.ndarray) -> tuple[float, float]:
    """Discount factor and forward from call minus put prices by strike, as medians over all pairs
    of strikes, which single bad quotes don't move. NaN where undefined."""
    if len(strikes) < 2:
        return np.nan, np.nan
    order = np.argsort(strikes)
    k, y = strikes[order], gaps[order]
    slopes = np.concatenate([(y[n:] - y[:-n]) / (k[n:] - k[:-n]) for n in range(1, len(k))])
    discount = -float(np.median(slopes))
    return discount, float(np.median(k + y / discount)) if discount > 0 else np.nan


@pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in ("discount_factor", "forward")]))
def _parity_lines(strikes: pd.Series, gaps: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parity_line(k, y) for k, y in zip(strikes, gaps, strict=True)],
                        columns=["discount_factor", "forward"], dtype=float)


def implied_forward_curve(option_eod: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Per root, date and expiration after it: the number of strikes with call and put, and the
    discount factor and forward that put-call parity implies, without a rate or dividends.

    Both are null with fewer than two pairs, and the forward also without a positive discount factor.
    """
    mids = contract_mids(option_eod.where(F.col("expiration") > F.col("date")))
    side = lambda right: F.max(F.when(F.col("right") == right, F.col("mid")))
    pairs = (mids.groupBy("root", "date", "expiration", "strike").agg((side("C") - side("P")).alias("gap"))
             .where(F.col("gap").isNotNull()))
    curves = pairs.groupBy("root", "date", "expiration").agg(
        F.count("*").alias("pairs"), F.collect_list(F.struct((F.col("strike") / strike_scale).alias("k"), "gap")).alias("points"))
    solved = curves.withColumn("line", _parity_lines("points.k", "points.gap"))
    return solved.select("root", "date", "expiration", "pairs", "line.discount_factor", "line.forward")


def nearest_convex(strikes: np.ndarray, prices: np.ndarray, low: float, high: float) -> np.ndarray:
    """The curve nearest to ``prices`` whose slopes over rising strikes never fall and stay between
    ``low`` and ``high``.

    The solution is the prices plus a non-negative combination of the conditions' gradients. The
    combination is found by an active-set search, which ends after finitely many steps.
    """
    n = len(strikes)
    if n < 2:
        return prices
    slope = np.zeros((n - 1, n))
    at, width = np.arange(n - 1), np.diff(strikes)
    slope[at, at], slope[at, at + 1] = -1 / width, 1 / width
    conditions = np.concatenate([slope[:1], np.diff(slope, axis=0), -slope[-1:]])
    bounds = np.concatenate([[low], np.zeros(n - 2), [-high]])
    size = np.linalg.norm(conditions, axis=1)
    conditions, bounds = conditions / size[:, None], bounds / size
    weights, active, curve = np.zeros(n), np.zeros(n, bool), prices
    for _ in range(20 * n):
        short = np.where(active, 0, bounds - conditions @ curve)
        if short.max() <= 1e-9:
            break
        active[short.argmax()] = True
        while True:
            chosen = conditions[active]
            wanted = np.zeros(n)
            wanted[active] = np.linalg.lstsq(chosen @ chosen.T, bounds[active] - chosen @ prices, rcond=None)[0]
            if wanted[active].min(initial=1) > 0:
                break
            # Stop where the first weight reaches zero, and let go of that condition.
            falling = active & (wanted <= 0)
            step = np.min(weights[falling] / np.maximum(weights[falling] - wanted[falling], 1e-300))
            weights = np.where(active, weights + step * (wanted - weights), 0)
            active &= weights > 1e-14
        weights, curve = wanted, prices + conditions.T @ wanted
    return curve


@pandas_udf(T.ArrayType(T.DoubleType()))
def _corrected(rights: pd.Series, strikes: pd.Series, mids: pd.Series) -> pd.Series:
    found = []
    for right, k, mid in zip(rights, strikes, mids, strict=True):
        found.append(nearest_convex(k, mid, *((-1.0, 0.0) if right == "C" else (0.0, 1.0))))
    return pd.Series(found, dtype=object)


def arbitrage_free_prices(option_eod: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """One row per contract and date with its ``mid`` and ``price``, the nearest one without arbitrage.

    Over the strikes of an expiry, call prices never rise and put prices never fall, neither changes
    by more than the strike does, and slopes never fall. Prices change as little as possible in the
    sum of squares.
    """
    point = F.struct("strike", (F.col("strike") / strike_scale).alias("k"), "mid")
    curves = contract_mids(option_eod).groupBy("root", "date", "expiration", "right").agg(
        F.sort_array(F.collect_list(point)).alias("points"))
    solved = curves.withColumn("prices", _corrected("right", "points.k", "points.mid"))
    rows = solved.select("root", "date", "expiration", "right", F.explode(F.arrays_zip("points", "prices")).alias("row"))
    return rows.select("root", "expiration", "row.points.strike", "right", "date", "row.points.mid",
                       F.col("row.prices").alias("price"))


# Ship the solvers by value, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
