"""Option pricing jobs: pricing inputs, implied volatility and Black-Scholes Greeks.

European exercise, no dividends.  Implied volatility inverts the undiscounted Black (1976)
price of a forward; the Greeks are Black-Scholes on the spot.  Pricing inputs carry the
forward ``spot * exp(rT)`` and the forward price ``mid * exp(rT)`` so the two agree.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from optlake.functions.normal import _recip, norm_cdf, norm_cdf_np, norm_pdf, norm_pdf_np

DAYS_PER_YEAR = 365.0
# Solver tolerances: stop when the repriced time value is within REL_TOL of the price, or the
# bracket on sigma*sqrt(T) has shrunk to machine precision.
REL_TOL = 1e-14
MAX_ITER = 200


def pricing_inputs(df: DataFrame, strike_scale: float = 1000.0, spot_col: str = "mid_right",
                   mid_col: str = "mid", rate_col: str = "risk_free_rate") -> DataFrame:
    """Adds ``spot``, the dollar ``strike`` (the integer one kept as ``strike_raw``), ``dte`` in
    years, ``is_call``, ``forward = spot * exp(rT)`` and ``price = mid * exp(rT)``.

    Null inputs give null outputs; ``is_call`` is null when ``right`` is null.
    """
    r, t = F.col(rate_col), F.col("days_between") / DAYS_PER_YEAR
    growth = F.exp(r * F.col("dte"))
    return (df.withColumnRenamed("strike", "strike_raw")
            .withColumns({
                "spot": F.col(spot_col),
                "strike": F.col("strike_raw") / float(strike_scale),
                "dte": t,
                "is_call": F.col("right") == "C",
            })
            .withColumns({
                "forward": F.col("spot") * growth,
                "price": F.col(mid_col) * growth,
            }))


def _black_otm(f, k, s):
    """Undiscounted Black price of the out-of-the-money option at total volatility ``s``
    (the call when F <= K, else the put), and its derivative in ``s``."""
    d1 = np.log(f / k) / s + s / 2.0
    d2 = d1 - s
    call = f <= k
    price = np.where(call, f * norm_cdf_np(d1) - k * norm_cdf_np(d2),
                     k * norm_cdf_np(-d2) - f * norm_cdf_np(-d1))
    return price, f * norm_pdf_np(d1)


def implied_vol_np(price, forward, strike, dte, is_call) -> np.ndarray:
    """Black volatility reproducing each forward price; NaN where none exists.

    0 at intrinsic value; NaN below it, at or above the forward (call) or strike (put), for
    ``dte <= 0`` or any missing input.  By put-call parity the time value is the price of the
    out-of-the-money option, which is solved for the total volatility ``s = sigma sqrt(T)`` with
    Newton steps on the log price kept inside a bisection bracket.  Newton starts at the inflection point
    ``sqrt(2 |ln(F/K)|)``, and the bracket guarantees convergence where vega vanishes.
    """
    p = np.asarray(price, dtype=np.float64)
    f = np.asarray(forward, dtype=np.float64)
    k = np.asarray(strike, dtype=np.float64)
    t = np.asarray(dte, dtype=np.float64)
    call_known = ~pd.isna(is_call)
    call = np.where(call_known, is_call, False).astype(bool)
    out = np.full(p.shape, np.nan)
    ok = (call_known & np.isfinite(p) & np.isfinite(f) & np.isfinite(k) & np.isfinite(t)
          & (f > 0) & (k > 0) & (t > 0))
    intrinsic = np.where(call, np.maximum(f - k, 0.0), np.maximum(k - f, 0.0))
    upper = np.where(call, f, k)
    out[ok & (p == intrinsic)] = 0.0
    idx = np.nonzero(ok & (p > intrinsic) & (p < upper))[0]
    if idx.size == 0:
        return out
    fi, ki, ti, pi = f[idx], k[idx], t[idx], p[idx]
    tv = pi - intrinsic[idx]
    tol = REL_TOL * pi
    lo = np.zeros(idx.size)
    hi = np.ones(idx.size)
    # Grow the upper end of the bracket until it prices above the time value.
    grow = np.arange(idx.size)
    for _ in range(12):
        q, _v = _black_otm(fi[grow], ki[grow], hi[grow])
        grow = grow[q <= tv[grow]]
        if grow.size == 0:
            break
        lo[grow] = hi[grow]
        hi[grow] = hi[grow] * 4.0
    s = np.clip(np.sqrt(2.0 * np.abs(np.log(fi / ki))), 0.0, None)
    s = np.where((s > lo) & (s < hi), s, (lo + hi) / 2.0)
    active = np.arange(idx.size)
    result = np.full(idx.size, np.nan)
    for _ in range(MAX_ITER):
        if active.size == 0:
            break
        sa, la, ha = s[active], lo[active], hi[active]
        q, vega = _black_otm(fi[active], ki[active], sa)
        diff = q - tv[active]
        done = (np.abs(diff) <= tol[active]) | ((ha - la) <= 4e-16 * ha)
        result[active[done]] = sa[done]
        la = np.where(diff < 0, sa, la)
        ha = np.where(diff > 0, sa, ha)
        # Newton on ln(price): the same root, but with steps that stay useful far out of the
        # money, where the price falls off like exp(-1/s^2) and plain Newton crawls.
        with np.errstate(divide="ignore", invalid="ignore"):
            step = sa - (np.log(q) - np.log(tv[active])) * q / vega
        inside = np.isfinite(step) & (step > la) & (step < ha)
        nxt = np.where(inside, step, (la + ha) / 2.0)
        lo[active], hi[active], s[active] = la, ha, nxt
        active = active[~done]
    solved = result / np.sqrt(ti)
    out[idx] = solved
    return out


@pandas_udf(T.DoubleType())
def _implied_vol_udf(price: pd.Series, forward: pd.Series, strike: pd.Series, dte: pd.Series,
                     is_call: pd.Series) -> pd.Series:
    vol = implied_vol_np(price.to_numpy(dtype=np.float64, na_value=np.nan),
                         forward.to_numpy(dtype=np.float64, na_value=np.nan),
                         strike.to_numpy(dtype=np.float64, na_value=np.nan),
                         dte.to_numpy(dtype=np.float64, na_value=np.nan),
                         is_call.to_numpy(dtype=object))
    return pd.Series(vol).where(~np.isnan(vol), None)


# Marked non-deterministic only so the optimizer evaluates the solver once per row instead of
# copying it into later filters; its result depends on its inputs alone.
implied_vol_udf = _implied_vol_udf.asNondeterministic()


def greeks_np(spot, strike, dte, vol, rate, is_call) -> np.ndarray:
    """Black-Scholes delta, gamma, theta, vega and rho in rows, scaled as in :func:`greeks`; NaN
    where that gives null."""
    s, k, t, v, r = (np.asarray(x, dtype=np.float64) for x in (spot, strike, dte, vol, rate))
    known = ~pd.isna(is_call)
    w = np.where(np.where(known, is_call, False).astype(bool), 1.0, -1.0)
    out = np.full((5, len(s)), np.nan)
    ok = known & (s > 0) & (k > 0) & (t > 0) & (v > 0) & ~np.isnan(r)
    s, k, t, v, r, w = (x[ok] for x in (s, k, t, v, r, w))
    total = v * np.sqrt(t)
    d1 = (np.log(s / k) + (r + v * v / 2) * t) / total
    n1, n2, density = norm_cdf_np(w * d1), norm_cdf_np(w * (d1 - total)), norm_pdf_np(d1)
    carry = w * k * np.exp(-r * t) * n2
    out[:, ok] = [w * n1, density / (s * total), (-s * density * v / (2 * np.sqrt(t)) - r * carry) / DAYS_PER_YEAR,
                  s * np.sqrt(t) * density / 100, t * carry / 100]
    return out


PRICED_COLS = ["implied_volatility", "delta", "gamma", "theta", "vega", "rho"]


@pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in PRICED_COLS]))
def _volatility_and_greeks(price: pd.Series, forward: pd.Series, spot: pd.Series, strike: pd.Series, dte: pd.Series,
                           rate: pd.Series, is_call: pd.Series) -> pd.DataFrame:
    p, f, s, k, t, r = (x.to_numpy(dtype=np.float64, na_value=np.nan) for x in (price, forward, spot, strike, dte, rate))
    call = is_call.to_numpy(dtype=object)
    vol = implied_vol_np(p, f, k, t, call)
    return pd.DataFrame(dict(zip(PRICED_COLS, (vol, *greeks_np(s, k, t, vol, r, call)), strict=True)))


def volatility_and_greeks(df: DataFrame) -> DataFrame:
    """Adds ``implied_volatility`` and the five Greeks at it to rows with pricing inputs.

    The values are those of :func:`implied_volatility` followed by :func:`greeks`. The Greeks come
    from the solver's own Arrow batches, which costs less than a second pass over long generated code.
    """
    inputs = ("price", "forward", "spot", "strike", "dte", "risk_free_rate", "is_call")
    # Non-deterministic for the same reason as the solver alone.
    solved = _volatility_and_greeks.asNondeterministic()(*inputs)
    return df.withColumn("__priced", solved).select("*", "__priced.*").drop("__priced")


def _check_on_error(on_error: str) -> None:
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")


def _fail_rows(df: DataFrame, failed: Column, message: Column, out_col: str) -> DataFrame:
    """Make the job fail, naming the first offending row, where ``failed`` holds."""
    return df.withColumn(out_col, F.when(failed, F.raise_error(message)).otherwise(F.col(out_col)))


def implied_volatility(df: DataFrame, price_col: str = "price", forward_col: str = "forward",
                       strike_col: str = "strike", dte_col: str = "dte",
                       is_call_col: str = "is_call", out_col: str = "implied_volatility",
                       on_error: str = "null") -> DataFrame:
    """Adds the Black volatility that reproduces each row's forward price (see
    :func:`implied_vol_np`).  Runs as an Arrow-batched Python step with no shuffle; filter rows
    before it, since later filters are not pushed below it.

    ``on_error="null"`` gives null for a row with a missing input or no solution;
    ``"raise"`` fails the job on the first such row instead.
    """
    _check_on_error(on_error)
    cols = [price_col, forward_col, strike_col, dte_col, is_call_col]
    out = df.withColumn(out_col, implied_vol_udf(*[F.col(c) for c in cols]))
    if on_error == "raise":
        message = F.concat(F.lit("no implied volatility for "),
                           F.to_json(F.struct(*[F.col(c) for c in cols])))
        out = _fail_rows(out, F.col(out_col).isNull(), message, out_col)
    return out


def _positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def greeks(df: DataFrame, spot_col: str = "spot", strike_col: str = "strike", dte_col: str = "dte",
           vol_col: str = "implied_volatility", rate_col: str = "risk_free_rate",
           is_call_col: str = "is_call", on_error: str = "null") -> DataFrame:
    """Adds Black-Scholes ``delta``, ``gamma``, ``theta`` (per calendar day), ``vega`` and ``rho``
    (per percentage point), all built-in expressions under whole-stage code generation.

    All five are null when an input is null, the volatility or time is not positive, or the
    spot or strike is not positive; with ``on_error="raise"`` a null input fails the job instead.
    """
    _check_on_error(on_error)
    spot, strike, t = F.col(spot_col), F.col(strike_col), F.col(dte_col)
    vol, r, is_call = F.col(vol_col), F.col(rate_col), F.col(is_call_col)
    valid = (_positive(spot) & _positive(strike) & _positive(t) & _positive(vol)
             & r.isNotNull() & ~F.isnan(r) & is_call.isNotNull())
    # The arithmetic runs on non-null stand-ins (1.0, or rate 0, where a row is not valid) with
    # reciprocals as powers, and only the five outputs are gated by ``valid``.  Spark then
    # generates the formulas without per-operation null checks, which keeps the projection's
    # code small enough for the JVM's just-in-time compiler.
    # With w = +1 for a call and -1 for a put, every Greek needs only N(w d1) and N(w d2):
    # delta = w N(w d1) (N(d1) - 1 for a put); theta's carry term and rho take N(w d2).
    one = F.lit(1.0)
    s_, k_, t_, v_ = (F.coalesce(F.when(valid, c), one) for c in (spot, strike, t, vol))
    r_ = F.coalesce(F.when(valid, r), F.lit(0.0))
    staged = df.withColumns({
        "__w": F.when(is_call, one).otherwise(F.lit(-1.0)),
        "__s": s_, "__k": k_, "__t": t_, "__v": v_, "__r": r_,
    })
    w, S_, K_, T_, V_, R_ = (F.col(c) for c in ("__w", "__s", "__k", "__t", "__v", "__r"))
    staged = staged.withColumns({
        "__sqrt_t": F.sqrt(T_),
        "__disc": F.exp(-R_ * T_),
        "__ln_sk": F.coalesce(F.log(S_ * _recip(K_)), F.lit(0.0)),
    })
    sqrt_t, disc = F.col("__sqrt_t"), F.col("__disc")
    staged = staged.withColumn("__d1", (F.col("__ln_sk") + (R_ + V_ * V_ * 0.5) * T_) * _recip(V_ * sqrt_t))
    staged = staged.withColumn("__d2", F.col("__d1") - V_ * sqrt_t)
    d1, d2 = F.col("__d1"), F.col("__d2")
    staged = staged.withColumns({"__x1": w * d1, "__x2": w * d2})
    staged = staged.withColumns({"__a1": F.abs(F.col("__x1")), "__a2": F.abs(F.col("__x2"))})
    staged = staged.withColumns({
        "__n1": norm_cdf(F.col("__x1"), F.col("__a1")),
        "__n2": norm_cdf(F.col("__x2"), F.col("__a2")),
        "__pdf_d1": norm_pdf(d1),
    })
    n1, n2, d1_pdf = F.col("__n1"), F.col("__n2"), F.col("__pdf_d1")
    decay = -S_ * d1_pdf * V_ * 0.5 * _recip(sqrt_t)
    out = staged.withColumns({
        "delta": F.when(valid, w * n1),
        "gamma": F.when(valid, d1_pdf * _recip(S_ * V_ * sqrt_t)),
        "theta": F.when(valid, (decay - w * R_ * K_ * disc * n2) * (1.0 / DAYS_PER_YEAR)),
        "vega": F.when(valid, S_ * sqrt_t * d1_pdf * 0.01),
        "rho": F.when(valid, w * K_ * T_ * disc * n2 * 0.01),
    })
    out = out.drop("__w", "__s", "__k", "__t", "__v", "__r", "__sqrt_t", "__disc", "__ln_sk",
                   "__d1", "__d2", "__x1", "__x2", "__a1", "__a2", "__n1", "__n2", "__pdf_d1")
    if on_error == "raise":
        cols = [spot_col, strike_col, dte_col, vol_col, rate_col, is_call_col]
        missing = F.lit(False)
        for c in cols:
            missing = missing | F.col(c).isNull()
        message = F.concat(F.lit("missing Greek input in "), F.to_json(F.struct(*[F.col(c) for c in cols])))
        out = _fail_rows(out, missing, message, "delta")
    return out


# Functions of this module run inside Python workers; ship them by value so tasks do not
# depend on the package being importable on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
