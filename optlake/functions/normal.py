"""The standard normal distribution, as Spark column expressions and as NumPy functions.

Spark has no ``erf``.  Both versions use the rational approximation of Hart (1968) as
published by G. West, "Better approximations to cumulative normal functions" (Wilmott, 2005),
near the centre.  The column expression, used by the Greeks, follows West to the letter
(about 1e-15 absolute error).  The NumPy version, used by the implied-volatility solver, switches
at |x| = 3 to a 40-term Laplace continued fraction of the Mills ratio, which keeps a relative
precision of about 1e-13 far into the tail, where out-of-the-money prices live.
"""

from __future__ import annotations

import sys

import math

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's coefficients as published by West (2005): numerator P, highest power first, then
# denominator Q, highest power first.
HART_P = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
          112.079291497871, 221.213596169931, 220.206867912376]
HART_Q = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
          296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]
# Column expression: West's split between the rational approximation and a five-term continued
# fraction closed with 0.65.
HART_SPLIT = 7.07106781186547
WEST_TAIL = 0.65
# NumPy: where the 40-term continued fraction takes over, keeping relative precision in the tail.
CF_SPLIT = 3.0
CF_TERMS = 40
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _horner(coeffs, x):
    acc = coeffs[0] * x + coeffs[1]
    for c in coeffs[2:]:
        acc = acc * x + c
    return acc


def _recip(c: Column) -> Column:
    """1 / c as ``pow(c, -1)``: Spark types a division as nullable, so every use would carry
    null checks into the generated code, while a power of a non-null value stays non-null."""
    return F.pow(c, F.lit(-1.0))


def norm_pdf(x: Column) -> Column:
    return F.exp(-x * x * 0.5) * (1.0 / SQRT_2PI)


def norm_cdf(x: Column, abs_x: Column | None = None) -> Column:
    """N(x) as a column expression, null for null input: Hart's approximation below
    |x| = 10/sqrt(2) and West's five-term continued fraction beyond, accurate to about 1e-15
    absolute.  That is what Greeks need.

    The arithmetic runs on a non-null copy of ``x`` with reciprocals as powers, so Spark
    generates it without per-operation null checks.  ``abs_x``, when given, is |x| computed
    by an earlier projection: the formula uses it some twenty times, and as a column it is
    computed once instead of at every use.  Both keep the code of several CDFs in one stage
    nearer the size the JVM's just-in-time compiler accepts.
    """
    xn = F.coalesce(x, F.lit(0.0))
    a = F.abs(xn) if abs_x is None else F.coalesce(abs_x, F.lit(0.0))
    e = F.exp(-a * a * 0.5)
    inner = e * _horner(HART_P, a) * _recip(_horner(HART_Q, a))
    frac = a + F.lit(WEST_TAIL)
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + F.lit(k) * _recip(frac)
    outer = e * _recip(frac) * (1.0 / SQRT_2PI)
    tail = F.when(a < HART_SPLIT, inner).otherwise(outer)
    return F.when(x.isNotNull(), F.when(xn > 0, 1.0 - tail).otherwise(tail))


def norm_pdf_np(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2.0) / SQRT_2PI


def norm_cdf_np(x: np.ndarray) -> np.ndarray:
    """N(x) for a NumPy array, the same approximation as :func:`norm_cdf`.  Each branch is
    evaluated only on the elements it serves."""
    x = np.asarray(x, dtype=np.float64)
    a = np.abs(x)
    tail = np.empty_like(a)
    near = a < CF_SPLIT
    far = ~near
    an = a[near]
    tail[near] = np.exp(-an * an / 2.0) * _horner(HART_P, an) / _horner(HART_Q, an)
    if far.any():
        af = a[far]
        with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
            frac = af.copy()
            for k in range(CF_TERMS, 0, -1):
                frac = af + k / frac
            tail[far] = np.exp(-af * af / 2.0) / frac / SQRT_2PI
    return np.where(x > 0, 1.0 - tail, tail)


# Functions of this module run inside Python workers; ship them by value so tasks do not
# depend on the package being importable on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
