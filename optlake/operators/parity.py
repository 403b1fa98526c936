"""Put-call parity check of quoted option pairs.

European options on a non-dividend underlying satisfy C - P = S - K exp(-rT).  Quotes that
break it by more than the two half-spreads point at stale or bad quotes before volatilities are
solved from them.  Calls and puts of a key meet in one grouped aggregation, so no pairs are formed
and repeated quotes of a key are averaged, not multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["root", "expiration", "strike", "date", "ms_of_day"]
DAYS_PER_YEAR = 365.0


def parity_report(rated: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Per contract key quoted as both a call and a put: the mean call and put mids and
    spreads, the underlying mid, the rate, ``parity_gap = (C - P) - (S - K exp(-rT))``,
    ``tolerance`` = half the call spread plus half the put spread, and ``violation`` when the
    gap's size exceeds it.  Input rows carry ``mid``, ``spread``, ``mid_right``,
    ``days_between`` and ``risk_free_rate``; keys without a rate or with negative days are
    left out."""
    right = F.col("right")
    rows = rated.where(F.col("risk_free_rate").isNotNull() & (F.col("days_between") >= 0)
                       & right.isin("C", "P") & F.col("strike").isNotNull())
    pairs = (rows.groupBy(*PAIR_KEYS)
             .agg(F.avg(F.when(right == "C", F.col("mid"))).alias("call_mid"),
                  F.avg(F.when(right == "P", F.col("mid"))).alias("put_mid"),
                  F.avg(F.when(right == "C", F.col("spread"))).alias("call_spread"),
                  F.avg(F.when(right == "P", F.col("spread"))).alias("put_spread"),
                  F.avg("mid_right").alias("spot"),
                  F.first("risk_free_rate").alias("risk_free_rate"),
                  F.first("days_between").alias("days_between"))
             .where(F.col("call_mid").isNotNull() & F.col("put_mid").isNotNull()))
    t = F.col("days_between") / DAYS_PER_YEAR
    k = F.col("strike") / float(strike_scale)
    gap = (F.col("call_mid") - F.col("put_mid")) - (F.col("spot") - k * F.exp(-F.col("risk_free_rate") * t))
    tol = (F.col("call_spread") + F.col("put_spread")) / 2.0
    return pairs.select(*PAIR_KEYS, "call_mid", "put_mid", "spot", "risk_free_rate", "days_between",
                        gap.alias("parity_gap"), tol.alias("tolerance"), (F.abs(gap) > tol).alias("violation"))
