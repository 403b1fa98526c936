"""Volatility surfaces: the at-the-money implied volatility of every expiry, its smile, and how dear a
root's options are against its own past year.

The term structure takes two aggregations, both with map-side partial aggregation: enriched rows first collapse to one
row per strike (call and put volatility side by side), then each expiry keeps the strike nearest
the underlying.  A group holds the strikes of one expiry on one day, so no group grows with the
length of the history or the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.dates import to_date

EXPIRY_KEYS = ["root", "date", "expiration"]


def strike_volatilities(enriched: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Per root, date, expiration and strike: mean call and put volatility, the mean underlying
    mid and the distance of the dollar strike from it.  Rows without a volatility are left out;
    repeated rows count as often as they occur."""
    iv, right = F.col("implied_volatility"), F.col("right")
    rows = enriched.where(iv.isNotNull() & F.col("strike").isNotNull() & F.col("mid_right").isNotNull())
    per_strike = rows.groupBy(*EXPIRY_KEYS, "strike").agg(
        F.first("days_between").alias("days_between"),
        F.avg("mid_right").alias("spot"),
        F.avg(F.when(right == "C", iv)).alias("call_iv"),
        F.avg(F.when(right == "P", iv)).alias("put_iv"))
    return per_strike.withColumn(
        "distance", F.abs(F.col("strike") / float(strike_scale) - F.col("spot")))


def atm_term_structure(enriched: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Per root, date and expiration with at least one solved volatility: the strike nearest the
    underlying mid (the lower one on a tie), its call and put volatility, and ``atm_iv``, their
    mean when both exist, else the one that does."""
    s = strike_volatilities(enriched, strike_scale)
    pick = F.struct("distance", "strike")
    best = s.groupBy(*EXPIRY_KEYS).agg(
        F.first("days_between").alias("days_between"),
        F.min_by(F.struct("strike", "spot", "call_iv", "put_iv"), pick).alias("atm"))
    call, put = F.col("atm.call_iv"), F.col("atm.put_iv")
    return best.select(
        *EXPIRY_KEYS, "days_between",
        F.col("atm.spot").alias("spot"), F.col("atm.strike").alias("atm_strike"),
        call.alias("call_iv"), put.alias("put_iv"),
        F.when(call.isNotNull() & put.isNotNull(), (call + put) / 2.0)
         .otherwise(F.coalesce(call, put)).alias("atm_iv"))


def smile_fit(enriched: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Per root, date and expiration, the least-squares parabola of volatility over
    ``x = ln(strike / forward)`` of the options out of the money: ``level``, ``skew`` and
    ``curvature``, with the number of rows and of distinct strikes.

    Every row weighs the same, repeats included; fewer than three strikes give null coefficients.
    The sums are taken over x centred and scaled within its expiry, which keeps them exact enough
    where all strikes lie close together.
    """
    strike = F.col("strike") / float(strike_scale)
    forward = F.col("mid_right") * F.exp(F.col("risk_free_rate") * F.col("days_between") / 365)
    call = F.coalesce(F.col("right") == "C", F.lit(False))
    rows = (enriched.where("implied_volatility > 0").withColumns({"k": strike, "f": forward})
            .where((call & (F.col("k") >= F.col("f"))) | (~call & (F.col("k") < F.col("f"))))
            .select(*EXPIRY_KEYS, "strike", F.col("implied_volatility").alias("y"), F.ln(F.col("k") / F.col("f")).alias("x")))
    expiry = Window.partitionBy(*EXPIRY_KEYS)
    rows = rows.withColumns({"m": F.avg("x").over(expiry), "s": F.nullif(F.stddev_pop("x").over(expiry), F.lit(0.0))})
    z, y = (F.col("x") - F.col("m")) / F.col("s"), F.col("y")
    sums = rows.groupBy(*EXPIRY_KEYS).agg(
        F.count("*").alias("contracts"), F.countDistinct("strike").alias("strikes"), F.first("m").alias("m"),
        F.first("s").alias("s"), F.avg(y).alias("y"), F.avg(z * z).alias("z2"), F.avg(z * z * z).alias("z3"),
        F.avg(z * z * z * z).alias("z4"), F.avg(z * y).alias("zy"), F.avg(z * z * y).alias("z2y"))
    # The normal equations of y = a + b z + c z^2, where the mean of z is 0.
    c = F.try_divide(F.expr("z2y - z2 * y - z3 * zy / z2"), F.expr("z4 - z2 * z2 - z3 * z3 / z2"))
    fitted = (sums.withColumn("c", F.when(F.col("strikes") >= 3, c))
              .withColumns({"a": F.expr("y - c * z2"), "b": F.expr("(zy - c * z3) / z2")}))
    return fitted.select(
        *EXPIRY_KEYS, "contracts", "strikes", F.expr("a - b * m / s + c * m * m / (s * s)").alias("level"),
        F.expr("b / s - 2 * c * m / (s * s)").alias("skew"), F.expr("c / (s * s)").alias("curvature"))


def iv_percentiles(enriched: DataFrame, target_days: int = 30, past_days: int = 365, strike_scale: float = 1000.0) -> DataFrame:
    """Per root and date, the volatility at the money of the expiration nearest ``target_days``, and its
    place among the root's own values of the ``past_days`` calendar days before.

    ``percentile`` is the share of past values below it, ``iv_rank`` its place between the lowest and
    highest. Ties go to the earlier expiration and the lower strike. Every row looks back over one value
    per day of a year at most, and later days never change it.
    """
    distance = F.abs(F.col("strike") / float(strike_scale) - F.col("mid_right"))
    solved = enriched.where("implied_volatility > 0")
    per_right = solved.groupBy(*EXPIRY_KEYS, "strike", "right").agg(
        F.max("implied_volatility").alias("iv"), F.min(distance).alias("distance"), F.first("days_between").alias("days"))
    per_strike = per_right.groupBy(*EXPIRY_KEYS, "strike").agg(
        F.avg("iv").alias("iv"), F.min("distance").alias("distance"), F.first("days").alias("days"))
    nearest = F.struct(F.abs(F.col("days") - target_days), "expiration", "distance", "strike")
    daily = per_strike.groupBy("root", "date").agg(
        F.min_by(F.struct("expiration", "strike", "iv"), nearest).alias("atm")).select("root", "date", "atm.*")
    before = Window.partitionBy("root").orderBy(F.unix_date(to_date("date"))).rangeBetween(-past_days, -1)
    rows = daily.withColumn("past", F.collect_list("iv").over(before)).withColumns({
        "past_days": F.size("past").cast("long"), "low": F.least(F.array_min("past"), "iv"),
        "high": F.greatest(F.array_max("past"), "iv")})
    below = F.size(F.filter("past", lambda x: x < F.col("iv")))
    return rows.select(
        "root", "date", "expiration", "strike", "iv", "past_days",
        (below / F.nullif("past_days", F.lit(0))).alias("percentile"),
        F.when(F.col("past_days") > 0, (F.col("iv") - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0))).alias("iv_rank"))
