"""Daily bars of the underlyings: volatility shown by their ranges, and prices without dividends.

Reports are first reduced to one bar per symbol and date, so a window over a symbol holds at most one
row per trading day of its history, however often its days were reported.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ["open", "high", "low", "close"]
TRADING_DAYS = 252


def daily_bars(stock_eod: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """One bar (symbol, date, open, high, low, close) per symbol and date with four positive prices.

    Of several the one with the largest close counts, then the largest open, high and low.
    """
    priced = stock_eod.where(reduce(and_, (F.col(c) > 0 for c in PRICES)))
    best = priced.groupBy(F.col(symbol_col).alias("symbol"), "date").agg(
        F.max(F.struct("close", "open", "high", "low")).alias("bar"))
    return best.select("symbol", "date", *(f"bar.{c}" for c in PRICES))


def realized_volatility(stock_eod: DataFrame, bars: int = 21, symbol_col: str = "symbol") -> DataFrame:
    """Yang-Zhang volatility per year of each bar and the ``bars - 1`` before it.

    It adds up the variance of the overnight moves, that of the moves from open to close and the
    range within the days (Rogers-Satchell), so neither gaps nor trends within a day distort it. It is
    null until ``bars`` bars have an earlier close, and where the estimate is negative.
    """
    if bars < 2:
        raise ValueError(f"a variance needs at least 2 bars, not {bars}")
    days = Window.partitionBy("symbol").orderBy("date")
    moves = daily_bars(stock_eod, symbol_col).select(
        "symbol", "date", F.ln(F.col("open") / F.lag("close").over(days)).alias("o"),
        F.ln(F.col("high") / F.col("open")).alias("u"), F.ln(F.col("low") / F.col("open")).alias("d"),
        F.ln(F.col("close") / F.col("open")).alias("c"))
    span = days.rowsBetween(1 - bars, Window.currentRow)
    k = 0.34 / (1.34 + (bars + 1) / (bars - 1))
    variance = (F.var_samp("o").over(span) + k * F.var_samp("c").over(span)
                + (1 - k) * F.avg(F.expr("u * (u - c) + d * (d - c)")).over(span))
    rated = moves.withColumns({"n": F.count("o").over(span), "variance": variance})
    return rated.select("symbol", "date", F.when(
        (F.col("n") == bars) & (F.col("variance") >= 0), F.sqrt(TRADING_DAYS * F.col("variance"))).alias("realized_volatility"))


def dividend_adjusted_bars(stock_eod: DataFrame, dividends: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Daily bars times ``factor``, which takes out every dividend that went ex after the bar.

    A dividend scales earlier prices by 1 - amount / last close before its ex-date. Repeated dividend
    rows count once, and different amounts of one ex-date are added up. A dividend without a bar on
    both sides, or not between 0 and that close, changes nothing.
    """
    bars = daily_bars(stock_eod, symbol_col).withColumns({"is_bar": F.lit(1), "amount": F.lit(None).cast("double")})
    paid = (dividends.select("root", "ex_date", "amount").distinct()
            .groupBy(F.col("root").alias("symbol"), F.col("ex_date").alias("date"))
            .agg(F.sum("amount").alias("amount")).withColumn("is_bar", F.lit(0)))
    events = bars.unionByName(paid, allowMissingColumns=True)
    # On one date the dividend comes before the bar, whose open already lacks it.
    forward = Window.partitionBy("symbol").orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("symbol").orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumns({"before": F.last("close", ignorenulls=True).over(forward), "after": F.count("close").over(backward)})
    counts = (F.col("is_bar") == 0) & (F.col("after") > 0) & (F.col("amount") > 0) & (F.col("amount") < F.col("before"))
    ratio = F.when(counts, 1 - F.col("amount") / F.col("before")).otherwise(1.0)
    scaled = placed.withColumn("ratio", ratio).withColumn("factor", F.product("ratio").over(backward))
    return scaled.where("is_bar = 1").select(
        "symbol", "date", "factor", *((F.col(c) * F.col("factor")).alias(c) for c in PRICES))
