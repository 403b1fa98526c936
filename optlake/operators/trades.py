"""End-of-day reports and order flow from single option trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optlake.operators.chain import two_sided
from optlake.operators.spread import deal

CONTRACT_DAY = ["root", "expiration", "strike", "right", "date"]
# A trade this near the middle of its quote, in dollars, is neither a buy nor a sale.
AT_MID = 1e-4


def valid_trades(messages: DataFrame) -> DataFrame:
    """Trades with a price, a size and a whole contract that no message cancels; repeated messages
    count once."""
    cancelled = messages.where("cancel_of is not null").select(F.col("cancel_of").alias("trade_id")).distinct()
    trades = messages.where("cancel_of is null and price > 0 and size > 0").dropna(subset=CONTRACT_DAY)
    return trades.join(cancelled, "trade_id", "left_anti").distinct()


def option_eod_from_trades(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """One report per contract and date with a trade or a quote: open, high, low, close, volume and
    number of trades (all 0 without trades), and the day's last bid and ask (null without one).

    Trades at the same time are ordered by id, then price; of quotes at the same time the largest bid
    counts, then the largest ask.
    """
    when = F.struct("ms_of_day", "trade_id", "price")
    traded = valid_trades(messages).groupBy(*CONTRACT_DAY).agg(
        F.min_by("price", when).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", when).alias("close"), F.sum("size").alias("volume"), F.count("*").alias("count"))
    whole = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    quoted = deal(quotes.dropna(subset=CONTRACT_DAY), *CONTRACT_DAY, counted=(quotes,)).groupBy(*CONTRACT_DAY).agg(
        F.max(F.when(whole, F.struct("ms_of_day", "bid", "ask"))).alias("last"))
    none = {c: 0 for c in ("open", "high", "low", "close", "volume", "count")}
    return traded.join(quoted, CONTRACT_DAY, "full").fillna(none).select(
        *CONTRACT_DAY, *none, "last.bid", "last.ask")


def option_order_flow(messages: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per root, date and right: trades, volume bought, sold and unsigned, and the premium of buys less
    that of sales.

    A trade above the middle of its contract's latest two-sided quote is a buy, one below it a sale.
    Trades are matched within one contract and day, and the number of tasks follows from the rows, so
    no task holds a whole root.
    """
    mids = two_sided(quotes, require_prices=True).dropna(subset=CONTRACT_DAY).select(
        *CONTRACT_DAY, "ms_of_day", ((F.col("bid") + F.col("ask")) / 2).alias("mid"))
    trades = valid_trades(messages).select(*CONTRACT_DAY, "ms_of_day", "price", F.col("size").cast("long").alias("size"))
    # At one instant the quotes come before the trades, the one with the largest mid last.
    latest = Window.partitionBy(*CONTRACT_DAY).orderBy("ms_of_day", F.col("price").isNotNull(), "mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = deal(trades.unionByName(mids, allowMissingColumns=True), *CONTRACT_DAY, counted=(messages, quotes))
    edge = F.col("price") - F.last("mid", ignorenulls=True).over(latest)
    signed = events.withColumn("edge", edge).where("price is not null").withColumn(
        "side", F.when(F.col("edge") > AT_MID, 1).when(F.col("edge") < -AT_MID, -1).otherwise(0))

    def volume(side: int):
        return F.sum(F.when(F.col("side") == side, F.col("size")).otherwise(0))

    return signed.groupBy("root", "date", "right").agg(
        F.count("*").alias("trades"), volume(1).alias("buy_volume"), volume(-1).alias("sell_volume"),
        volume(0).alias("unsigned_volume"), F.sum(F.col("side") * F.col("price") * F.col("size")).alias("net_premium"))
