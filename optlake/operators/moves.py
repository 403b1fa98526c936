"""Moves around earnings: what option prices implied beforehand, and what the underlying did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.dates import to_yyyymmdd
from optlake.operators.chain import two_sided


def _bars_around(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Events with the last bar before and the first after them, each a (date, close).

    A symbol's bars, one a trading day, travel as one array, so each event meets one row.
    """
    daily = (bars.where("close > 0 and date is not null").groupBy("symbol", "date").agg(F.max("close").alias("close"))
             .groupBy("symbol").agg(F.collect_list(F.struct("date", "close")).alias("bars")))
    day = to_yyyymmdd("earnings_date")
    known_at = lambda time: F.coalesce(F.col("time") == time, F.lit(False))
    before = F.filter("bars", lambda b: (b["date"] < day) | ((b["date"] == day) & known_at("time-after-hours")))
    after = F.filter("bars", lambda b: (b["date"] > day) | ((b["date"] == day) & known_at("time-pre-market")))
    return (events.join(daily, "symbol").withColumns({"before": F.array_max(before), "after": F.array_min(after)})
            .where("before is not null and after is not null").drop("bars"))


def earnings_moves(earnings: DataFrame, stock_eod: DataFrame, option_eod: DataFrame) -> DataFrame:
    """Per distinct announcement with a bar on either side: the underlying's move between the two
    closes, and the move implied by the straddle nearest the money.

    The straddle is a call and a put of the same strike, both quoted on the day before, of the
    first expiry that covers the announcement.  Without one, its three columns are null.  Where a
    day repeats a bar or a contract, the largest close or mid counts.
    """
    events = _bars_around(earnings.select("symbol", F.to_date("date").alias("earnings_date"), "time").distinct(), stock_eod)
    quoted = two_sided(option_eod, require_prices=True).where("strike is not null").join(
        events.select(F.col("symbol").alias("root"), F.col("before.date").alias("date")).distinct(), ["root", "date"], "left_semi")
    mid = (F.col("bid") + F.col("ask")) / 2
    straddles = (quoted.groupBy("root", "date", "expiration", "strike")
                 .agg(F.max(F.when(F.col("right") == "C", mid)).alias("call"), F.max(F.when(F.col("right") == "P", mid)).alias("put"))
                 .where("call is not null and put is not null"))
    close = F.col("before.close")
    covers = ((F.col("symbol") == F.col("root")) & (F.col("before.date") == F.col("date"))
              & (F.col("expiration") >= F.col("after.date")))
    nearest = F.struct("expiration", F.abs(F.col("strike") / 1000 - close), "strike")
    chosen = F.when(F.col("strike").isNotNull(), F.struct("expiration", "strike", (F.col("call") + F.col("put")).alias("price")))
    return (events.join(straddles, covers, "left").groupBy("symbol", "earnings_date", "time", "before", "after")
            .agg(F.min_by(chosen, nearest).alias("s"))
            .select("symbol", "earnings_date", "time", F.col("before.date").alias("before_date"),
                    F.col("after.date").alias("after_date"), "s.expiration", "s.strike",
                    (F.col("s.price") / close).alias("implied_move"),
                    F.abs(F.col("after.close") / close - 1).alias("realized_move")))
