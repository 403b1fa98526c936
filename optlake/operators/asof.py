"""The underlying's latest quote at or before each option quote.

Both tables are dealt by symbol, date and a stretch of the day, so a busy symbol's day spreads over
many tasks. What was last quoted before a stretch is carried into it as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.operators.chain import two_sided

STRETCH_MS, DAY_MS = 900_000, 86_400_000
LAST = DAY_MS // STRETCH_MS - 1
_KEYS = ["root", "date", "stretch"]


def _stretch(ms: Column) -> Column:
    return F.greatest(F.least(F.floor(ms / STRETCH_MS), F.lit(LAST)), F.lit(0)).cast("int")


def latest_quotes(stock: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """(root, date, stretch, ms_of_day, quote): one two-sided quote per instant, and for every later
    stretch up to that of the next quote the last one before it.

    Of quotes at one instant the one with the largest mid counts, then the largest bid.
    """
    mid = (F.col("bid") + F.col("ask")) / 2.0
    quotes = (two_sided(stock, require_prices=True)
              .groupBy(F.col(symbol_col).alias("root"), "date", "ms_of_day")
              .agg(F.max(F.struct(mid.alias("mid"), "bid", "ask")).alias("best"))
              .select("root", "date", _stretch(F.col("ms_of_day")).alias("stretch"), "ms_of_day",
                      F.struct("best.bid", "best.ask", F.col("ms_of_day").alias("ms")).alias("quote")))
    last = quotes.groupBy(*_KEYS).agg(F.max_by("quote", "ms_of_day").alias("quote"))
    following = F.lead("stretch", 1, LAST).over(Window.partitionBy("root", "date").orderBy("stretch"))
    carried = (last.withColumn("upto", following).where(F.col("stretch") < F.col("upto"))
               .select("root", "date", F.explode(F.sequence(F.col("stretch") + 1, F.col("upto"))).alias("stretch"),
                       F.col("quote.ms").alias("ms_of_day"), "quote"))
    return quotes.unionByName(carried)


def join_underlying_asof(options: DataFrame, stock: DataFrame, max_age_ms: int | None = None,
                         symbol_col: str = "symbol") -> DataFrame:
    """Every option row with ``bid_right``, ``ask_right`` and ``age_ms`` of the underlying's latest
    two-sided quote of the same date at or before it.

    The three are null where the day has no such quote yet, or only one older than
    ``max_age_ms``. Repeated option rows stay, and repeated or later underlying quotes change
    nothing.
    """
    rows = options.select("root", "date", _stretch(F.col("ms_of_day")).alias("stretch"), "ms_of_day",
                          F.struct("*").alias("row"), F.lit(None).cast("struct<bid:double,ask:double,ms:bigint>").alias("quote"))
    quotes = latest_quotes(stock, symbol_col)
    events = rows.unionByName(quotes.withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    # At one instant the quote comes before the options.
    order = Window.partitionBy(*_KEYS).orderBy("ms_of_day", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("quote", F.last("quote", ignorenulls=True).over(order)).where(F.col("row").isNotNull())
    age = F.col("ms_of_day") - F.col("quote.ms")
    if max_age_ms is not None:
        found = found.withColumn("quote", F.when(age <= max_age_ms, F.col("quote")))
    return found.select("row.*", F.col("quote.bid").alias("bid_right"), F.col("quote.ask").alias("ask_right"),
                        age.alias("age_ms"))
