"""Data-quality reports over landed quotes and landing listings.

All are grouped aggregates with partial (map-side) aggregation, so a hot root shrinks to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optlake.functions.dates import to_date
from optlake.operators.calendar import closed_dates, is_trading_day


def late_rows_report(quotes: DataFrame) -> DataFrame:
    """Per (root, trade_date) holding rows whose quote date differs from the file's day: how
    many (repeats counted), the earliest such date, and all rows of that root and file day."""
    late = F.col("date") != F.col("trade_date")
    return (quotes.groupBy("root", "trade_date")
            .agg(F.count_if(late).alias("late_rows"),
                 F.min(F.when(late, F.col("date"))).alias("earliest_date"),
                 F.count("*").alias("total_rows"))
            .where(F.col("late_rows") > 0))


def crossed_quote_report(quotes: DataFrame) -> DataFrame:
    """Per (root, date): all rows, crossed quotes (bid above ask), zero bids, one-sided quotes
    (a size that is 0 or null) and quotes missing a price."""
    bid, ask = F.col("bid"), F.col("ask")
    one_sided = (F.coalesce(F.col("bid_size"), F.lit(0)) == 0) | (F.coalesce(F.col("ask_size"), F.lit(0)) == 0)
    return (quotes.groupBy("root", "date")
            .agg(F.count("*").alias("rows"),
                 F.count_if(bid.isNotNull() & ask.isNotNull() & (bid > ask)).alias("crossed"),
                 F.count_if(bid == 0).alias("zero_bid"),
                 F.count_if(one_sided).alias("one_sided"),
                 F.count_if(bid.isNull() | ask.isNull()).alias("null_price")))


def underlying_match_rate(options: DataFrame, stock: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Per (root, date): two-sided option rows, how many found a two-sided underlying quote at
    the same instant, and the rate.

    Option rows are first counted per instant, so the join moves one row per instant instead of
    one per contract quote.
    """
    two_sided = (F.col("bid_size") > 0) & (F.col("ask_size") > 0)
    per_instant = (options.where(F.col("expiration").isNotNull() & two_sided)
                   .groupBy("root", "date", "ms_of_day").agg(F.count("*").alias("n")))
    instants = (stock.where(two_sided)
                .select(F.col(symbol_col).alias("root"), "date", "ms_of_day").distinct()
                .withColumn("__hit", F.lit(True)))
    joined = per_instant.join(instants, ["root", "date", "ms_of_day"], "left")
    return (joined.groupBy("root", "date")
            .agg(F.sum("n").alias("option_rows"),
                 F.coalesce(F.sum(F.when(F.col("__hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_rows"))
            .withColumn("match_rate", F.col("matched_rows") / F.col("option_rows")))


def landing_duplicate_files(landing_files: DataFrame) -> DataFrame:
    """Landing days holding two or more files, with the newest file (latest ``modified``, ties
    to the larger path), so a refresh reads the right one."""
    newest = F.max_by(F.struct("path", "modified"), F.struct("modified", "path"))
    return (landing_files.groupBy("dataset", "ivl", "symbol", "trade_date")
            .agg(F.count("*").alias("files"), newest.alias("__n"))
            .where(F.col("files") >= 2)
            .select("dataset", "ivl", "symbol", "trade_date", "files",
                    F.col("__n.path").alias("newest_path"), F.col("__n.modified").alias("newest_modified")))


def stock_eod_gaps(stock_eod: DataFrame, option_eod: DataFrame, closures: DataFrame) -> DataFrame:
    """Trading days without an underlying daily bar, per symbol, between its first and last day in
    either table, with the day's option reports that lack their underlying (``option_rows``) and
    whether the closures table lists the day (``closed_elsewhere``)."""
    bars = stock_eod.select("symbol", F.col("date").alias("trade_date"), F.lit(1).alias("bars"), F.lit(0).alias("options"))
    reports = option_eod.select(F.col("root").alias("symbol"), F.col("date").alias("trade_date"),
                                F.lit(0).alias("bars"), F.lit(1).alias("options"))
    days = (bars.unionByName(reports).where("symbol is not null and trade_date is not null")
            .groupBy("symbol", "trade_date").agg(F.sum("bars").alias("bars"), F.sum("options").alias("option_rows")))
    span = days.groupBy("symbol").agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))
    calendar = (span.select("symbol", F.explode(F.sequence(to_date("lo"), to_date("hi"))).alias("d"))
                .where(is_trading_day("d"))
                .select("symbol", F.date_format("d", "yyyyMMdd").cast("int").alias("trade_date")))
    closed = closed_dates(closures).withColumn("closed", F.lit(True))
    return (calendar.join(days, ["symbol", "trade_date"], "left").where(F.coalesce("bars", F.lit(0)) == 0)
            .join(closed, "trade_date", "left")
            .select("symbol", "trade_date", F.coalesce("option_rows", F.lit(0)).cast("bigint").alias("option_rows"),
                    F.coalesce("closed", F.lit(False)).alias("closed_elsewhere")))


def quote_outages(option_quotes: DataFrame, stock_quotes: DataFrame, min_gap_ms: int = 3_600_000,
                  open_ms: int = 34_200_000, close_ms: int = 57_600_000) -> DataFrame:
    """Stretches of a session longer than ``min_gap_ms`` in which a symbol's option or underlying
    quotes stopped: (dataset, symbol, date, start_ms, end_ms, other_times).

    Both feeds are checked on every day that either has a row; one without quotes in the session gives
    the whole session. ``other_times`` counts the distinct times at which the other feed went on.
    Repeated quotes at one time collapse before the shuffle, and a group is one symbol's day.
    """
    day = ["symbol", "date"]
    quoted = lambda rows, symbol, option: rows.select(
        F.col(symbol).alias("symbol"), "date", "ms_of_day", F.lit(option).alias("option"), F.lit(not option).alias("stock"))
    in_session = F.col("ms_of_day").between(open_ms, close_ms)
    # Quotes outside the session only show that the day has rows.
    times = (quoted(option_quotes, "root", True).unionByName(quoted(stock_quotes, "symbol", False))
             .select(*day, F.when(in_session, F.col("ms_of_day")).otherwise(open_ms).alias("ms"),
                     *((F.col(feed) & in_session).alias(feed) for feed in ("option", "stock")))
             .groupBy(*day, "ms").agg(F.max("option").alias("option"), F.max("stock").alias("stock")))
    edges = times.select(*day).distinct().select(
        *day, F.explode(F.array(F.lit(open_ms), F.lit(close_ms)).cast("array<long>")).alias("ms"),
        F.lit(False).alias("option"), F.lit(False).alias("stock"))
    whole = times.unionByName(edges).groupBy(*day, "ms").agg(F.max("option").alias("option"), F.max("stock").alias("stock"))
    so_far = Window.partitionBy(*day).orderBy("ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = whole.withColumns({f"{feed}s": F.count_if(feed).over(so_far) for feed in ("option", "stock")})
    feed = lambda name, own, other: F.struct(
        F.lit(name).alias("dataset"), F.col(own).alias("here"), F.col(other).cast("int").alias("other"), F.col(f"{other}s").alias("others"))
    rows = counted.select(*day, "ms", F.explode(F.array(
        feed("option_quote", "option", "stock"), feed("stock_quote", "stock", "option"))).alias("feed")).select(*day, "ms", "feed.*")
    following = Window.partitionBy(*day, "dataset").orderBy("ms")
    gaps = rows.where(F.col("here") | F.col("ms").isin(open_ms, close_ms)).withColumn(
        "next", F.lead(F.struct("ms", (F.col("others") - F.col("other")).alias("before"))).over(following))
    return gaps.where(F.col("next.ms") - F.col("ms") > min_gap_ms).select(
        "dataset", *day, F.col("ms").alias("start_ms"), F.col("next.ms").alias("end_ms"),
        (F.col("next.before") - F.col("others")).alias("other_times"))
