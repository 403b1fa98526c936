"""Trading calendar: the standard eight-holiday rule as a column predicate, calendars of date
ranges, and filtering or flagging dated rows.

The rule is an expression on the date itself, so filtering a table by trading day needs no join
and no shuffle.  Extra closures (Good Friday, Juneteenth, days of mourning) come from a closures
table, one row per closed date, which is at most a few hundred rows and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.functions.dates import is_trading_day, to_date, to_yyyymmdd

_EPOCH = dt.date(1970, 1, 1)


def _epoch_day(yyyymmdd: int) -> int:
    d = dt.datetime.strptime(str(yyyymmdd), "%Y%m%d").date()
    return (d - _EPOCH).days


def _shape(days: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return days.select(to_yyyymmdd(d).alias("trade_date"), F.year(d).alias("year"), F.month(d).alias("month"))


def closed_dates(closures: DataFrame, date_col: str = "closure_date") -> DataFrame:
    """Distinct closure dates as ``trade_date``."""
    return closures.select(F.col(date_col).cast("int").alias("trade_date")).distinct()


def trading_calendar(spark: SparkSession, start_date: int, end_date: int,
                     closures: DataFrame | None = None) -> DataFrame:
    """Trading days from ``start_date`` to ``end_date`` (YYYYMMDD, inclusive), ascending, as
    ``trade_date``, ``year`` and ``month``; minus ``closures`` when given."""
    if start_date > end_date:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    days = spark.range(_epoch_day(start_date), _epoch_day(end_date) + 1, numPartitions=1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    cal = _shape(days.where(is_trading_day("d")), "d")
    if closures is not None:
        cal = cal.join(F.broadcast(closed_dates(closures)), "trade_date", "left_anti")
    return cal.orderBy("trade_date")


def trading_calendar_between(bounds: DataFrame, start_col: str, end_col: str,
                             closures: DataFrame | None = None) -> DataFrame:
    """Trading days between two YYYYMMDD columns of a one-row DataFrame, computed by Spark
    without bringing the bounds to the driver."""
    days = bounds.select(F.explode(F.sequence(to_date(start_col), to_date(end_col))).alias("d"))
    cal = _shape(days.where(is_trading_day("d")), "d")
    if closures is not None:
        cal = cal.join(F.broadcast(closed_dates(closures)), "trade_date", "left_anti")
    return cal.orderBy("trade_date")


def filter_trading_days(df: DataFrame, date_col: str = "date", mode: str = "keep",
                        closures: DataFrame | None = None) -> DataFrame:
    """``keep``: the rows on trading days, duplicates kept; ``flag``: every row.  Both add
    ``is_trading_day``; null or invalid dates are not trading days."""
    if mode not in ("keep", "flag"):
        raise ValueError(f"mode must be 'keep' or 'flag', not {mode!r}")
    flagged = df.withColumn("is_trading_day", F.coalesce(is_trading_day(to_date(date_col)), F.lit(False)))
    if closures is not None:
        closed = closed_dates(closures).select(F.col("trade_date").alias("__closed"), F.lit(True).alias("__is_closed"))
        flagged = (flagged.join(F.broadcast(closed), F.col(date_col) == F.col("__closed"), "left")
                   .withColumn("is_trading_day", F.col("is_trading_day") & F.col("__is_closed").isNull())
                   .drop("__closed", "__is_closed"))
    return flagged.where(F.col("is_trading_day")) if mode == "keep" else flagged
