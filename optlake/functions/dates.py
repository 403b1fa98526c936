"""Date, calendar and interval-label expressions over ``INT`` YYYYMMDD columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval units, largest first: (milliseconds, label suffix).
INTERVAL_UNITS = [(86_400_000, "d"), (3_600_000, "h"), (60_000, "m"), (1_000, "s")]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(yyyymmdd: Column | str) -> Column:
    """``INT`` YYYYMMDD to ``DATE``; null for null, 0 or anything that is not a calendar date."""
    c = col(yyyymmdd)
    return F.when(c.between(10000101, 99991231),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def to_yyyymmdd(d: Column | str) -> Column:
    """``DATE`` to ``INT`` YYYYMMDD."""
    c = col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_of(yyyymmdd: Column | str) -> Column:
    return _div(col(yyyymmdd), 10000)


def _div(c: Column, n: int) -> Column:
    """Integer division of a non-negative integer column."""
    return F.floor(c / F.lit(n)).cast("int")


def month_of(yyyymmdd: Column | str) -> Column:
    return (_div(col(yyyymmdd), 100) % 100).cast("int")


def day_of(yyyymmdd: Column | str) -> Column:
    return (col(yyyymmdd) % 100).cast("int")


def days_between(start_yyyymmdd: Column | str, end_yyyymmdd: Column | str) -> Column:
    """Signed calendar days from start to end, both YYYYMMDD; null if either is not a date."""
    return F.datediff(to_date(end_yyyymmdd), to_date(start_yyyymmdd)).cast("bigint")


def is_trading_day(d: Column | str) -> Column:
    """True on a weekday that is none of the eight standard exchange holidays.

    New Year (Jan 1, never moved); Martin Luther King Jr. Day (third Monday of January);
    Presidents Day (third Monday of February); Memorial Day (last Monday of May); Independence
    Day (Jul 4, on Friday Jul 3 when Jul 4 is a Saturday, Monday Jul 5 when a Sunday); Labor Day
    (first Monday of September); Thanksgiving (fourth Thursday of November); Christmas (Dec 25,
    moved like Jul 4).  Good Friday, Juneteenth and observed New Year are open; pass a closures
    table to the calendar functions for those.  Null dates give null.
    """
    c = col(d)
    dow = F.dayofweek(c)  # 1 = Sunday ... 7 = Saturday
    m, dom = F.month(c), F.dayofmonth(c)
    monday, thursday, friday = dow == 2, dow == 5, dow == 6
    holiday = (
        ((m == 1) & (dom == 1))
        | (monday & (m == 1) & dom.between(15, 21))
        | (monday & (m == 2) & dom.between(15, 21))
        | (monday & (m == 5) & dom.between(25, 31))
        | ((m == 7) & ((dom == 4) | (friday & (dom == 3)) | (monday & (dom == 5))))
        | (monday & (m == 9) & dom.between(1, 7))
        | (thursday & (m == 11) & dom.between(22, 28))
        | ((m == 12) & ((dom == 25) | (friday & (dom == 24)) | (monday & (dom == 26))))
    )
    return dow.between(2, 6) & ~holiday


def interval_unit(interval_ms: Column | str) -> Column:
    """The largest unit of s, m, h, d not above the interval (seconds below one second)."""
    c = col(interval_ms)
    return (F.when(c >= 86_400_000, F.lit(86_400_000).cast("bigint"))
            .when(c >= 3_600_000, F.lit(3_600_000).cast("bigint"))
            .when(c >= 60_000, F.lit(60_000).cast("bigint"))
            .otherwise(F.lit(1_000).cast("bigint")))


def interval_label(interval_ms: Column | str) -> Column:
    """Lake label of an interval: ``tick`` for 0, else the count of its largest whole unit.

    90,000 ms is ``1m``: the label floors, and :func:`interval_exact` says whether it is exact.
    """
    c = col(interval_ms).cast("bigint")
    unit = interval_unit(c)
    suffix = (F.when(unit == 86_400_000, "d").when(unit == 3_600_000, "h")
              .when(unit == 60_000, "m").otherwise("s"))
    return F.when(c == 0, F.lit("tick")).when(
        c.isNotNull(), F.concat(F.floor(c / unit).cast("bigint").cast("string"), suffix))


def interval_exact(interval_ms: Column | str) -> Column:
    """True when the label states the interval exactly; false for null or negative intervals."""
    c = col(interval_ms).cast("bigint")
    return F.coalesce((c == 0) | ((c > 0) & (c % interval_unit(c) == 0) & (c >= 1_000)), F.lit(False))
