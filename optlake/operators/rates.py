"""Monthly Treasury bill rates: parsing paged interest-rate replies and attaching a month's
rate to dated rows as a decimal risk-free rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.functions.dates import month_of, year_of

# The security description that marks the Treasury bill average rate.
BILL_DESC = "Treasury Bills"

RATE_PAGE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("record_date", T.StringType()),
        T.StructField("security_type_desc", T.StringType()),
        T.StructField("security_desc", T.StringType()),
        T.StructField("avg_interest_rate_amt", T.StringType()),
        T.StructField("record_calendar_year", T.StringType()),
        T.StructField("record_calendar_month", T.StringType()),
    ]))),
])

# Plain decimal text as Python's float() reads it (no trailing unit letters such as "1d").
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def bill_rate_records(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Distinct Treasury bill records of all pages: year and month as text, rate in percent.

    Neighbouring pages repeat a record; identical records count once.
    """
    rec = (pages.select(F.explode(F.from_json(F.col(body_col), RATE_PAGE_SCHEMA)["data"]).alias("r"))
           .where(F.col("r.security_desc") == BILL_DESC))
    amt = F.col("r.avg_interest_rate_amt")
    return rec.select(
        F.col("r.record_calendar_year").alias("year"),
        F.col("r.record_calendar_month").alias("month"),
        F.when(amt.rlike(DECIMAL_TEXT), F.trim(amt).cast("double")).alias("rate"),
        F.col("r.record_date").alias("record_date"),
    ).distinct()


def tbill_rates_text(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per month with a bill record: ``year`` and ``month`` text as given, ``rate`` in
    percent.  Should a month carry two different bill records, the latest record date wins."""
    rec = bill_rate_records(pages, body_col)
    return (rec.groupBy("year", "month")
            .agg(F.max_by("rate", F.struct("record_date", "rate")).alias("rate")))


def normalize_tbill_rates(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per month with a bill record: integer ``year`` and ``month``, ``rate`` in percent."""
    rec = bill_rate_records(pages, body_col).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "rate", "record_date")
    return (rec.where(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month")
            .agg(F.max_by("rate", F.struct("record_date", "rate")).alias("rate")))


def join_risk_free_rate(df: DataFrame, rates: DataFrame, date_col: str = "date",
                        lag_months: int = 0, out_col: str = "risk_free_rate") -> DataFrame:
    """Attach the bill rate of the month ``lag_months`` before each row's month, as a decimal.

    A month's average is known only once it ends, so backtests use ``lag_months=1``.  Months
    without a rate give null; every input row is output once.  The rate table has one row per
    calendar month (about 300 for 25 years), a size bound that makes broadcasting it safe.
    """
    if lag_months < 0:
        raise ValueError("lag_months must be zero or positive")
    month_key = (F.col("year") * 12 + F.col("month") - 1 + F.lit(lag_months)).alias("__rate_month")
    r = rates.select(month_key, (F.col("rate") / 100.0).alias(out_col))
    d = F.col(date_col)
    row_month = year_of(d) * 12 + month_of(d) - 1
    keyed = df.withColumn("__rate_month", row_month)
    return keyed.join(F.broadcast(r), "__rate_month", "left").drop("__rate_month")
