"""Sampling quotes to one per instrument and time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optlake.operators.spread import deal

QUOTE_VALUES = ["bid", "ask", "bid_size", "ask_size"]


def bucket_end(ms_of_day: Column, interval_ms: int) -> Column:
    """``ceil(ms_of_day / interval) * interval`` in exact integer arithmetic."""
    i = F.lit(int(interval_ms)).cast("bigint")
    q = F.floor(ms_of_day / i).cast("bigint")
    # floor division, then one more bucket unless the time is on the grid
    return F.when(ms_of_day % i == 0, ms_of_day).otherwise((q + 1) * i)


def sample_quotes(quotes: DataFrame, instrument: Sequence[str], interval_ms: int = 3_600_000,
                  values: Sequence[str] = QUOTE_VALUES) -> DataFrame:
    """The latest quote of each instrument, date and bucket, stamped with the bucket end as
    ``ms_of_day``, so no sampled row holds information from after its time.

    Ties on the time go to the largest (bid, ask, bid_size, ask_size), nulls lowest; equal rows
    are one.  Empty buckets give no row; ``interval_ms = 0`` passes the quotes through.  The
    quotes are dealt by bucket over as many tasks as their number asks for, so the sort behind
    the choice, one ``max`` over a struct, takes a bounded share of memory.
    """
    cols = [*instrument, "date"]
    if interval_ms < 0:
        raise ValueError("interval_ms must be zero or positive")
    if interval_ms == 0:
        return quotes.select(*cols, "ms_of_day", *values)
    best = F.max(F.struct(F.col("ms_of_day"), *[F.col(v) for v in values])).alias("__best")
    bucketed = quotes.withColumn("__bucket", bucket_end(F.col("ms_of_day"), interval_ms))
    grouped = deal(bucketed, *cols, "__bucket", counted=(quotes,)).groupBy(*cols, "__bucket").agg(best)
    return grouped.select(*cols, F.col("__bucket").alias("ms_of_day"),
                          *[F.col(f"__best.{v}").alias(v) for v in values])
