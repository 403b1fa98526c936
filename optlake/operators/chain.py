"""Option chain operators: shaping underlying rows, stacking and splitting chains, two-sided
quotes with mid and spread, days to expiry, and the underlying join.

A chain table holds option rows and underlying rows together; underlying rows have
``expiration = 0`` and null ``strike`` and ``right``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.dates import days_between

CONTRACT_COLS = ["root", "expiration", "strike", "right"]


def as_underlying_rows(stock: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Underlying quotes as chain rows: ``root`` from the symbol, ``expiration = 0``, null strike
    and right, then the remaining columns unchanged.  Duplicates are kept."""
    rest = [c for c in stock.columns if c not in (symbol_col, "root", "expiration", "strike", "right")]
    return stock.select(
        F.col(symbol_col).alias("root"),
        F.lit(0).cast("int").alias("expiration"),
        F.lit(None).cast("bigint").alias("strike"),
        F.lit(None).cast("string").alias("right"),
        *rest,
    )


def build_chain(options: DataFrame, underlying_rows: DataFrame) -> DataFrame:
    """Stack option rows and underlying chain rows by column name, keeping duplicates."""
    return options.unionByName(underlying_rows.select(*options.columns))


def split_chain(chain: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(underlying rows, option rows) of a chain.  A null expiration is in neither part."""
    return chain.where(F.col("expiration") == 0), chain.where(F.col("expiration") != 0)


def label_chain_parts(chain: DataFrame) -> DataFrame:
    """Each chain row with ``part`` 'underlying' or 'option'; null expirations are dropped."""
    return (chain.where(F.col("expiration").isNotNull())
            .withColumn("part", F.when(F.col("expiration") == 0, "underlying").otherwise("option")))


def two_sided(df: DataFrame, require_prices: bool = False) -> DataFrame:
    """Rows quoted on both sides: ``bid_size > 0`` and ``ask_size > 0`` (null sizes drop the row);
    with ``require_prices`` also non-null bid and ask."""
    cond = (F.col("bid_size") > 0) & (F.col("ask_size") > 0)
    if require_prices:
        cond = cond & F.col("bid").isNotNull() & F.col("ask").isNotNull()
    return df.where(cond)


def mid_and_spread(df: DataFrame) -> DataFrame:
    """Two-sided rows with ``mid = (bid + ask) / 2`` and ``spread = |bid - ask|``.

    Crossed quotes and zero prices stay; either column is null when bid or ask is null.
    """
    return two_sided(df).withColumns({
        "mid": (F.col("bid") + F.col("ask")) / 2.0,
        "spread": F.abs(F.col("bid") - F.col("ask")),
    })


def days_to_expiry(df: DataFrame, date_col: str = "date", expiration_col: str = "expiration") -> DataFrame:
    """Adds ``days_between``: signed calendar days from the quote date to expiration, 0 on expiry
    day, negative after it; null when either is not a YYYYMMDD date (underlying rows included)."""
    return df.withColumn("days_between", days_between(F.col(date_col), F.col(expiration_col)))


def join_underlying(options: DataFrame, underlying: DataFrame, right_cols: Sequence[str],
                    on: Sequence[str] = ("date", "ms_of_day"), symbol_col: str = "root",
                    suffix: str = "_right") -> DataFrame:
    """Inner equi-join of option rows to underlying rows of the same root and instant.

    ``on`` is the time key: ``("date", "ms_of_day")`` for quotes, ``("date",)`` for end-of-day
    reports, whose two legs carry unrelated report times.  Options without an underlying row are
    dropped and repeated underlying rows repeat the option.  The underlying's ``right_cols`` are
    attached with ``suffix``.  Both sides are hash-partitioned on the full key, which includes
    the time of day for quotes, so one busy root spreads over many tasks; adaptive execution
    broadcasts the underlying side when its measured size is small and splits skewed keys.
    """
    keys = ["root", *on]
    right = underlying.select(
        F.col(symbol_col).alias("__u_root"),
        *[F.col(k).alias(f"__u_{k}") for k in on],
        *[F.col(c).alias(f"{c}{suffix}") for c in right_cols],
    )
    cond = [options[k] == right[f"__u_{k}" if k != "root" else "__u_root"] for k in keys]
    joined = options.join(right, cond, "inner")
    return joined.drop("__u_root", *[f"__u_{k}" for k in on])


def underlying_dates(stock: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Distinct (root, date) with an underlying row, ascending; null dates are left out."""
    return (stock.where(F.col("date").isNotNull())
            .select(F.col(symbol_col).alias("root"), "date").distinct()
            .orderBy("root", "date"))
