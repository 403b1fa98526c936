"""The lake table of option trades: one partition per root and month, holding only the newest file of
every delivered day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.functions.dates import month_of, year_of
from optlake.sources import lake as L
from optlake.sources.landed import bind_by_name

PARTS = ["root", "year", "month"]


def newest_file_rows(rows: DataFrame, source: Sequence[str] = ("file",)) -> DataFrame:
    """The rows of each root's and file day's newest file, unchanged.

    A file's time is its latest ``modified``; of equally new files the last by name in byte order
    counts. ``source`` names the columns that tell files apart, in the order that breaks ties.
    """
    day = ["root", "trade_date"]
    files = rows.groupBy(*day, *source).agg(F.max("modified").alias("written"))
    newest = files.groupBy(*day).agg(F.max(F.struct("written", *source)).alias("newest")).select(
        *day, *(f"newest.{c}" for c in source))
    return rows.join(newest, [*day, *source], "left_semi").select(*rows.columns)


def read_trades(spark: SparkSession, lake_root: str) -> DataFrame:
    """The stored trades with their landed columns and the partition's year and month."""
    return L.read_partitioned(spark, f"{lake_root.rstrip('/')}/option_trade",
                              [*S.OPTION_TRADE, ("year", "int"), ("month", "int")])


def land_trades(landed: DataFrame, lake_root: str) -> None:
    """Writes landed trades to the lake. A day that it already holds is replaced if the landed file is
    as new or newer; other days of the month stay, and other months aren't touched."""
    spark = landed.sparkSession
    fresh = bind_by_name(landed, S.OPTION_TRADE).withColumns(
        {"year": year_of("trade_date"), "month": month_of("trade_date")})
    touched = fresh.select(*PARTS).distinct()
    held = read_trades(spark, lake_root).join(touched, PARTS, "left_semi").select(*fresh.columns)
    both = held.withColumn("fresh", F.lit(0)).unionByName(fresh.withColumn("fresh", F.lit(1)))
    # Of a file that is both held and landed again, the landed rows count.
    rows = newest_file_rows(both, ("file", "fresh")).drop("fresh")
    L.write_partitions(rows, f"{lake_root.rstrip('/')}/option_trade", PARTS, ["trade_date", "ms_of_day", "trade_id"])
