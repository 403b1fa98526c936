"""Upkeep of the lake: rebuilding partitions that late files made stale, merging daily partitions of
closed months, and bringing in the end-of-day history of a whole index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.functions.dates import day_of, is_trading_day, month_of, to_date, year_of
from optlake.operators.universe import INDEX_TABLES, index_constituents
from optlake.plans.ingest import (PART_KEYS, join_partitions, lake_rows, placeable, stored_partition_rows,
                                  write_partitions_from_landing)
from optlake.sources import lake as L

MONTH_KEYS = PART_KEYS[:-1]
FILE_BYTES = 128 << 20
# Months whose keys are sent to every task, about 10 MB of them; more are joined as Spark chooses.
SENT_MONTHS = 100_000


def stale_partitions(landing_files: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Lake partitions for which a file landed after they were written: the partition keys,
    ``granularity``, ``late_files`` and ``newest_landed``."""
    written = (lake_files.where(F.col("dataset").isin(*S.MARKET_DATASETS))
               .groupBy(*PART_KEYS).agg(F.max("modified").alias("written")))
    landed = landing_files.select(
        "dataset", "ivl", F.col("symbol").alias("root"), year_of("trade_date").alias("year"),
        month_of("trade_date").alias("month"), day_of("trade_date").alias("file_day"), "modified")
    late = written.join(landed, ["dataset", "ivl", "root", "year", "month"]).where(
        (F.col("day").isNull() | (F.col("day") == F.col("file_day"))) & (F.col("modified") > F.col("written")))
    return (late.groupBy(*PART_KEYS).agg(F.count("*").alias("late_files"), F.max("modified").alias("newest_landed"))
            .withColumn("granularity", F.when(F.col("day").isNull(), "monthly").otherwise("daily")))


def refresh_stale_partitions(spark: SparkSession, landing_files: DataFrame, lake_files: DataFrame,
                             landed: dict[str, DataFrame], lake_root: str) -> DataFrame:
    """Replaces each stale partition by all its landed rows and reports ``rows_written``; stale
    partitions without a landed row, and all others, stay as they are."""
    stale = stale_partitions(landing_files, lake_files).checkpoint()
    written = write_partitions_from_landing(spark, stale.select(*PART_KEYS, "granularity"), landed, lake_root)
    return join_partitions(stale, written, "inner").select(*PART_KEYS, "late_files", "newest_landed", "rows_written")


def replaced_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """Paths of daily files whose rows :func:`compact_months` has merged into a monthly partition."""
    return L.read_partitioned(spark, f"{lake_root.rstrip('/')}/_replaced_files", [("path", "string")]).distinct()


def _file_number(files: str) -> Column:
    """The file of its month that a row belongs to: each holds a stretch of the month's days."""
    place = (day_of("trade_date") - 1 + F.coalesce(F.col("ms_of_day"), F.lit(0)) / 86_400_000) / 31
    return F.greatest(F.lit(0), F.least(F.floor(place * F.col(files)), F.col(files) - 1))


def _in_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of ``months``, with the columns of their month. Most landed rows belong to none of them
    and needn't be shuffled to find that out, as long as the months are few."""
    sent = F.broadcast(months) if months.count() <= SENT_MONTHS else months
    return rows.join(sent, S.partition_cols("monthly"))


def compact_months(spark: SparkSession, lake_files: DataFrame, landed: dict[str, DataFrame], lake_root: str,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes each month that the listing holds as daily partitions as one monthly partition of all its
    landed rows, in files of about ``file_bytes``.

    One row per month written: ``days_held`` by daily partitions, ``days_added`` from landed rows, and
    ``rows_written``. Months without landed rows stay as they are. The size of a month is estimated from
    its daily files. The library deletes no files that it didn't write in the same run: those that a
    month replaces are listed by :func:`replaced_files`, don't count in a later run, and can be removed.
    """
    daily = lake_files.where(F.col("day").isNotNull() & F.col("dataset").isin(*S.MARKET_DATASETS))
    months = (daily.join(replaced_files(spark, lake_root), "path", "left_anti").groupBy(*MONTH_KEYS)
              .agg(F.collect_set("day").alias("held"), F.sum("length").alias("bytes")).checkpoint())
    first = F.col("year") * 10000 + F.col("month") * 100
    spans = {r.dataset: (r.first, r.last) for r in months.groupBy("dataset").agg(
        F.min(first).alias("first"), F.max(first + 31).alias("last")).collect()}
    rows = {d: L.with_partitions(placeable(lake_rows(landed[d], d)).where(F.col("trade_date").between(*span)), "monthly")
            for d, span in spans.items()}
    empty = months.limit(0).select(*MONTH_KEYS, F.lit(0).cast("long").alias("rows_written"), F.col("held").alias("landed"))
    found = reduce(DataFrame.unionByName, (
        r.groupBy(*MONTH_KEYS[1:]).agg(F.count("*").alias("rows_written"), F.collect_set(day_of("trade_date")).alias("landed"))
        .withColumn("dataset", F.lit(d)) for d, r in rows.items()), empty)
    days_held = F.size("held").cast("long")
    days_added = F.size(F.array_except("landed", "held")).cast("long")
    size = F.col("bytes") / days_held * (days_held + days_added)
    done = months.join(found, MONTH_KEYS).select(
        *MONTH_KEYS, days_held.alias("days_held"), days_added.alias("days_added"), "rows_written",
        F.greatest(F.lit(1), F.ceil(size / file_bytes)).alias("files")).checkpoint()
    for dataset, landed_rows in rows.items():
        parts = S.partition_cols("monthly")
        chosen = _in_months(landed_rows, done.where(F.col("dataset") == dataset).select(*parts, "files"))
        L.write_partitions(chosen.withColumn("file", _file_number("files")).select(*landed_rows.columns, "file"),
                           L.table_path(lake_root, dataset), parts, L.SORT_COLS[dataset], 0, "file")
    daily.join(done, MONTH_KEYS, "left_semi").select("path").write.mode("append").parquet(
        f"{lake_root.rstrip('/')}/_replaced_files")
    return done.drop("files")


def backfill_index_eod(spark: SparkSession, pages: DataFrame, index_name: str, start_date: int, end_date: int,
                       landed: dict[str, DataFrame], lake_files: DataFrame, lake_root: str) -> DataFrame:
    """Loads the option reports and underlying bars of every index member for the months with a
    trading day in the range, where neither the listing nor the lake has the month.

    One row per member and dataset: months kept, loaded and without landed rows, and the rows
    written.  An unknown index or a reversed range raises.
    """
    if index_name not in INDEX_TABLES:
        raise ValueError(f"index not supported: {index_name}")
    if start_date > end_date:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    members = index_constituents(pages.where(F.col("index_name") == index_name)).where("symbol is not null")
    days = F.filter(F.sequence(to_date(F.lit(start_date)), to_date(F.lit(end_date))), is_trading_day)
    months = F.array_distinct(F.transform(days, lambda d: F.trunc(d, "month")))
    wanted = (members.select("symbol").distinct().select("symbol", F.explode(months).alias("m"))
              .select(F.explode(F.array(*map(F.lit, S.EOD_DATASETS))).alias("dataset"), F.lit("1d").alias("ivl"),
                      F.col("symbol").alias("root"), F.year("m").alias("year"), F.month("m").alias("month"),
                      F.lit(None).cast("int").alias("day"), F.lit("monthly").alias("granularity")).checkpoint())
    held = lake_files.select(*PART_KEYS).unionByName(stored_partition_rows(spark, lake_root, wanted).select(*PART_KEYS))
    todo = join_partitions(wanted, held.distinct(), "left_anti").checkpoint()
    written = write_partitions_from_landing(spark, todo, landed, lake_root)
    outcome = join_partitions(todo.withColumn("todo", F.lit(True)), written, "left")
    return join_partitions(wanted, outcome.drop("granularity"), "left").groupBy(F.col("root").alias("symbol"), "dataset").agg(
        F.count_if(F.col("todo").isNull()).alias("months_kept"),
        F.count("rows_written").alias("months_loaded"),
        F.count_if(F.col("todo") & F.col("rows_written").isNull()).alias("months_empty"),
        F.coalesce(F.sum("rows_written"), F.lit(0).cast("long")).alias("rows_written"))
