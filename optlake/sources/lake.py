"""The partitioned Parquet lake.

One table root per dataset and granularity, ``{lake}/{dataset}/{granularity}``, partitioned
by ``ivl, root, year, month`` and, for daily granularity, ``day``.  A write replaces the
partitions it has rows for and leaves every other partition as it was (dynamic partition
overwrite), so reruns are idempotent and a refresh touches only its partitions.  Reads always
use the declared schema, so partition values such as root ``0788`` stay text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.functions.dates import day_of, month_of, year_of

# Rows per output file: bounds file size when one symbol and month holds a large share of the
# data, so a hot partition is written by several tasks into several files.
MAX_RECORDS_PER_FILE = 2_000_000
# Files that one task writes. A file takes time however few rows it holds, so many small partitions
# are dealt by their number, not by their size.
FILES_PER_TASK = 50


def table_path(lake_root: str, dataset: str, granularity: str = "monthly") -> str:
    S.partition_cols(granularity)
    return f"{lake_root.rstrip('/')}/{dataset}/{granularity}"


def with_partitions(df: DataFrame, granularity: str, date_col: str = "trade_date") -> DataFrame:
    """Adds ``year``, ``month`` (and ``day``) of a YYYYMMDD column."""
    d = F.col(date_col)
    out = df.withColumns({"year": year_of(d), "month": month_of(d)})
    if granularity == "daily":
        out = out.withColumn("day", day_of(d))
    return out


def in_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """The rows that lie in one of ``partitions``, given by their key columns.

    The keys are sent to every task: one short row for each partition, where a shuffle would move
    every landed row, most of which belong to none of them.
    """
    return rows.join(F.broadcast(partitions), partitions.columns, "left_semi")


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                     sort_cols: Sequence[str] = (), max_records_per_file: int = MAX_RECORDS_PER_FILE,
                     file_col: str | None = None) -> None:
    """Write ``df`` under ``path``, replacing exactly the partitions it has rows for.

    Rows are dealt by the partition columns (see :func:`deal_partitions`), then sorted within each
    task so files carry tight min/max statistics for later date filters.  With ``file_col``, which
    isn't stored, rows of a partition are dealt by its value instead, one file each.
    """
    parts = list(partition_cols)
    out = (df.repartition(*parts, file_col).drop(file_col) if file_col
           else deal_partitions(df, parts, list(sort_cols), max_records_per_file))
    if sort_cols:
        out = out.sortWithinPartitions(*parts, *sort_cols)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*parts).parquet(path))


def deal_partitions(df: DataFrame, parts: Sequence[str], within: Sequence[str] = (),
                    max_records: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """``df`` dealt over tasks by its partitions, so that a task has a bounded number of them.

    The rows of each partition are counted first, which reads the partition columns only. One with
    more than ``max_records`` rows is dealt over several tasks by its values of ``within``.
    """
    named = {f"__{c}": F.col(c) for c in parts}
    sizes = df.groupBy(*(c.alias(n) for n, c in named.items())).agg(F.count("*").alias("__rows")).withColumn(
        "__pieces", F.ceil(F.col("__rows") / max_records))
    total = sizes.agg(F.sum("__rows").alias("rows"), F.sum("__pieces").alias("files"), F.max("__pieces").alias("most")).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism,
                (total.files or 0) // FILES_PER_TASK + (total.rows or 0) // max_records)
    if (total.most or 0) < 2 or not within:
        return df.repartition(tasks, *parts)
    same = reduce(and_, (c.eqNullSafe(F.col(n)) for n, c in named.items()))
    piece = F.pmod(F.xxhash64(*within), F.coalesce("__pieces", F.lit(1)))
    return (df.join(F.broadcast(sizes.where("__pieces > 1")), same, "left").withColumn("__piece", piece)
            .repartition(tasks, *parts, "__piece").select(*df.columns))


def empty_frame(spark: SparkSession, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """An empty DataFrame of the given columns, planned as an empty relation, so the optimizer
    drops the joins, aggregates and union branches over it instead of running them."""
    return spark.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in fields]).where(F.lit(False))


def read_partitioned(spark: SparkSession, path: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """A partitioned table read with its declared schema; an absent table is empty."""
    schema = S.struct(list(fields))
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_frame(spark, fields)
        raise


def read_lake(spark: SparkSession, lake_root: str, dataset: str, granularity: str = "monthly") -> DataFrame:
    """A market-data lake table in its declared schema."""
    return read_partitioned(spark, table_path(lake_root, dataset, granularity), S.lake_fields(dataset, granularity))


SORT_COLS = {
    "option_quote": ["date", "expiration", "strike", "right", "ms_of_day"],
    "option_eod": ["date", "expiration", "strike", "right"],
    "stock_quote": ["date", "ms_of_day"],
    "stock_eod": ["date"],
}


def write_lake(df: DataFrame, lake_root: str, dataset: str, granularity: str = "monthly") -> str:
    """Write typed rows of a market dataset (with ``root``, ``ivl`` and ``trade_date``) into its
    lake table, partitioned by the file day's month (or day); returns the table path."""
    path = table_path(lake_root, dataset, granularity)
    rows = with_partitions(df, granularity)
    write_partitions(rows, path, S.partition_cols(granularity), SORT_COLS.get(dataset, ()))
    return path


def retrieve(lake: DataFrame, roots: Iterable[str] | DataFrame | None, start_date: int, end_date: int,
             ivl: str, whole_months: bool = False) -> DataFrame:
    """Stored rows of the given roots (exact text; all when None) and interval whose quote date is in
    ``[start_date, end_date]``; with ``whole_months``, every row of each month the range touches.

    A row may be filed any time after its quote date, so partitions are listed from the start
    month on, with no end; files are sorted by date, and the pushed date filter skips those of
    other months.  No match gives an empty result with the full schema.
    """
    if start_date > end_date:
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    if whole_months:
        start_date, end_date = start_date // 100 * 100 + 1, end_date // 100 * 100 + 31
    rows = lake.where((F.col("ivl") == ivl) & _filed_since(start_date // 100) & F.col("date").between(start_date, end_date))
    if roots is None:
        return rows
    if isinstance(roots, DataFrame):
        return rows.join(roots.select(F.col(roots.columns[0]).alias("root")).distinct(), "root", "left_semi")
    return rows.where(F.col("root").isin(list(roots)))


def _filed_since(month: int) -> Column:
    """Partition filter on files of a month (YYYYMM) or later."""
    return F.col("year") * 100 + F.col("month") >= month


def load_eod(lake: DataFrame, root: str, start_month: int | None = None, end_month: int | None = None,
             all_months: bool = False, strict: bool = True) -> DataFrame:
    """One root's option end-of-day rows for one month (``start_month`` alone), an inclusive
    range of months (YYYYMM), or all history (``all_months`` wins over months).

    An end month alone, a reversed range or no selector raises.  In strict mode the job fails,
    naming them, when selected months between the first and last month of the root's whole
    history have no row; lenient mode skips such months.
    """
    if not all_months:
        if start_month is None:
            raise ValueError("give all_months=True, a start month, or start and end months")
        end_month = start_month if end_month is None else end_month
        if end_month < start_month:
            raise ValueError(f"end month {end_month} is before start month {start_month}")
    rows = lake.where(F.col("root") == root)
    if strict:
        gaps = [r.ym for r in missing_months(rows.select(F.floor(F.col("date") / 100).cast("int").alias("ym"))).collect()]
        if found := [ym for ym in gaps if all_months or start_month <= ym <= end_month]:
            raise ValueError(f"no end-of-day rows of {root} in months {found}")
    if all_months:
        return rows
    return rows.where(_filed_since(start_month) & F.col("date").between(start_month * 100 + 1, end_month * 100 + 31))


def missing_months(months: DataFrame) -> DataFrame:
    """Months (YYYYMM) between the first and last present month that have no row."""
    present = months.distinct()
    bounds = present.agg(F.min("ym").alias("lo"), F.max("ym").alias("hi"))
    def to_d(c):
        return F.to_date(F.concat(c.cast("string"), F.lit("01")), "yyyyMMdd")
    seq = bounds.select(F.explode(F.sequence(to_d(F.col("lo")), to_d(F.col("hi")), F.expr("interval 1 month"))).alias("m"))
    expected = seq.select((F.year("m") * 100 + F.month("m")).alias("ym"))
    return expected.join(present, "ym", "left_anti").orderBy("ym")
