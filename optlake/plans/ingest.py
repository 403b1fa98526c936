"""Ingest: landing vendor data into the lake.

``ingest_dataset`` lands one dataset whole.  ``ingest_partitions`` serves data requests: it
expands them into lake partitions, keeps those the lake lacks (or, for a refresh, all of them),
and rebuilds each from every landed day it covers, so a rerun changes nothing and a refresh
never loses stored days.  Rows that cannot be placed in a partition (no root or no file day)
belong to no request; landing a dataset whole puts them in a quarantine folder of its run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.operators import coverage as COV
from optlake.sources import lake as L
from optlake.sources.landed import bind_by_name

PART_KEYS = ["dataset", "ivl", "root", "year", "month", "day"]


def lake_rows(landed: DataFrame, dataset: str) -> DataFrame:
    """Landed rows in lake column order: the root (the landing symbol for underlying data),
    the vendor columns, ``ivl`` and ``trade_date``."""
    if dataset in S.STOCK_DATASETS:
        landed = landed.withColumnRenamed("symbol", "root")
    fields = S.lake_fields(dataset, "monthly")[:-2]
    return bind_by_name(landed, fields)


def _has_place() -> Column:
    """An empty root has no folder of its own: it would be read back as null."""
    return F.coalesce((F.col("root") != "") & F.col("trade_date").isNotNull(), F.lit(False))


def placeable(rows: DataFrame) -> DataFrame:
    return rows.where(_has_place())


def quarantine(rows: DataFrame, lake_root: str, dataset: str, run_id: str) -> str:
    """Write the rows that cannot be placed to ``{lake}/_quarantine/{dataset}/run={run_id}``."""
    path = f"{lake_root.rstrip('/')}/_quarantine/{dataset}/run={run_id}"
    rows.where(~_has_place()).write.mode("errorifexists").parquet(path)
    return path


def ingest_dataset(landed: DataFrame, dataset: str, lake_root: str, granularity: str = "monthly",
                   run_id: str | None = None) -> str:
    """Land every landed row of a dataset into its lake table; returns the table path."""
    rows = lake_rows(landed, dataset)
    quarantine(rows, lake_root, dataset, run_id or uuid.uuid4().hex[:12])
    return L.write_lake(placeable(rows), lake_root, dataset, granularity)


def covered_partitions(requests: DataFrame) -> DataFrame:
    """Distinct lake partitions of the valid market-data requests, with their granularity."""
    days = COV.expected_days(requests)
    return (days.select(*PART_KEYS).distinct()
            .withColumn("granularity", F.when(F.col("day").isNull(), "monthly").otherwise("daily")))


def join_partitions(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Joins on the partition keys, where a null day (a monthly partition) equals a null day;
    the keys of ``left`` stay."""
    named = right.withColumnsRenamed({k: f"__{k}" for k in PART_KEYS})
    cond = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in PART_KEYS))
    return left.join(named, cond, how).drop(*(f"__{k}" for k in PART_KEYS))


def _partition_counts(rows: DataFrame, dataset: str, granularity: str, name: str) -> DataFrame:
    """Rows per partition as (partition keys, ``name``)."""
    counted = rows.groupBy(*S.partition_cols(granularity)).count()
    if granularity == "monthly":
        counted = counted.withColumn("day", F.lit(None).cast("int"))
    return counted.select(F.lit(dataset).alias("dataset"), *PART_KEYS[1:], F.col("count").alias(name))


def stored_partition_rows(spark: SparkSession, lake_root: str, within: DataFrame) -> DataFrame:
    """Row counts of the lake's stored partitions among ``within`` (partition keys)."""
    out = []
    for dataset in S.MARKET_DATASETS:
        for g in ("monthly", "daily"):
            parts = S.partition_cols(g)
            want = within.where((F.col("dataset") == dataset) & (F.col("granularity") == g)).select(*parts)
            stored = L.in_partitions(L.read_lake(spark, lake_root, dataset, g).select(*parts), want)
            out.append(_partition_counts(stored, dataset, g, "rows_written"))
    return reduce(DataFrame.unionByName, out)


def landed_partition_rows(landed: dict[str, DataFrame], within: DataFrame) -> DataFrame:
    """Row counts of the landed rows each partition among ``within`` would hold."""
    out = []
    for dataset in S.MARKET_DATASETS:
        rows = placeable(lake_rows(landed[dataset], dataset))
        for g in ("monthly", "daily"):
            parts = S.partition_cols(g)
            want = within.where((F.col("dataset") == dataset) & (F.col("granularity") == g)).select(*parts)
            keyed = L.in_partitions(L.with_partitions(rows, g).select(*parts), want)
            out.append(_partition_counts(keyed, dataset, g, "landed_rows"))
    return reduce(DataFrame.unionByName, out)


def partitions_to_load(spark: SparkSession, requests: DataFrame, landed: dict[str, DataFrame],
                       lake_files: DataFrame | None, lake_root: str, mode: str) -> DataFrame:
    """The covered partitions a run must (re)write, checkpointed so that the set stays fixed
    while the run writes.

    ``missing``: partitions held neither by the lake listing nor by the lake table.
    ``resume``: as ``missing``, but a partition in the lake table counts as held only when it
    holds exactly its landed rows, so partitions a stopped run left half written are redone.
    ``refresh``: every covered partition.
    """
    # Every table branch below filters the covered partitions; checkpointing them once (one row
    # per covered partition) keeps the eight branches from each re-expanding the requests.
    cov = covered_partitions(requests).checkpoint(eager=True)
    if mode == "refresh":
        todo = cov
    else:
        held = [lake_files.select(*PART_KEYS)] if lake_files is not None else []
        stored = stored_partition_rows(spark, lake_root, cov)
        if mode == "resume":
            landed_n = landed_partition_rows(landed, cov)
            complete = stored.join(landed_n, [stored[k].eqNullSafe(landed_n[k]) for k in PART_KEYS], "inner") \
                .where(stored["rows_written"] == landed_n["landed_rows"]).select(*[stored[k] for k in PART_KEYS])
            held.append(complete)
        elif mode == "missing":
            held.append(stored.select(*PART_KEYS))
        else:
            raise ValueError(f"mode must be 'missing', 'resume' or 'refresh', not {mode!r}")
        present = held[0]
        for h in held[1:]:
            present = present.unionByName(h)
        todo = join_partitions(cov, present.distinct(), "left_anti")
    return todo.checkpoint(eager=True)


# Lake tables (dataset and granularity) a run writes at the same time.  Each is its own Spark
# job on its own table path; running a few together overlaps their scheduling and commit
# latency and keeps the cluster busy while one job finishes its last tasks.
CONCURRENT_WRITES = 4


def write_partitions_from_landing(spark: SparkSession, todo: DataFrame, landed: dict[str, DataFrame],
                                  lake_root: str) -> DataFrame:
    """Rebuild each partition of ``todo`` from all its landed rows and report the rows each
    now holds. Partitions without a landed row stay as they are and are not reported, whether or
    not the lake holds them.

    Only the (dataset, granularity) pairs ``todo`` names are scanned and written, at most
    eight rows to look up, and only between their first and last file day, so a small request
    doesn't scan the landed history and a rerun with nothing to load reads none of it.  The tables
    are written as concurrent jobs; the first failure is raised once all have finished.
    """
    month = F.col("year") * 10000 + F.col("month") * 100
    spans = {(r.dataset, r.granularity): (r.first, r.last) for r in todo.groupBy("dataset", "granularity").agg(
        F.min(month + F.coalesce("day", F.lit(1))).alias("first"),
        F.max(month + F.coalesce("day", F.lit(31))).alias("last")).collect()}
    writes, reports = [], [stored_partition_rows(spark, lake_root, todo.limit(0))] if not spans else []
    for dataset in S.MARKET_DATASETS:
        for g in ("monthly", "daily"):
            if (dataset, g) not in spans:
                continue
            filed = lake_rows(landed[dataset], dataset).where(F.col("trade_date").between(*spans[dataset, g]))
            parts = S.partition_cols(g)
            want = todo.where((F.col("dataset") == dataset) & (F.col("granularity") == g)).select(*parts)
            keyed = L.in_partitions(L.with_partitions(placeable(filed), g), want)
            writes.append((keyed, L.table_path(lake_root, dataset, g), parts, L.SORT_COLS[dataset]))
            reports.append(_partition_counts(keyed, dataset, g, "rows_written"))
    # The report is fixed before the write, so files that land later can't add to it.
    report = reduce(DataFrame.unionByName, reports).checkpoint()
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(L.write_partitions, *w) for w in writes]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return report


def ingest_partitions(spark: SparkSession, requests: DataFrame, landed: dict[str, DataFrame],
                      lake_root: str, lake_files: DataFrame | None = None, mode: str = "missing") -> DataFrame:
    """Serve requests from landed data: write the partitions ``mode`` selects (see
    :func:`partitions_to_load`) and return ``dataset, ivl, root, year, month, day,
    rows_written`` for each partition written.  Invalid requests are left out."""
    todo = partitions_to_load(spark, requests, landed, lake_files, lake_root, mode)
    return write_partitions_from_landing(spark, todo, landed, lake_root)


def ingest_incremental(spark: SparkSession, requests: DataFrame, landed: dict[str, DataFrame],
                       lake_files: DataFrame, lake_root: str) -> DataFrame:
    """Load only the partitions that requests without ``force_refresh`` cover and the lake
    lacks; a second run reports nothing."""
    return ingest_partitions(spark, requests.where(~F.col("force_refresh")), landed, lake_root, lake_files, "missing")


def ingest_force_refresh(spark: SparkSession, requests: DataFrame, landed: dict[str, DataFrame],
                         lake_root: str) -> DataFrame:
    """Rebuild every partition that ``force_refresh`` requests cover from all its landed days."""
    return ingest_partitions(spark, requests.where(F.col("force_refresh")), landed, lake_root, None, "refresh")


def resume_ingest(spark: SparkSession, requests: DataFrame, landed: dict[str, DataFrame],
                  lake_files: DataFrame, lake_root: str) -> DataFrame:
    """Finish an interrupted incremental ingest: partitions a stopped run wrote whole are kept,
    the rest (missing or half written) are rebuilt, leaving the lake as one uninterrupted run
    would."""
    return ingest_partitions(spark, requests.where(~F.col("force_refresh")), landed, lake_root, lake_files, "resume")


def lake_file_layout(lake: DataFrame) -> DataFrame:
    """Per stored partition: rows (repeats counted), distinct file days, first and last day."""
    return (lake.where(F.col("root").isNotNull())
            .groupBy("ivl", "root", "year", "month")
            .agg(F.count("*").alias("rows"), F.countDistinct("trade_date").alias("days"),
                 F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")))
