"""The earnings table of the lake: landing payloads by month, and serving earnings requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.functions.dates import is_trading_day, month_of, to_date, year_of
from optlake.operators import earnings as EARN
from optlake.plans.retrieval import request_months
from optlake.sources import lake as L

MONTH = [("year", "int"), ("month", "int")]
SERVED = [("request_id", "bigint"), ("fetch_date", "int"), *S.EARNINGS, *MONTH]


def _quarantine(payloads: DataFrame, lake_root: str) -> None:
    EARN.earnings_quarantine(payloads).write.parquet(f"{lake_root}/_quarantine/earnings/run={uuid.uuid4().hex[:12]}")


def land_earnings(payloads: DataFrame, lake_root: str) -> None:
    """Writes the latest payload of every day into the lake, by year and month of its date."""
    _quarantine(EARN.latest_payloads(payloads), lake_root)
    L.write_partitions(EARN.earnings_table(payloads), f"{lake_root}/earnings", ["year", "month"], ["date", "symbol"])


def read_earnings(spark: SparkSession, lake_root: str) -> DataFrame:
    """The earnings table that :func:`land_earnings` writes."""
    return L.read_partitioned(spark, f"{lake_root}/earnings", [*S.EARNINGS, *MONTH])


def payload_versions(payloads: DataFrame) -> DataFrame:
    """Payloads of trading days with ``until``, when a later fetch of the same day replaced them
    (null for the latest).  Of several fetched at one time, only the largest id ever counts."""
    later = Window.partitionBy("fetch_date").orderBy("fetched_at", "payload_id")
    dated = payloads.where(is_trading_day(to_date("fetch_date")) & F.col("fetched_at").isNotNull())
    return dated.withColumn("until", F.lead("fetched_at").over(later)).where("until is null or until > fetched_at")


def serve_earnings_requests(spark: SparkSession, requests: DataFrame, payloads: DataFrame, lake_root: str) -> DataFrame:
    """Serves earnings requests as if one by one, in order of ``requested_at`` and ``request_id``.

    A request loads each month it touches if the lake lacks it or ``force_refresh`` is set, from
    the payloads fetched until then, and skips it otherwise.  A load without rows leaves the month
    as it was.  So a month ends as its last refresh with rows left it or, without one, as the
    first request with rows did; only that load is written.  Returns the table, each row with its
    payload's ``fetch_date`` and the ``request_id`` that loaded it.
    """
    _quarantine(payloads, lake_root)
    path = f"{lake_root}/served_earnings"
    rows = EARN.earnings_rows(payload_versions(payloads), keep=("payload_id", "fetch_date", "fetched_at", "until"))
    rows = rows.withColumns({"year": year_of("fetch_date"), "month": month_of("fetch_date")}).drop("payload_id", "row_pos")
    held = L.read_partitioned(spark, path, SERVED).select("year", "month").distinct().withColumn("held", F.lit(True))

    current = (F.col("fetched_at") <= F.col("requested_at")) & (F.col("until").isNull() | (F.col("until") > F.col("requested_at")))
    spans = rows.select("year", "month", "fetched_at", "until").distinct()
    loads = (request_months(requests).select("request_id", "requested_at", "force_refresh", "year", "month")
             .join(spans, ["year", "month"]).where(current)
             .join(held, ["year", "month"], "left").where("held is null or force_refresh"))
    order = F.struct("requested_at", "request_id")
    last = loads.groupBy("year", "month").agg(
        F.coalesce(F.max(F.when(F.col("force_refresh"), order)), F.min(order)).alias("load")).select("year", "month", "load.*")
    loaded = rows.join(last, ["year", "month"]).where(current).select(*(name for name, _ in SERVED))
    # The lake is read to find held months, so the rows are fixed before it is written.
    L.write_partitions(loaded.checkpoint(), path, ["year", "month"], ["fetch_date", "symbol"])
    return L.read_partitioned(spark, path, SERVED).drop("year", "month")
