"""Serving stored rows to data requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.functions.dates import to_date
from optlake.operators import coverage as COV
from optlake.operators.chain import as_underlying_rows


def retrieve_request_range(lake: DataFrame, requests: DataFrame, dataset: str = "option_quote") -> DataFrame:
    """One row per valid request of ``dataset`` and stored row of its root (exact text), its
    interval label and a quote date in its inclusive range.  Duplicates stay; a request that
    matches nothing gives no rows.  ``lake`` is the table of the dataset or of its underlying.

    Each request expands to the months of its range, and rows join on the month of their quote
    date, whenever they were filed.  Root and interval are partition columns, so dynamic pruning
    lists only the partitions of requested ones, and the month splits a busy root across tasks.
    """
    req = COV.valid_requests(requests, datasets=(dataset,))
    months = req.select(
        "request_id", F.col("root").alias("__root"),
        COV.request_label(F.col("dataset"), F.col("interval_ms")).alias("__ivl"), "start_date", "end_date",
        F.explode(F.sequence(F.trunc(to_date("start_date"), "month"), to_date("end_date"), F.expr("interval 1 month"))).alias("__m"))
    month = F.year("__m") * 100 + F.month("__m")
    cond = ((lake["root"] == months["__root"]) & (lake["ivl"] == months["__ivl"])
            & (F.floor(lake["date"] / 100) == month)
            & lake["date"].between(months["start_date"], months["end_date"]))
    return lake.join(months, cond, "inner")


def retrieve_chain(lakes: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """One row per valid option request and stored row of either leg: the option rows, and the
    underlying's rows shaped as chain rows (``expiration = 0``, null strike and right).

    ``lakes`` holds the lake table of each market dataset.  Columns that quotes lack are null.  A
    request with rows in one leg alone returns that leg.
    """
    legs = []
    for options, stock in S.STOCK_LEG.items():
        legs.append(retrieve_request_range(lakes[options], requests, options))
        legs.append(as_underlying_rows(retrieve_request_range(lakes[stock], requests, options), "root"))
    chain = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), legs)
    return chain.select("request_id", *(name for name, _ in S.VENDOR["option_eod"]), "ivl")


def request_months(requests: DataFrame) -> DataFrame:
    """The valid earnings requests, one row for each ``year`` and ``month`` they touch."""
    def first_day(date):
        return to_date((F.floor(F.col(date) / 100) * 100 + 1).cast("int"))
    months = F.sequence(first_day("start_date"), first_day("end_date"), F.expr("interval 1 month"))
    return (COV.valid_requests(requests, datasets=("earnings",)).withColumn("__m", F.explode(months))
            .withColumns({"year": F.year("__m"), "month": F.month("__m")}).drop("__m"))


def retrieve_earnings(lake: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per valid earnings request and stored earnings row of the months it touches, whole
    months whatever the days.  Duplicates stay; absent months are skipped."""
    months = request_months(requests).select("request_id", "year", "month")
    return lake.join(months, ["year", "month"]).select("request_id", *(name for name, _ in S.EARNINGS))
