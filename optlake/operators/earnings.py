"""Earnings calendars: flattening daily JSON payloads into the typed earnings table, choosing
the latest fetch of each day, finding revisions between fetches, and the next earnings date of
each quote's root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.functions import text as X

ROW_FIELDS = ["symbol", "name", "time", "eps", "epsForecast", "surprise", "marketCap",
              "fiscalQuarterEnding", "noOfEsts"]

PAYLOAD_SCHEMA = T.StructType([T.StructField("data", T.StructType([
    T.StructField("asOf", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ROW_FIELDS]))),
]))])

EARNINGS_COLS = ["date", "symbol", "name", "time", "eps", "eps_forecast", "surprise_pct",
                 "market_cap", "fiscal_quarter_ending", "num_estimates"]


def _checked(payloads: DataFrame, body_col: str) -> DataFrame:
    """Payloads with their parsed body and the reason they cannot be used, if any."""
    body = F.col(body_col)
    parsed = F.from_json(body, PAYLOAD_SCHEMA)
    return (payloads.withColumn("__p", parsed)
            .withColumn("__rows", F.col("__p.data.rows"))
            .withColumn("__date", X.parse_as_of(F.col("__p.data.asOf")))
            .withColumn("__reason",
                        F.when(body.isNull() | (X.py_strip(body) == ""), F.lit("empty_body"))
                        .when(F.try_parse_json(body).isNull(), F.lit("invalid_json"))
                        .when((F.size(F.coalesce(F.col("__rows"), F.array())) > 0) & F.col("__date").isNull(),
                              F.lit("unparsable_as_of"))))


def earnings_quarantine(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Payloads that give no rows because they cannot be read: ``payload_id`` and ``reason``
    (``empty_body``, ``invalid_json``, or rows under an unreadable ``asOf`` date)."""
    return _checked(payloads, body_col).where(F.col("__reason").isNotNull()).select("payload_id", F.col("__reason").alias("reason"))


def earnings_rows(payloads: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One row per element of ``data.rows`` of every readable payload, normalised with the
    feed's rules, with the payload columns ``keep`` and the element's position ``row_pos``.
    Null ``data`` and null or empty ``rows`` give no rows."""
    ok = _checked(payloads, body_col).where(F.col("__reason").isNull())
    exploded = ok.select(*keep, "__date", F.posexplode("__rows").alias("row_pos", "r"))
    def r(field):
        return F.col(f"r.{field}")
    return exploded.select(
        *keep, "row_pos",
        F.col("__date").alias("date"),
        X.text_or_empty(r("symbol")).alias("symbol"),
        X.text_or_empty(r("name")).alias("name"),
        X.parse_time(r("time")).alias("time"),
        X.parse_currency(r("eps")).alias("eps"),
        X.parse_currency(r("epsForecast")).alias("eps_forecast"),
        X.parse_plain_number(r("surprise")).alias("surprise_pct"),
        X.parse_market_cap(r("marketCap")).alias("market_cap"),
        X.text_or_null(r("fiscalQuarterEnding")).alias("fiscal_quarter_ending"),
        X.parse_count(r("noOfEsts")).alias("num_estimates"),
    )


def normalize_earnings(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """The typed 10-column earnings table with each row's ``payload_id``."""
    return earnings_rows(payloads, body_col).select("payload_id", *EARNINGS_COLS)


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Only the latest fetch of each ``fetch_date`` (by ``fetched_at``, then ``payload_id``);
    earlier fetches of a day are superseded even when the latest cannot be read."""
    latest = (payloads.groupBy("fetch_date")
              .agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")))
    return payloads.join(latest, ["fetch_date", "payload_id"], "left_semi")


def earnings_table(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """The earnings table as ingested: latest payload per day, normalised, with the ``year``
    and ``month`` of its date."""
    rows = earnings_rows(latest_payloads(payloads), body_col).select(*EARNINGS_COLS)
    d = F.to_date("date")
    return rows.withColumns({"year": F.year(d), "month": F.month(d)})


def earnings_revisions(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Per (fetch_date, symbol) seen in two or more payloads: the earliest and latest payload
    (by ``fetched_at``, then ``payload_id``) when their EPS forecast, EPS or time differ (null
    equals null).  A symbol repeated within a payload uses its first row."""
    rows = earnings_rows(payloads, body_col, keep=("payload_id", "fetch_date", "fetched_at"))
    vals = F.struct("eps_forecast", "eps", "time")
    per_payload = (rows.groupBy("fetch_date", "symbol", "payload_id", "fetched_at")
                   .agg(F.min_by(vals, F.col("row_pos")).alias("v")))
    order = F.struct("fetched_at", "payload_id")
    pick = F.struct("payload_id", "v")
    pairs = (per_payload.groupBy("fetch_date", "symbol")
             .agg(F.count("*").alias("n"), F.min_by(pick, order).alias("a"), F.max_by(pick, order).alias("b"))
             .where(F.col("n") >= 2))
    changed = ~(F.col("a.v.eps_forecast").eqNullSafe(F.col("b.v.eps_forecast"))
                & F.col("a.v.eps").eqNullSafe(F.col("b.v.eps"))
                & F.col("a.v.time").eqNullSafe(F.col("b.v.time")))
    return pairs.where(changed).select(
        "fetch_date", "symbol",
        F.col("a.payload_id").alias("first_payload_id"), F.col("b.payload_id").alias("last_payload_id"),
        F.col("a.v.eps_forecast").alias("eps_forecast_before"), F.col("b.v.eps_forecast").alias("eps_forecast_after"))


def next_earnings(quotes: DataFrame, earnings: DataFrame, root_col: str = "root",
                  date_col: str = "date") -> DataFrame:
    """``quotes`` with ``next_earnings``: the root's first earnings date on or after the quote
    date (YYYYMMDD), or null.

    A root's distinct earnings dates, a few a year, travel as one array, so each quote meets one
    row and the quotes are read once.
    """
    dates = (earnings.where(F.col("symbol").isNotNull()).groupBy(F.col("symbol").alias("_symbol"))
             .agg(F.collect_set(F.to_date("date")).alias("_dates")))
    day = F.to_date(F.col(date_col).cast("string"), "yyyyMMdd")
    return (quotes.join(dates, F.col(root_col) == F.col("_symbol"), "left")
            .withColumn("next_earnings", F.array_min(F.filter("_dates", lambda d: d >= day)))
            .drop("_symbol", "_dates"))
