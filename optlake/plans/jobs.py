"""Table jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables (``option_quotes``,
``stock_quotes``, ``option_eod``, ``stock_eod``, ``earnings_payloads``, ``rate_pages``,
``index_pages``, ``fetch_requests``, ``landing_files``, ``lake_files``, ``market_closures``)
and returns a lazy DataFrame.  Jobs that write the lake write under a fresh folder in the
session's shared checkpoint folder and return the table read back.  Jobs that retrieve stored
rows take the root folder of an existing lake instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.operators import american as AMERICAN
from optlake.operators import asof as ASOF
from optlake.operators import bars as BARS
from optlake.operators import calendar as CAL
from optlake.operators import chain as C
from optlake.operators import coverage as COV
from optlake.operators import curves as CURVES
from optlake.operators import earnings as EARN
from optlake.operators import hedging as HEDGE
from optlake.operators import moves as MOVES
from optlake.operators import sampling as SAMPLE
from optlake.operators import surface as SURF
from optlake.operators import parity as PARITY
from optlake.operators import trades as TRADED
from optlake.operators import universe as UNI
from optlake.operators import quality as QA
from optlake.operators.spread import deal
from optlake.operators.rates import join_risk_free_rate, normalize_tbill_rates, tbill_rates_text
from optlake.operators.pricing import implied_volatility as add_iv
from optlake.operators.pricing import pricing_inputs as add_pricing_inputs
from optlake.operators.pricing import volatility_and_greeks
from optlake import schemas as S
from optlake.plans import earnings_lake as EL
from optlake.plans import enrich as E
from optlake.plans import ingest as ING
from optlake.plans import retrieval as RET
from optlake.plans import trades_lake as TRADES
from optlake.plans import upkeep as UP
from optlake.session import run_dir
from optlake.sources import lake as LAKE
from optlake.sources import landed as LANDED
from optlake.sources.landed import read_landed, read_table


def _rates(spark: SparkSession, base: str) -> DataFrame:
    return normalize_tbill_rates(read_table(spark, base, "rate_pages"))


# ---------------------------------------------------------------- typed readers

def read_option_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Landed option quotes in the declared 14-column quote schema, bound by column name."""
    return LANDED.read_option_quotes(read_table(spark, base, "option_quotes"))


def read_option_eod(spark: SparkSession, base: str) -> DataFrame:
    """Landed option end-of-day reports in the declared 21-column schema."""
    return LANDED.read_option_eod(read_table(spark, base, "option_eod"))


def read_stock_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Landed underlying quotes: the landing symbol as ``root``, then the ten quote columns."""
    return LANDED.read_stock_quotes(read_table(spark, base, "stock_quotes"))


def read_stock_eod(spark: SparkSession, base: str) -> DataFrame:
    """Landed underlying daily bars: the landing symbol as ``root``, then the 17 EOD columns."""
    return LANDED.read_stock_eod(read_table(spark, base, "stock_eod"))


def normalize_tbill_rates_job(spark: SparkSession, base: str) -> DataFrame:
    """One Treasury bill rate per month, in percent, from the paged interest-rate replies."""
    return _rates(spark, base)


# ---------------------------------------------------------------- chain and enrichment

def chain_quote_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Two-sided option quotes with mid, spread, underlying mid and days to expiry."""
    return E.chain_quote_snapshot(read_landed(spark, base, "option_quote"),
                                  read_landed(spark, base, "stock_quote"))


def enrich_option_chain(spark: SparkSession, base: str) -> DataFrame:
    """The chain snapshot with the month's bill rate, implied volatility and Greeks."""
    return E.enrich_option_chain(read_landed(spark, base, "option_quote"),
                                 read_landed(spark, base, "stock_quote"), _rates(spark, base))


def enrich_eod_chain(spark: SparkSession, base: str) -> DataFrame:
    """Option end-of-day reports enriched against the underlying's daily bar."""
    return E.enrich_eod_chain(read_landed(spark, base, "option_eod"),
                              read_landed(spark, base, "stock_eod"), _rates(spark, base))


def eod_iv_history(spark: SparkSession, base: str, lag_months: int = 0) -> DataFrame:
    """Daily implied volatility per contract from end-of-day mids."""
    return E.eod_iv_history(read_landed(spark, base, "option_eod"),
                            read_landed(spark, base, "stock_eod"), _rates(spark, base),
                            lag_months=lag_months)


def eod_greeks_history(spark: SparkSession, base: str, lag_months: int = 1) -> DataFrame:
    """Daily implied volatility and Greeks per contract from end-of-day mids, with the bill rate
    of ``lag_months`` before, which was known on the day."""
    chain = E.enrich_eod_chain(read_landed(spark, base, "option_eod"), read_landed(spark, base, "stock_eod"),
                               _rates(spark, base), lag_months=lag_months)
    return chain.select("root", "expiration", "strike", "right", "date", "mid", "mid_right", "days_between",
                        "risk_free_rate", "implied_volatility", *E.GREEK_COLS)


def american_implied_volatility(spark: SparkSession, base: str, lag_months: int = 1) -> DataFrame:
    """Daily implied volatility of every option contract, allowing for early exercise and dividends."""
    chain = E.rated_eod_chain(read_landed(spark, base, "option_eod"), read_landed(spark, base, "stock_eod"),
                              _rates(spark, base), lag_months=lag_months)
    return AMERICAN.american_implied_volatility(chain, read_table(spark, base, "dividends")).select(
        "root", "expiration", "strike", "right", "date", "mid", "mid_right", "days_between", "risk_free_rate",
        "pv_dividends", "implied_volatility")


def hedged_option_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily profit of every option held delta-hedged until its next end-of-day report."""
    return HEDGE.hedged_returns(eod_greeks_history(spark, base))


def quote_outages(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of more than an hour within a session in which a symbol's quotes stopped."""
    return QA.quote_outages(read_landed(spark, base, "option_quote"), read_landed(spark, base, "stock_quote"))


def newest_file_rows(spark: SparkSession, base: str) -> DataFrame:
    """Option trades landed in a new lake, only the newest file of every day, read back."""
    root = run_dir(spark, "trades")
    TRADES.land_trades(read_table(spark, base, "option_trades"), root)
    return TRADES.read_trades(spark, root).drop("year", "month")


def option_eod_from_trades(spark: SparkSession, base: str) -> DataFrame:
    """End-of-day report of every option contract, built from its trades and quotes."""
    return TRADED.option_eod_from_trades(TRADES.newest_file_rows(read_table(spark, base, "option_trades")),
                                         read_landed(spark, base, "option_quote"))


def option_order_flow(spark: SparkSession, base: str) -> DataFrame:
    """Daily option volume and premium of each root, split into buys and sales."""
    return TRADED.option_order_flow(TRADES.newest_file_rows(read_table(spark, base, "option_trades")),
                                    read_landed(spark, base, "option_quote"))


def realized_volatility_history(spark: SparkSession, base: str, bars: int = 21) -> DataFrame:
    """Rolling volatility of every underlying from its daily ranges and overnight gaps."""
    return BARS.realized_volatility(read_landed(spark, base, "stock_eod"), bars)


def dividend_adjusted_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars of every underlying with its dividends taken out."""
    return BARS.dividend_adjusted_bars(read_landed(spark, base, "stock_eod"), read_table(spark, base, "dividends"))


def iv_percentile_history(spark: SparkSession, base: str) -> DataFrame:
    """Each root's implied volatility every day, ranked against its own past year."""
    return SURF.iv_percentiles(eod_greeks_history(spark, base))


def join_underlying_asof(spark: SparkSession, base: str, max_age_ms: int | None = None) -> DataFrame:
    """Every option quote with the underlying's latest quote of the day at or before it."""
    options = read_landed(spark, base, "option_quote").where(F.col("expiration").isNotNull()).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask")
    return ASOF.join_underlying_asof(options, read_landed(spark, base, "stock_quote"), max_age_ms)


def implied_forward_curve(spark: SparkSession, base: str) -> DataFrame:
    """Forward price and discount factor of every expiration, from its option prices alone."""
    return CURVES.implied_forward_curve(read_landed(spark, base, "option_eod"))


def arbitrage_free_prices(spark: SparkSession, base: str) -> DataFrame:
    """End-of-day option prices, corrected as little as possible to leave no arbitrage between strikes."""
    return CURVES.arbitrage_free_prices(read_landed(spark, base, "option_eod"))


def iv_smile_fit(spark: SparkSession, base: str) -> DataFrame:
    """Level, skew and curvature of the volatility smile of every root, day and expiry."""
    return SURF.smile_fit(enrich_eod_chain(spark, base))


def earnings_move_report(spark: SparkSession, base: str) -> DataFrame:
    """The move option prices implied before every earnings announcement, and the actual one."""
    return MOVES.earnings_moves(EARN.earnings_table(read_table(spark, base, "earnings_payloads")),
                                read_landed(spark, base, "stock_eod"), read_landed(spark, base, "option_eod"))


def stock_eod_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Trading days without an underlying daily bar, per symbol."""
    return QA.stock_eod_gaps(read_landed(spark, base, "stock_eod"), read_landed(spark, base, "option_eod"),
                             read_table(spark, base, "market_closures"))


def atm_iv_term_structure(spark: SparkSession, base: str) -> DataFrame:
    """Daily at-the-money implied volatility per root and expiry from end-of-day reports."""
    return SURF.atm_term_structure(enrich_eod_chain(spark, base))


def put_call_parity_report(spark: SparkSession, base: str) -> DataFrame:
    """Call-put quote pairs of the same contract and instant, with their parity gap against
    the underlying and the month's bill rate, flagged when it exceeds the half-spreads."""
    # Dealt by instant, the quotes meet their underlying and their pair in the same task.
    options = deal(read_landed(spark, base, "option_quote"), "root", "date", "ms_of_day")
    snap = E.chain_quote_snapshot(options, read_landed(spark, base, "stock_quote"),
                                  require_prices=True, require_contract=True)
    return PARITY.parity_report(join_risk_free_rate(snap, _rates(spark, base)))


def _priced_snapshot(spark: SparkSession, base: str) -> DataFrame:
    snap = chain_quote_snapshot(spark, base)
    return add_pricing_inputs(join_risk_free_rate(snap, _rates(spark, base)))


def pricing_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Spot, dollar strike, years to expiry, call flag, forward and forward price per quote."""
    return _priced_snapshot(spark, base).select(
        "root", "expiration", "strike_raw", "right", "date", "ms_of_day", "spot", "strike", "dte",
        "is_call", "risk_free_rate", "forward", "price")


def implied_volatility(spark: SparkSession, base: str) -> DataFrame:
    """The Black volatility reproducing each quote's forward price."""
    return add_iv(_priced_snapshot(spark, base)).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "price", "forward", "dte",
        "implied_volatility")


def greeks(spark: SparkSession, base: str) -> DataFrame:
    """Black-Scholes Greeks at each quote's implied volatility."""
    return volatility_and_greeks(_priced_snapshot(spark, base)).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "implied_volatility",
        *E.GREEK_COLS)


def join_risk_free_rate_job(spark: SparkSession, base: str, lag_months: int = 0) -> DataFrame:
    """Each option quote with its month's bill rate as a decimal."""
    q = read_landed(spark, base, "option_quote").select(
        "root", "expiration", "strike", "right", "date", "ms_of_day")
    return join_risk_free_rate(q, _rates(spark, base), lag_months=lag_months)


# ---------------------------------------------------------------- chain building blocks

QUOTE_SHORT = ["ms_of_day", "bid_size", "bid", "ask_size", "ask", "date"]


def as_underlying_rows(spark: SparkSession, base: str) -> DataFrame:
    """Underlying quotes shaped as chain rows."""
    stock = read_landed(spark, base, "stock_quote").select("symbol", *QUOTE_SHORT)
    return C.as_underlying_rows(stock)


def build_chain(spark: SparkSession, base: str) -> DataFrame:
    """Option quotes and underlying chain rows stacked into one chain."""
    opts = read_landed(spark, base, "option_quote").select(*C.CONTRACT_COLS, *QUOTE_SHORT)
    return C.build_chain(opts, as_underlying_rows(spark, base))


def split_chain(spark: SparkSession, base: str) -> DataFrame:
    """Chain rows labelled as the underlying or the option part."""
    return C.label_chain_parts(build_chain(spark, base)).select(
        "part", "root", "expiration", "strike", "right", "ms_of_day", "date", "bid", "ask")


def mid_and_spread(spark: SparkSession, base: str) -> DataFrame:
    """Two-sided option quotes with mid and spread."""
    return C.mid_and_spread(read_landed(spark, base, "option_quote")).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask", "mid", "spread")


def days_to_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Every option quote with signed days to expiry."""
    return C.days_to_expiry(read_landed(spark, base, "option_quote")).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "days_between")


def join_underlying(spark: SparkSession, base: str) -> DataFrame:
    """Option quotes paired with the underlying quote of the same root, date and millisecond."""
    opts = read_landed(spark, base, "option_quote").where(F.col("expiration").isNotNull()).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask")
    stock = read_landed(spark, base, "stock_quote")
    return C.join_underlying(opts, stock, ["bid", "ask", "bid_size", "ask_size"], symbol_col="symbol")


def join_underlying_on_date(spark: SparkSession, base: str) -> DataFrame:
    """Option end-of-day reports paired with the underlying's daily bar of the same date."""
    opts = read_landed(spark, base, "option_eod").select(
        "root", "expiration", "strike", "right", "date", "close", "bid", "ask")
    stock = read_landed(spark, base, "stock_eod")
    return C.join_underlying(opts, stock, ["close", "bid", "ask"], on=("date",), symbol_col="symbol")


def underlying_dates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct dates with an underlying quote, per root, ascending."""
    return C.underlying_dates(read_landed(spark, base, "stock_quote"))


# ---------------------------------------------------------------- calendar and requests

def trading_calendar(spark: SparkSession, base: str, use_closures: bool = False) -> DataFrame:
    """Trading days across the span of the closures table; with ``use_closures``, minus the
    closures it lists."""
    closures = read_table(spark, base, "market_closures")
    bounds = closures.agg(F.min("closure_date").alias("lo"), F.max("closure_date").alias("hi"))
    return CAL.trading_calendar_between(bounds, "lo", "hi", closures=closures if use_closures else None)


def filter_trading_days(spark: SparkSession, base: str, mode: str = "keep") -> DataFrame:
    """Option end-of-day rows on trading days (standard rule), flagged."""
    eod = read_landed(spark, base, "option_eod").select(
        "root", "expiration", "strike", "right", "date", "close")
    return CAL.filter_trading_days(eod, "date", mode=mode)


def interval_label(spark: SparkSession, base: str) -> DataFrame:
    """Each request's interval as its lake label, and whether the label is exact."""
    return COV.label_intervals(read_table(spark, base, "fetch_requests"))


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each request's validity and first failure reason."""
    return COV.validate_requests(read_table(spark, base, "fetch_requests"))


def expected_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Valid requests expanded to symbol, trading day, leg and partition."""
    return COV.expected_coverage(read_table(spark, base, "fetch_requests"))


def missing_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Expected lake partitions the lake listing does not hold."""
    return COV.missing_partitions(read_table(spark, base, "fetch_requests"),
                                  read_table(spark, base, "lake_files"))


def partition_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Expected against landed trading days per partition, and whether it can be published."""
    return COV.partition_completeness(read_table(spark, base, "fetch_requests"),
                                      read_table(spark, base, "landing_files"))


def coverage_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per request, the expected trading days with no landed file."""
    return COV.coverage_gap_report(read_table(spark, base, "fetch_requests"),
                                   read_table(spark, base, "landing_files"),
                                   read_table(spark, base, "market_closures"))


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows delivered in a later day's file, per root and file day."""
    return QA.late_rows_report(read_landed(spark, base, "option_quote"))


def crossed_quote_report(spark: SparkSession, base: str) -> DataFrame:
    """Crossed, zero-bid, one-sided and unpriced option quotes per root and day."""
    return QA.crossed_quote_report(read_landed(spark, base, "option_quote"))


def underlying_match_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of two-sided option quotes with an underlying quote at the same instant."""
    return QA.underlying_match_rate(read_landed(spark, base, "option_quote"),
                                    read_landed(spark, base, "stock_quote"))


def landing_duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Landing days with more than one file, and the newest of them."""
    return QA.landing_duplicate_files(read_table(spark, base, "landing_files"))


# ---------------------------------------------------------------- earnings and sampling

def normalize_earnings(spark: SparkSession, base: str) -> DataFrame:
    """Every readable earnings payload flattened into the typed earnings table; empty and
    unreadable ones are written to a quarantine folder of the run."""
    payloads = read_table(spark, base, "earnings_payloads")
    EARN.earnings_quarantine(payloads).write.parquet(f"{run_dir(spark, 'normalize-earnings')}/_quarantine")
    return EARN.normalize_earnings(payloads)


def earnings_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Earnings rows whose forecast, EPS or time changed between fetches of the same day."""
    return EARN.earnings_revisions(read_table(spark, base, "earnings_payloads"))


def chain_days_to_earnings(spark: SparkSession, base: str) -> DataFrame:
    """Enriched option quotes with the next earnings date of their root."""
    earnings = EARN.earnings_table(read_table(spark, base, "earnings_payloads"))
    return E.chain_days_to_earnings(read_landed(spark, base, "option_quote"),
                                    read_landed(spark, base, "stock_quote"), _rates(spark, base), earnings)


def sample_quotes(spark: SparkSession, base: str, interval_ms: int = 3_600_000) -> DataFrame:
    """Option quotes reduced to the latest per contract and hour."""
    return SAMPLE.sample_quotes(read_landed(spark, base, "option_quote"),
                                ["root", "expiration", "strike", "right"], interval_ms)


def sampled_chain_enrich(spark: SparkSession, base: str, interval_ms: int = 3_600_000) -> DataFrame:
    """Hourly-sampled option and underlying quotes, enriched with IV and Greeks."""
    return E.sampled_chain_enrich(read_landed(spark, base, "option_quote"),
                                  read_landed(spark, base, "stock_quote"), _rates(spark, base), interval_ms)


# ---------------------------------------------------------------- lake and ingest

def _landed_all(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {d: read_landed(spark, base, d) for d in S.MARKET_DATASETS}


def _ingested(spark: SparkSession, base: str, dataset: str, granularity: str = "monthly") -> DataFrame:
    lake_root = run_dir(spark, f"ingest-{dataset}")
    ING.ingest_dataset(read_landed(spark, base, dataset), dataset, lake_root, granularity)
    return LAKE.read_lake(spark, lake_root, dataset, granularity)


def ingest_option_quotes(spark: SparkSession, base: str) -> DataFrame:
    """All landed option quotes in the lake, read back."""
    return _ingested(spark, base, "option_quote")


def ingest_option_eod(spark: SparkSession, base: str) -> DataFrame:
    """All landed option end-of-day reports in the lake, read back."""
    return _ingested(spark, base, "option_eod")


def ingest_stock_quotes(spark: SparkSession, base: str) -> DataFrame:
    """All landed underlying quotes in the lake, read back."""
    return _ingested(spark, base, "stock_quote")


def ingest_stock_eod(spark: SparkSession, base: str) -> DataFrame:
    """All landed underlying daily bars in the lake, read back."""
    return _ingested(spark, base, "stock_eod")


def lake_file_layout(spark: SparkSession, base: str) -> DataFrame:
    """Partitions of the option quote lake after ingest, with row and day counts."""
    return ING.lake_file_layout(ingest_option_quotes(spark, base))


def write_lake(spark: SparkSession, base: str, granularity: str = "monthly") -> DataFrame:
    """Option end-of-day rows written by quote month (or day) and read back."""
    path = f"{run_dir(spark, 'write-lake')}/option_eod"
    parts = S.partition_cols(granularity)
    extra = ["year", "month"] + (["day"] if granularity == "daily" else [])
    rows = LAKE.with_partitions(read_landed(spark, base, "option_eod"), granularity, date_col="date") \
        .select("root", "expiration", "strike", "right", "date", "close", "volume", "ivl", *extra)
    LAKE.write_partitions(rows.where(F.col("root").isNotNull()), path, parts, ["date"])
    fields = [("root", "string"), ("expiration", "int"), ("strike", "bigint"), ("right", "string"),
              ("date", "int"), ("close", "double"), ("volume", "bigint"), ("ivl", "string"),
              ("year", "int"), ("month", "int")] + ([("day", "int")] if granularity == "daily" else [])
    back = LAKE.read_partitioned(spark, path, fields)
    if granularity == "monthly":
        back = back.withColumn("day", F.lit(None).cast("int"))
    return back


def retrieve(spark: SparkSession, lake_root: str, start_date: int, end_date: int, ivl: str,
             roots: Iterable[str] | DataFrame | None = None, whole_months: bool = False) -> DataFrame:
    """Option quotes a lake holds of the given roots (all when None), interval and quote dates."""
    return LAKE.retrieve(LAKE.read_lake(spark, lake_root, "option_quote"), roots, start_date, end_date, ivl,
                         whole_months).select(
        "root", "expiration", "strike", "right", "ms_of_day", "bid_size", "bid", "ask_size", "ask", "date", "ivl")


def retrieve_request_range(spark: SparkSession, lake_root: str, requests: DataFrame) -> DataFrame:
    """Option quotes a lake holds that each option-quote request covers."""
    out = RET.retrieve_request_range(LAKE.read_lake(spark, lake_root, "option_quote"), requests)
    return out.select("request_id", "root", "expiration", "strike", "right", "date", "ms_of_day",
                      "bid_size", "bid", "ask_size", "ask", "ivl")


def retrieve_chain(spark: SparkSession, lake_root: str, requests: DataFrame) -> DataFrame:
    """Option rows and the underlying's rows a lake holds for each option request, as one chain."""
    return RET.retrieve_chain({d: LAKE.read_lake(spark, lake_root, d) for d in S.MARKET_DATASETS}, requests)


def retrieve_earnings(spark: SparkSession, lake_root: str, requests: DataFrame) -> DataFrame:
    """Earnings a lake holds for the months each earnings request touches."""
    return RET.retrieve_earnings(EL.read_earnings(spark, lake_root), requests)


def load_eod_history(spark: SparkSession, lake_root: str, root: str) -> DataFrame:
    """All option end-of-day history a lake holds of one root, checked for missing months."""
    return LAKE.load_eod(LAKE.read_lake(spark, lake_root, "option_eod"), root, all_months=True).select(
        "root", "expiration", "strike", "right", "date", "open", "high", "low", "close", "volume",
        "count", "bid", "ask")


def ingest_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Partitions requested and missing from the lake, loaded from the landed files."""
    return ING.ingest_incremental(spark, read_table(spark, base, "fetch_requests"), _landed_all(spark, base),
                                  read_table(spark, base, "lake_files"), run_dir(spark, "incremental"))


def ingest_force_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Partitions of refresh requests rebuilt from all their landed days."""
    return ING.ingest_force_refresh(spark, read_table(spark, base, "fetch_requests"), _landed_all(spark, base),
                                    run_dir(spark, "refresh"))


def refresh_stale_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Partitions that files landed after their write have outdated, rebuilt."""
    return UP.refresh_stale_partitions(spark, read_table(spark, base, "landing_files"), read_table(spark, base, "lake_files"),
                                       _landed_all(spark, base), run_dir(spark, "stale"))


def compact_lake(spark: SparkSession, base: str) -> DataFrame:
    """Months held as daily partitions, completed and merged into monthly ones."""
    return UP.compact_months(spark, read_table(spark, base, "lake_files"), _landed_all(spark, base), run_dir(spark, "compact"))


def index_eod_backfill(spark: SparkSession, base: str, index_name: str = "sp500", start_date: int = 20200101,
                       end_date: int = 20250929) -> DataFrame:
    """End-of-day history of all members of an index, loaded where the lake lacks it."""
    landed = {d: read_landed(spark, base, d) for d in S.EOD_DATASETS}
    return UP.backfill_index_eod(spark, read_table(spark, base, "index_pages"), index_name, start_date, end_date,
                                 landed, read_table(spark, base, "lake_files"), run_dir(spark, "backfill"))


def ingest_earnings(spark: SparkSession, base: str) -> DataFrame:
    """The latest earnings payload of each day, parsed and written by month, read back."""
    root = run_dir(spark, "earnings")
    EL.land_earnings(read_table(spark, base, "earnings_payloads"), root)
    return EL.read_earnings(spark, root)


def ingest_earnings_requests(spark: SparkSession, base: str) -> DataFrame:
    """Earnings requests served in order: months loaded when absent, reloaded on a refresh."""
    return EL.serve_earnings_requests(spark, read_table(spark, base, "fetch_requests"),
                                      read_table(spark, base, "earnings_payloads"), run_dir(spark, "earnings-requests"))


def ingest_tbill_rates(spark: SparkSession, base: str) -> DataFrame:
    """Monthly Treasury bill rates parsed from the rate pages, written by year, read back."""
    path = f"{run_dir(spark, 'tbill')}/tbill_rates"
    LAKE.write_partitions(tbill_rates_text(read_table(spark, base, "rate_pages")), path, ["year"], ["month"])
    return LAKE.read_partitioned(spark, path, [("month", "string"), ("rate", "double"), ("year", "string")]) \
        .select("year", "month", "rate")


# ---------------------------------------------------------------- index universe

UNIVERSE_INDEX = "sp500"
UNIVERSE_START, UNIVERSE_END = 20240102, 20240628


def index_constituents(spark: SparkSession, base: str) -> DataFrame:
    """Member symbols of every saved page of a known index, in page order; each unknown index
    is written once to an error folder of the run."""
    pages = read_table(spark, base, "index_pages")
    UNI.index_page_errors(pages).write.parquet(f"{run_dir(spark, 'index-constituents')}/_errors")
    return UNI.index_constituents(pages)


def build_universe(spark: SparkSession, base: str) -> DataFrame:
    """S&P 500 members expanded into per-symbol end-of-day coverage over the first half of 2024."""
    pages = read_table(spark, base, "index_pages").where(F.col("index_name") == UNIVERSE_INDEX)
    members = UNI.index_constituents(pages)
    return UNI.build_universe(members, UNIVERSE_INDEX, UNIVERSE_START, UNIVERSE_END)
