"""Option chain enrichment: two-sided quotes joined to the underlying at the same instant, with
days to expiry, the month's risk-free rate, implied volatility and Greeks.

The whole plan is one lazy DataFrame: scan, filter, one shuffle join to the underlying, a
broadcast join to the (tiny, one row per month) rate table, and the Arrow-batched solver of
volatility and Greeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.functions.dates import to_date
from optlake.operators.chain import days_to_expiry, join_underlying, mid_and_spread, two_sided
from optlake.operators.earnings import next_earnings
from optlake.operators.pricing import pricing_inputs, volatility_and_greeks
from optlake.operators.rates import join_risk_free_rate
from optlake.operators.sampling import sample_quotes

SNAPSHOT_COLS = ["root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask",
                 "mid", "spread", "mid_right", "days_between"]
GREEK_COLS = ["delta", "gamma", "theta", "vega", "rho"]


def _underlying_mids(stock: DataFrame, require_prices: bool, key_cols: list[str]) -> DataFrame:
    """Two-sided underlying rows reduced to their key and ``mid``."""
    u = two_sided(stock, require_prices=require_prices)
    return u.select(*key_cols, ((F.col("bid") + F.col("ask")) / 2.0).alias("mid"))


def chain_quote_snapshot(options: DataFrame, stock: DataFrame, symbol_col: str = "symbol",
                         require_prices: bool = False, require_contract: bool = False) -> DataFrame:
    """Every two-sided option quote with its mid, spread, the underlying's mid at the same
    instant (``mid_right``) and signed days to expiry.

    Options need a non-null expiration (and, with ``require_contract``, strike and right); both
    sides need positive sizes (and, with ``require_prices``, non-null bid and ask).  Each option
    row pairs with every underlying row of the same root, date and millisecond; unmatched
    options are dropped and repeated underlying rows repeat the option.
    """
    opts = options.where(F.col("expiration").isNotNull())
    if require_contract:
        opts = opts.where(F.col("strike").isNotNull() & F.col("right").isNotNull())
    if require_prices:
        opts = opts.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())
    opts = mid_and_spread(opts).select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "bid", "ask", "mid", "spread")
    under = _underlying_mids(stock, require_prices, [symbol_col, "date", "ms_of_day"])
    joined = join_underlying(opts, under, right_cols=["mid"], symbol_col=symbol_col)
    return days_to_expiry(joined).select(*SNAPSHOT_COLS)


def add_iv_and_greeks(priced: DataFrame, strike_scale: float = 1000.0) -> DataFrame:
    """Pricing inputs, implied volatility and Greeks for rows with ``mid``, ``mid_right``,
    ``days_between``, ``risk_free_rate`` and the contract; the integer strike is restored."""
    p = volatility_and_greeks(pricing_inputs(priced, strike_scale=strike_scale))
    return p.drop("strike", "spot", "dte", "is_call", "forward", "price").withColumnRenamed("strike_raw", "strike")


def enrich_option_chain(options: DataFrame, stock: DataFrame, rates: DataFrame,
                        symbol_col: str = "symbol", lag_months: int = 0) -> DataFrame:
    """Two-sided option quotes with mid, spread, underlying mid, days to expiry, the month's
    bill rate as a decimal, implied volatility and the five Greeks.

    Both sides need positive sizes and non-null bid and ask; options also need expiration,
    strike and right.  The volatility is null when the time is not positive, the rate is missing
    or no volatility reproduces the price; the Greeks are null without a positive volatility.
    """
    snap = chain_quote_snapshot(options, stock, symbol_col, require_prices=True, require_contract=True)
    rated = join_risk_free_rate(snap, rates, lag_months=lag_months)
    out = add_iv_and_greeks(rated)
    return out.select(*SNAPSHOT_COLS, "risk_free_rate", "implied_volatility", *GREEK_COLS)


def rated_eod_chain(option_eod: DataFrame, stock_eod: DataFrame, rates: DataFrame,
                    symbol_col: str = "symbol", lag_months: int = 0) -> DataFrame:
    """Two-sided option end-of-day reports with mid, spread, the underlying's mid of the same root
    and date (the two reports carry unrelated report times), days to expiry and the bill rate."""
    opts = two_sided(option_eod, require_prices=True).where(
        F.col("expiration").isNotNull() & F.col("strike").isNotNull() & F.col("right").isNotNull())
    opts = opts.select("root", "expiration", "strike", "right", "date", "close", "volume",
                       ((F.col("bid") + F.col("ask")) / 2.0).alias("mid"),
                       F.abs(F.col("bid") - F.col("ask")).alias("spread"))
    under = _underlying_mids(stock_eod, True, [symbol_col, "date"])
    joined = join_underlying(opts, under, right_cols=["mid"], on=("date",), symbol_col=symbol_col)
    return join_risk_free_rate(days_to_expiry(joined), rates, lag_months=lag_months)


def enrich_eod_chain(option_eod: DataFrame, stock_eod: DataFrame, rates: DataFrame,
                     symbol_col: str = "symbol", lag_months: int = 0) -> DataFrame:
    """Option end-of-day reports enriched like :func:`enrich_option_chain`, on the rows of
    :func:`rated_eod_chain`; close and volume are passed through."""
    out = add_iv_and_greeks(rated_eod_chain(option_eod, stock_eod, rates, symbol_col, lag_months))
    return out.select("root", "expiration", "strike", "right", "date", "close", "volume", "mid",
                      "spread", "mid_right", "days_between", "risk_free_rate", "implied_volatility",
                      *GREEK_COLS)


def eod_iv_history(option_eod: DataFrame, stock_eod: DataFrame, rates: DataFrame,
                   lag_months: int = 0, symbol_col: str = "symbol") -> DataFrame:
    """Daily implied volatility per contract from end-of-day mids.  With ``lag_months`` the rate
    is the bill rate of an earlier month, so no row uses a rate published after its date."""
    e = enrich_eod_chain(option_eod, stock_eod, rates, symbol_col=symbol_col, lag_months=lag_months)
    return e.select("root", "expiration", "strike", "right", "date", "mid", "mid_right",
                    "days_between", "risk_free_rate", "implied_volatility")


def _snapshot_priced(snap: DataFrame, rates: DataFrame, lag_months: int = 0) -> DataFrame:
    return add_iv_and_greeks(join_risk_free_rate(snap, rates, lag_months=lag_months))


def sampled_chain_enrich(options: DataFrame, stock: DataFrame, rates: DataFrame,
                         interval_ms: int = 3_600_000, symbol_col: str = "symbol") -> DataFrame:
    """Tick and fine quotes sampled to one per instrument and bucket (the latest, stamped with
    the bucket end), then enriched like :func:`enrich_option_chain` pairing on the bucket."""
    opts = sample_quotes(options, ["root", "expiration", "strike", "right"], interval_ms)
    under = sample_quotes(stock, [symbol_col], interval_ms)
    e = enrich_option_chain(opts, under, rates, symbol_col=symbol_col)
    return e.select("root", "expiration", "strike", "right", "date", "ms_of_day", "mid", "spread",
                    "mid_right", "days_between", "risk_free_rate", "implied_volatility", *GREEK_COLS)


def chain_days_to_earnings(options: DataFrame, stock: DataFrame, rates: DataFrame,
                           earnings: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Enriched option quotes with the next earnings date of their root on or after the quote
    date, the calendar days to it, and whether it falls on or before expiration.

    The next date is attached before the volatility solver, so the solver runs once per quote.
    """
    snap = chain_quote_snapshot(options, stock, symbol_col, require_prices=True, require_contract=True)
    out = _snapshot_priced(next_earnings(snap, earnings), rates)
    return out.select(
        "root", "expiration", "strike", "right", "date", "ms_of_day", "implied_volatility",
        "next_earnings",
        F.datediff(F.col("next_earnings"), to_date("date")).alias("days_to_earnings"),
        (F.col("next_earnings") <= to_date("expiration")).alias("before_expiry"))
