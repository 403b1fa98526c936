"""Declared schemas of every dataset.  Nothing is inferred from the data.

Dates are ``INT`` YYYYMMDD, times of day ``ms_of_day`` (milliseconds after midnight, exchange
time), strikes ``BIGINT`` thousandths of a dollar and prices ``DOUBLE`` dollars.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "smallint": T.ShortType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

# The option contract that prefixes option rows.
CONTRACT = [("root", "string"), ("expiration", "int"), ("strike", "bigint"), ("right", "string")]

# The ten quote columns, in vendor order.
QUOTE = [
    ("ms_of_day", "bigint"), ("bid_size", "int"), ("bid_exchange", "smallint"), ("bid", "double"),
    ("bid_condition", "smallint"), ("ask_size", "int"), ("ask_exchange", "smallint"),
    ("ask", "double"), ("ask_condition", "smallint"), ("date", "int"),
]

# The 17 end-of-day report columns, in vendor order.
EOD = [
    ("ms_of_day", "bigint"), ("ms_of_day_2", "bigint"), ("open", "double"), ("high", "double"),
    ("low", "double"), ("close", "double"), ("volume", "bigint"), ("count", "bigint"),
] + QUOTE[1:]

# Columns a landed file carries beyond the vendor columns: its interval label and its day.
LANDING = [("ivl", "string"), ("trade_date", "int")]

# Vendor columns per dataset.  Underlying datasets carry no symbol; it comes from the landing
# place (column ``symbol`` in a landed table, ``root`` once stored in the lake).
VENDOR = {
    "option_quote": CONTRACT + QUOTE,
    "option_eod": CONTRACT + EOD,
    "stock_quote": QUOTE,
    "stock_eod": EOD,
}

OPTION_DATASETS = ("option_quote", "option_eod")
STOCK_DATASETS = ("stock_quote", "stock_eod")
EOD_DATASETS = ("option_eod", "stock_eod")
QUOTE_DATASETS = ("option_quote", "stock_quote")
MARKET_DATASETS = ("option_quote", "option_eod", "stock_quote", "stock_eod")
ALL_DATASETS = MARKET_DATASETS + ("earnings",)

# The stock leg of an option dataset.
STOCK_LEG = {"option_quote": "stock_quote", "option_eod": "stock_eod"}

# Lake partition columns; ``day`` only for daily granularity.
MONTHLY_PARTS = ["ivl", "root", "year", "month"]
DAILY_PARTS = MONTHLY_PARTS + ["day"]

EARNINGS = [
    ("date", "string"), ("symbol", "string"), ("name", "string"), ("time", "string"),
    ("eps", "double"), ("eps_forecast", "double"), ("surprise_pct", "double"),
    ("market_cap", "bigint"), ("fiscal_quarter_ending", "string"), ("num_estimates", "bigint"),
]

OPTION_TRADE = [
    ("root", "string"), ("expiration", "int"), ("strike", "bigint"), ("right", "string"), ("ms_of_day", "bigint"),
    ("trade_id", "bigint"), ("cancel_of", "bigint"), ("size", "int"), ("exchange", "smallint"), ("price", "double"),
    ("date", "int"), ("trade_date", "int"), ("file", "string"), ("modified", "timestamp"),
]

TBILL_RATES = [("year", "string"), ("month", "string"), ("rate", "double")]


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


def landed_fields(dataset: str) -> list[tuple[str, str]]:
    """Columns of a landed table: the symbol for underlying data, vendor columns, landing columns."""
    symbol = [("symbol", "string")] if dataset in STOCK_DATASETS else []
    return symbol + VENDOR[dataset] + LANDING


def lake_fields(dataset: str, granularity: str = "monthly") -> list[tuple[str, str]]:
    """Columns of a lake table: the root first for underlying data, then vendor, landing and partition columns."""
    root = [("root", "string")] if dataset in STOCK_DATASETS else []
    parts = [("year", "int"), ("month", "int")] + ([("day", "int")] if granularity == "daily" else [])
    return root + VENDOR[dataset] + LANDING + parts


def partition_cols(granularity: str) -> list[str]:
    if granularity not in ("monthly", "daily"):
        raise ValueError(f"granularity must be 'monthly' or 'daily', not {granularity!r}")
    return list(DAILY_PARTS if granularity == "daily" else MONTHLY_PARTS)
