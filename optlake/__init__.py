"""optlake: a Spark-native lake and analytics library for US option and equity market data.

The library lands vendor quote, end-of-day, earnings and interest-rate data into a partitioned
Parquet lake, tracks which trading days and partitions are complete, and enriches option chains
with mid prices, spreads, the underlying's quote, days to expiry, implied volatility and
Black-Scholes Greeks.  Every function takes and returns Spark DataFrames and works on many symbols
at once; nothing loops over symbols or collects fact rows on the driver.
"""

__version__ = "0.1.0"
