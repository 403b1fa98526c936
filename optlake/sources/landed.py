"""Readers for landed vendor data.

Landed data arrives either as Parquet tables (one per dataset, with the vendor columns plus the
file's interval label ``ivl`` and day ``trade_date``, and ``symbol`` for underlying data) or as
headered CSV files under ``{landing}/{dataset}/ivl={label}/symbol={root}/trade_date={YYYYMMDD}/``.
Either way every column is bound by name to its declared type; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake import schemas as S

# Landed table names per dataset.
TABLE_NAMES = {
    "option_quote": "option_quotes",
    "stock_quote": "stock_quotes",
    "option_eod": "option_eod",
    "stock_eod": "stock_eod",
}


def bind_by_name(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``fields`` by name, in declared order and type.

    A column that is missing raises; a column present under another type is cast, which raises
    under ANSI mode when a value does not fit rather than silently changing it.
    """
    have = {c.lower(): c for c in df.columns}
    missing = [n for n, _ in fields if n.lower() not in have]
    if missing:
        raise ValueError(f"landed data lacks columns {missing}; it has {df.columns}")
    dtypes = dict(df.dtypes)
    out = []
    for name, typ in fields:
        src = have[name.lower()]
        c = F.col(f"`{src}`")
        out.append((c if dtypes[src] == typ else c.cast(typ)).alias(name))
    return df.select(*out)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``{base_dir}/{name}.parquet`` as it is stored."""
    return spark.read.parquet(table_path(base_dir, name))


def read_landed(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    """The landed table of a market dataset in its declared landed schema."""
    raw = read_table(spark, base_dir, TABLE_NAMES[dataset])
    return bind_by_name(raw, S.landed_fields(dataset))


def read_option_quotes(landed: DataFrame) -> DataFrame:
    """Landed option quotes as the typed 14-column quote table."""
    return bind_by_name(landed, S.VENDOR["option_quote"])


def read_option_eod(landed: DataFrame) -> DataFrame:
    """Landed option end-of-day reports as the typed 21-column table (OHLC always double)."""
    return bind_by_name(landed, S.VENDOR["option_eod"])


def read_stock_quotes(landed: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Landed underlying quotes: ``root`` from the landing symbol, then the ten quote columns."""
    return bind_by_name(landed.withColumnRenamed(symbol_col, "root"),
                        [("root", "string")] + S.VENDOR["stock_quote"])


def read_stock_eod(landed: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Landed underlying daily bars: ``root`` from the landing symbol, then the 17 EOD columns."""
    return bind_by_name(landed.withColumnRenamed(symbol_col, "root"),
                        [("root", "string")] + S.VENDOR["stock_eod"])


def read_landed_csv(spark: SparkSession, landing_root: str, dataset: str,
                    column_order: Sequence[str] | None = None) -> DataFrame:
    """Headered vendor CSV files of one dataset under the landing layout.

    Values bind to the declared types.  Spark binds CSV columns by position, so the header of
    every file is checked against the expected column order (``column_order``, default the
    vendor order) and a file with another order fails the read instead of landing values in the
    wrong fields.  ``ivl``, ``symbol`` and ``trade_date`` come from the file's place, with
    ``symbol`` kept as text (``0788`` stays ``0788``).
    """
    vendor = dict(S.VENDOR[dataset])
    order = list(column_order) if column_order else list(vendor)
    if sorted(order) != sorted(vendor):
        raise ValueError(f"column_order must be a permutation of {list(vendor)}")
    schema = S.struct([(n, vendor[n]) for n in order]
                      + [("ivl", "string"), ("symbol", "string"), ("trade_date", "int")])
    base = f"{landing_root.rstrip('/')}/{dataset}"
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .option("basePath", base)
          .csv(f"{base}/ivl=*/symbol=*/trade_date=*"))
    return bind_by_name(df, S.landed_fields(dataset))
