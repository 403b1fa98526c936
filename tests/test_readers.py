import pytest
from pyspark.sql import Row

from optlake.plans import jobs
from optlake.plans import reference_sql as R
from optlake.sources import landed as L
from tests.helpers import assert_same, duck

CASES = [
    ("read_option_quotes", R.TYPED_OPTION_QUOTES),
    ("read_option_eod", R.TYPED_OPTION_EOD),
    ("read_stock_quotes", R.TYPED_STOCK_QUOTES),
    ("read_stock_eod", R.TYPED_STOCK_EOD),
    ("normalize_tbill_rates_job", R.MONTHLY_BILL_RATES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reader_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), sql)


def test_readers_declare_types(spark, sf0001):
    assert jobs.read_option_eod(spark, sf0001).dtypes[6:10] == [
        ("open", "double"), ("high", "double"), ("low", "double"), ("close", "double")]
    assert [c for c, _ in jobs.read_stock_quotes(spark, sf0001).dtypes][:2] == ["root", "ms_of_day"]
    assert dict(jobs.read_option_quotes(spark, sf0001).dtypes)["bid_exchange"] == "smallint"


def test_columns_bind_by_name(spark):
    # Columns arrive in another order and with wider types; each value lands in its own field.
    landed = spark.createDataFrame([
        Row(date=20240102, ask=2.5, bid=2.0, symbol="0788", ask_size=3, bid_size=4, ms_of_day=36000000,
            bid_exchange=1, ask_exchange=2, bid_condition=5, ask_condition=6),
    ])
    row = L.read_stock_quotes(landed).first()
    assert (row.root, row.bid, row.ask, row.bid_size, row.ask_size) == ("0788", 2.0, 2.5, 4, 3)
    assert (row.bid_exchange, row.ask_condition, row.date) == (1, 6, 20240102)


def test_missing_column_raises(spark):
    landed = spark.createDataFrame([Row(symbol="AAA", date=20240102)])
    with pytest.raises(ValueError, match="lacks columns"):
        L.read_stock_eod(landed)
