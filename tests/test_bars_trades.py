"""Daily bars, volatility ranks and reports from trades, against reference SQL; small rows are invented."""

import math

import pytest

from optlake.operators.bars import dividend_adjusted_bars, realized_volatility
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from tests.helpers import assert_same, duck

BARS = "symbol string, date int, open double, high double, low double, close double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    base, tables = f"{data_root}/{folder}", duck(f"{data_root}/{folder}")
    assert_same(jobs.dividend_adjusted_bars(spark, base), tables, R.BARS_WITHOUT_DIVIDENDS)
    assert_same(jobs.realized_volatility_history(spark, base), tables, R.REALIZED_VOLATILITY_21_BARS, digits=7)
    assert_same(jobs.option_eod_from_trades(spark, base), tables, R.EOD_REPORTS_FROM_TRADES)
    assert_same(jobs.option_order_flow(spark, base), tables, R.SIGNED_OPTION_VOLUME, digits=8)
    tables.register("eod_greeks_history", jobs.eod_greeks_history(spark, base).toArrow())
    assert_same(jobs.iv_percentile_history(spark, base), tables, R.VOLATILITY_IN_ITS_PAST_YEAR, digits=8)


def test_realized_volatility_ignores_scale_and_gaps(spark):
    rows = [(s, 20240100 + d, p * k, p * k * 1.02, p * k * 0.99, p * k * 1.01)
            for s, k in (("A", 1.0), ("B", 7.0)) for d, p in enumerate([10, 11, 10.5, 12], 1)]
    got = {}
    for r in realized_volatility(spark.createDataFrame(rows + rows[:1] + [("A", 20240109, 0.0, 1.0, 1.0, 1.0)], BARS), 2).collect():
        got.setdefault(r.symbol, {})[r.date % 100] = r.realized_volatility
    assert [v is None for _, v in sorted(got["A"].items())] == [True, True, False, False]
    assert all(math.isclose(got["A"][d], got["B"][d], rel_tol=1e-9) for d in (3, 4))
    with pytest.raises(ValueError):
        realized_volatility(spark.createDataFrame([], BARS), 1)


def test_dividends_scale_earlier_bars_only(spark):
    bars = spark.createDataFrame([("A", d, 10.0, 10.0, 10.0, c) for d, c in ((20240102, 10.0), (20240103, 20.0), (20240105, 8.0))], BARS)
    paid = spark.createDataFrame([
        ("A", 20240104, 1.0), ("A", 20240104, 1.0), ("A", 20240104, 4.0),  # 5 in all, a quarter of 20
        ("A", 20240103, 1.0), ("A", 20240102, 1.0), ("A", 20240106, 1.0),  # a tenth of 10; no bar before; none after
        ("A", 20240105, 20.0), ("B", 20240103, 1.0)], "root string, ex_date int, amount double")
    got = {r.date: (round(r.factor, 12), round(r.close, 12)) for r in dividend_adjusted_bars(bars, paid).collect()}
    assert got == {20240102: (0.675, 6.75), 20240103: (0.75, 15.0), 20240105: (1.0, 8.0)}
