"""Option trades in the lake, and stretches without quotes; small rows are invented."""

import datetime as dt

import pytest

from optlake import schemas as S
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from optlake.plans.trades_lake import land_trades, newest_file_rows, read_trades
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_files_and_outages(spark, data_root, folder):
    base, tables = f"{data_root}/{folder}", duck(f"{data_root}/{folder}")
    assert_same(jobs.newest_file_rows(spark, base), tables, R.NEWEST_TRADE_FILES)
    assert_same(jobs.quote_outages(spark, base), tables, R.HOURLY_QUOTE_OUTAGES)


def test_a_newer_file_replaces_its_day_only(spark, tmp_path):
    def trades(*rows):
        return spark.createDataFrame([
            ("A", None, None, None, 1, trade, None, 1, None, 1.0, day, day, file, dt.datetime(2024, 3, hour))
            for trade, day, file, hour in rows], S.struct(S.OPTION_TRADE))

    def stored():
        return sorted((r.trade_id, r.trade_date, r.file) for r in read_trades(spark, str(tmp_path)).collect())

    first = trades((1, 20240102, "a", 1), (1, 20240102, "a", 1), (2, 20240103, "b", 1), (3, 20240201, "c", 1), (9, 20240102, "Z", 1))
    for _ in range(2):
        land_trades(first, str(tmp_path))
        assert stored() == [(1, 20240102, "a"), (1, 20240102, "a"), (2, 20240103, "b"), (3, 20240201, "c")]
    land_trades(trades((4, 20240102, "0", 2), (5, 20240103, "a", 1)), str(tmp_path))
    assert stored() == [(2, 20240103, "b"), (3, 20240201, "c"), (4, 20240102, "0")]
    again = newest_file_rows(read_trades(spark, str(tmp_path)))
    assert again.count() == 3
