import math

import pytest

from optlake.operators.parity import parity_report
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(jobs.put_call_parity_report(spark, base), duck(base), R.PUT_CALL_PARITY_GAPS, digits=9)


def test_hand_written_pairs(spark):
    cols = "root string, expiration int, strike bigint, right string, date int, ms_of_day bigint, " \
           "mid double, spread double, mid_right double, days_between bigint, risk_free_rate double"
    k, s, r, days = 100.0, 102.0, 0.05, 73
    fair = s - k * math.exp(-r * days / 365)
    rows = [
        # A fair pair: C - P equals S - K exp(-rT); the call is quoted twice, identically.
        ("AAA", 20240315, 100000, "C", 20240102, 36000000, 5.0 + fair, 0.2, s, days, r),
        ("AAA", 20240315, 100000, "C", 20240102, 36000000, 5.0 + fair, 0.2, s, days, r),
        ("AAA", 20240315, 100000, "P", 20240102, 36000000, 5.0, 0.2, s, days, r),
        # A broken pair: the gap of 1.0 exceeds the half-spreads 0.1 + 0.1.
        ("AAA", 20240315, 110000, "C", 20240102, 36000000, 3.0, 0.2, s, days, r),
        ("AAA", 20240315, 110000, "P", 20240102, 36000000, 3.0 - (s - 110 * math.exp(-r * days / 365)) - 1.0,
         0.2, s, days, r),
        # A call alone, and a pair without a rate: no output.
        ("AAA", 20240315, 120000, "C", 20240102, 36000000, 1.0, 0.2, s, days, r),
        ("AAA", 20240315, 90000, "C", 20240102, 36000000, 12.0, 0.2, s, days, None),
        ("AAA", 20240315, 90000, "P", 20240102, 36000000, 0.5, 0.2, s, days, None),
    ]
    got = {r.strike: r for r in parity_report(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {100000, 110000}
    assert got[100000].parity_gap == pytest.approx(0.0, abs=1e-12) and not got[100000].violation
    assert got[110000].parity_gap == pytest.approx(1.0) and got[110000].violation
    assert got[110000].tolerance == pytest.approx(0.2)
