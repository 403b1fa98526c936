import pytest
from pyspark.sql import Row

from optlake.plans import jobs
from optlake.plans import reference_sql as R
from optlake.plans.enrich import chain_quote_snapshot
from tests.helpers import assert_same, duck

CASES = [
    ("chain_quote_snapshot", R.CHAIN_QUOTE_SNAPSHOT),
    ("as_underlying_rows", R.UNDERLYING_CHAIN_ROWS),
    ("build_chain", R.STACKED_CHAIN),
    ("split_chain", R.LABELLED_CHAIN_PARTS),
    ("mid_and_spread", R.TWO_SIDED_MID_SPREAD),
    ("days_to_expiry", R.QUOTE_DAYS_TO_EXPIRY),
    ("join_underlying", R.QUOTES_WITH_UNDERLYING),
    ("join_underlying_on_date", R.EOD_WITH_UNDERLYING_BAR),
    ("underlying_dates", R.UNDERLYING_DATES),
    ("join_risk_free_rate_job", R.QUOTE_RISK_FREE_RATE),
    ("pricing_inputs", R.PRICING_INPUTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), sql)


def test_hand_written_chain(spark):
    opt = dict(bid_exchange=1, bid_condition=1, ask_exchange=1, ask_condition=1, date=20240102)
    options = spark.createDataFrame([
        Row(root="AAA", expiration=20240119, strike=100000, right="C", ms_of_day=36000000,
            bid_size=1, bid=2.0, ask_size=1, ask=2.5, **opt),
        Row(root="AAA", expiration=20240301, strike=100000, right="P", ms_of_day=36000000,
            bid_size=1, bid=3.5, ask_size=1, ask=3.0, **opt),
        Row(root="AAA", expiration=20240102, strike=100000, right="C", ms_of_day=36000000,
            bid_size=1, bid=0.0, ask_size=1, ask=0.5, **opt),
        Row(root="AAA", expiration=20240119, strike=105000, right="C", ms_of_day=36000000,
            bid_size=0, bid=0.0, ask_size=1, ask=0.5, **opt),
        Row(root="AAA", expiration=20240119, strike=100000, right="C", ms_of_day=39600000,
            bid_size=1, bid=2.0, ask_size=1, ask=2.5, **opt),
    ])
    stock = spark.createDataFrame([
        Row(symbol="AAA", ms_of_day=36000000, bid_size=5, bid=99.5, ask_size=5, ask=100.5, date=20240102),
        Row(symbol="BBB", ms_of_day=36000000, bid_size=5, bid=49.5, ask_size=5, ask=50.5, date=20240102),
    ])
    got = {(r.expiration, r.strike, r.right): r for r in chain_quote_snapshot(options, stock).collect()}
    assert len(got) == 3
    a = got[(20240119, 100000, "C")]
    assert (a.mid, a.spread, a.mid_right, a.days_between) == (2.25, 0.5, 100.0, 17)
    b = got[(20240301, 100000, "P")]
    assert (b.spread, b.days_between) == (0.5, 59)
    assert got[(20240102, 100000, "C")].days_between == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_quotes_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(jobs.sample_quotes(spark, base), duck(base), R.LATEST_QUOTE_PER_HOUR)
