import pytest

from optlake.plans import jobs
from optlake.plans import reference_sql as R
from tests.helpers import assert_same, duck

CASES = [
    ("trading_calendar", R.TRADING_DAYS_OVER_CLOSURE_SPAN),
    ("filter_trading_days", R.EOD_ON_TRADING_DAYS),
    ("interval_label", R.REQUEST_INTERVAL_LABELS),
    ("validate_requests", R.REQUEST_VALIDITY),
    ("expected_coverage", R.REQUEST_COVERAGE),
    ("missing_partitions", R.PARTITIONS_MISSING_FROM_LAKE),
    ("partition_completeness", R.PARTITION_DAY_COMPLETENESS),
    ("coverage_gap_report", R.REQUEST_GAP_DAYS),
    ("late_rows_report", R.LATE_ROWS_BY_FILE_DAY),
    ("crossed_quote_report", R.QUOTE_QUALITY_COUNTS),
    ("underlying_match_rate", R.UNDERLYING_MATCH_RATES),
    ("landing_duplicate_files", R.DUPLICATE_LANDING_DAYS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), sql)
