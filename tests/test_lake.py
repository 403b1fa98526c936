import pytest
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from optlake.plans.retrieval import retrieve_request_range
from optlake.sources import lake as LAKE
from tests.helpers import assert_same, duck

CASES = [
    ("ingest_option_quotes", R.INGESTED_OPTION_QUOTES),
    ("ingest_option_eod", R.INGESTED_OPTION_EOD),
    ("ingest_stock_quotes", R.INGESTED_STOCK_QUOTES),
    ("ingest_stock_eod", R.INGESTED_STOCK_EOD),
    ("lake_file_layout", R.OPTION_QUOTE_PARTITION_LAYOUT),
    ("write_lake", R.EOD_BY_QUOTE_MONTH),
    ("ingest_incremental", R.INCREMENTAL_LOAD_COUNTS),
    ("ingest_force_refresh", R.REFRESH_LOAD_COUNTS),
    ("ingest_tbill_rates", R.MONTHLY_BILL_RATES_TEXT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(getattr(jobs, job)(spark, base), duck(base), sql)


@pytest.fixture(scope="module")
def small_lake_root(spark, tmp_path_factory):
    """Invented end-of-day rows: (root, quote date, file day), some filed weeks later."""
    rows = [("AA", 20240130, 20240131), ("AA", 20240229, 20240411), ("AA", 20240430, 20240501), ("AA", 20240515, 20240515),
            ("BB", 20240115, 20240115)]
    fields = ", ".join(f"{n} {t}" for n, t in S.lake_fields("option_eod", "monthly") if n not in ("year", "month"))
    frame = spark.createDataFrame(rows, "root string, date int, trade_date int").withColumn("ivl", F.lit("1d"))
    typed = frame.select(*(F.col(n) if n in frame.columns else F.lit(None).cast(t).alias(n)
                           for n, t in (f.rsplit(" ", 1) for f in fields.split(", "))))
    root = str(tmp_path_factory.mktemp("lake"))
    LAKE.write_lake(typed, root, "option_eod")
    return root


@pytest.fixture(scope="module")
def small_lake(spark, small_lake_root):
    return LAKE.read_lake(spark, small_lake_root, "option_eod")


def _dates(rows):
    return sorted(r.date for r in rows.collect())


def test_retrieve_returns_rows_filed_much_later(small_lake):
    assert _dates(LAKE.retrieve(small_lake, ["AA"], 20240201, 20240301, "1d")) == [20240229]
    assert _dates(LAKE.retrieve(small_lake, ["AA"], 20240410, 20240415, "1d")) == []
    assert _dates(LAKE.retrieve(small_lake, ["AA"], 20240410, 20240415, "1d", whole_months=True)) == [20240430]


def test_retrieve_without_roots_returns_all(small_lake):
    assert _dates(LAKE.retrieve(small_lake, None, 20240101, 20240131, "1d")) == [20240115, 20240130]


def test_jobs_read_an_existing_lake(spark, small_lake_root):
    assert _dates(jobs.load_eod_history(spark, small_lake_root, "BB")) == [20240115]
    with pytest.raises(ValueError, match="202403"):
        jobs.load_eod_history(spark, small_lake_root, "AA")
    assert jobs.retrieve(spark, small_lake_root, 20240101, 20240131, "1d").count() == 0  # it holds no quotes


def test_requests_get_rows_filed_much_later(spark, small_lake):
    requests = spark.createDataFrame([(1, "option_eod", "AA", 20240201, 20240430, 86_400_000, "monthly", False)],
                                     "request_id long, dataset string, root string, start_date int, end_date int, "
                                     "interval_ms long, granularity string, force_refresh boolean")
    assert _dates(retrieve_request_range(small_lake, requests, "option_eod")) == [20240229, 20240430]


def test_strict_loads_name_missing_months(small_lake):
    for months in [(202403,), (202403, 202404), (202402, 202403), (202401, 202405)]:
        with pytest.raises(ValueError, match="202403"):
            LAKE.load_eod(small_lake, "AA", *months)
    assert _dates(LAKE.load_eod(small_lake, "AA", 202402, 202404, strict=False)) == [20240229, 20240430]
    assert _dates(LAKE.load_eod(small_lake, "AA", 202404, 202407)) == [20240430, 20240515]
    assert _dates(LAKE.load_eod(small_lake, "AA", 202402)) == [20240229]


@pytest.mark.parametrize("selector", [{}, {"end_month": 202402}, {"start_month": 202403, "end_month": 202402}])
def test_bad_selectors_raise(small_lake, selector):
    with pytest.raises(ValueError):
        LAKE.load_eod(small_lake, "AA", **selector)


def test_partitions_are_dealt_by_their_number(spark):
    rows = spark.range(0, 40_000, 1, 3).select((F.col("id") % 1000).alias("part"), "id").unionByName(
        spark.range(3_000).select(F.lit(5).alias("part"), "id"))
    dealt = LAKE.deal_partitions(rows, ["part"], ["id"], max_records=1_000).select(F.spark_partition_id().alias("task"), "*")
    assert max(r.n for r in dealt.groupBy("task").agg(F.count_distinct("part").alias("n")).collect()) < 3 * LAKE.FILES_PER_TASK
    assert dealt.where("part = 5").select("task").distinct().count() > 1
    assert dealt.where("part = 6").select("task").distinct().count() == 1
    assert sorted(map(tuple, dealt.select("part", "id").collect())) == sorted(map(tuple, rows.collect()))


def test_rows_of_other_partitions_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.col("id").alias("n"), (F.col("id") % 50).alias("root"))
    keys = spark.range(3).select(F.col("id").alias("root")).repartition(2).checkpoint()
    kept = LAKE.in_partitions(rows, keys)
    assert sorted({r.root for r in kept.collect()}) == [0, 1, 2] and kept.count() == 60
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
