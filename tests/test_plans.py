"""Plan checks: lake retrieval and month loads prune partitions at the scan, and the chain
jobs push their filters and column choice into the Parquet reads."""

import os
import tempfile

import pytest

from optlake.plans import ingest as ING
from optlake.plans import jobs
from optlake.sources import lake as L
from optlake.sources.landed import read_landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _partition_filters(plan):
    return [seg.split("]", 1)[0] for seg in plan.split("PartitionFilters: [")[1:]]


@pytest.fixture(scope="module")
def lake_root(spark, sf0001):
    root = tempfile.mkdtemp(prefix="optlake-plan-test-")
    for dataset in ("option_quote", "option_eod"):
        ING.ingest_dataset(read_landed(spark, sf0001, dataset), dataset, root)
    return root


def test_retrieve_prunes_interval_root_and_months(spark, lake_root):
    lake = L.read_lake(spark, lake_root, "option_quote")
    filters = " ".join(_partition_filters(_plan(L.retrieve(lake, ["KVL.B"], 20240214, 20240415, "30m"))))
    for col in ("ivl", "root", "year", "month"):
        assert col in filters


def test_month_range_load_prunes_root_and_months(spark, lake_root):
    lake = L.read_lake(spark, lake_root, "option_eod")
    df = L.load_eod(lake, "KVL.B", 202402, 202403, strict=False)
    filters = " ".join(_partition_filters(_plan(df)))
    assert "root" in filters and "year" in filters and "month" in filters


def test_chain_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.chain_quote_snapshot(spark, sf0001))
    pushed = [seg.split("]", 1)[0] for seg in plan.split("PushedFilters: [")[1:]]
    assert any("GreaterThan(bid_size,0)" in p and "GreaterThan(ask_size,0)" in p for p in pushed)
    schemas = [seg.split(">", 1)[0] for seg in plan.split("ReadSchema: struct<")[1:]]
    assert all("bid_exchange" not in s and "trade_date" not in s for s in schemas)


def test_rate_table_is_the_only_forced_broadcast(spark, sf0001):
    df = jobs.enrich_option_chain(spark, sf0001)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("strategy=broadcast") == 1
