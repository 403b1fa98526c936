"""Rebuilding stale partitions and loading an index's history; all rows are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from optlake import schemas as S
from optlake.plans import jobs
from optlake.plans import reference_sql as R
from optlake.plans import upkeep
from optlake.plans.ingest import ingest_dataset, ingest_force_refresh
from optlake.plans.upkeep import backfill_index_eod, compact_months, refresh_stale_partitions, replaced_files
from optlake.sources.lake import read_lake
from tests.helpers import assert_same, duck

LAKE = "dataset string, ivl string, root string, year int, month int, day int, modified timestamp"
PAGE = ("<table><tr><th>Symbol</th></tr>" + "<tr><td>AA</td></tr>" * 2 + "<tr><td>BB</td></tr></table>")


def landed(spark, rows):
    """Landed tables of every market dataset with (dataset, symbol, file day) rows."""
    tables = {}
    for dataset in S.MARKET_DATASETS:
        fields = S.landed_fields(dataset)
        made = [{"root": s, "symbol": s, "trade_date": d, "date": d, "ivl": "1d"} for name, s, d in rows if name == dataset]
        tables[dataset] = spark.createDataFrame([tuple(r.get(n) for n, _ in fields) for r in made], S.struct(fields))
    return tables


def test_only_stale_partitions_are_rebuilt(spark, tmp_path):
    noon, later = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2)
    files = spark.createDataFrame([
        ("stock_eod", "1d", "AA", 2024, 1, None, noon), ("stock_eod", "1d", "BB", 2024, 1, 3, noon),
        ("stock_eod", "1d", "BB", 2024, 1, 4, noon), ("stock_eod", "1d", "CC", 2024, 1, None, noon),
        ("stock_eod", "1d", "DD", 2024, 1, None, noon), ("stock_eod", "1d", "DD", 2024, 1, None, later)], LAKE)
    landing = spark.createDataFrame([
        ("stock_eod", "1d", "AA", 20240103, later), ("stock_eod", "1d", "AA", 20240104, later), ("stock_eod", "1d", "AA", 20240105, noon),
        ("stock_eod", "1d", "BB", 20240104, later), ("stock_eod", "1d", "CC", 20240104, later), ("stock_eod", "1d", "DD", 20240104, later)],
        "dataset string, ivl string, symbol string, trade_date int, modified timestamp")
    rows = landed(spark, [("stock_eod", "AA", 20240103), ("stock_eod", "AA", 20240103), ("stock_eod", "AA", 20240201),
                          ("stock_eod", "BB", 20240103), ("stock_eod", "BB", 20240104), ("stock_eod", "DD", 20240104)])
    got = refresh_stale_partitions(spark, landing, files, rows, str(tmp_path)).collect()
    assert sorted((r.root, r.day or 0, r.late_files, r.newest_landed, r.rows_written) for r in got) == [
        ("AA", 0, 2, later, 2), ("BB", 4, 1, later, 1)]
    assert read_lake(spark, str(tmp_path), "stock_eod").count() == 2


def test_refresh_reports_only_what_it_rebuilds(spark, tmp_path):
    requests = spark.createDataFrame(
        [(k, "stock_eod", s, 20240102, 20240131, 86_400_000, "monthly", True, dt.datetime(2024, 2, 1)) for k, s in enumerate(["AA", "BB", "CC"])],
        "request_id long, dataset string, root string, start_date int, end_date int, interval_ms long, granularity string, "
        "force_refresh boolean, requested_at timestamp")
    both = landed(spark, [("stock_eod", "AA", 20240103), ("stock_eod", "BB", 20240103), ("stock_eod", "", 20240103)])
    later = landed(spark, [("stock_eod", "AA", 20240103), ("stock_eod", "AA", 20240104)])

    def refresh(tables):
        return sorted((r.root, r.year, r.month, r.rows_written)
                      for r in ingest_force_refresh(spark, requests, tables, str(tmp_path)).collect())

    assert refresh(both) == [("AA", 2024, 1, 1), ("BB", 2024, 1, 1)]
    for _ in range(2):
        assert refresh(later) == [("AA", 2024, 1, 2)]
        assert sorted(r.root for r in read_lake(spark, str(tmp_path), "stock_eod").collect()) == ["AA", "AA", "BB"]
    assert refresh(landed(spark, [])) == []


def test_index_history(spark, tmp_path):
    pages = spark.createDataFrame([("sp500", PAGE)], "index_name string, html string")
    files = spark.createDataFrame([("stock_eod", "1d", "AA", 2024, 1, None, None), ("stock_eod", "1d", "AA", 2024, 2, 5, None)], LAKE)
    rows = landed(spark, [("stock_eod", "AA", 20240103), ("stock_eod", "AA", 20240205), ("stock_eod", "AA", 20240205),
                          ("option_eod", "BB", 20240131), ("option_eod", "ZZ", 20240131)])

    def run(start=20240131, end=20240202, name="sp500"):
        got = backfill_index_eod(spark, pages, name, start, end, rows, files, str(tmp_path))
        return sorted(map(tuple, got.collect()))

    assert run() == [("AA", "option_eod", 0, 0, 2, 0), ("AA", "stock_eod", 1, 1, 0, 2),
                     ("BB", "option_eod", 0, 1, 1, 1), ("BB", "stock_eod", 0, 0, 2, 0)]
    assert run() == [("AA", "option_eod", 0, 0, 2, 0), ("AA", "stock_eod", 2, 0, 0, 0),
                     ("BB", "option_eod", 1, 0, 1, 0), ("BB", "stock_eod", 0, 0, 2, 0)]
    for bad in ({"name": "unknown"}, {"start": 20240301}):
        with pytest.raises(ValueError):
            run(**bad)


def test_daily_partitions_become_whole_months(spark, tmp_path):
    lake = str(tmp_path)
    files = spark.createDataFrame([
        (f"{s}/{m}/{d}", "stock_eod", "1d", s, 2024, m, d, 3 << 20) for s, m, d in (
            ("AA", 1, 3), ("AA", 1, 4), ("AA", 1, None), ("AA", 2, None), ("BB", 1, 3), ("CC", 1, 3))],
        "path string, dataset string, ivl string, root string, year int, month int, day int, length long")
    rows = landed(spark, [("stock_eod", "AA", d) for d in (20240103, 20240103, 20240108, 20240131, 20240201)]
                  + [("stock_eod", "BB", 20240103), ("option_eod", "CC", 20240103)])
    ingest_dataset(landed(spark, [("stock_eod", "AA", d) for d in (20240103, 20240201, 20240202)])["stock_eod"], "stock_eod", lake)

    def compact(listing):
        return sorted(map(tuple, compact_months(spark, listing, rows, lake, file_bytes=4 << 20).collect()))

    assert compact(files) == [("stock_eod", "1d", "AA", 2024, 1, 2, 2, 4), ("stock_eod", "1d", "BB", 2024, 1, 1, 0, 1)]
    stored = read_lake(spark, lake, "stock_eod")
    assert sorted((r.root, r.trade_date) for r in stored.collect()) == [
        ("AA", 20240103), ("AA", 20240103), ("AA", 20240108), ("AA", 20240131), ("AA", 20240201), ("AA", 20240202), ("BB", 20240103)]
    assert sorted(r.path for r in replaced_files(spark, lake).collect()) == ["AA/1/3", "AA/1/4", "BB/1/3"]
    assert compact(files) == []
    late = files.where("path = 'AA/1/3'").withColumn("path", F.lit("AA/1/3-late"))
    assert compact(files.unionByName(late)) == [("stock_eod", "1d", "AA", 2024, 1, 1, 2, 4)]
    assert read_lake(spark, lake, "stock_eod").count() == 7


def test_compaction_shuffles_only_rows_of_its_months(spark, tmp_path, monkeypatch):
    joins, write = [], upkeep.L.write_partitions

    def record(rows, *rest):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        joins.append(("BroadcastHashJoin" in plan, "Exchange hashpartitioning" in plan))
        write(rows, *rest)

    monkeypatch.setattr(upkeep.L, "write_partitions", record)
    rows = landed(spark, [("stock_eod", *r) for r in (
        ("AA", 20240102), ("AA", 20240102), ("AA", 20240105), ("BB", 20240102), (None, 20240102), ("AA", None), ("", 20240102), ("AA", 20240201))])
    files = spark.createDataFrame([("stock_eod", "1d", "AA", 2024, 1, 2, "a", 10), ("stock_eod", "1d", None, 2024, 1, 2, "b", 10)],
                                  "dataset string, ivl string, root string, year int, month int, day int, path string, length long")
    for most, lake in ((upkeep.SENT_MONTHS, "few"), (0, "many")):
        monkeypatch.setattr(upkeep, "SENT_MONTHS", most)
        done = compact_months(spark, files, rows, f"{tmp_path}/{lake}").collect()
        assert list(map(tuple, done)) == [("stock_eod", "1d", "AA", 2024, 1, 1, 1, 3)]
        stored = read_lake(spark, f"{tmp_path}/{lake}", "stock_eod").select("root", "trade_date").collect()
        assert sorted(map(tuple, stored)) == [("AA", 20240102), ("AA", 20240102), ("AA", 20240105)]
    assert joins[0] == (True, False)


def test_compaction_of_the_listed_lake(spark, sf001):
    assert_same(jobs.compact_lake(spark, sf001), duck(sf001), R.MONTHS_MERGED_FROM_DAYS)
