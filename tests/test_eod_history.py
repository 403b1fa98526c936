from optlake.operators.quality import stock_eod_gaps
from optlake.plans import jobs


def test_gaps_of_daily_bars(spark):
    """Invented bars and reports around the Presidents' Day week of 2024."""
    bars = spark.createDataFrame([("AA", 20240216), ("AA", 20240221), ("AA", 20240221), (None, 20240216)], "symbol string, date int")
    reports = spark.createDataFrame([("AA", 20240220), ("AA", 20240220), ("AA", 20240222), ("BB", 20240216)], "root string, date int")
    closures = spark.createDataFrame([(20240222,), (20240222,)], "closure_date int")
    got = sorted(map(tuple, stock_eod_gaps(bars, reports, closures).collect()))
    assert got == [("AA", 20240220, 2, False), ("AA", 20240222, 1, True), ("BB", 20240216, 1, False)]


def test_lagged_greeks(spark, sf0001):
    columns = ["root", "expiration", "strike", "right", "date", "mid", "risk_free_rate", "delta"]
    now = jobs.eod_greeks_history(spark, sf0001, lag_months=0).select(*columns)
    assert sorted(map(repr, now.collect())) == sorted(map(repr, jobs.enrich_eod_chain(spark, sf0001).select(*columns).collect()))
    rates = {(r.year, r.month): r.rate for r in jobs.normalize_tbill_rates_job(spark, sf0001).collect()}
    lagged = jobs.eod_greeks_history(spark, sf0001).select("date", "risk_free_rate").distinct().collect()
    for row in lagged:
        month = row.date // 100 - 1 if row.date // 100 % 100 > 1 else (row.date // 10000 - 1) * 100 + 12
        want = rates.get((month // 100, month % 100))
        assert row.risk_free_rate == (None if want is None else want / 100)
