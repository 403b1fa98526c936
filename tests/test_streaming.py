"""Stream ingest of a landing folder: the lake it leaves equals a batch ingest of the same
files and a restart picks up only new files.  Late files and later requests lose nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from optlake.plans import ingest as ING
from optlake.plans.enrich import chain_quote_snapshot
from optlake.sources import lake as L
from optlake.sources.landed import read_landed
from optlake.streaming import chain
from optlake.streaming import ingest as SI
from optlake.streaming.chain import read_chain, rebuild_days, start_chain_stream
from tests.helpers import rows_of


def _stage(df, folder):
    df.repartition("ivl", "symbol", "trade_date").write.mode("append") \
        .partitionBy("ivl", "symbol", "trade_date").parquet(folder)


def _landed(spark, sf0001):
    rows = read_landed(spark, sf0001, "option_quote")
    return rows.withColumn("symbol", F.col("root")).where(F.col("root").isNotNull())


def _lake_rows(spark, lake_root):
    return rows_of([tuple(r) for r in L.read_lake(spark, lake_root, "option_quote").collect()])


def test_stream_equals_batch_and_resumes(spark, sf0001):
    work = tempfile.mkdtemp(prefix="optlake-stream-test-")
    landing, lake, ckpt = (os.path.join(work, n) for n in ("landing", "lake", "checkpoint"))
    landed = _landed(spark, sf0001)
    days = sorted(r.trade_date for r in landed.select("trade_date").distinct().collect())
    cut = days[len(days) // 2]
    _stage(landed.where(F.col("trade_date") < cut), landing)
    SI.start_landing_ingest(spark, landing, "option_quote", lake, ckpt, max_files_per_trigger=64).awaitTermination()
    _stage(landed.where(F.col("trade_date") >= cut), landing)
    SI.start_landing_ingest(spark, landing, "option_quote", lake, ckpt, max_files_per_trigger=64).awaitTermination()

    batch_lake = os.path.join(work, "batch-lake")
    ING.ingest_dataset(SI.read_landing(spark, landing, "option_quote"), "option_quote", batch_lake)
    assert _lake_rows(spark, lake) == _lake_rows(spark, batch_lake)
    assert sum(_lake_rows(spark, lake).values()) == landed.count()


def test_one_root_in_two_folders(spark, sf0001):
    work = tempfile.mkdtemp(prefix="optlake-two-folders-")
    landing, lake, ckpt = (os.path.join(work, n) for n in ("landing", "lake", "checkpoint"))
    landed = _landed(spark, sf0001).where("root = 'KVL.B'")
    _stage(landed.withColumn("symbol", F.when(F.col("trade_date") % 2 == 0, "KVL.B").otherwise("KVL-B")), landing)
    SI.start_landing_ingest(spark, landing, "option_quote", lake, ckpt, max_files_per_trigger=5).awaitTermination()
    assert L.read_lake(spark, lake, "option_quote").count() == landed.count() > 0


def test_partitions_are_rebuilt_once_however_many_batches(spark, sf0001, tmp_path, monkeypatch):
    written, write = [], L.write_partitions

    def record(rows, path, parts, *rest):
        written.extend(map(tuple, rows.select(*parts).distinct().collect()))
        write(rows, path, parts, *rest)

    monkeypatch.setattr(L, "write_partitions", record)
    landing, lake, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "lake", "checkpoint"))
    landed = _landed(spark, sf0001).where("root = 'KVL.B'")
    _stage(landed, landing)

    SI.start_landing_ingest(spark, landing, "option_quote", lake, checkpoint, max_files_per_trigger=3).awaitTermination()
    assert L.read_lake(spark, lake, "option_quote").count() == landed.count() > 0
    assert len(written) == len(set(written)) > 0


def test_batches_hold_each_place_once_and_rows_without_one_are_kept_apart(spark, tmp_path, monkeypatch):
    sizes, rebuild = [], SI.rebuild_touched

    def record(batch, *rest, **more):
        sizes.append(batch.count())
        return rebuild(batch, *rest, **more)

    monkeypatch.setattr(SI, "rebuild_touched", record)
    landing, lake, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "lake", "checkpoint"))
    kinds = [("AA", 20240102), ("AA", 20240203), (None, 20240102), ("AA", None), ("", 20240102)]
    for part, repeats in enumerate((3, 1)):
        rows = [(root, day, "1h", root, float(n % 2)) for root, day in (kinds if part == 0 else kinds[:2]) for n in range(repeats)]
        found = spark.createDataFrame(rows, "root string, trade_date int, ivl string, symbol string, bid double")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SI.landed_schema("option_quote") if f.name not in found.columns]
        found.select("*", *missing).coalesce(1).write.mode("append").parquet(landing)
    SI.start_landing_ingest(spark, landing, "option_quote", lake, checkpoint, max_files_per_trigger=1).awaitTermination()

    assert sorted(sizes) == [2, 5]
    stored = L.read_lake(spark, lake, "option_quote").groupBy("root", "trade_date", "bid").count().collect()
    assert sorted(map(tuple, stored)) == [("AA", d, b, n) for d in (20240102, 20240203) for b, n in ((0.0, 3), (1.0, 1))]
    apart = spark.read.parquet(f"{lake}/_quarantine/option_quote")
    assert rows_of(map(tuple, apart.select("root", "trade_date", "bid").collect())) == {
        (None, 20240102, 0.0): 2, (None, 20240102, 1.0): 1, ("AA", None, 0.0): 2, ("AA", None, 1.0): 1}
    assert len(list((tmp_path / "lake/_quarantine/option_quote").glob("epoch=*"))) == 2


def test_chain_stream_keeps_quotes_that_land_late(spark, sf0001):
    work = tempfile.mkdtemp(prefix="optlake-chain-stream-")
    paths = [os.path.join(work, n) for n in ("option", "stock", "out", "checkpoint")]
    options, stock = _landed(spark, sf0001), read_landed(spark, sf0001, "stock_quote")
    early = sorted(r.trade_date for r in options.select("trade_date").distinct().collect())[3]
    for late in (False, True):  # the earliest days land last
        _stage(options.where((F.col("trade_date") <= early) == F.lit(late)), paths[0])
        _stage(stock.where((F.col("trade_date") <= early) == F.lit(late)), paths[1])
        start_chain_stream(spark, *paths).awaitTermination()
    want = chain_quote_snapshot(options, stock)
    assert rows_of(map(tuple, read_chain(spark, paths[2]).collect())) == rows_of(map(tuple, want.collect()))


def test_chain_days_are_rebuilt_once_from_the_files_that_have_landed(spark, sf0001, tmp_path, monkeypatch):
    built, snapshot = [], chain.chain_quote_snapshot

    def record(options, stock):
        built.append(sorted(r.date for r in options.select("date").distinct().collect()))
        return snapshot(options, stock)

    monkeypatch.setattr(chain, "chain_quote_snapshot", record)
    paths = [f"{tmp_path}/{n}" for n in ("option", "stock", "out", "checkpoint")]
    options = _landed(spark, sf0001).where("root = 'KVL.B'")
    stock = read_landed(spark, sf0001, "stock_quote").where("symbol = 'KVL.B'")
    day = options.join(stock, ["date", "ms_of_day"]).agg(F.min("date")).first()[0]
    options, stock = options.where(F.col("date") == day), stock.where(F.col("date") == day)

    options.repartition(3).write.parquet(paths[0])
    stock.repartition(3).write.parquet(paths[1])
    stream = start_chain_stream(spark, *paths, max_files_per_trigger=1, available_now=False, processing_time="0 seconds")
    stream.processAllAvailable()
    assert built == [[day]]
    options.coalesce(1).write.mode("append").parquet(paths[0])  # one more file of the day, while the stream runs
    stream.processAllAvailable()
    stream.stop()
    assert built == [[day]] * 2
    want = snapshot(options.unionByName(options), stock)
    assert rows_of(map(tuple, read_chain(spark, paths[2]).collect())) == rows_of(map(tuple, want.collect()))
    assert want.count() > 0


def test_chain_files_do_not_grow_with_the_roots(spark, tmp_path):
    quote = {"ms_of_day": 1, "bid_size": 1, "bid": 1.0, "ask_size": 1, "ask": 2.0}
    quotes = spark.range(40).select(
        F.concat(F.lit("R"), F.col("id") % 20).alias("symbol"), (20240102 + F.floor(F.col("id") / 20)).cast("int").alias("date"),
        *(F.lit(v).alias(c) for c, v in quote.items()))
    options = quotes.withColumnsRenamed({"symbol": "root"}).withColumns(
        {"expiration": F.lit(20240202), "strike": F.lit(5000).cast("long"), "right": F.lit("C")})
    rebuild_days(options.select("root", "date"), options, quotes, f"{tmp_path}/out")
    assert read_chain(spark, f"{tmp_path}/out").count() == 40
    assert len(list((tmp_path / "out").rglob("*.parquet"))) <= 4
