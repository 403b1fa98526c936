"""The chain snapshot kept current from landing files: each batch rebuilds the days it touches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optlake.plans.enrich import SNAPSHOT_COLS, chain_quote_snapshot
from optlake.session import shared_dir
from optlake.sources.lake import read_partitioned
from optlake.streaming.ingest import FILE, brings_new_files, listed_files, read_landing, with_file

# The snapshot's columns with their types; it is stored by quote date.
SNAPSHOT_FIELDS = [
    ("root", "string"), ("expiration", "int"), ("strike", "bigint"), ("right", "string"), ("date", "int"),
    ("ms_of_day", "bigint"), ("bid", "double"), ("ask", "double"), ("mid", "double"), ("spread", "double"),
    ("mid_right", "double"), ("days_between", "bigint"),
]


def rebuild_days(touched: DataFrame, options: DataFrame, stock: DataFrame, out_path: str,
                 rebuilt: Collection[int] = ()) -> list[int]:
    """Rewrite the snapshot of every touched quote date from all its landed quotes, except dates already
    ``rebuilt`` from the same landed files; returns the dates rewritten.

    A day is rebuilt whenever one of its files lands, however late, so no quote is lost and no
    join state is kept.  Running a batch again writes the same rows.  A day's roots are stored
    together, so the number of files doesn't grow with the roots.
    """
    dates = touched.where("root is not null and date is not null").select("date").distinct().collect()
    days = [r.date for r in dates if r.date not in rebuilt]
    if not days:
        return days
    of_days = lambda quotes: quotes.where(F.col("date").isin(days))
    snapshot = chain_quote_snapshot(of_days(options), of_days(stock))
    (snapshot.select(*SNAPSHOT_COLS).hint("rebalance", "date").sortWithinPartitions("date", "root", "ms_of_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out_path))
    return days


def start_chain_stream(spark: SparkSession, options_dir: str, stock_dir: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep the snapshot at ``out_path`` current with the landing folders of option and underlying
    quotes.  Progress lives in ``checkpoint``; a restart continues with the files not yet seen.

    The landing folders are listed again only when a batch brings files that the last listing lacks, and
    a day is rebuilt once from each listing, however many batches its files come in.
    """
    options = with_file(read_landing(spark, options_dir, "option_quote", True, max_files_per_trigger)).select(
        "root", "date", *FILE)
    stock = with_file(read_landing(spark, stock_dir, "stock_quote", True, max_files_per_trigger)).select(
        F.col("symbol").alias("root"), "date", *FILE)
    files = landed = None
    rebuilt: set[int] = set()

    def apply(batch: DataFrame, epoch_id: int) -> None:
        nonlocal files, landed, rebuilt
        session = batch.sparkSession
        if files is not None:  # both its files and its days are needed
            shared_dir(session)
            batch = batch.distinct().checkpoint()
        if brings_new_files(batch, files):
            files = listed_files(session, options_dir).unionByName(listed_files(session, stock_dir))
            landed = read_landing(session, options_dir, "option_quote"), read_landing(session, stock_dir, "stock_quote")
            rebuilt = set()
        rebuilt.update(rebuild_days(batch, *landed, out_path, rebuilt))

    writer = options.unionByName(stock).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_chain(spark: SparkSession, out_path: str) -> DataFrame:
    """The snapshot that the stream keeps; empty before its first batch."""
    return read_partitioned(spark, out_path, SNAPSHOT_FIELDS).select(*SNAPSHOT_COLS)
