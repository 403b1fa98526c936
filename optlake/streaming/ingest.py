"""Landing ingest as a stream: each batch of newly landed files rebuilds the lake partitions
those files touch, from every landed row of those partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optlake import schemas as S
from optlake.plans.ingest import lake_rows, placeable
from optlake.session import shared_dir
from optlake.sources import lake as L

# Columns that name a landed file and tell whether it was replaced.
FILE = ["__file", "__modified"]


def landed_schema(dataset: str):
    """Schema of landed files of a dataset under ``ivl=/symbol=/trade_date=`` folders."""
    fields = S.VENDOR[dataset] + [("ivl", "string"), ("symbol", "string"), ("trade_date", "int")]
    return S.struct(fields)


def read_landing(spark: SparkSession, landing_dir: str, dataset: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files of a dataset, as a table or, with ``stream``, as a stream taking
    files in order of arrival (modification time)."""
    schema = landed_schema(dataset)
    if stream:
        reader = spark.readStream.schema(schema).option("latestFirst", False)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(landing_dir)
    return spark.read.schema(schema).parquet(landing_dir)


def _as_lake_rows(df: DataFrame, dataset: str) -> DataFrame:
    if dataset in S.OPTION_DATASETS:
        df = df.drop("symbol")
    return lake_rows(df, dataset)


def listed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(file, modified) of the landed files as they are now; their content isn't read."""
    return with_file(spark.read.format("binaryFile").load(landing_dir)).select(*FILE)


def brings_new_files(batch: DataFrame, files: DataFrame | None) -> bool:
    """Whether a batch has rows of a file that ``files`` lack, or have as it was before a change. Only the
    batch's own files are looked up, so that this takes no longer as more files land."""
    if files is None:
        return True
    brought = batch.select(*FILE).distinct()
    names = [r[0] for r in brought.select(FILE[0]).distinct().collect()]
    return not brought.join(files.where(F.col(FILE[0]).isin(names)), FILE, "left_anti").isEmpty()


def with_file(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias(FILE[0]), F.col("_metadata.file_modification_time").alias(FILE[1]))


def places(landed: DataFrame, dataset: str) -> DataFrame:
    """Root, interval and file day of landed rows, which decide their lake partition, with their file."""
    root = "symbol" if dataset in S.STOCK_DATASETS else "root"
    return with_file(landed).select(F.col(root).alias("root"), "ivl", "trade_date", *FILE)


def rebuild_touched(batch: DataFrame, landed: DataFrame, dataset: str, lake_root: str, epoch_id: int,
                    granularity: str = "monthly", rebuilt: DataFrame | None = None) -> DataFrame:
    """Rewrite the lake partitions that ``batch`` touches from all ``landed`` rows of them, except those
    already ``rebuilt`` from the same landed files; returns the keys of all partitions rebuilt so far.

    ``batch`` has the :func:`places` of newly landed rows, each once. Rows without a root or file day go
    to a quarantine folder of the epoch; only files that have some are read for them.

    The landing scan is pruned to the intervals and the span of file months that the batch
    touches; which rows belong is then decided by their own root, so files of one root may lie in
    several folders.  The rewrite depends only on the landed files, so running an epoch again
    after a failure writes the same partitions with the same rows.
    """
    parts = S.partition_cols(granularity)
    shared_dir(batch.sparkSession)
    touched = L.with_partitions(placeable(batch), granularity).select(*parts).distinct()
    if rebuilt is not None:
        touched = touched.join(rebuilt, parts, "left_anti")
    touched = touched.checkpoint()
    month = F.col("year") * 100 + F.col("month")
    span = touched.agg(F.min(month).alias("lo"), F.max(month).alias("hi"), F.collect_set("ivl").alias("ivls")).first()
    if span.lo is not None:
        source = landed.where(F.col("ivl").isin(span.ivls) & F.col("trade_date").between(span.lo * 100 + 1, span.hi * 100 + 31))
        rows = L.in_partitions(L.with_partitions(placeable(_as_lake_rows(source, dataset)), granularity), touched)
        L.write_partitions(rows, L.table_path(lake_root, dataset, granularity), parts, L.SORT_COLS[dataset])
    unplaced = F.col("root").isNull() | F.col("trade_date").isNull()
    files = [r[0] for r in batch.where(unplaced).select(FILE[0]).distinct().collect()]
    q = _as_lake_rows(landed.where(F.col("_metadata.file_path").isin(files)), dataset).where(unplaced)
    q.write.mode("ignore").parquet(f"{lake_root.rstrip('/')}/_quarantine/{dataset}/epoch={epoch_id}")
    if rebuilt is None or span.lo is None:
        return touched if rebuilt is None else rebuilt
    return rebuilt.unionByName(touched).repartition(*parts).checkpoint()


def start_landing_ingest(spark: SparkSession, landing_dir: str, dataset: str, lake_root: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream newly landed files of ``dataset`` into the lake.  Progress lives in
    ``checkpoint``; a restart picks up the first file not yet committed.

    A batch is read once, for the places of its rows. The landing folder is listed again only when a
    batch brings files that the last listing lacks. A partition is rebuilt once from each listing,
    however many batches its files come in; what is rebuilt isn't remembered over a restart, so
    nothing depends on a run that stopped.
    """
    stream = places(read_landing(spark, landing_dir, dataset, stream=True, max_files_per_trigger=max_files_per_trigger), dataset)
    files = landed = rebuilt = None

    def apply(batch: DataFrame, epoch_id: int) -> None:
        nonlocal files, landed, rebuilt
        shared_dir(batch.sparkSession)
        batch = batch.distinct().checkpoint()
        if brings_new_files(batch, files):
            files = listed_files(batch.sparkSession, landing_dir).repartition(*FILE).checkpoint()
            landed, rebuilt = read_landing(batch.sparkSession, landing_dir, dataset), None
        rebuilt = rebuild_touched(batch, landed, dataset, lake_root, epoch_id, rebuilt=rebuilt)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
