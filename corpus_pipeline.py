"""From raw documents to token ids: clean, deduplicate, decontaminate, encode.

Each stage is a function of a session, the documents its predecessor kept and the folder with the
other tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.llm.bpe import encode
from optlake.llm.contamination import find_contamination
from optlake.llm.line_dedup import drop_repeated_lines
from optlake.llm.simhash import near_duplicates
from optlake.llm.toxicity import drop_toxic, fit
from optlake.session import run_dir


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a network trained on the labelled ones finds toxic."""
    return drop_toxic(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that repeat an earlier passage of three lines; every document stays."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key")
    heads = groups.where(F.col("key").eqNullSafe(F.col("component_id"))).select("key").distinct()
    kept = docs.select(F.struct("*").alias("row"), key.alias("key")).join(heads, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"), "row")
    return found.where("not contaminated").select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE token ids of every document."""
    return encode(docs).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("toxicity", keep_civil),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in a folder of tables that come through all stages.

    Every stage's result is written to the session's shared folder and read again by the next.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
