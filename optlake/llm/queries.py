"""Corpus jobs over a folder of Parquet tables: each reads whole tables and returns one row per
document or page, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optlake.llm import quality as text_quality
from optlake.llm.alignment import align_tokens
from optlake.llm.bpe import decode, encode
from optlake.llm.centroids import cluster_vectors
from optlake.llm.contamination import find_contamination
from optlake.llm.licenses import scan_licenses
from optlake.llm.line_dedup import drop_repeated_lines
from optlake.llm.personal_data import find_personal_data
from optlake.llm.simhash import near_duplicates
from optlake.llm.suffix_dedup import drop_repeated_strings
from optlake.llm.toxicity import fit, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions, labels and obligations of every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and which documents are contaminated."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated", "longest")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokens = encode(_table(spark, folder, "documents"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    keyed = tokens.select(F.struct("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                                   F.sha2(ids.cast("binary"), 256).alias("ids_sha256")).alias("row"), "tokens")
    return decode(keyed, "row").select("row.*", F.sha2("bytes", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage."""
    return drop_repeated_lines(_table(spark, folder, "documents")).withColumn("n_chars", F.length("text").cast("long"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data, and of words that give it away, in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    spans = lambda column, kind: F.transform(column, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"]))
    base = spans("entities", lambda s: s["kind"])
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, spans("terms", lambda s: F.lit("term"))), ",").alias("spans"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels by id."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scores = score_toxicity(docs, fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that documents with smaller ids hold in strings of 50 or more."""
    found = drop_repeated_strings(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every whole vector, with the sums by cluster and over all."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    by_cluster = inertia.join(found.centroids.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return found.assigned.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its pairs of tokens are."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
    return align_tokens(_table(spark, folder, "documents"), keep=digest).withColumnRenamed("groups", "groups_sha256")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels by id."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scores = text_quality.score_quality(docs, text_quality.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
