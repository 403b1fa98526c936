"""Line deduplication with overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _windows(docs: DataFrame, key: list[Column], text: Column, size: int) -> DataFrame:
    """(key, start, h1, h2) of every run of ``size`` consecutive lines; a shorter text is one.

    Each line is hashed once, with two seeds, so that unequal windows don't meet by chance.
    """
    lines = docs.select(*key, F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), line.rlike(r"\S").alias("filled"))).alias("lines"))
    count = F.greatest(F.size("lines") - (size - 1), F.lit(1))
    runs = F.arrays_zip(*(F.slice("lines", F.lit(k + 1), count).alias(f"line{k}") for k in range(size)))
    window = [F.col("window")[f"line{k}"] for k in range(size)]
    names = [c for c in lines.columns if c != "lines"]
    return lines.select(*names, F.posexplode(runs).alias("start", "window")).where(
        F.greatest(*(line["filled"] for line in window))).select(
        *names, "start", *(F.xxhash64(*(line[h] for line in window)).alias(h) for h in ("h1", "h2")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        size: int = WINDOW) -> DataFrame:
    """The same rows and columns, without lines that repeat an earlier passage.

    A passage is ``size`` consecutive lines, or the whole of a shorter text. Its first occurrence,
    by id and then position, stays; the lines that later ones cover are removed, with overlapping
    windows merged. Windows of white space alone never repeat. Rows of equal id and text count as
    one document, and each keeps the same lines. Null ids come first. A null text stays null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = [F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version")]
    found = _windows(docs, key, text, size)
    place = F.struct("doc", "version", "start")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = first.where("first != last").select("h1", "h2", "first")
    covered = (found.join(repeated, ["h1", "h2"]).where(place > F.col("first"))
               .select("doc", "version", F.explode(F.sequence("start", F.col("start") + (size - 1))).alias("line"))
               .groupBy("doc", "version").agg(F.collect_set("line").alias("gone"))
               .withColumnsRenamed({"doc": "d", "version": "v"}))
    joined = docs.select(F.struct("*").alias("row"), *key).join(
        covered, F.col("doc").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v")), "left")
    old = F.col("row")[text_col]
    joined = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(old, "\n", -1)))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n")
    new = F.when(F.col("gone").isNull(), old).otherwise(kept)
    return joined.select(*(new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
