"""Exact k-means over integer vectors that measures few distances a round.

Every vector remembers its nearest and its second-nearest centroid, an upper bound of its distance
to the first and a lower bound of its distance to all others. While the bounds prove that the
nearest centroid can't have changed, nothing is measured. Otherwise the search starts from the
closer of the two remembered centroids and visits that one's neighbours in order of distance. It
ends at the first neighbour outside a ball that shrinks with every closer centroid found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optlake.session import run_dir

# Bounds are floating-point; this margin keeps their rounding from deciding anything.
MARGIN = 1e-9
# Components must stay below this, so that a squared distance fits a long.
LARGEST = 1 << 27


@dataclass
class Clustering:
    """``assigned`` holds (id, cluster, distance) of every vector, ``centroids`` (cluster, centroid)."""

    assigned: DataFrame
    centroids: DataFrame


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    gap = points - others
    return np.einsum("ij,ij->i", gap, gap)


@dataclass
class Bounds:
    """What the vectors of a block remember between rounds, one entry each."""

    near: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, size: int, clusters: int) -> Bounds:
        return cls(np.zeros(size, np.int32), np.full(size, min(1, clusters - 1), np.int32),
                   np.full(size, np.inf), np.full(size, -np.inf))


def assign(points: np.ndarray, centroids: np.ndarray, moved: np.ndarray, bounds: Bounds) -> None:
    """Brings the bounds of a block up to date after each centroid has moved by up to ``moved``.

    Of equally near centroids the one with the smaller number wins.
    """
    count = len(centroids)
    between = np.sqrt(squared_distances(np.repeat(centroids, count, 0), np.tile(centroids, (count, 1)))).reshape(count, count)
    np.fill_diagonal(between, -1)
    neighbours = np.argsort(between, axis=1, kind="stable")  # each row starts with the centroid itself
    np.fill_diagonal(between, np.inf)
    half = between.min(axis=1) / 2

    farthest = int(moved.argmax())
    most_of_others = np.full(count, moved[farthest])
    most_of_others[farthest] = np.delete(moved, farthest).max(initial=0)
    bounds.upper += moved[bounds.near]
    bounds.lower -= most_of_others[bounds.near]

    def unproven(rows: np.ndarray) -> np.ndarray:
        least = np.maximum(half[bounds.near[rows]], bounds.lower[rows])
        return bounds.upper[rows] * (1 + MARGIN) >= least * (1 - MARGIN)

    rows = np.flatnonzero(unproven(np.arange(len(points))))
    best = squared_distances(points[rows], centroids[bounds.near[rows]])
    bounds.upper[rows] = np.sqrt(best)
    still = unproven(rows)
    rows, best = rows[still], best[still]

    held = points[rows]
    first, next_ = bounds.near[rows], bounds.second[rows]
    next_best = squared_distances(held, centroids[next_])
    swap = (next_best < best) | ((next_best == best) & (next_ < first))
    first, next_ = np.where(swap, next_, first), np.where(swap, first, next_)
    best, next_best = np.where(swap, next_best, best), np.where(swap, best, next_best)

    start, reach, live = first.copy(), np.sqrt(best), np.arange(len(rows))
    for rank in range(1, count):
        candidate = neighbours[start[live], rank]
        inside = between[start[live], candidate] <= (reach[live] + np.sqrt(next_best[live])) * (1 + MARGIN)
        live, candidate = live[inside], candidate[inside]
        if not live.size:
            break
        found = squared_distances(held[live], centroids[candidate])
        wins = (found < best[live]) | ((found == best[live]) & (candidate < first[live]))
        at = live[wins]
        next_[at], next_best[at] = first[at], best[at]
        first[at], best[at] = candidate[wins], found[wins]
        closer = ~wins & (found < next_best[live])
        next_[live[closer]], next_best[live[closer]] = candidate[closer], found[closer]
    bounds.near[rows], bounds.second[rows] = first, next_
    bounds.upper[rows], bounds.lower[rows] = np.sqrt(best), np.sqrt(next_best)


def _integers(vectors: pa.Array, width: int, scale: float) -> np.ndarray:
    """floor(scale * x) of every component, one vector a row."""
    scaled = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (np.abs(scaled) >= LARGEST).any():
        raise ValueError(f"a scaled component is not below {LARGEST}")
    return scaled.astype(np.int64).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The values as the one list of a one-row column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, width: int = 64, scale: float = 256, seed: int = 2) -> Clustering:
    """Assigns every vector to the nearest of ``clusters`` centroids after ``rounds`` updates.

    Vectors of another width, and those with null or non-finite components, are left out; the
    others are compared as integers ``floor(scale * x)``. Centroids start as the vectors with the
    smallest SHA-256 of "seed:id", and each update moves them to the floor of their vectors' mean;
    one without vectors stays. With fewer vectors than ``clusters`` there are as many centroids as
    vectors, and without any the results are empty. Repeated rows count each, and ties go to the
    centroid with the smaller number.

    Each round writes the vectors, in blocks with what they remember, to the shared folder, so the
    next one starts from there if executors are lost. Only sums by centroid reach the driver.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "centroids")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") == width) & whole)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chosen = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(scale * np.array([r.vector for r in chosen], np.float64)).astype(np.int64).reshape(-1, width)
    listed = spark.createDataFrame([(n, c.tolist()) for n, c in enumerate(centroids)], "cluster int, centroid array<long>")
    schema = T.StructType([T.StructField(id_col, kept.schema["id"].dataType), T.StructField("cluster", T.IntegerType()),
                           T.StructField("distance", T.LongType())])
    if not chosen:
        return Clustering(spark.createDataFrame([], schema), listed)

    block = T.StructType([
        T.StructField("ids", T.ArrayType(schema[0].dataType)), T.StructField("points", T.BinaryType()),
        T.StructField("near", T.ArrayType(T.IntegerType())), T.StructField("second", T.ArrayType(T.IntegerType())),
        T.StructField("upper", T.ArrayType(T.DoubleType())), T.StructField("lower", T.ArrayType(T.DoubleType())),
        T.StructField("sums", T.ArrayType(T.LongType()))])

    def unpack(points: bytes) -> np.ndarray:
        planes = np.frombuffer(points, np.uint8).reshape(4, -1)
        return np.ascontiguousarray(planes.T).view("<i4").reshape(-1, width).astype(np.int64)

    def row(ids: pa.Array, packed: bytes, points: np.ndarray, bounds: Bounds) -> pa.RecordBatch:
        """A block, with the number of vectors and the component sums of every centroid."""
        sums = np.zeros((len(centroids), width + 1), np.int64)
        grouped = np.argsort(bounds.near, kind="stable")
        present, first = np.unique(bounds.near[grouped], return_index=True)
        sums[present, 1:] = np.add.reduceat(points[grouped], first)
        sums[:, 0] = np.bincount(bounds.near, minlength=len(centroids))
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([packed], pa.binary()),
            _lists(bounds.near, pa.int32()), _lists(bounds.second, pa.int32()), _lists(bounds.upper, pa.float64()),
            _lists(bounds.lower, pa.float64()), _lists(sums.ravel(), pa.int64())], names=block.names)

    def first_round(at: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    points = _integers(batch.column(1), width, scale)
                    bounds = Bounds.unknown(len(points), len(at))
                    assign(points, at, np.zeros(len(at)), bounds)
                    planes = points.astype("<i4").view(np.uint8).reshape(-1, 4).T
                    yield row(batch.column(0), planes.tobytes(), points, bounds)
        return run

    def next_round(at: np.ndarray, moved: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    ids, packed, *held = (batch.column(c)[k] for c in block.names[:6])
                    bounds, packed = Bounds(*(h.values.to_numpy().copy() for h in held)), packed.as_py()
                    points = unpack(packed)
                    assign(points, at, moved, bounds)
                    yield row(ids.values, packed, points, bounds)
        return run

    def distances(at: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, packed, near in zip(*(batch.column(c) for c in ("ids", "points", "near")), strict=True):
                    found = near.values.to_numpy()
                    yield pa.RecordBatch.from_arrays([
                        ids.values, near.values, pa.array(squared_distances(unpack(packed.as_py()), at[found]))],
                        names=schema.names)
        return run

    state = kept.mapInArrow(first_round(centroids), block)
    for n in range(rounds + 1):
        state.write.option("compression", "zstd").parquet(f"{folder}/{n}")
        state = spark.read.schema(block).parquet(f"{folder}/{n}")
        if n == rounds:
            break
        sums = np.zeros((len(centroids), width + 1), object)
        for place, total in state.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(
                F.sum(F.col("part").cast("decimal(38,0)"))).collect():
            sums[divmod(place, width + 1)] = int(total)
        new = np.array([[s // size for s in total] if size else old.tolist()
                        for (size, *total), old in zip(sums, centroids, strict=True)], np.int64)
        moved = np.sqrt(squared_distances(new, centroids)) * (1 + MARGIN)
        centroids = new
        state = state.mapInArrow(next_round(centroids, moved), block)
    listed = spark.createDataFrame([(n, c.tolist()) for n, c in enumerate(centroids)], listed.schema)
    return Clustering(state.select("ids", "points", "near").mapInArrow(distances(centroids), schema), listed)
