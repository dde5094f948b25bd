"""Exact k-means over bounded vectors with the Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper
bound of its distance to the first and a lower bound of its distance to all
others. If the bounds still hold apart after the centroids moved, nothing is
computed. Otherwise the scan starts from the closer of the two remembered
centroids and follows that centroid's neighbours in order of distance. Only
a centroid within the sum of the best two distances can come between them,
so this ball shrinks as better ones are found. Bounds are floating-point
with a margin; every comparison between centroids is in whole numbers.

A round is one pass over the stored vectors. It returns, beside the vectors
with their new bounds, each task's sums per cluster, so the driver only
gathers one row of sums for each centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import remove_stored, store

#: Vectors compared at a time.
BLOCK = 4096
STATE = "point binary, first int, second int, upper double, lower double, distance bigint"


def largest_component(size: int) -> int:
    """Largest whole component for which squared distances of ``size``
    components, and their sums in doubles, are exact."""
    return int((2 ** 53 / (4 * size)) ** 0.5)


def _quantizer(size: int, scale: int):
    largest = largest_component(size)

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            full = np.flatnonzero((lengths == size) & vectors.is_valid().to_numpy(zero_copy_only=False))
            at = vectors.offsets.to_numpy()[full][:, None] + np.arange(size)
            values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            whole = np.floor(scale * (values[at] if len(full) else np.zeros((0, size))))
            kept = (np.abs(whole) <= largest).all(axis=1)  # false for nulls and NaN as well
            points = whole[kept].astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full[kept])), pa.array([p.tobytes() for p in points], pa.binary())], ["id", "point"])

    return quantize


def _points(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.float64)


@dataclass
class Centroids:
    """Whole-number centroids, each with the others in order of distance."""

    at: np.ndarray

    def __post_init__(self):
        apart = np.sqrt(((self.at[:, None] - self.at[None]) ** 2).sum(axis=2))
        self.order = np.argsort(apart, axis=1, kind="stable")
        # A centroid comes first in its own order, also if another lies on it.
        for i, row in enumerate(self.order):
            self.order[i] = np.concatenate([[i], row[row != i]])
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def squared(self, points: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Squared distances. All sums stay below 2**53, so they are exact in doubles."""
        gap = points - self.at[number]
        return np.einsum("ij,ij->i", gap, gap)


def nearest_two(points: np.ndarray, near: np.ndarray, other: np.ndarray, centroids: Centroids):
    """Number of the nearest centroid of each point (the smaller one of
    equals) and of the second nearest, with their squared distances. The
    search starts from ``near`` and ``other``, two different centroids."""
    best, second = centroids.squared(points, near), centroids.squared(points, other)
    swap = (second < best) | ((second == best) & (other < near))
    near, other = np.where(swap, other, near), np.where(swap, near, other)
    best, second = np.where(swap, second, best), np.where(swap, best, second)
    start, begun = near.copy(), np.sqrt(best)
    alive = np.arange(len(points))
    for step in range(1, len(centroids.at)):
        radius = begun[alive] + np.sqrt(second[alive])
        alive = alive[centroids.apart[start[alive], step] <= radius * (1 + 1e-9)]
        if not len(alive):
            break
        number = centroids.order[start[alive], step]
        new = (number != near[alive]) & (number != other[alive])
        rows, number = alive[new], number[new]
        found = centroids.squared(points[rows], number)
        closer = (found < best[rows]) | ((found == best[rows]) & (number < near[rows]))
        between = ~closer & (found < second[rows])
        up, side = rows[closer], rows[between]
        other[up], second[up] = near[up], best[up]
        near[up], best[up] = number[closer], found[closer]
        other[side], second[side] = number[between], found[between]
    return near, other, best, second


def _assign(points: np.ndarray, state: tuple, centroids: Centroids, moved: np.ndarray):
    """New state of a block of points after each centroid moved by ``moved``."""
    near, other, upper, lower = state
    if len(centroids.at) == 1:
        best = centroids.squared(points, near)
        return near, other, np.sqrt(best), np.full(len(points), np.inf), best
    # The lower bound holds for all but the nearest centroid.
    fastest, next_fastest = np.argsort(-moved, kind="stable")[:2]
    upper = upper + moved[near]
    lower = lower - np.where(near == fastest, moved[next_fastest], moved[fastest])
    best = centroids.squared(points, near)
    unsure = np.flatnonzero(~(upper * (1 + 1e-9) + 1e-6 < lower))
    tight = np.sqrt(best[unsure])
    upper[unsure] = tight
    unsure = unsure[~(tight * (1 + 1e-9) + 1e-6 < lower[unsure])]
    a, b, nearest, second = nearest_two(points[unsure], near[unsure], other[unsure], centroids)
    near, other = near.copy(), other.copy()
    near[unsure], other[unsure], best[unsure] = a, b, nearest
    upper[unsure], lower[unsure] = np.sqrt(nearest), np.sqrt(second)
    return near, other, upper, lower, best


def _round(centroids: np.ndarray, moved: np.ndarray):
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Centroids(centroids)
        count, inertia, sums = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        names, none = [], None
        for batch in batches:
            names, none = batch.schema.names, pa.nulls(1, batch.schema.field(0).type)
            for at in range(0, len(batch), BLOCK):
                rows = batch.slice(at, BLOCK)
                points = _points(rows.column("point"), size)
                state = tuple(rows.column(c).to_numpy() for c in ("first", "second", "upper", "lower"))
                near, other, upper, lower, best = _assign(points, state, table, moved)
                best = best.astype(np.int64)
                np.add.at(count, near, 1)
                np.add.at(inertia, near, best)
                np.add.at(sums, near, points.astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column("point"), pa.array(near, pa.int32()), pa.array(other, pa.int32()), pa.array(upper), pa.array(lower),
                    pa.array(best), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.list_(pa.int64()))],
                    [*names[:6], "distance", "count", "inertia", "sums"])
        filled = np.flatnonzero(count)
        if len(filled):
            n = len(filled)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([none] * n), pa.nulls(n, pa.binary()), pa.array(filled, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.float64()),
                pa.nulls(n, pa.float64()), pa.nulls(n, pa.int64()), pa.array(count[filled]), pa.array(inertia[filled]),
                pa.array(sums[filled].tolist(), pa.list_(pa.int64()))], [*names[:6], "distance", "count", "inertia", "sums"])

    return assign


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", clusters: int = 40, rounds: int = 5,
                    size: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``clusters`` centroids.

    Returns (id, ``cluster``, ``distance``) per vector and (``cluster``,
    ``centroid``, ``vectors``, ``inertia``) per centroid; distances are
    squared. A component x counts as the whole number floor(scale * x).

    The first centroids are the vectors whose ids have the smallest SHA-256
    of ``seed:id``. Each round assigns all vectors, ties to the smaller
    number, and moves every centroid with vectors to their mean, rounded
    down. A last assignment follows. With fewer vectors than ``clusters``
    each is a centroid.

    Vectors of another length than ``size``, or with a component that is
    null, not finite or too large for exact distances, are left out.
    Repeated rows each count; null ids are kept but start no cluster unless
    ids are missing for it."""
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    points = source.mapInArrow(_quantizer(size, scale), f"id {id_type}, point binary")
    state, path = store(points.select("*", F.lit(0).alias("first"), F.lit(1).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = state.orderBy(digest.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([np.frombuffer(r["point"], "<i4") for r in first], np.float64).reshape(-1, size)
    moved, counted = np.zeros(len(centroids)), []
    for number in range(rounds + 1 if len(centroids) else 0):
        found = state.select("id", "point", "first", "second", "upper", "lower").mapInArrow(
            _round(centroids, moved), f"id {id_type}, {STATE}, count bigint, inertia bigint, sums array<bigint>")
        state, newer = store(found)
        remove_stored(vectors.sparkSession, path)
        path = newer
        counted = state.where(F.col("count").isNotNull()).groupBy("first").agg(
            F.sum("count").alias("count"), F.sum("inertia").alias("inertia"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)]).collect()
        state = state.where(F.col("count").isNull())
        if number < rounds:
            before = centroids.copy()
            for row in counted:
                centroids[row["first"]] = [row[f"s{i}"] // row["count"] for i in range(size)]
            moved = np.sqrt(((centroids - before) ** 2).sum(axis=1))
    held = {r["first"]: (r["count"], r["inertia"]) for r in counted}
    rows = [(i, [int(x) for x in c], *held.get(i, (0, 0))) for i, c in enumerate(centroids)]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<bigint>, vectors bigint, inertia bigint")
    assigned = state.select(F.col("id").alias(id_column), F.col("first").alias("cluster"),
                            (F.col("distance") if counted else F.lit(0).cast("bigint")).alias("distance"))
    return assigned, summary
