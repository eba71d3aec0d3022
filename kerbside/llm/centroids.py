"""Exact k-means on integer vectors; an n-simplex projection spares most distance computations.

A few pivot vectors span a simplex.  The distances of a vector to the pivots place it as an apex over
that simplex, and the apexes of a vector and a centroid bound the distance between the two from below
and above.  Each vector's apex is computed once and kept with it.  In every round the bounds discard
centroids that cannot be the nearest; the rest are compared by exact integer distance.

Vectors that are null, of another length, or that hold a null or a non-finite component are left out.
Repeated rows each count.  Ids may be null or shared; the start then takes equal ids in order of their
components.  With fewer vectors than clusters, every vector starts one.  Components must stay below
``LARGEST`` (2**17 before scaling), beyond which a squared distance may not fit 64 bits; larger ones fail
the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.text import cut_lineage, read_table

DIMENSIONS = 64
SCALE = 1024
LARGEST = 2 ** 27
CLUSTERS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 16
# Relative room for rounding errors in the bounds: a centroid within it is compared exactly.
ROOM = 1e-6


def integer_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(vec_id, v): complete, finite vectors, each component as floor(SCALE * x)."""
    x = F.col(vector)
    complete = (F.size(x) == DIMENSIONS) & F.forall(
        x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return rows.where(F.coalesce(complete, F.lit(False))).select(
        F.col(key).alias("vec_id"), F.transform(x, lambda c: F.floor(c.cast("double") * SCALE)).alias("v"))


def starting_vectors(vectors: DataFrame, seed: int, count: int) -> np.ndarray:
    """The ``count`` vectors whose hash of seed and id is smallest, as rows in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    found = vectors.orderBy(order, "v").limit(count).collect()
    return np.array([r.v for r in found], dtype=np.int64).reshape(-1, DIMENSIONS)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


class Simplex:
    """Apex coordinates over pivots: distances in the pivots' own space, and the height above it."""

    def __init__(self, candidates: np.ndarray):
        """Take the candidates one by one; those within the space of the ones before add nothing."""
        self.pivots = candidates[:1]
        self.base = np.zeros((0, 0))
        for candidate in candidates[1:]:
            apex = self.apexes(candidate[None, :])[0]
            if apex[-1] ** 2 > 1e-3 * (apex @ apex):
                size = len(self.base)
                base = np.zeros((size + 1, size + 1))
                base[:size, :size], base[size] = self.base, apex
                self.base, self.pivots = base, np.vstack([self.pivots, candidate])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: a coordinate for each pivot but the first, then the height."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        own = np.einsum("ij,ij->i", self.base, self.base)
        coordinates = np.zeros((len(vectors), len(own)))
        for k in range(len(own)):
            known = coordinates[:, :k] @ self.base[k, :k]
            coordinates[:, k] = ((squares[:, 0] + own[k] - squares[:, k + 1]) / 2 - known) / self.base[k, k]
        height = np.sqrt(np.maximum(squares[:, 0] - np.einsum("ij,ij->i", coordinates, coordinates), 0))
        return np.column_stack([coordinates, height])


@dataclass
class Centroids:
    """The centroids of one round and their apexes."""

    vectors: np.ndarray
    apexes: np.ndarray

    def nearest(self, vectors: np.ndarray, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cluster, squared distance) of every vector; ties go to the smaller cluster."""
        flat = ((apexes[:, None, :-1] - self.apexes[None, :, :-1]) ** 2).sum(axis=2)
        height, other = apexes[:, None, -1], self.apexes[None, :, -1]
        least, most = flat + (height - other) ** 2, flat + (height + other) ** 2
        room = ROOM * (1 + (apexes ** 2).sum(axis=1)[:, None] + (self.apexes ** 2).sum(axis=1)[None, :])
        possible = least - room <= (most + room).min(axis=1)[:, None]
        cluster = np.full(len(vectors), -1, dtype=np.int32)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        for number, centroid in enumerate(self.vectors):
            rows = np.flatnonzero(possible[:, number])
            exact = squared_distances(vectors[rows], centroid)
            closer = exact < distance[rows]
            cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
        return cluster, distance


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype)


def with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """The vectors with their apex, computed once and kept in the checkpoint folder."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"), np.int64)
                if np.abs(v).max() >= LARGEST:
                    raise ValueError(f"a component reaches {LARGEST} after scaling")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(list(v.astype(np.int32))), pa.array(list(simplex.apexes(v)))],
                    ["vec_id", "v", "apex"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return cut_lineage(vectors.mapInArrow(placed, f"vec_id {kind}, v array<int>, apex array<double>"))


def cluster_sums(vectors: DataFrame, centroids: Centroids) -> dict[int, list[int]]:
    """Per non-empty cluster: its componentwise sums, row count and summed distance, all exact.

    Every task adds up its own rows, so a cluster of any size costs each task one short row per sum.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids.vectors), DIMENSIONS + 2), dtype=object)
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column("v"), np.int64)
                cluster, distance = centroids.nearest(v, _matrix(batch.column("apex"), float))
                for number in np.unique(cluster):
                    own = cluster == number
                    totals[number] += [*map(int, v[own].sum(axis=0)), int(own.sum()), sum(map(int, distance[own]))]
        for number in np.flatnonzero(totals[:, DIMENSIONS]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(number)] * (DIMENSIONS + 2), pa.int32()), pa.array(range(DIMENSIONS + 2), pa.int32()),
                 pa.array(list(map(str, totals[number])))], ["cluster", "place", "total"])
    rows = vectors.mapInArrow(summed, "cluster int, place int, total string").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums: dict[int, list[int]] = {}
    for row in rows:
        sums.setdefault(row.cluster, [0] * (DIMENSIONS + 2))[row.place] = int(row.total)
    return sums


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Every row of ``integer_vectors`` with its cluster and squared distance, and what the cluster is like.

    Columns: vec_id, cluster, distance, cluster_inertia and inertia (distances summed over the cluster
    and over all), centroid_sha256 (of the centroid's components, joined by commas).
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    start = starting_vectors(vectors, seed, max(clusters, PIVOTS))
    if not len(start):
        return vectors.sparkSession.createDataFrame([], schema)
    simplex = Simplex(start)
    vectors = with_apexes(vectors, simplex)
    points = start[:clusters].copy()
    for _ in range(rounds):
        sums = cluster_sums(vectors, Centroids(points, simplex.apexes(points)))
        for number, (*total, count, _) in sums.items():
            points[number] = [part // count for part in total]
    final = Centroids(points, simplex.apexes(points))
    inertia = {number: sums[-1] for number, sums in cluster_sums(vectors, final).items()}
    whole = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, p.tolist())).encode()).hexdigest() for p in points]

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = final.nearest(_matrix(batch.column("v"), np.int64),
                                                  _matrix(batch.column("apex"), float))
                numbers = cluster.tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster), pa.array(distance),
                     pa.array([inertia[n] for n in numbers], pa.int64()), pa.array([whole] * len(numbers), pa.int64()),
                     pa.array([digests[n] for n in numbers])], schema_names)
    schema_names = [part.split()[0] for part in schema.split(", ")]
    return vectors.select("vec_id", "v", "apex").mapInArrow(labelled, schema)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole embedding table in eight clusters."""
    return cluster(integer_vectors(read_table(spark, tables_dir, "embeddings")))
