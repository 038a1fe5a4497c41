"""Centroid clustering in whole numbers, with an equal-average equal-variance search for the nearest centroid.

A vector's distance from a centroid is at least what their means and their
deviations from those means differ by.  So centroids are sorted by mean, a
vector looks outward from its own, stops where the means alone are too far
apart, and compares components only where the deviations are close as well.
All distances are exact integers, so the result doesn't depend on how the
vectors are dealt out.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.config import ship_by_value
from orderstar.sources.tables import materialize, read_table

CLUSTERS = 16
ROUNDS = 3
DIMENSION = 64
SCALE = 64          # a component x counts as floor(SCALE * x)
LARGEST = 1 << 27   # scaled components up to here have distances that fit 64 bits
_TOGETHER = 4096    # vectors compared at once


class Centroids:
    """Centroids in order of their component sum, with their deviations."""

    def __init__(self, vectors: np.ndarray):
        vectors = np.asarray(vectors, np.int64)
        self.number = np.argsort(vectors.sum(axis=1), kind="stable")
        self.vectors = vectors[self.number]
        self.sums, self.deviations = _moments(self.vectors)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each vector; of equally near ones the first number."""
        n, k, width = len(vectors), len(self.vectors), vectors.shape[1]
        sums, deviations = _moments(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, k)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        open_ = np.arange(n)
        while len(open_):
            lo, hi = below[open_], above[open_]
            # floats hold sums up to 2**53 exactly; infinity stands for a side that is used up
            left = np.where(lo >= 0, sums[open_] - self.sums[np.maximum(lo, 0)], np.inf)
            right = np.where(hi < k, self.sums[np.minimum(hi, k - 1)] - sums[open_], np.inf)
            downward = left <= right
            apart = np.minimum(left, right) ** 2 / width
            # a bound may be rounded, so only a clear excess rejects
            near = apart * (1 - 1e-9) <= best[open_]
            open_, apart, at = open_[near], apart[near], np.where(downward, lo, hi)[near]
            below[open_] -= downward[near]
            above[open_] += ~downward[near]
            like = (apart + (deviations[open_] - self.deviations[at]) ** 2) * (1 - 1e-9) - 1 <= best[open_]
            row, at = open_[like], at[like]
            distance = ((vectors[row] - self.vectors[at]) ** 2).sum(axis=1)
            closer = (distance < best[row]) | (distance == best[row]) & (self.number[at] < number[row])
            best[row[closer]], number[row[closer]] = distance[closer], self.number[at[closer]]
            open_ = open_[(below[open_] >= 0) | (above[open_] < k)]
        return number, best


def _moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each vector's components, and the length of what is left of it without its mean."""
    sums = vectors.sum(axis=1)
    return sums, np.sqrt(((vectors - sums[:, None] / vectors.shape[1]) ** 2).sum(axis=1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TOGETHER):
            part = batch.slice(start, _TOGETHER)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)


class Clustering(NamedTuple):
    """``assigned``: id, cluster, distance for each vector; ``centroids``: the vectors behind the cluster numbers."""

    assigned: DataFrame
    centroids: list[list[int]]


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  dimension: int = DIMENSION, scale: int = SCALE) -> DataFrame:
    """``id, vector`` with each component x as ``floor(scale * x)``.

    Vectors of another length, or with a missing, non-finite or
    extremely large component (see ``LARGEST``), are left out.
    """
    scaled = F.transform(vector_col, lambda x: F.lit(float(scale)) * x.cast("double"))
    return (vectors.where(F.size(vector_col) == dimension)
            .select(F.col(id_col).alias("id"), scaled.alias("vector"))
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST)))
            .select("id", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> Clustering:
    """Cluster ``vectors`` (``id``, and ``vector`` of whole numbers, all of one length).

    The first centroids are the vectors whose ``<seed>:<id>`` has the smallest
    SHA-256.  Each round assigns every vector to its nearest centroid and then
    moves each centroid to the mean of its vectors, rounded down; a centroid
    without vectors stays.  A last assignment follows the last round.

    Vectors without an id are clustered, but never start a cluster while others
    are left.  Repeated rows count as often as they occur.  With fewer vectors
    than ``clusters`` there are as many clusters as vectors; an empty table
    gives none.  A task passes on one sum for each cluster and component, so
    what the driver sees is as large as the centroids, whatever the input.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("id", "vector"), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = [list(r["vector"]) for r in first]
    if not centroids:
        return Clustering(spark.createDataFrame([], "id bigint, cluster int, distance bigint"), [])

    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            search = Centroids(np.array(centroids))
            sums, count = np.zeros(search.vectors.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, rows in _blocks(batches):
                number, _ = search.nearest(rows)
                np.add.at(sums, number, rows)
                count += np.bincount(number, minlength=len(count))
            cluster, place = (x.ravel() for x in np.indices(sums.shape, np.int32))
            yield pa.record_batch({"cluster": cluster, "place": place, "total": sums.ravel(),
                                   "n": np.repeat(count, sums.shape[1])})

        sums = (vectors.mapInArrow(add, "cluster int, place int, total bigint, n bigint").groupBy("cluster", "place")
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        centroids = [list(c) for c in centroids]
        for r in sums:
            centroids[r["cluster"]][r["place"]] = r["total"] // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(np.array(centroids))
        for part, rows in _blocks(batches):
            number, distance = search.nearest(rows)
            yield pa.record_batch({"id": part.column("id"), "cluster": number.astype(np.int32), "distance": distance})

    id_type = vectors.schema["id"].dataType.simpleString()
    return Clustering(vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"), centroids)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector with its cluster, its squared distance, and how tight its cluster and the whole are."""
    found = cluster_vectors(whole_vectors(read_table(spark, folder, "embeddings")))
    assigned = materialize(found.assigned, "clusters")
    # one row for each cluster
    inertia = {r["cluster"]: r["inertia"]
               for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    tightness = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(found.centroids) if i in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (assigned.join(F.broadcast(tightness), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


ship_by_value(sys.modules[__name__])
