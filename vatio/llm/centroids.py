"""Cluster vectors around centroids, each found through a vantage-point tree.

A round builds a tree over the centroids and sends it to all tasks.  Each
vector looks into the most promising part of the tree first and skips every
part that the triangle inequality rules out.  Distances are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from vatio.session import staged

LEAF = 3
SLICE = 4096
#: Components are held within this size, so that squared distances of up to 64 components fit a long.
LIMIT = 2**27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, row by row."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class VantageTree:
    """Nodes over centroids: an inner node has a vantage point, its near and its far half with the range of distances in each."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[tuple] = []
        self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        place = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > LEAF:
            vantage, rest = members[0], members[1:]
            away = np.sqrt(squared(self.centroids[rest], self.centroids[vantage]).astype(float))
            order = np.argsort(away, kind="stable")
            halves = [order[:len(order) // 2], order[len(order) // 2:]]
            self.nodes[place] = (members[:1], [(self._add(rest[h]), away[h].min(), away[h].max()) for h in halves])
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) for each vector; of equally near centroids the smaller number."""
        n = len(vectors)
        best, who = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        bounds = np.full((n, len(self.nodes)), np.inf)  # least distance that a part not yet searched can hold
        bounds[:, 0] = 0
        open_ = np.arange(n)
        while open_.size:
            node = bounds[open_].argmin(1)
            # A part exactly as far as the best one may hold an equally near centroid with a smaller number.
            keep = bounds[open_, node] <= np.sqrt(best[open_].astype(float)) * (1 + 1e-12)
            open_, node = open_[keep], node[keep]
            for place in np.unique(node):
                rows = open_[node == place]
                bound = bounds[rows, place]
                bounds[rows, place] = np.inf
                members, parts = self.nodes[place]
                for c in members:
                    distance = squared(vectors[rows], self.centroids[c])
                    nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < who[rows]))
                    best[rows[nearer]], who[rows[nearer]] = distance[nearer], c
                if parts:
                    away = np.sqrt(distance.astype(float))
                    for child, low, high in parts:
                        # Rounding of the roots must not rule out a part.
                        least = np.maximum(low - away, away - high) - 1e-12 * (high + away)
                        bounds[rows, child] = np.maximum(bound, least)
        return who, best


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 16, rounds: int = 3,
            scale: int = 64, dims: int = 64) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``k`` centroids after ``rounds`` of moving them to their vectors' floored means.

    Components count as floor(scale * x).  The first centroids are the vectors
    whose text "1:<id>" has the least sha256.  Returns the vectors, with all
    their columns and ``cluster`` and ``distance`` (squared), and one row per
    centroid: ``cluster``, ``centroid``, ``cluster_inertia``, ``inertia``.

    Vectors that are null, don't have ``dims`` components or have one that is
    null or not finite are left out.  Components beyond 2^27 in size count as
    2^27.  Repeated rows stay and count each time; a null id counts as an
    empty text.  With fewer than ``k`` vectors there are fewer centroids; an
    empty table gives no rows.  Of equally near centroids the smaller number wins.
    """
    spark = vectors.sparkSession
    vectors = vectors.drop("cluster", "distance")
    whole = "_whole"
    while whole in vectors.columns:
        whole += "_"
    x = F.col(vector_column)
    # A NaN is greater than every other number, and a null component makes the test null.
    finite = F.forall(x, lambda v: F.abs(v.cast("double")) < float("inf"))
    held = lambda v: F.greatest(F.lit(float(-LIMIT)), F.least(F.lit(float(LIMIT)), v.cast("double") * scale))
    numbers = F.transform(x, lambda v: F.floor(held(v)).cast("int"))
    kept = staged(vectors.where((F.size(x) == dims) & finite).withColumn(whole, numbers), "whole-vectors")

    text = F.concat(F.lit("1:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    first = kept.select(F.sha2(text, 256).alias("hash"), whole).orderBy("hash", whole).limit(k).collect()
    centroids = np.array([r[whole] for r in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        nothing = spark.createDataFrame([], "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
        return kept.drop(whole).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}), nothing

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))  # k centroids and no more nodes

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros(len(tree.value.centroids), np.int64), np.zeros((len(tree.value.centroids), dims), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE):
                    part = _matrix(batch.column(0).slice(at, SLICE), dims)
                    who, _ = tree.value.nearest(part)
                    count += np.bincount(who, minlength=len(count))
                    for c in np.unique(who):
                        total[c] += part[who == c].sum(0)
            some = np.flatnonzero(count)
            yield pa.record_batch([pa.array(some.astype(np.int32)), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                                  ["cluster", "n", "total"])

        parts = kept.select(whole).mapInArrow(sums, "cluster int, n bigint, total array<bigint>")
        added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(dims)])
        for row in added.collect():  # k rows at most
            centroids[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(dims)]

    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    schema = kept.drop(whole).schema.add("cluster", IntegerType()).add("distance", LongType())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                who, distance = tree.value.nearest(_matrix(part.column(part.num_columns - 1), dims))
                yield pa.record_batch([*part.columns[:-1], pa.array(who.astype(np.int32)), pa.array(distance)], [*part.schema.names[:-1], "cluster", "distance"])

    assigned = staged(kept.select(*[c for c in kept.columns if c != whole], whole).mapInArrow(assign, schema), "assigned-vectors")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    rows = [(i, [int(v) for v in c], inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(rows, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")


def embeddings_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every whole vector with its cluster, its distance, and the checksum and inertia of the cluster's centroid."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    assigned, centroids = cluster(vectors)
    digests = centroids.select("cluster", "cluster_inertia", "inertia",
                               F.sha2(F.array_join(F.transform("centroid", lambda v: v.cast("string")), ","), 256).alias("centroid_sha256"))
    return (assigned.select("vec_id", "cluster", "distance").join(F.broadcast(digests), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
