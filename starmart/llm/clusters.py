"""Cluster vectors around centroids, searching the centroids through a vantage-point tree.

Each round builds a tree over the centroids and sends it to the tasks.  A
vector visits the tree's nodes nearest first and stops when no node left can hold a
centroid as near as the best one found.  All distances that decide are sums of
squared whole numbers, so every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import picked
from starmart.llm.vectors import matrices, on_grid, usable
from starmart.session import saved, ship_code

#: Centroids in a leaf of the tree.
LEAF = 2

#: Largest whole number in a vector; squared distances of 4,000 components stay below 2^63.
LARGEST = 1 << 24

#: Cells of the table that holds, for a run of vectors, the least distance of every node.
_CELLS = 1 << 21

#: Margin for rounded square roots.
_ROUNDING = 1e-12


class VantageTree:
    """Nearest centroids by squared distance; equal distances go to the smaller number.

    A node holds a centroid, its vantage point, and splits the others at their median
    distance from it.  Of each half it knows the least and greatest distance.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[list[int]] = []  #: centroids compared at a node
        self.halves: list[list[tuple[int, float, float]]] = []  #: node, least and greatest distance
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.members)
        self.members.append([int(m) for m in members])
        self.halves.append([])
        if len(members) <= LEAF:
            return node
        points = self.centroids[members].astype(np.float64)
        vantage = int(np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
        self.members[node] = [int(members[vantage])]
        rest = np.delete(members, vantage)
        far = np.sqrt(_squares(self.centroids[rest], self.centroids[members[vantage]]))
        order = np.argsort(far, kind="stable")
        for half in np.array_split(order, 2):
            self.halves[node].append((self._grow(rest[half]), far[half].min(), far[half].max()))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        rows = max(1, _CELLS // len(self.members))
        found = [self._search(vectors[i:i + rows]) for i in range(0, len(vectors), rows)]
        numbers, distances = zip(*found, strict=True) if found else ([], [])
        return (np.concatenate([np.zeros(0, np.int64), *numbers]), np.concatenate([np.zeros(0, np.int64), *distances]))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        least = np.full((len(vectors), len(self.members)), np.inf)  # of the nodes still to visit
        least[:, 0] = 0
        open_ = np.arange(len(vectors))
        while len(open_):
            node = least[open_].argmin(axis=1)
            # A node at exactly the best distance may hold a smaller number.
            near = least[open_, node] <= np.sqrt(best[open_]) * (1 + _ROUNDING)
            open_, node = open_[near], node[near]
            for n in np.unique(node):
                self._visit(n, open_[node == n], vectors, best, number, least)
        return number, best

    def _visit(self, node: int, at: np.ndarray, vectors: np.ndarray, best: np.ndarray, number: np.ndarray,
               least: np.ndarray) -> None:
        for member in self.members[node]:
            far = _squares(vectors[at], self.centroids[member])
            better = (far < best[at]) | ((far == best[at]) & (member < number[at]))
            best[at[better]], number[at[better]] = far[better], member
        if self.halves[node]:  # then it has one member, the vantage point
            far, reached = np.sqrt(far), least[at, node]
            for half, low, high in self.halves[node]:
                least[at, half] = np.maximum(reached, np.maximum(far - high, low - far) - _ROUNDING * (far + high))
        least[at, node] = np.inf


def _squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def cluster_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 8, rounds: int = 10,
                    steps: int = 1024, dimensions: int | None = None, seed: int = 3) -> tuple[DataFrame, DataFrame]:
    """Put every vector into the cluster of its nearest centroid after ``rounds`` rounds.

    Vectors are compared on a grid of ``steps`` to the unit: component c counts as floor(steps * c).
    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:id``.  A round moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays.

    Returns two tables: ID, CLUSTER (from 0) and DISTANCE (squared) of each vector, and
    CLUSTER and CENTROID of each cluster, at most ``k`` rows.  Left out are
    rows without an id, and vectors that are null, hold null or non-finite components or ones beyond
    :data:`LARGEST` on the grid, or have other than ``dimensions`` components (the commonest number
    if not given).  Repeated rows each count.  With fewer than ``k`` vectors each is a
    centroid; an empty table gives two empty ones.
    """
    spark = df.sparkSession
    ship_code(spark)
    rows = usable(picked(df, ID=id_col, V=vector_col), "ID", "V", dimensions=dimensions)
    rows = saved(on_grid(rows, steps, 0, LARGEST), "grid-vectors")
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("ID").cast("string")), 256), "ID", "V")
    centroids = np.array([r.V for r in first.limit(k).collect()], dtype=np.int64)
    for _ in range(rounds if len(centroids) else 0):
        moved = _means(rows, centroids)
        if (moved == centroids).all():  # so would all further rounds
            break
        centroids = moved
    kept = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "CLUSTER int, CENTROID array<long>")
    return _assigned(rows, centroids), kept


def _assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    schema = "ID long, CLUSTER int, DISTANCE long"
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], schema)
    sent = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in matrices(batches):
            number, distance = sent.value.nearest(vectors)
            yield pa.record_batch([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                  ["ID", "CLUSTER", "DISTANCE"])

    return rows.mapInArrow(assign, schema)


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The next centroids.  Every task adds up its own vectors; one row per cluster and component travels."""
    sent = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), dtype=np.int64)  # the last column counts
        for _, vectors in matrices(batches):
            number, _ = sent.value.nearest(vectors)
            for n in np.unique(number):
                own = vectors[number == n]
                total[n, :-1] += own.sum(axis=0)
                total[n, -1] += len(own)
        cluster, at = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(at), pa.array(total[cluster, at])], ["CLUSTER", "AT", "SUM"])

    sums = (rows.mapInArrow(add, "CLUSTER long, AT long, SUM long").groupBy("CLUSTER", "AT")
            .agg(F.sum(F.col("SUM").cast("decimal(38,0)")).alias("SUM")).collect())  # k * (width + 1) rows
    total = np.zeros((k, width + 1), dtype=object)
    for r in sums:
        total[r.CLUSTER, r.AT] = int(r.SUM)
    moved = centroids.copy()
    for n in np.flatnonzero(total[:, -1]):
        moved[n] = total[n, :-1] // total[n, -1]
    return moved
