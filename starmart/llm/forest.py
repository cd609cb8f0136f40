"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import best_in_blocks, matrix, usable
from starmart.session import saved, ship_code


class Forest:
    """Trees whose splits halve a sample along the line between two of its points."""

    def __init__(self, sample: np.ndarray, trees: int, leaf_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf_rows))))
        self.trees = [self._grow(sample, depth, rng) for _ in range(trees)]

    @staticmethod
    def _grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
        levels, parts = [], [sample]
        for _ in range(depth):
            lines, cuts, halves = [], [], []
            for part in parts:
                line = np.zeros(sample.shape[1])
                if len(part) > 1:
                    a, b = part[rng.choice(len(part), 2, replace=False)]
                    line = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                at = part @ line
                cut = np.median(at) if len(part) else 0.0
                lines.append(line)
                cuts.append(cut)
                halves += [part[at <= cut], part[at > cut]]
            levels.append((np.array(lines), np.array(cuts)))
            parts = halves
        return levels

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row in every tree."""
        out = np.zeros((len(rows), len(self.trees)), dtype=np.int64)
        for t, levels in enumerate(self.trees):
            for lines, cuts in levels:
                at = out[:, t]
                out[:, t] = 2 * at + (np.einsum("ij,ij->i", rows, lines[at]) > cuts[at])
        return out

    def queue(self, query: np.ndarray) -> np.ndarray:
        """The priority of every leaf, trees by leaves.

        It is the furthest that the query lies on the wrong side of a split
        on the way to the leaf; 0 for the query's own leaves.
        """
        out = []
        for levels in self.trees:
            far = np.zeros(1)
            for lines, cuts in levels:
                over = lines @ query - cuts
                far = np.stack([np.maximum(far, over), np.maximum(far, -over)], axis=1).ravel()
            out.append(far)
        return np.array(out)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 8, reach: float = 0.1,
                       leaf_rows: int = 128, sample_rows: int = 32_768, seed: int = 7,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest cosine found for each query.

    The trees are fitted on at most ``sample_rows`` vectors (those with the
    smallest id hashes); every vector is indexed.  One queue holds the leaves
    of all trees by priority; leaves are taken from it up to priority
    ``reach``, so a larger ``reach`` finds more and costs more.  Candidates from the
    leaves are ranked by their exact cosine.

    Returns QUERY_ID, RANK (from 1), ID and SCORE; ties go to smaller ids.
    Vectors that are null, zero or hold null or non-finite components take no
    part.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    rows = saved(usable(vectors, id_col, vector_col, keep_zero=False), "vectors")
    asked = saved(usable(queries, id_col, vector_col, keep_zero=False), "queries")
    sample = rows.orderBy(F.xxhash64("ID", F.lit(seed)), "ID").limit(sample_rows).select("V").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "QUERY_ID long, RANK int, ID long, SCORE double")
    forest = spark.sparkContext.broadcast(Forest(_unit(matrix(sample)), trees, leaf_rows, seed))

    def find(ids: np.ndarray, block: pa.Table, wanted: pa.Table) -> list:
        index, points = forest.value, matrix(block)
        unit = _unit(points)
        leaf = index.leaves(unit)
        tree = np.arange(leaf.shape[1])
        out = []
        for query in matrix(wanted):
            direction = _unit(query[None])[0]
            taken = index.queue(direction) <= reach
            near = np.flatnonzero(taken[tree, leaf].any(axis=1))
            rough = unit[near] @ direction
            if len(near) > k + 1:  # one may be the query itself
                near = near[rough >= np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1] - 1e-9]
            out.append((ids[near], _cosine(points[near], query)))
        return out

    return best_in_blocks(rows, asked, k, "double", find)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cosine(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row in one order of summing, so equal vectors get equal scores."""
    return (rows * query).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((query * query).sum()))
