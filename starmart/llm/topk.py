"""Exact top-k search by inner product with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vectors import best_in_blocks, matrix, usable
from starmart.session import saved, ship_code


def threshold_search(ids: np.ndarray, rows: np.ndarray, order: np.ndarray, query: np.ndarray, k: int,
                     own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of rows that hold the ``k`` best inner products, ties included.

    ``order`` sorts the rows by each dimension.  The lists of all dimensions
    are read from their best ends in growing steps; every row met is scored.
    A row not yet met scores at most what the values last read give together,
    so reading stops once that bound is below the kth score.  ``own`` is an id
    that doesn't count.
    """
    n, used = len(rows), np.flatnonzero(query)
    if not len(used):
        return ids, np.zeros(n, dtype=rows.dtype)
    met, scores, depth = np.zeros(n, dtype=bool), np.zeros(n, dtype=rows.dtype), 0
    down, up = used[query[used] > 0], used[query[used] < 0]
    while depth < n:
        upto = min(n, max(2 * depth, 8, n // 64))
        step = np.zeros(n, dtype=bool)
        step[order[n - upto:n - depth, down]] = True
        step[order[depth:upto, up]] = True
        new = np.flatnonzero(step & ~met)
        scores[new] = rows[new] @ query
        met[new] = True
        depth = upto
        bound = rows[order[n - depth, down], down] @ query[down] + rows[order[depth - 1, up], up] @ query[up]
        seen = scores[met & (ids != own)]
        if len(seen) >= k and np.partition(seen, len(seen) - k)[len(seen) - k] > bound:
            break
    return ids[met], scores[met]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Components become ``floor(scale * x)``.  Returns QUERY_ID, RANK (from 1),
    ID and SCORE; ties go to smaller ids, and a row is never its own
    candidate.  Vectors that are null or hold null or non-finite components
    take no part; with fewer than ``k`` candidates all are returned.
    """
    ship_code(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        return usable(df, id_col, vector_col).withColumn("V", F.transform("V", lambda x: F.floor(x * scale)))

    def find(ids: np.ndarray, block: pa.Table, asked: pa.Table) -> list:
        rows, wanted = matrix(block), matrix(asked)
        # Sums of this size are exact in double precision, which is faster.
        if rows.shape[1] * np.abs(rows).max(initial=0) * float(np.abs(wanted).max(initial=0)) < 2**53:
            rows, wanted = rows.astype(float), wanted.astype(float)
        order = np.argsort(rows, axis=0)
        found = (threshold_search(ids, rows, order, q, k, own)
                 for own, q in zip(asked.column("ID").to_pylist(), wanted, strict=True))
        return [(i, s.astype(np.int64)) for i, s in found]

    return best_in_blocks(saved(whole(vectors), "vectors"), saved(whole(queries), "queries"), k, "long", find)
