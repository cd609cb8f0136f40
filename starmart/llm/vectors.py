"""Searching vectors in blocks: every query meets every block of candidates once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that one task holds at a time.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


def usable(df: DataFrame, id_col: str, vector_col: str, keep_zero: bool = True,
           dimensions: int | None = None) -> DataFrame:
    """Rows that can be compared, as ID and V.

    Left out are vectors that are null or hold null or non-finite components,
    rows without an id, and vectors that have other than ``dimensions``
    components (the commonest number if not given).
    """
    df = df.select(F.col(id_col).cast("long").alias("ID"), F.col(vector_col).cast("array<double>").alias("V"))
    whole = F.forall("V", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    df = df.where(F.col("ID").isNotNull() & F.col("V").isNotNull()).where(whole)
    if not keep_zero:
        df = df.where(F.exists("V", lambda x: x != 0))
    if dimensions is not None:
        return df.where(F.size("V") == dimensions)
    lengths = df.groupBy(F.size("V").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return df.where(F.size("V") == (lengths.n if lengths else 0))


def matrix(table: pa.Table, column: str = "V") -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    values = pa.concat_arrays([chunk.flatten() for chunk in table.column(column).chunks] or [pa.array([], pa.float64())])
    return values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch that has rows, with its vectors as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, matrix(pa.Table.from_batches([batch]))


def on_grid(df: DataFrame, steps: int, offset: int, largest: int) -> DataFrame:
    """Put vectors on a grid: component c of V becomes floor(steps * c) + offset.

    Vectors without components or with one beyond ``largest`` are left out.
    """
    grid = df.select("ID", F.transform("V", lambda c: F.floor(c * steps) + offset).alias("V"))
    return grid.where((F.size("V") > 0) & F.forall("V", lambda x: F.abs(x) <= largest))


def _blocks(df: DataFrame, rows: int) -> int:
    return 1 + df.count() // rows


def best_in_blocks(rows: DataFrame, queries: DataFrame, k: int, score_type: str,
                   find: Callable[[np.ndarray, pa.Table, pa.Table], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """The ``k`` best candidates of each query: QUERY_ID, RANK, ID, SCORE.

    ``find`` gets a block's ids, its table and a table of queries, and returns
    for each query the ids and scores that may be among its best.
    Equal scores go to smaller ids.
    """
    def block(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n))

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    many, asked = _blocks(rows, BLOCK_ROWS), _blocks(queries, QUERY_ROWS)
    rows = rows.withColumn("ROWS_AT", block("ID", many)).withColumn("QUERIES_AT", copies(asked))
    queries = queries.withColumn("QUERIES_AT", block("ID", asked)).withColumn("ROWS_AT", copies(many))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        queries_, ids, scores = [], [], []
        if left.num_rows and right.num_rows:
            known = left.column("ID").to_numpy()
            for query, (i, s) in zip(right.column("ID").to_pylist(), find(known, left, right), strict=True):
                i, s = i[i != query], s[i != query]
                best = np.lexsort((i, -s))[:k]
                queries_.append(np.full(len(best), query))
                ids.append(i[best])
                scores.append(s[best])
        kind = pa.int64() if score_type == "long" else pa.float64()
        join = lambda x, t: pa.array(np.concatenate(x) if x else [], t)
        return pa.table({"QUERY_ID": join(queries_, pa.int64()), "ID": join(ids, pa.int64()), "SCORE": join(scores, kind)})

    key = ["ROWS_AT", "QUERIES_AT"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        search, f"QUERY_ID long, ID long, SCORE {score_type}")
    best = Window.partitionBy("QUERY_ID").orderBy(F.desc("SCORE"), "ID")
    return (found.withColumn("RANK", F.row_number().over(best)).where(F.col("RANK") <= k)
            .select("QUERY_ID", "RANK", "ID", "SCORE"))
