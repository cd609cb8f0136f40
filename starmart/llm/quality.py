"""Quality classifier: logistic regression on hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, one text
at a time, and most stay exactly zero.  A score is the sparse dot product of a
text's n-grams with the weights.

N-grams are taken over two readings of a text: its words, and the words'
shapes.  A shape keeps the order of capitals, small letters, digits and each
symbol but not their number, so "Hello***" and "Abc*" look alike; a word that
repeats the one before has a shape of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.shingles import mix, text_words
from starmart.llm.tables import numbered, slices
from starmart.session import ship_code

BUCKETS = 1 << 18

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58] = ord("0")
_SHAPE[65:91] = ord("A")
_SHAPE[97:123] = _SHAPE[128:] = ord("a")


def _shapes(text: bytes) -> bytes:
    data = _SHAPE[np.frombuffer(text, dtype=np.uint8)]
    data = data[np.flatnonzero(np.diff(data, prepend=0))]
    # Capitals would count as small letters in the word hashes.
    data[data == ord("A")] = 1
    return data.tobytes()


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of each text as buckets and weights; the weights' squares add up to one."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    for words, shapes in zip(text_words(encoded), text_words([_shapes(t) for t in encoded]), strict=True):
        shapes = shapes.copy()
        shapes[1:][words[1:] == words[:-1]] = 2
        grams = [np.array([1], dtype=np.uint64), words, shapes]
        grams.append(mix(words[:-1] * np.uint64(3) + words[1:]))
        grams.append(mix(shapes[:-1] * np.uint64(5) + shapes[1:]))
        grams.append(mix(shapes[:-2] * np.uint64(7) + shapes[1:-1] * np.uint64(9) + shapes[2:]))
        at, n = np.unique(np.concatenate(grams) & np.uint64(BUCKETS - 1), return_counts=True)
        value = np.sqrt(n)
        yield at.astype(np.int64), value / np.sqrt(n.sum())


def _compact(texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same n-grams in half the memory, as parts of two long arrays, which the system takes back when done."""
    at, value = zip(*((at.astype(np.int32), value.astype(np.float32)) for at, value in texts), strict=True)
    ends = np.cumsum([len(x) for x in at])[:-1]
    return zip(np.split(np.concatenate(at), ends), np.split(np.concatenate(value), ends), strict=True)


def _probability(z: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def learn(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], passes: int = 4,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``passes`` over the texts."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for (at, value), label in zip(texts, labels, strict=True):
            w = weights(at)
            slope = (_probability(w @ value) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    return weights(np.arange(BUCKETS)).astype(np.float32)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Learn the weights from labelled texts that are not held out.

    At most ``max_rows`` labels are used, those with the smallest id hashes, so one
    task can learn from them.  Labels other than 0 and 1 and ids without a text
    row are left out.  Without labels all weights are zero.
    """
    ship_code(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
              .select(F.col(id_col).alias("ID"), F.col(label_col).cast("int").alias("LABEL"))
              .orderBy(F.xxhash64("ID"), "ID", "LABEL").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("ID"), F.col(text_col).alias("TEXT"))
            .join(F.broadcast(chosen), "ID"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: list[int] = []
        texts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches):
            given.extend(batch.column(1).to_pylist())
            texts.extend(_compact(features(batch.column(0).to_pylist())))
        yield pa.record_batch([pa.array([learn(texts, given).tobytes()], pa.binary())], ["W"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("ID"), "ID", "TEXT", "LABEL")
    found = ordered.select("TEXT", "LABEL").mapInArrow(task, "W binary").first()
    return np.frombuffer(found[0], dtype=np.float32) if found else np.zeros(BUCKETS, dtype=np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "SCORE") -> DataFrame:
    """Add ``score_col``, the probability that a text is of good quality.

    Every row keeps its columns; a table that has a column ``score_col`` needs another name for it.
    Null and empty texts score as a text without words does.
    """
    ship_code(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    at, rows = docs.columns.index(text_col), numbered(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [float(_probability(sent.value[i] @ value)) for i, value in features(batch.column(at).to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "SCORE"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("SCORE", T.DoubleType())])).toDF(
        *docs.columns, score_col)
