"""Near-duplicate documents: a Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles overlap enough.
The join is a T-occurrence search with divided and skipped lists: a
document must share T shingles with its partner, so at least one of them lies
on its few shortest inverted lists.  Only those lists are merged; the long
ones are never read, and a document that the short lists leave possible is
checked by binary search in its partner's whole set.

Lists of a group of near copies name the whole group.  To avoid all pairs
within it, every document is first checked against one hub, and only lists
that still span several groups give pairs afterwards.  No possible link
between groups is left unchecked.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.shingles import mix, shingle_sets
from starmart.llm.tables import broadcast_if_small, slices
from starmart.operators.components import connected_components
from starmart.session import saved, ship_code

#: Smallest overlap of linked sets, in percent of their union.
PERCENT = 75

#: Counters of the document frequencies, which only order the lists by length.
_COUNTERS, _PARTS = 1 << 22, 64

#: A list expected to name more documents than this is split into lanes.
_LANE = 20_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT, with_texts: bool = False) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns one row per document: its id, N_SHINGLES (size of its set),
    COMPONENT_ID (smallest id that links reach from it, itself included).
    ``with_texts`` adds TEXT_HASH (Spark's xxhash64 of its text) and COMPONENT, which tells groups
    apart even where unrelated texts share an id.
    A text of fewer than five words is one shingle.  Null, empty and blank
    texts have no shingle and no link.  A document without an id takes no
    part: it keeps its row, and its COMPONENT_ID is null.  Repeated rows and
    further columns are no trouble; the latter are left out.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("ID"), F.col(text_col).alias("TEXT"))
    hashed = docs.withColumn("TEXT_HASH", F.xxhash64("TEXT"))
    signed = saved(hashed.mapInArrow(_sign, "ID long, N long, NODE long, TEXT_HASH long"), "shingle-sets")
    lists = _short_lists(docs, percent)

    nodes = saved(_reach(lists, percent), "reach")
    alone = nodes.select("NODE", F.col("NODE").alias("COMPONENT"))
    tries = _counted(_hub_pairs(lists.join(nodes, "NODE")), percent)
    best = Window.partitionBy("A").orderBy(F.desc("SHARED"), "B")
    tries = tries.withColumn("_r", F.row_number().over(best)).where("_r = 1").drop("_r")
    links = saved(_linked(docs, signed, tries, percent), "links")
    groups = saved(_labels(alone, links), "link-groups")

    more = _linked(docs, signed, _pairs_across(lists, groups.join(nodes, "NODE"), percent), percent)
    links = links.union(saved(more, "links"))
    groups = _labels(alone, links)

    of = signed.join(groups, "NODE", "left").withColumn("COMPONENT", F.coalesce("COMPONENT", "NODE"))
    smallest = of.where("N > 0").groupBy("COMPONENT").agg(F.min("ID").alias("FIRST"))
    return of.join(smallest, "COMPONENT", "left").select(
        F.col("ID").alias(id_col), F.col("N").alias("N_SHINGLES"),
        F.when(F.col("ID").isNotNull(), F.when(F.col("N") > 0, F.col("FIRST")).otherwise(F.col("ID")))
        .alias("COMPONENT_ID"), *(("TEXT_HASH", "COMPONENT") if with_texts else ()))


def _labels(alone: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnRenamed("COMPONENT", "_c")
    return alone.join(found, "NODE", "left").select("NODE", F.coalesce("_c", "COMPONENT").alias("COMPONENT"))


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name for a set; documents with equal sets share it."""
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = list(shingle_sets(batch.column(1).to_pylist()))
        yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                               pa.array([_node(s) for s in sets], pa.int64()), batch.column(2)],
                              ["ID", "N", "NODE", "TEXT_HASH"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(42)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Documents per counter, over all documents; a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_COUNTERS, dtype=np.uint32)
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(0).to_pylist()))
            at, n = np.unique(_counter(np.concatenate(sets)), return_counts=True)
            seen[at] += n.astype(np.uint32)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(seen, _PARTS)]
        yield pa.record_batch([pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["PART", "COUNTS"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint32)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                              ["PART", "COUNTS"])

    counts = docs.select("TEXT").mapInArrow(count, "PART int, COUNTS binary")
    parts = dict(map(tuple, counts.repartition(16, "PART").mapInArrow(add, "PART int, COUNTS binary").collect()))
    empty = bytes(4 * _COUNTERS // _PARTS)
    return np.frombuffer(b"".join(parts.get(i, empty) for i in range(_PARTS)), dtype=np.uint32)


def _short_lists(docs: DataFrame, percent: int) -> DataFrame:
    """The entries of the shortest lists of each document that other documents share.

    Columns LIST, LANE, NODE, N and RANK (of the list among the node's, shortest first).
    """
    spark = docs.sparkSession
    frequencies = spark.sparkContext.broadcast(_frequencies(docs))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, done = frequencies.value, set()
        for batch in slices(batches):
            lists, lanes, nodes, sizes, ranks = [], [], [], [], []
            for shingles in shingle_sets(batch.column(0).to_pylist()):
                node, n = _node(shingles), len(shingles)
                if not n or node in done:
                    continue
                done.add(node)
                short = n - -(-percent * n // 100) + 1
                often = count[_counter(shingles)].astype(np.uint64)
                # One fixed order for all documents: by frequency, then by hash.
                order = (np.minimum(often, np.uint64(65535)) << np.uint64(48)) | (shingles & np.uint64(2**48 - 1))
                pick = np.argsort(order)[:short]
                lists.append(order[pick].astype(np.int64))
                wide = (often[pick] // np.uint64(_LANE)).astype(np.int64)
                lanes.append(np.where(wide > 0, node % (wide + 1), -1))
                nodes.append(np.full(short, node, dtype=np.int64))
                sizes.append(np.full(short, n, dtype=np.int32))
                ranks.append(np.arange(short, dtype=np.int32))
            if lists:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (lists, lanes, nodes, sizes, ranks)],
                                      ["LIST", "LANE", "NODE", "N", "RANK"])

    lane = Window.partitionBy("LIST", "LANE")
    return saved(
        docs.select("TEXT").mapInArrow(entries, "LIST long, LANE long, NODE long, N int, RANK int")
        .withColumn("_low", F.min("NODE").over(lane)).withColumn("_high", F.max("NODE").over(lane))
        .where("_low <> _high OR LANE >= 0").drop("_low", "_high"), "short-lists")


def _reach(lists: DataFrame, percent: int) -> DataFrame:
    """The most shingles that each NODE can share with any other (REACH).

    These are all but those whose list names it alone.
    """
    return lists.groupBy("NODE", "N").agg(F.count("*").alias("_shared")).select(
        "NODE", (F.col("_shared") + F.ceil(F.col("N") * percent / 100) - 1).alias("REACH"))


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """Each node of a list with the list's hub, and the hubs of lanes with each other.

    The hub is the node with the least text of its own, such as the original
    among its edited copies: what can be linked to any of them is mostly linked to it.
    """
    hub = F.struct((F.col("REACH") / F.col("N")).alias("_share"), "NODE", "N", "REACH")
    lists = lists.withColumn("HUB", F.max(hub).over(Window.partitionBy("LIST", "LANE")))
    lanes = lists.where("LANE >= 0").select("LIST", "HUB").distinct()
    first = lanes.groupBy("LIST").agg(F.max("HUB").alias("TOP"))

    def pair(df: DataFrame, one: str, other: str) -> DataFrame:
        return df.select(*(F.col(one + c) for c in ("NODE", "N", "REACH")),
                         *(F.col(other + c).alias(f"{c}2") for c in ("NODE", "N", "REACH")))

    return pair(lists, "", "HUB.").union(pair(lanes.join(first, "LIST"), "HUB.", "TOP.")).where("NODE <> NODE2")


def _needed(percent: int) -> Column:
    """The overlap T that links sets of N and N2 shingles."""
    return F.ceil((F.col("N") + F.col("N2")) * percent / (100 + percent))


def _pairs_across(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that may be linked, from lists that name more than one group.

    Sets that share T shingles share one of the first N - T + 1 of either, and
    what they share before and after it must make up the rest.  Neither may have so many
    shingles of its own that T can't be reached.
    """
    named = lists.select("LIST", "NODE", "N", "RANK").join(groups, "NODE")
    mixed = (named.groupBy("LIST").agg(F.min("COMPONENT").alias("_low"), F.max("COMPONENT").alias("_high"))
             .where("_low <> _high").select("LIST"))
    named = saved(named.join(mixed, "LIST"), "open-lists")
    other = named.select("LIST", *(F.col(c).alias(f"{c}2") for c in ("NODE", "N", "RANK", "REACH", "COMPONENT")))
    needed = _needed(percent)
    near = ((F.col("RANK") <= F.col("N") - needed) & (F.col("RANK2") <= F.col("N2") - needed)
            & (F.least("REACH", "REACH2") >= needed)
            & (F.least("RANK", "RANK2") + F.least(F.col("N") - F.col("RANK"), F.col("N2") - F.col("RANK2")) >= needed))
    return (named.join(other, "LIST").where("NODE < NODE2 AND COMPONENT <> COMPONENT2").where(near)
            .select(F.col("NODE").alias("A"), F.col("NODE2").alias("B")))


def _counted(pairs: DataFrame, percent: int) -> DataFrame:
    """Count the short lists on which a node meets a hub, and keep pairs that look linked.

    What the short lists don't show lies on the long lists of one of the two.
    """
    fits = F.least("REACH", "REACH2") >= _needed(percent)
    on_long_lists = F.ceil(F.greatest("N", "N2") * percent / 100) - 1
    return (pairs.where(fits).groupBy("NODE", "N", "NODE2", "N2").agg(F.count("*").alias("SHARED"))
            .where(F.col("SHARED") + on_long_lists >= _needed(percent))
            .select(F.col("NODE").alias("A"), F.col("NODE2").alias("B"), "SHARED"))


@F.pandas_udf(T.BooleanType())
def _overlap_enough(a: pd.Series, b: pd.Series, percent: pd.Series) -> pd.Series:
    def check(x: bytes, y: bytes, p: int) -> bool:
        small, large = sorted((np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")), key=len)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        both = int((large[at] == small).sum())
        return 100 * both >= p * (len(small) + len(large) - both)
    return pd.Series([check(*x) for x in zip(a, b, percent, strict=True)], dtype=bool)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column(1).to_pylist())
        yield pa.record_batch([batch.column(0), pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())],
                              ["NODE", "SET"])


def _linked(docs: DataFrame, signed: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (A, B) whose whole sets overlap enough."""
    pairs = saved(pairs.select("A", "B").distinct(), "possible-links")
    nodes = pairs.select(F.col("A").alias("NODE")).union(pairs.select("B")).distinct()
    chosen = saved(signed.where("ID IS NOT NULL").join(nodes, "NODE", "left_semi")
                   .groupBy("NODE").agg(F.min("ID").alias("ID")), "chosen")
    # Repeated ids may carry other texts: the set's name decides.
    sets = saved(docs.join(broadcast_if_small(chosen), "ID").select("NODE", "TEXT").mapInArrow(
        _pack, "NODE long, SET binary"), "sets")
    a, b = (sets.select(F.col("NODE").alias(side), F.col("SET").alias(f"SET_{side}")) for side in "AB")
    return (pairs.join(a, "A").join(b, "B")
            .where(_overlap_enough("SET_A", "SET_B", F.lit(percent))).select("A", "B").distinct())
