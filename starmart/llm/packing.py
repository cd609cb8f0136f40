"""Pack tokenised documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import slices
from starmart.llm.tokens import encoder, read_vocabulary
from starmart.session import saved, ship_code

CAPACITY = 4096

#: Pieces that one task packs together.
GROUP_ROWS = 20_000


def cut(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
        vocabulary: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: DOC, PIECE, START, LENGTH and IDS.

    Every document ends with ``end_id``; a null text is an empty one.  IDS are
    little-endian unsigned 32-bit numbers.
    """
    spark = docs.sparkSession
    ship_code(spark)
    sent = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            ids = encoder(sent.value).encode(batch.column(1).to_pylist())
            for doc, own in zip(batch.column(0).to_pylist(), ids, strict=True):
                own += end
                rows += [(doc, n, at // 4, own[at:at + 4 * capacity])
                         for n, at in enumerate(range(0, len(own), 4 * capacity))]
            doc, piece, start, part = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                   pa.array([len(x) // 4 for x in part], pa.int64()), pa.array(part, pa.binary())],
                                  ["DOC", "PIECE", "START", "LENGTH", "IDS"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        pieces, "DOC long, PIECE int, START long, LENGTH long, IDS binary")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace IDS by IDS_CRC32, their unsigned CRC-32."""
    return pieces.withColumn("IDS_CRC32", F.crc32("IDS")).drop("IDS")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Fill bins with the longest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            target, room = len(bins), capacity
            bins.append([])
        else:
            room = rooms[at]
            target = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
        bins[target].append(int(item))
        room -= length
        if room:
            if not by_room[room]:
                rooms.insert(bisect_left(rooms, room), room)
            by_room[room].append(target)
    return bins


def _offers(items: list[int], lengths: np.ndarray) -> dict[int, tuple[int, ...]]:
    """One or two of the items for every length that they can add up to."""
    equal: dict[int, list[int]] = {}
    for item in items:
        equal.setdefault(int(lengths[item]), []).append(item)
    offers: dict[int, tuple[int, ...]] = {length: (same[0],) for length, same in equal.items()}
    for a, same in equal.items():
        for b, others in equal.items():
            if a < b:
                offers.setdefault(a + b, (same[0], others[0]))
        if len(same) > 1:
            offers.setdefault(2 * a, (same[0], same[1]))
    return offers


def empty_by_swaps(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled bins by moving and exchanging documents.

    A step moves an item to another bin, or exchanges one or two items of the
    least filled bin for a shorter one elsewhere.  Each takes tokens out of the
    bin into a fuller one, so the sum of squared fills grows with every step and
    the search ends.
    """
    fewest = -(-int(lengths.sum()) // capacity)
    while len(bins) > max(1, fewest):
        fill = np.array([lengths[b].sum() for b in bins])
        source = int(np.argmin(fill))
        rest = [i for i in range(len(bins)) if i != source and fill[i] < capacity]
        if int((capacity - fill[rest]).sum()) < fill[source]:
            break
        trial = {i: list(bins[i]) for i in (*rest, source)}
        room = {i: int(capacity - fill[i]) for i in rest}
        while trial[source]:
            own = trial[source]
            offers = _offers(own, lengths)
            sizes = np.array(sorted(offers))
            items = [(i, None) for i in rest] + [(i, x) for i in rest if room[i] for x in trial[i]]
            taken = np.array([0 if x is None else lengths[x] for _, x in items])
            free = np.array([room[i] for i, _ in items])
            # The largest offer that fits in place of each item.
            most = np.append(sizes, 0)[np.searchsorted(sizes, taken + free, "right") - 1]
            at = int((most - taken).argmax())
            gain = int(most[at] - taken[at])
            best = (offers[int(most[at])], *items[at]) if gain > 0 else None
            if best is None:
                return bins
            given, target, back = best
            for x in given:
                own.remove(x)
                trial[target].append(x)
            if back is not None:
                trial[target].remove(back)
                own.append(back)
            room[target] -= gain
        del trial[source]
        bins = [trial.get(i, b) for i, b in enumerate(bins) if i != source]
    return bins


def _pack_groups(pieces: DataFrame, first: int, capacity: int) -> DataFrame:
    groups = 1 + pieces.count() // GROUP_ROWS

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["DOC", "PIECE", "IDS_CRC32", "LENGTH"], ignore_index=True)
        lengths = rows["LENGTH"].to_numpy()
        bins = empty_by_swaps(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out = rows.iloc[order].drop(columns="_group").reset_index(drop=True)
        out["SEQUENCE"] = first + (int(key[0]) << 24) + number
        out["OFFSET"] = out.groupby("SEQUENCE")["LENGTH"].cumsum() - out["LENGTH"]
        out["FILL"] = out.groupby("SEQUENCE")["LENGTH"].transform("sum")
        return out

    group = F.pmod(F.xxhash64("DOC", "PIECE", "IDS_CRC32", "_row"), F.lit(groups))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("_row").schema)
    return pieces.withColumn("_group", group).drop("_row").groupBy("_group").applyInPandas(
        pack, schema + ", SEQUENCE long, OFFSET long, FILL long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces (DOC, PIECE, LENGTH, IDS_CRC32 and others) to sequences.

    Groups of pieces are packed side by side: best fit first, then a local
    search that empties bins by swaps.  What the groups leave in bins with much room
    is packed once more across groups.  Adds SEQUENCE and OFFSET, the
    place in it; offsets have no gaps.
    """
    # Repeated rows must not meet in one group.
    pieces = saved(pieces.withColumn("_row", F.monotonically_increasing_id() % 1009), "pieces")
    once = saved(_pack_groups(pieces, 0, capacity), "packed")
    roomy = F.col("FILL") < capacity * 0.9
    left = once.where(roomy).drop("SEQUENCE", "OFFSET", "FILL").withColumn("_row", F.lit(0))
    again = _pack_groups(left, 1 << 60, capacity)
    return once.where(~roomy).unionByName(again).drop("FILL")
