"""The star store: Parquet tables plus a table list written last.

Layout under a root folder::

    ROOT/<NAME>/StarSchema/<TABLENAME>/gen-000000001/   Parquet files of one version
    ROOT/<NAME>/StarSchema/_tables/gen-<N>.json   table list of publish N

A publish writes every table into folders of its own and only then the
table list of the new generation.  Readers resolve tables through the newest table list,
so they see the previous star or the new one, never a mix and never a
partly written table.  A publish that stopped part way leaves no table
list; the next publish takes the same number and overwrites the partial
output.  Folders of old generations stay for readers that still use them, until
:func:`remove_replaced` deletes them.  Tables dropped from the layout stay on disk but are not listed,
so they are never loaded.  One writer per star at a time is assumed.

Rows can be added to a stored star: those that it lacks are stored as a further
part of each table.  A change feed is merged into the fact without rewriting it: its rows are
stored beside the base files, the table list names both, and loading applies
the changes.  :func:`compact` folds them into new base files.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import convert_date_columns
from starmart.functions.headers import normalize_name, quote
from starmart.operators import feed as feed_ops
from starmart.operators.layout import StarSpec, dataset_name
from starmart.operators.star import Star, check_keys as check_star_keys, dealt_by_content
from starmart.sources import hadoopfs

MODEL = "StarSchema"
LIST_FOLDER = "_tables"
BRANCH_FOLDER = "_branches"

#: Roles of tables beside the star: rows set aside for repair, and files that could not be read.
QUARANTINE, REJECTED = "quarantine", "rejected"
_GEN = re.compile(r"^gen-(\d+)\.json$")


def star_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{dataset_name(name)}/{MODEL}"


@dataclass
class StoredTable:
    name: str
    role: str
    path: str
    columns: list[str]
    rowcount: int | None  #: unknown while changes are stored beside the base files
    dimension: str | None = None
    changes: dict[str, str] = field(default_factory=dict)  #: label and folder of each merged feed
    parts: list[str] = field(default_factory=list)  #: folders of rows added to those at ``path``

    def folders(self) -> list[str]:
        return [self.path, *self.parts, *self.changes.values()]


@dataclass
class TableList:
    name: str
    generation: int
    tables: list[StoredTable]
    source: str = ""
    pinned: tuple[str, ...] = ()
    written_at: float = 0.0

    def to_json(self) -> str:
        return json.dumps({
            "name": self.name, "generation": self.generation, "source": self.source,
            "pinned": list(self.pinned), "written_at": time.time(),
            "tables": [t.__dict__ for t in self.tables],
        })

    @staticmethod
    def from_json(text: str) -> "TableList":
        raw = json.loads(text)
        return TableList(raw["name"], raw["generation"], [StoredTable(**t) for t in raw["tables"]],
                         raw.get("source", ""), tuple(raw.get("pinned", ())), raw.get("written_at", 0.0))

    def spec(self) -> StarSpec:
        dims = tuple((t.dimension, ()) for t in self.tables if t.role == "dimension")
        return StarSpec(self.name, dims, self.pinned)


def _generations(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(m.group(1)) for n in hadoopfs.list_names(spark, f"{folder}/{LIST_FOLDER}") if (m := _GEN.match(n)))


def latest_generation(spark: SparkSession, folder: str) -> int:
    return max(_generations(spark, folder), default=0)


def _table_list(spark: SparkSession, folder: str, generation: int) -> TableList:
    return TableList.from_json(hadoopfs.read_text(spark, f"{folder}/{LIST_FOLDER}/gen-{generation:09d}.json"))


def read_table_list(spark: SparkSession, root: str, name: str) -> TableList:
    """The newest committed table list of a stored star (error if none)."""
    if not root or not name:
        raise ValueError("both root and dataset name are required to load a star")
    folder = star_folder(root, name)
    if not hadoopfs.exists(spark, folder):
        raise FileNotFoundError(f"no stored star at {folder}")
    gen = latest_generation(spark, folder)
    if gen == 0:
        raise FileNotFoundError(f"no completed publish at {folder}")
    return _table_list(spark, folder, gen)


#: Table folders that this process wrote; only these may be deleted again.
_written: set[str] = set()


def _write(frame: DataFrame, path: str, mode: str = "error") -> None:
    _written.add(path)
    frame.write.mode(mode).parquet(path)


def write_tables(spark: SparkSession, root: str, name: str,
                 tables: list[tuple[str, str, str | None, DataFrame] | StoredTable],
                 source: str = "", pinned: tuple[str, ...] = (),
                 after_table=None) -> TableList:
    """Write ``(table name, role, dimension, frame)`` tables, then the table list.

    Frames are written as they are (callers de-duplicate); a stored table is listed
    again without being rewritten.  Every publish has
    folders of its own, so readers keep the star that they opened; only what
    a stopped publish left is replaced.  The new table list is committed last.  ``after_table`` is
    called with each table name once that table is complete (progress
    reporting; an exception raised there stops the publish).
    """
    folder = star_folder(root, name)
    gen = latest_generation(spark, folder) + 1
    slot = f"gen-{gen:09d}"
    stored = []
    for table in tables:
        if isinstance(table, StoredTable):
            stored.append(table)
            continue
        table_name, role, dimension, frame = table
        path = f"{folder}/{table_name}/{slot}"
        _write(frame, path, "overwrite")
        written = spark.read.parquet(path)
        stored.append(StoredTable(table_name, role, path, list(frame.columns), written.count(), dimension))
        if after_table is not None:
            after_table(table_name)
    listing = TableList(dataset_name(name), gen, stored, source, tuple(pinned))
    hadoopfs.write_text_atomically(spark, f"{folder}/{LIST_FOLDER}", f"gen-{gen:09d}.json", listing.to_json())
    return listing


def publish_star(star: Star, root: str, check_keys: bool = False, source: str = "",
                 after_table=None, quarantine: DataFrame | None = None) -> TableList:
    """Store a star: each dimension, then the fact, then the table list.

    With ``check_keys`` the publish fails before writing anything when a
    dimension key carries several attribute rows.  Rows in ``quarantine`` are stored
    beside the star.
    """
    if check_keys:
        check_star_keys(star)
    spark = star.fact.sparkSession
    tables = [(star.spec.dim_table(d), "dimension", d, df) for d, df in star.dims.items()]
    tables.append((star.spec.fact_table, "fact", None, star.fact))
    if quarantine is not None:
        tables.append((f"quarantine_{dataset_name(star.spec.name)}", QUARANTINE, None, quarantine))
    return write_tables(spark, root, star.spec.name, tables, source, star.spec.pinned, after_table)


def with_changes(spark: SparkSession, root: str, name: str, fact: StoredTable, feed: DataFrame,
                 label: str) -> StoredTable:
    """Store the rows of a change feed beside the fact's base files."""
    folder = f"{star_folder(root, name)}/{fact.name}/changes-{uuid.uuid4().hex[:12]}"
    _write(feed_ops.drop_resends(feed), folder)
    return replace(fact, rowcount=None, changes={**fact.changes, label: folder})


def merge_feed(spark: SparkSession, root: str, name: str, feed: DataFrame, label: str) -> TableList:
    """Merge a change feed into the stored fact; base files are not rewritten.

    A feed is merged once per ``label``: merging it again, such as after a
    restart, changes nothing.  Rows that were merged under another label are recognised as resends.
    """
    listing = read_table_list(spark, root, name)
    if any(label in t.changes for t in listing.tables):
        return listing
    tables = [with_changes(spark, root, name, t, feed, label) if t.role == "fact" else t for t in listing.tables]
    return write_tables(spark, root, name, tables, listing.source, listing.pinned)


def compact(spark: SparkSession, root: str, name: str) -> TableList:
    """Write the fact with its changes as new base files.

    Merged rows are forgotten as such, so compact once none of them can be sent again.
    """
    listing = read_table_list(spark, root, name)
    tables = [(t.name, t.role, t.dimension, read_stored(spark, t)) if t.changes else t for t in listing.tables]
    return write_tables(spark, root, name, tables, listing.source, listing.pinned)


def add_rows(star: Star, root: str, rejected: DataFrame | None = None) -> TableList:
    """Add to a stored star the rows of another that it lacks, as one publish; the first call creates it.

    Tables stay distinct by whole row, nulls equal, so adding the same rows again, such
    as after a stop, changes nothing.  ``rejected`` lists files that could not be read and is
    kept beside the star in the same way.  Stored rows are compared but not moved or written again.
    """
    spark, name = star.fact.sparkSession, star.spec.name
    tables = [(star.spec.dim_table(d), "dimension", d, df) for d, df in star.dims.items()]
    tables.append((star.spec.fact_table, "fact", None, star.fact))
    if rejected is not None:
        tables.append((f"rejected_{dataset_name(name)}", REJECTED, None, rejected.distinct()))
    if not latest_generation(spark, star_folder(root, name)):
        return write_tables(spark, root, name, tables, pinned=star.spec.pinned)
    listing = read_table_list(spark, root, name)
    stored = {t.name: t for t in listing.tables}
    for table, role, dim, rows in tables:
        old = stored[table]
        if old.changes:
            raise ValueError(f"{table} has merged changes; compact the star before adding rows")
        folder = f"{star_folder(root, name)}/{table}/part-{uuid.uuid4().hex[:12]}"
        _write(rows_not_in(rows, read_stored(spark, old, convert_dates=False)), folder)
        added = spark.read.schema(rows.schema).parquet(folder).count()
        if added:
            stored[table] = replace(old, rowcount=old.rowcount + added, parts=[*old.parts, folder])
    if list(stored.values()) == listing.tables:
        return listing
    return write_tables(spark, root, name, list(stored.values()), listing.source, listing.pinned)


def rows_not_in(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``stored`` lacks, nulls equal.

    The stored rows that are among ``rows`` are found first.  While ``rows`` are few, Spark sends them
    to the stored ones, which then need no shuffle.
    """
    own = rows.select(*(F.col(quote(c)).alias(f"_{i}") for i, c in enumerate(rows.columns)))
    same = reduce(and_, (F.col(quote(c)).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(rows.columns)))
    return rows.subtract(stored.select(*map(quote, rows.columns)).join(own, same, "left_semi"))


def remove_replaced(spark: SparkSession, root: str, name: str, after: dt.timedelta) -> list[str]:
    """Delete tables of stars that were replaced at least ``after`` ago; returns their folders.

    Readers keep the star that they opened, so ``after`` is the time they have to finish.  What
    a later table list or a branch still names stays.  Only folders that this
    process wrote are deleted: run it in the process that publishes.
    """
    folder, limit = star_folder(root, name), time.time() - after.total_seconds()

    def named(folder: str) -> set[str]:
        """All folders of the current star and those replaced after the limit."""
        lists = [_table_list(spark, folder, g) for g in _generations(spark, folder)]
        kept = [one for one, later in zip(lists, [*lists[1:], None], strict=True) if later is None or later.written_at > limit]
        return {f for one in kept for t in one.tables for f in t.folders()}

    branches = [hadoopfs.read_text(spark, f"{folder}/{BRANCH_FOLDER}/{b}") for b in hadoopfs.list_names(spark, f"{folder}/{BRANCH_FOLDER}")]
    needed = named(folder).union(*map(named, branches))
    ever = {f for g in _generations(spark, folder) for t in _table_list(spark, folder, g).tables for f in t.folders()}
    expired = sorted(f for f in (ever & _written) - needed if f.startswith(f"{folder}/"))
    for path in expired:
        hadoopfs.delete(spark, path)
        _written.discard(path)
    return expired


def replaced_folders(spark: SparkSession, root: str, name: str, column: str) -> list[str]:
    """Folders still on disk that hold ``column`` for earlier stars but not for the current one."""
    folder = star_folder(root, name)
    lists = [_table_list(spark, folder, g) for g in _generations(spark, folder)]
    ever, now = ({f for one in some for t in one.tables if column in t.columns for f in t.folders()} for some in (lists, lists[-1:]))
    return sorted(f for f in ever - now if hadoopfs.exists(spark, f))


def branch_star(spark: SparkSession, root: str, name: str, new_root: str) -> TableList:
    """Start a star under ``new_root`` from the stored files of another, without copying them.

    The other star remembers the branch, so that its files stay while the branch needs them.
    """
    listing = read_table_list(spark, root, name)
    hadoopfs.write_text_atomically(spark, f"{star_folder(root, name)}/{BRANCH_FOLDER}", uuid.uuid4().hex[:12],
                                   star_folder(new_root, name))
    return write_tables(spark, new_root, name, listing.tables, listing.source, listing.pinned)


def read_stored(spark: SparkSession, table: StoredTable, convert_dates: bool = True,
                exclude: tuple[str, ...] = ()) -> DataFrame:
    """A stored table with its changes applied."""
    df = spark.read.parquet(table.path, *table.parts)
    if convert_dates:
        df = convert_date_columns(df, exclude)
    if table.changes:
        df = feed_ops.merge_into_fact(df, spark.read.parquet(*table.changes.values())).select(*df.columns)
    return df


@dataclass
class LoadedStar:
    star: Star
    listing: TableList


def load_star(spark: SparkSession, root: str, name: str, convert_dates: bool = True,
              exclude: tuple[str, ...] = ()) -> LoadedStar:
    """Load the tables of the newest table list, each read separately.

    Date columns (names containing ``DATE``, but for those in ``exclude``, given as in the
    sheet or normalised) become ``timestamp_ntz``; no
    de-duplication happens on load.  Rows in quarantine are not loaded.  Dimensions keep their stored order.
    """
    listing = read_table_list(spark, root, name)
    fact = None
    dims: dict[str, DataFrame] = {}
    exclude = tuple(normalize_name(c) for c in exclude)
    for t in listing.tables:
        if t.role in (QUARANTINE, REJECTED):
            continue
        if not hadoopfs.exists(spark, t.path):
            raise FileNotFoundError(f"stored table {t.name} is missing at {t.path}")
        df = read_stored(spark, t, convert_dates, exclude)
        if t.role == "fact":
            fact = df
        else:
            dims[t.dimension] = df
    if fact is None:
        raise FileNotFoundError(f"stored star {listing.name} has no fact table")
    return LoadedStar(Star(listing.spec(), fact, dims), listing)


TABLE_SUMMARY = T.StructType([
    T.StructField("TABLENAME", T.StringType(), False),
    T.StructField("COLUMNS", T.ArrayType(T.StringType(), False), False),
    T.StructField("ROWCOUNT", T.LongType(), False),
])

LOADED_SUMMARY = T.StructType([
    T.StructField("TABLENAME", T.StringType(), False),
    T.StructField("ROLE", T.StringType(), False),
    T.StructField("COLUMNS", T.ArrayType(T.StringType(), False), False),
    T.StructField("ROWCOUNT", T.LongType(), False),
])


def summary(spark: SparkSession, listing: TableList) -> DataFrame:
    """One row per stored table: TABLENAME, COLUMNS, ROWCOUNT."""
    return spark.createDataFrame([(t.name, t.columns, _rowcount(spark, t)) for t in listing.tables], TABLE_SUMMARY)


def _rowcount(spark: SparkSession, table: StoredTable) -> int:
    return read_stored(spark, table).count() if table.rowcount is None else table.rowcount


def loaded_summary(loaded: LoadedStar) -> DataFrame:
    """One row per loaded table: TABLENAME, ROLE, COLUMNS, ROWCOUNT as stored."""
    spark = loaded.star.fact.sparkSession
    counts = {t.name: _rowcount(spark, t) for t in loaded.listing.tables}
    return spark.createDataFrame([(name, role, df.columns, counts[name]) for name, role, df in _loaded(loaded.star)], LOADED_SUMMARY)


def counted_summary(loaded: LoadedStar, reader: str) -> DataFrame:
    """The same with READER first and the rows counted now, through the tables that the star was opened with."""
    spark = loaded.star.fact.sparkSession
    rows = [(reader, name, role, df.columns, df.count()) for name, role, df in _loaded(loaded.star)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("READER", T.StringType(), False), *LOADED_SUMMARY.fields]))


def _loaded(star: Star) -> list[tuple[str, str, DataFrame]]:
    return [(name, "fact" if df is star.fact else "dimension", df) for name, df in star.tables()]


def write_distinct_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write the distinct rows of ``df`` to ``path``, replacing its content.

    The rows are written first and read back afterwards; the frame must not
    read from ``path`` itself, since replacing a folder that the plan still
    reads would lose data.
    """
    spark = df.sparkSession
    sources = set()
    for f in df.inputFiles():
        sources.add(f.rstrip("/"))
    target = path.rstrip("/")
    if any(s == target or s.startswith(target + "/") or s.endswith(":" + target) or
           (":" in s and s.split(":", 1)[1].lstrip("/").startswith(target.lstrip("/") + "/"))
           for s in sources):
        raise ValueError(f"refusing to replace {path}: the rows to write are read from it")
    dealt_by_content(df).distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
