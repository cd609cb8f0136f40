"""Workbook ingest: a folder of ``.xlsx`` exports as a Spark DataFrame.

Input is a binary file listing, as ``spark.read.format("binaryFile")``
gives it: ``path``, ``modificationTime``, ``length``, ``content``.  Each
file is decoded inside a task (one file per task at a time; a file cannot
exceed 2 GiB), so the work spreads over the cluster with the files.

Every workbook is decoded once.  The pass writes each row of the sheet as
the texts and kinds of its cells, and at a file's end what it found there or why it can't be
read.  Types, the list of rejected files and the inventory are worked out by Spark from
that table.  A column holding only
whole numbers is ``bigint``, only numbers ``double``, only dates
``timestamp_ntz``, only booleans ``boolean``; anything mixed with text is
``string``, with dates written as ``yyyy-MM-dd`` (``M/d/yyyy H:mm:ss``
when they carry a time) and numbers in their plain decimal form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import parse_date_text
from starmart.functions.headers import normalize_name
from starmart.session import saved, ship_code

#: Decoded rows that leave a task at a time.
BATCH_ROWS = 10_000

#: One row per row of the sheet (SHEETROW), per sheet (ROWS) and per file (LENGTH).
_DECODED = pa.schema([("SOURCEPATH", pa.string()), ("LENGTH", pa.int64()), ("REASON", pa.string()), ("SHEETINDEX", pa.int32()),
                      ("SHEETNAME", pa.string()), ("ROWS", pa.int64()), ("SHEETROW", pa.int64()), ("HEADER", pa.bool_()),
                      ("KINDS", pa.list_(pa.string())), ("TEXTS", pa.list_(pa.string()))])
_DECODED_DDL = ("SOURCEPATH string, LENGTH long, REASON string, SHEETINDEX int, SHEETNAME string, ROWS long, SHEETROW long, "
                "HEADER boolean, KINDS array<string>, TEXTS array<string>")


def _is_xlsx(path: str) -> bool:
    return path.lower().endswith(".xlsx")


def _kind(value) -> str:
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "float"
    if isinstance(value, dt.datetime):
        return "date"
    return "text"


def _as_text(value) -> str:
    if isinstance(value, dt.datetime):
        if value.time() == dt.time(0):
            return value.strftime("%Y-%m-%d")
        return f"{value.month}/{value.day}/{value.year} {value.hour}:{value.minute:02d}:{value.second:02d}"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _records(path: str, length: int, content: bytes, sheet: str | None, columns: list[str] | None) -> Iterator[dict]:
    """What one file holds, in the columns of the decoded table."""
    from starmart.sources.xlsx import NotAWorkbook, Workbook

    if not _is_xlsx(path):
        yield {"LENGTH": length, "REASON": "not an .xlsx file name"}
        return
    try:
        book, found = Workbook(bytes(content)), []
        for i, (name, target) in enumerate(book.sheets):
            rows, places = 0, None
            for row, values in book.rows(target) if target in book.names else ():
                rows += 1
                if name != sheet:
                    continue
                header = places is None
                if header:
                    names = {normalize_name(str(v)): at for at, v in reversed(values.items())}
                    places = range(max(values) + 1) if columns is None else [names.get(c) for c in columns]
                cells = [values.get(at) for at in places]
                yield {"SHEETROW": row, "HEADER": header, "KINDS": [None if v is None else _kind(v) for v in cells],
                       "TEXTS": [None if v is None else _as_text(v) for v in cells]}
            found.append({"SHEETINDEX": i + 1, "SHEETNAME": name, "ROWS": rows})
        yield from found
        yield {"LENGTH": length}
    except NotAWorkbook as err:
        yield {"LENGTH": length, "REASON": str(err)}
    except Exception as err:  # whatever a damaged part makes the decoders raise
        yield {"LENGTH": length, "REASON": f"damaged archive: {type(err).__name__}: {err}"}


def _decode(files: DataFrame, sheet: str | None = None, columns: list[str] | None = None) -> DataFrame:
    ship_code(files.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                path, length, content = (batch.column(c)[i].as_py() for c in range(3))
                for record in _records(path, length, content, sheet, columns):
                    rows.append({"SOURCEPATH": path, **record})
                    if len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _DECODED)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _DECODED)

    return files.select("path", "length", "content").mapInArrow(decode, _DECODED_DDL)


@dataclass
class Decoded:
    """What one pass over a listing of workbooks found, stored as a table."""

    sheet: str
    table: DataFrame
    columns: T.StructType | None = None

    def rejected(self, without_sheet: bool = False) -> DataFrame:
        """Files that cannot be ingested: SOURCEPATH, LENGTH, REASON; ``without_sheet`` adds those that lack the sheet."""
        found = _rejected(self.table)
        if without_sheet:
            lacking = self._readable().withColumn("REASON", F.lit(f"no sheet {self.sheet!r} with a header row"))
            found = found.unionByName(lacking.join(self._headers(), "SOURCEPATH", "left_anti"))
        return found

    def rows(self) -> DataFrame:
        """The rows below the header of every readable workbook: SOURCEPATH, SHEETROW, then the sheet's columns.

        All readable workbooks must have the sheet and, unless columns were given, the same header row.
        """
        schema = self.columns or self._schema()
        rows = self.table.where("SHEETROW IS NOT NULL AND NOT HEADER")
        # A file may turn out damaged after some of its rows.
        rows = rows.join(_rejected(self.table).select("SOURCEPATH"), "SOURCEPATH", "left_anti")
        return rows.select("SOURCEPATH", "SHEETROW", *(
            _typed(F.get("TEXTS", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))

    def _readable(self) -> DataFrame:
        return self.table.where("LENGTH IS NOT NULL AND REASON IS NULL").select("SOURCEPATH", "LENGTH")

    def _headers(self) -> DataFrame:
        return self.table.where("HEADER").select("SOURCEPATH", F.transform("TEXTS", lambda x: F.coalesce(x, F.lit(""))).alias("HEADERS"))

    def _schema(self) -> T.StructType:
        """The sheet's columns, and their types by the kinds of value in all files."""
        # One row per distinct header, workbooks without the sheet first; two are enough to tell.
        first = (self._readable().join(self._headers(), "SOURCEPATH", "left").groupBy("HEADERS")
                 .agg(F.min("SOURCEPATH").alias("SOURCEPATH")).orderBy(F.col("HEADERS").isNotNull(), "SOURCEPATH").limit(2).collect())
        if not first:
            raise ValueError("no readable workbooks")
        if first[0].HEADERS is None:
            raise ValueError(f"workbooks without sheet {self.sheet!r}, such as {first[0].SOURCEPATH}")
        if len(first) > 1:
            raise ValueError(f"header row of {first[1].SOURCEPATH} differs from {first[0].SOURCEPATH}")
        seen = (self.table.where("SHEETROW IS NOT NULL AND NOT HEADER")
                .join(_rejected(self.table).select("SOURCEPATH"), "SOURCEPATH", "left_anti")
                .select(F.posexplode("KINDS").alias("AT", "KIND")).where("KIND IS NOT NULL").distinct().collect())
        return T.StructType([T.StructField(h, _spark_type({r.KIND for r in seen if r.AT == i}), True)
                             for i, h in enumerate(first[0].HEADERS)])


def decode_workbooks(files: DataFrame, sheet: str = "Sales", columns: T.StructType | None = None) -> Decoded:
    """Decode ``sheet`` of every workbook in a binary file listing, once.

    With ``columns``, sheet columns are found by their normalised names, whatever their order;
    one that a workbook lacks is null.
    """
    wanted = None if columns is None else [normalize_name(c) for c in columns.names]
    return Decoded(sheet, saved(_decode(files, sheet, wanted), "workbooks"), columns)


def _rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where("REASON IS NOT NULL").select("SOURCEPATH", "LENGTH", "REASON")


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that cannot be ingested: SOURCEPATH, LENGTH, REASON."""
    return _rejected(_decode(files))


def sheet_inventory(files: DataFrame) -> DataFrame:
    """Every sheet of every readable workbook with its non-blank row count."""
    return _decode(files).where("ROWS IS NOT NULL").select("SOURCEPATH", "SHEETINDEX", "SHEETNAME", "ROWS")


def read_workbooks(files: DataFrame, sheet: str = "Sales", columns: T.StructType | None = None) -> DataFrame:
    """Rows of ``sheet`` from every readable workbook in a binary file listing.

    Columns: SOURCEPATH, SHEETROW (the sheet's row number), then the sheet's
    header names as written.  Rejected files (see :func:`rejected_files`) are
    skipped; a readable workbook without the sheet is an error.
    """
    return decode_workbooks(files, sheet, columns).rows()


def _spark_type(kinds: set[str]) -> T.DataType:
    if not kinds:
        return T.StringType()
    if kinds <= {"int"}:
        return T.LongType()
    if kinds <= {"int", "float"}:
        return T.DoubleType()
    if kinds <= {"date"}:
        return T.TimestampNTZType()
    if kinds <= {"bool"}:
        return T.BooleanType()
    return T.StringType()


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampNTZType):
        return parse_date_text(text)
    return text if isinstance(kind, T.StringType) else text.cast(kind)
