"""Workbook ingest on workbooks built by the test (all content made up)."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import types as T

from starmart.sources.workbooks import read_workbooks, rejected_files, sheet_inventory

CT = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
      'content-types"/>')
RELS = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
        'officeDocument" Target="xl/workbook.xml"/></Relationships>')
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def serial(d: dt.datetime) -> float:
    delta = d - dt.datetime(1899, 12, 30)
    return delta.days + delta.seconds / 86400


def workbook(rows, notes=("made-up note",)) -> bytes:
    shared = ["Order ID", "Order Date", "Customer Name", "Delivery Date", "Revenue"]
    cells = []
    for r, row in enumerate(rows, start=2):
        out = []
        for c, value in zip("ABCDE", row):
            ref = f"{c}{r}"
            if value is None:
                continue
            if isinstance(value, dt.datetime):
                out.append(f'<c r="{ref}" s="1"><v>{serial(value)}</v></c>')
            elif isinstance(value, str) and c == "C":
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            elif isinstance(value, str):
                shared.append(value)
                out.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{value}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDE"))
    sheet1 = f'<worksheet {MAIN}><sheetData><row r="1">{header}</row>{"".join(cells)}</sheetData></worksheet>'
    sheet2 = (f'<worksheet {MAIN}><sheetData>' + "".join(
        f'<row r="{i + 1}"><c r="A{i + 1}" t="inlineStr"><is><t>{n}</t></is></c></row>' for i, n in enumerate(notes))
        + '</sheetData></worksheet>')
    book = (f'<workbook {MAIN} {RNS}><sheets><sheet name="Sales" sheetId="1" r:id="rId1"/>'
            f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    book_rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                 '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
                 '<Relationship Id="rId2" Type="x/worksheet" Target="worksheets/sheet2.xml"/>'
                 '<Relationship Id="rId3" Type="x/styles" Target="styles.xml"/>'
                 '<Relationship Id="rId4" Type="x/sharedStrings" Target="sharedStrings.xml"/></Relationships>')
    styles = (f'<styleSheet {MAIN}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    sst = f'<sst {MAIN}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("[Content_Types].xml", CT)
        z.writestr("_rels/.rels", RELS)
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", book_rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
    return buffer.getvalue()


ROWS_A = [
    (1, dt.datetime(2017, 3, 4), "Ada", dt.datetime(2017, 3, 6), 10.5),
    (2, dt.datetime(2017, 3, 5, 14, 5, 9), "Bo", "3/9/2017", 20),
    (3, dt.datetime(2017, 3, 5), None, "3/9/2017 4:05", None),
]
ROWS_B = [(4, dt.datetime(2018, 1, 1), "Cy", dt.datetime(2018, 1, 2, 10, 30), 7.25)]


def files_frame(spark, items):
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime",
                           T.TimestampNTZType()), T.StructField("length", T.LongType()),
                           T.StructField("content", T.BinaryType())])
    now = dt.datetime(2018, 7, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in items], schema)


def test_ingest_round_trip(spark):
    files = files_frame(spark, [("file:/in/a.xlsx", workbook(ROWS_A)), ("file:/in/b.XLSX", workbook(ROWS_B)),
                                ("file:/in/~$a.xlsx", b"\x00made-up lock bytes"), ("file:/in/readme.txt", b"x")])
    rows = read_workbooks(files, "Sales")
    assert rows.columns == ["SOURCEPATH", "SHEETROW", "Order ID", "Order Date", "Customer Name",
                            "Delivery Date", "Revenue"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    assert types["Order ID"] == "bigint" and types["Order Date"] == "timestamp_ntz"
    assert types["Delivery Date"] == "string" and types["Revenue"] == "double"
    got = {(r["Order ID"], r["Order Date"], r["Customer Name"], r["Delivery Date"], r["Revenue"])
           for r in rows.collect()}
    assert got == {
        (1, dt.datetime(2017, 3, 4), "Ada", "2017-03-06", 10.5),
        (2, dt.datetime(2017, 3, 5, 14, 5, 9), "Bo", "3/9/2017", 20.0),
        (3, dt.datetime(2017, 3, 5), None, "3/9/2017 4:05", None),
        (4, dt.datetime(2018, 1, 1), "Cy", "1/2/2018 10:30:00", 7.25),
    }
    rejected = {r.SOURCEPATH for r in rejected_files(files).collect()}
    assert rejected == {"file:/in/~$a.xlsx", "file:/in/readme.txt"}
    inventory = {(r.SOURCEPATH, r.SHEETINDEX, r.SHEETNAME, r.ROWS) for r in sheet_inventory(files).collect()}
    assert ("file:/in/a.xlsx", 2, "Notes", 1) in inventory
    assert ("file:/in/a.xlsx", 1, "Sales", 4) in inventory


def test_unknown_sheet_is_an_error(spark):
    files = files_frame(spark, [("file:/in/a.xlsx", workbook(ROWS_A))])
    with pytest.raises(ValueError, match="Missing"):
        read_workbooks(files, "Missing")
