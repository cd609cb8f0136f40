"""Decode ``.xlsx`` workbooks (Office Open XML spreadsheets) cell by cell.

Runs inside Spark tasks, one workbook at a time, with only the standard
library: ``zipfile`` opens the archive and ``xml.etree`` streams the sheet
XML.  It understands shared and inline strings, cached formula values,
booleans, blank and skipped cells, date-styled numbers (built-in and custom
date formats) and both the 1900 and 1904 date systems.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Built-in number formats that display dates or times (ECMA-376 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 30, 36, 45, 46, 47, 50, 57}

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')


class NotAWorkbook(ValueError):
    """The bytes are not a readable workbook archive."""


def column_index(letters: str) -> int:
    """``A`` -> 0, ``Z`` -> 25, ``AA`` -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """Concatenated text of ``<t>`` runs below a string item."""
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


class Workbook:
    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self.zip.namelist())
        except (zipfile.BadZipFile, ValueError, OSError) as err:
            raise NotAWorkbook(f"not a zip archive: {err}") from err
        self.names = names
        self.book_path = self._workbook_part()
        try:
            book = ET.fromstring(self.zip.read(self.book_path))
        except (KeyError, ET.ParseError, zipfile.BadZipFile, OSError) as err:
            raise NotAWorkbook(f"unreadable workbook part: {err}") from err
        pr = book.find(f"{MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = self._relationships(self.book_path)
        self.sheets: list[tuple[str, str]] = []
        for sheet in book.iter(f"{MAIN}sheet"):
            target = rels.get(sheet.get(f"{REL}id"))
            if target:
                self.sheets.append((sheet.get("name"), target))
        self.shared = self._shared_strings(rels)
        self.date_styles = self._date_styles(rels)

    def _workbook_part(self) -> str:
        if "_rels/.rels" in self.names:
            root = ET.fromstring(self.zip.read("_rels/.rels"))
            for rel in root.iter(f"{PKG_REL}Relationship"):
                if rel.get("Type", "").endswith("/officeDocument"):
                    part = rel.get("Target").lstrip("/")
                    if part in self.names:
                        return part
        if "xl/workbook.xml" in self.names:
            return "xl/workbook.xml"
        raise NotAWorkbook("archive has no workbook part")

    def _relationships(self, part: str) -> dict[str, str]:
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", name + ".rels")
        out = {}
        if rels_path in self.names:
            root = ET.fromstring(self.zip.read(rels_path))
            for rel in root.iter(f"{PKG_REL}Relationship"):
                target = rel.get("Target")
                full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join(folder, target))
                out[rel.get("Id")] = full
                out["type:" + rel.get("Type", "").rsplit("/", 1)[-1]] = full
        return out

    def _shared_strings(self, rels: dict[str, str]) -> list[str]:
        part = rels.get("type:sharedStrings")
        if not part or part not in self.names:
            return []
        root = ET.fromstring(self.zip.read(part))
        return [_text(si) for si in root.iter(f"{MAIN}si")]

    def _date_styles(self, rels: dict[str, str]) -> set[int]:
        part = rels.get("type:styles")
        if not part or part not in self.names:
            return set()
        root = ET.fromstring(self.zip.read(part))
        custom = {}
        for fmt in root.iter(f"{MAIN}numFmt"):
            code = _QUOTED.sub("", fmt.get("formatCode", ""))
            custom[int(fmt.get("numFmtId"))] = bool(_DATE_CODE.search(code))
        xfs = root.find(f"{MAIN}cellXfs")
        out = set()
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
                    out.add(i)
        return out

    def to_datetime(self, serial: float) -> dt.datetime:
        base = dt.datetime(1904, 1, 1) if self.date1904 else dt.datetime(1899, 12, 30)
        seconds = round(serial * 86400)
        return base + dt.timedelta(seconds=seconds)

    def rows(self, target: str) -> Iterator[tuple[int, dict[int, object]]]:
        """``(row number, {column index: value})`` for every row with a value.

        Values are ``str``, ``int``, ``float``, ``bool`` or ``datetime``.
        """
        with self.zip.open(target) as stream:
            row_no = 0
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != f"{MAIN}row":
                    continue
                row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
                values: dict[int, object] = {}
                next_col = 0
                for cell in elem.findall(f"{MAIN}c"):
                    ref = cell.get("r")
                    if ref:
                        match = _CELL_REF.match(ref)
                        col = column_index(match.group(1)) if match else next_col
                    else:
                        col = next_col
                    next_col = col + 1
                    value = self._value(cell)
                    if value is not None and value != "":
                        values[col] = value
                elem.clear()
                if values:
                    yield row_no, values

    def _value(self, cell):
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(f"{MAIN}is")
            return _text(node) if node is not None else None
        v = cell.find(f"{MAIN}v")
        raw = v.text if v is not None else None
        if raw is None:
            return None
        if kind == "s":
            return self.shared[int(raw)]
        if kind in ("str", "e"):
            return raw
        if kind == "b":
            return raw.strip() in ("1", "true")
        if kind == "d":
            return dt.datetime.fromisoformat(raw)
        number = float(raw)
        if int(cell.get("s", "0")) in self.date_styles:
            return self.to_datetime(number)
        if number.is_integer() and "." not in raw and "E" not in raw.upper():
            return int(raw)
        return number
