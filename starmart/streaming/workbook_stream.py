"""Workbooks added to a stored star as they land.

A micro-batch is decoded once.  The rows that the star lacks become visible with one new table
list, for all of its tables at the same time.  Tables are sets of rows, so the order of files, the size
of batches and a batch that runs again after a stop make no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.operators.layout import StarSpec
from starmart.operators.star import split_star
from starmart.sources import store
from starmart.sources.workbooks import decode_workbooks
from starmart.streaming.runs import run_available


def into_star(root: str, spec: StarSpec, sheet: str, columns: T.StructType) -> Callable[[DataFrame, int], None]:
    """A sink that adds the ``columns`` of ``sheet`` in each batch of workbooks to the star under ``root``.

    Files that can't be read or lack the sheet are listed in the star's table of rejected files.
    """
    def add(files: DataFrame, batch: int) -> None:
        decoded = decode_workbooks(files, sheet, columns)
        rows = decoded.rows().drop("SOURCEPATH", "SHEETROW")
        store.add_rows(split_star(rows, spec), root, decoded.rejected(without_sheet=True))
    return add


def run_workbook_job(files: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass all workbooks that have landed to ``sink``; ``files`` is a streamed binary file listing.

    Progress lies in ``checkpoint``; running again takes only files that came since.
    """
    run_available(files.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint))
