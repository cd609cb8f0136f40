"""Rows of a stream stored once per micro-batch.

A sink called with ``foreachBatch`` may see the same batch again after a
failure.  Every attempt writes a folder of its own and is then committed by
a file that names it.  A committed batch is skipped, and readers
only see committed folders, so no row is lost or stored twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources import hadoopfs

_COMMIT = re.compile(r"^(\d{12})-\w+$")


def compute(rows: DataFrame) -> None:
    """Run a batch whose rows are already stored: the stream's state has yet to take them in."""
    rows.write.format("noop").mode("overwrite").save()


class BatchLog:
    """An append-only table of a stream's rows; call it with a batch to store it."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> dict[int, str]:
        """The folder of every committed batch."""
        return {int(m.group(1)): f"{self.path}/{name}"
                for name in hadoopfs.list_names(self.spark, f"{self.path}/_commits") if (m := _COMMIT.match(name))}

    def __call__(self, rows: DataFrame, batch: int) -> None:
        if batch in self.batches():
            compute(rows)
            return
        attempt = f"{batch:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{attempt}")
        hadoopfs.write_text_atomically(self.spark, f"{self.path}/_commits", attempt, "")

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all committed batches, or of those before one."""
        folders = [folder for batch, folder in self.batches().items() if before is None or batch < before]
        return self.read(folders)

    def read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
