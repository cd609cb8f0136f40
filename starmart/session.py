"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for.  Adaptive execution coalesces small
#: shuffle partitions, splits skewed join partitions and switches joins to
#: broadcast when a side turns out small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  The
    folder must be visible to every executor, so a job never falls back to
    a machine-local temporary folder: it fails instead.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the driver and all executors"
        )
    return folder.rstrip("/")


_made: list[str] = []


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    folder = f"{shared_folder(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.append(folder)
    return folder


def clear_work_folders(spark: SparkSession) -> None:
    """Delete the work folders that this process has made so far.

    Call it when no DataFrame returned earlier is still to be read.
    """
    from starmart.sources import hadoopfs

    while _made:
        hadoopfs.delete(spark, _made.pop())


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back.

    This cuts the lineage: later steps start from files that survive the
    loss of an executor.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Rows that reach a Python step at a time.  Whole texts and workbooks are rows too.
BATCH_ROWS = 512


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    It also has Spark hand rows to Python steps in batches of at most
    :data:`BATCH_ROWS`, which bounds the memory of both sides.

    Jobs with Python steps (pandas functions) run code of this package on
    the executors.  The package is zipped on the driver once per session and
    registered with ``addPyFile``; Spark copies it to every executor.
    """
    import io
    import os
    import tempfile
    import zipfile

    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)
    sc = spark.sparkContext
    if getattr(sc, "_starmart_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for base, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    folder = tempfile.mkdtemp(prefix="starmart-code-")
    path = os.path.join(folder, "starmart.zip")
    with open(path, "wb") as handle:
        handle.write(buffer.getvalue())
    sc.addPyFile(path)
    sc._starmart_shipped = True
