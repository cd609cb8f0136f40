"""Small file-system helpers through the Hadoop FileSystem API.

The star store keeps a small JSON table list next to its Parquet tables.
These helpers read and write such files on whatever file system the path
names (local, HDFS, object stores), using the session's Hadoop settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if absent)."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Write ``text`` to ``folder/name`` so readers never see a partial file.

    The bytes go to a hidden temporary file first, which is then renamed to
    its final name.  An existing file of that name is never replaced.
    """
    fs, jfolder = _fs_and_path(spark, folder)
    jvm = spark._jvm
    fs.mkdirs(jfolder)
    tmp = jvm.org.apache.hadoop.fs.Path(jfolder, f".{name}.inprogress")
    final = jvm.org.apache.hadoop.fs.Path(jfolder, name)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise FileExistsError(f"{folder}/{name} already exists")
    return f"{folder}/{name}"


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made; an absent one is fine."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a file or folder's current content: names, sizes, times."""
    fs, jpath = _fs_and_path(spark, path)
    parts = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(parts))
