"""Small file-system helpers over Hadoop's FileSystem API (works for any URI scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under path; empty when path does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (a staging copy); never a path from the data."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small state file; None when there is none."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return stream.readLine() or ""
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one line of ASCII text to a state file, in place of what it held."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    stream.writeBytes(text)
    stream.close()


def table_pattern(folder: str, name: str) -> str:
    """A path pattern that matches only the table folder/name, be it one file or a folder.

    A stream cannot start from a single file's path, but it accepts a pattern.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"
