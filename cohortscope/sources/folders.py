"""Listing folders and keeping small notes through Hadoop's FileSystem API, so any cluster store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` that hold a committed Spark write (_SUCCESS), sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (not a folder) on any Hadoop-supported store."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def write_note(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Put a small text file into ``folder``; it appears whole or not at all."""
    fs, target = _fs(spark, f"{folder}/{name}")
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/.draft-{name}")
    stream = fs.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(draft, target):
        raise OSError(f"{folder}/{name} could not be written")


def read_note(spark: SparkSession, folder: str, name: str) -> str:
    fs, path = _fs(spark, f"{folder}/{name}")
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def notes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the notes in ``folder``, sorted."""
    fs, path = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if not n.startswith("."))
