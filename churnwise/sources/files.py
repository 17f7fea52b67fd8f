"""Small files and folders in the store that Spark uses, be it local, HDFS or an object store.

Only what this process made itself is ever removed; see :func:`remove_made`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as an object of it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, jpath = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file whole or not at all."""
    aside = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    fs, jpath = file_system(spark, aside)
    stream = fs.create(jpath)
    stream.write(bytearray(text.encode()))
    stream.close()
    move(spark, aside, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a name that is free."""
    fs, to = file_system(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(file_system(spark, source)[1], to):
        raise OSError(f"could not rename {source} to {target}")


def note_made(path: str) -> None:
    """Remember that this process makes the folder ``path``."""
    _made.add(path)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process made it; tells whether it did."""
    if path not in _made:
        return False
    fs, jpath = file_system(spark, path)
    removed = fs.delete(jpath, True)
    _made.discard(path)
    return removed
