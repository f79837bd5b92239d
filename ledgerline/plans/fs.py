"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can write (local, HDFS, object stores), so the
warehouse can live in the cluster's shared storage.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that readers see whole or not at all; False if ``path`` exists.

    Of several writers of one path exactly one succeeds. The text is written
    aside and then given its name in one step that never replaces a file: a
    rename in HDFS, a hard link on a local disk, where renames do replace.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return False
    _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.draft")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    stored = fs.resolvePath(draft)
    won = _link(spark, stored, p.getName()) if stored.toUri().getScheme() == "file" else fs.rename(draft, p)
    fs.delete(draft, False)
    return bool(won)


def _link(spark: SparkSession, stored, name: str) -> bool:
    """Give the local file ``stored`` a second name beside it, unless that name is taken."""
    file = spark.sparkContext._jvm.java.io.File(stored.toUri().getPath())
    try:
        spark.sparkContext._jvm.java.nio.file.Files.createLink(file.toPath().resolveSibling(name), file.toPath())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def first_file(spark: SparkSession, path: str, suffix: str = ".parquet") -> str | None:
    """One data file directly under ``path`` (or ``path`` itself if it is one), else None."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    if fs.getFileStatus(p).isFile():
        return path
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith(("_", ".")):
            return status.getPath().toString()
    return None
