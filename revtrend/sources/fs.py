"""Small filesystem actions through the Hadoop API, so they work on any cluster filesystem."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text``; false if it already exists. Of several callers at once
    only one succeeds, where the filesystem creates files atomically, as HDFS does."""
    fs, p, jvm = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local filesystem checks and creates in two steps; the JVM does both in one.
        fs.mkdirs(p.getParent())
        if not jvm.java.io.File(p.toUri().getPath()).createNewFile():
            return False
    else:
        try:
            fs.create(p, False).close()
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise
    write_text(spark, path, text)
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file anew, which also sets its modification time."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file; None if it is gone."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def age_seconds(spark: SparkSession, path: str) -> float | None:
    """Seconds since the file was last written; None if it is gone."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    return (jvm.System.currentTimeMillis() - fs.getFileStatus(p).getModificationTime()) / 1000


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this process created earlier in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p, jvm = _fs(spark, src)
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path``, for comparing two paths."""
    fs, p, _ = _fs(spark, path)
    return str(fs.makeQualified(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    fs, p, _ = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(st.getPath()) for st in (found or []))


def holds_files(spark: SparkSession, path: str, suffix: str) -> bool:
    """Whether a file whose name ends in ``suffix`` lies anywhere under ``path``; stops at the first."""
    fs, p, _ = _fs(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(suffix):
            return True
    return False
