"""File-system calls through Hadoop's FileSystem, so that local folders,
HDFS and object stores behave alike."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this library wrote to its final name."""
    sp, fs = _fs(spark, src)
    dp, _ = _fs(spark, dst)
    parent = dp.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(sp, dp):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this library created in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False when the path exists already."""
    p, fs = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError as e:
        if fs.exists(p):
            return False
        raise e
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file; its folder is made if need be."""
    sp, fs = _fs(spark, src)
    dp, target = _fs(spark, dst)
    if not spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, sp, target, dp, False, spark.sparkContext._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {src} to {dst}")
