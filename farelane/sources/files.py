"""File helpers used on executors: opening any Hadoop-style URI with pyarrow."""

from __future__ import annotations


def open_filesystem(path: str):
    """``(filesystem, path)`` for a local path, a ``file:`` URI or a remote URI (hdfs://, s3://, ...)."""
    from pyarrow import fs
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def file_listing(spark, pattern: str):
    """``(path, file_name, length)`` of the files matching ``pattern``; file contents are not read."""
    from pyspark.sql import functions as F
    return (spark.read.format("binaryFile").load(pattern)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"), "length"))


def file_size(path: str) -> int:
    """Bytes of a file; a missing file raises ``FileNotFoundError``."""
    filesystem, inner = open_filesystem(path)
    info = filesystem.get_file_info(inner)
    if info.type.name == "NotFound":
        raise FileNotFoundError(path)
    return info.size


def remove_folder(spark, path: str) -> None:
    """Delete a folder that the caller has written in this run, wherever Spark can write; a missing one is no error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
