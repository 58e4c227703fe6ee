"""Landing monthly source files in the raw area and measuring them.

Both jobs are driven by a small DataFrame of files (a manifest or a file
listing) and do the byte work on executors with ``mapInPandas``: each task
streams its files in chunks, so no file passes through the Spark driver
and memory stays bounded by the chunk size whatever the file size.
"""

from __future__ import annotations

import time
import uuid
import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.columns import bytes_to_mib
from farelane.session import ship_package
from farelane.sinks.tables import write_parquet
from farelane.sources.files import file_listing, file_size, open_filesystem

CHUNK_BYTES = 8 * 1024 * 1024
MAX_ATTEMPTS = 3


def _gunzip_length(path: str) -> int:
    """Exact decompressed length of a gzip file (all members), streamed in chunks."""
    filesystem, local = open_filesystem(path)
    total = 0
    with filesystem.open_input_stream(local, compression=None) as stream:
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while True:
            chunk = stream.read(CHUNK_BYTES)
            if not chunk:
                break
            while chunk:
                total += len(inflater.decompress(chunk))
                if inflater.eof:
                    chunk = inflater.unused_data
                    inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
                else:
                    chunk = b""
        total += len(inflater.flush())
    return total


def _measure(batches):
    for pdf in batches:
        yield pd.DataFrame({"file_name": pdf["file_name"],
                            "bytes": [_gunzip_length(p) for p in pdf["path"]]})


def uncompressed_sizes(spark: SparkSession, pattern: str) -> DataFrame:
    """Decompressed size in bytes and MiB (half up, two decimals) of each gzip file matching ``pattern``."""
    ship_package(spark)
    sizes = file_listing(spark, pattern).select("path", "file_name").mapInPandas(
        _measure, "file_name string, bytes long")
    return sizes.select("file_name", "bytes", bytes_to_mib("bytes").alias("mib"))


# The size of a file whose bytes are its records joined by single newlines.
UNCOMPRESSED_SIZE_SQL = """
SELECT file_name, (SUM(strlen(record_text)) + COUNT(*) - 1)::BIGINT AS bytes,
       ((SUM(strlen(record_text)) + COUNT(*) - 1)::BIGINT * 200 + 1048576) // 2097152 / 100.0 AS mib
FROM csv_records WHERE file_name LIKE '%.csv.gz' GROUP BY 1
"""


def _copy_once(source: str, target: str) -> int:
    """Copy ``source`` to ``target`` through a temporary name; return the landed size."""
    src_fs, src = open_filesystem(source)
    dst_fs, dst = open_filesystem(target)
    folder = dst.rsplit("/", 1)[0]
    dst_fs.create_dir(folder, recursive=True)
    temporary = f"{dst}.incoming-{uuid.uuid4().hex}"
    try:
        with src_fs.open_input_stream(src, compression=None) as reader, \
                dst_fs.open_output_stream(temporary, compression=None) as writer:
            while True:
                chunk = reader.read(CHUNK_BYTES)
                if not chunk:
                    break
                writer.write(chunk)
        dst_fs.move(temporary, dst)
    except BaseException:
        if dst_fs.get_file_info(temporary).type.name != "NotFound":
            dst_fs.delete_file(temporary)
        raise
    return dst_fs.get_file_info(dst).size


def _try_once(batches):
    for pdf in batches:
        rows = []
        for source, target in zip(pdf["source_url"], pdf["target_path"]):
            try:
                size, error = _copy_once(source, target), None
                wanted = file_size(source)
                if size != wanted:
                    size, error = None, f"{size} of {wanted} bytes arrived"
            except OSError as exc:
                size, error = None, str(exc)
            rows.append((size, "missing" if error else "landed", error))
        yield pdf.reset_index(drop=True).assign(**dict(zip(("byte_count", "status", "error"), map(list, zip(*rows)), strict=True)))


def wait_five_seconds(attempt: int) -> None:
    time.sleep(5)


def land_files(spark: SparkSession, manifest: DataFrame, raw_root: str, status_path: str, max_attempts: int = MAX_ATTEMPTS,
               before_retry: Callable[[int], None] = wait_five_seconds) -> DataFrame:
    """Copy each manifest file from its own ``source_url`` to ``raw_root/object_path``, byte for byte.

    ``manifest`` has ``file_name``, ``source_url`` and ``object_path``. All files
    are tried at once; only those that failed are tried again, after
    ``before_retry`` has been called with the number of the next attempt. A copy
    lands under a temporary name and is renamed into place, so a failed or
    repeated attempt never leaves a partial file under the final name, and its
    size at the destination is checked against the source. Every attempt's
    outcome is stored in ``status_path``, which drives the next one. Returns one
    row per file: file_name, object_path, byte_count, attempts, status (landed
    or missing) and the last error.
    """
    ship_package(spark)
    target = F.concat(F.lit(raw_root.rstrip("/") + "/"), F.col("object_path"))
    files = manifest.select("file_name", "source_url", "object_path", target.alias("target_path")).distinct()
    schema = "file_name string, source_url string, object_path string, target_path string, byte_count long, status string, error string"
    # An explicit task count keeps adaptive execution from folding the few rows into a single copying task.
    tasks = spark.sparkContext.defaultParallelism
    for attempt in range(1, max_attempts + 1):
        tried = files.repartition(tasks, "file_name").mapInPandas(_try_once, schema)
        outcome = write_parquet(tried, f"{status_path.rstrip('/')}/attempts={attempt}")
        files = outcome.where("status = 'missing'").select("file_name", "source_url", "object_path", "target_path")
        if attempt == max_attempts or files.isEmpty():
            break
        before_retry(attempt + 1)
    last = F.max_by(F.struct("byte_count", F.col("attempts").cast("bigint").alias("attempts"), "status", "error"), "attempts").alias("last")
    return (spark.read.option("basePath", status_path).parquet(f"{status_path.rstrip('/')}/attempts=*")
            .groupBy("file_name", "object_path").agg(last).select("file_name", "object_path", "last.*"))


def audit_landed_files(spark: SparkSession, manifest: DataFrame, raw_root: str) -> DataFrame:
    """Manifest files (``file_name``, ``object_path``) not present under ``raw_root``.

    ``raw_root`` is the same root ``land_files`` copies into; object paths
    read ``raw/{taxi}/{year}/{file}``. The raw area is listed by Spark
    without reading file contents and anti-joined with the manifest on the
    object path.
    """
    root = raw_root.rstrip("/")
    landed = (file_listing(spark, f"{root}/*/*/*/*")
              .select(F.regexp_extract("path", r"(raw/[^/]+/[^/]+/[^/]+)$", 1).alias("object_path")))
    return manifest.join(landed, "object_path", "left_anti")
