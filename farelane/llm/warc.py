"""WARC archives: writing pages as records, and reading archives that may be damaged.

The reader checks every record: the gzip member's own checksum, the version line,
the stated length and the payload digest. After a failed check it searches for
the next gzip member or version line that starts a sound record and goes on from
there. The bytes in between are reported as a gap, so nothing is lost silently.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.documents import read_table
from farelane.session import ship_package, work_dir

MIN_REVISIT_BYTES = 100
CAPTURED_AT = "1970-01-01T00:00:00Z"
CHUNK = 1 << 20
PIECE = 1 << 14
MAX_HEADER = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An empty gzip member. Written between records, it leaves a valid file of one member per record.
SEPARATOR = gzip.compress(b"", mtime=0)
RECORD_SCHEMA = ("path string, offset bigint, length bigint, problem string, record_type string, record_id string, target_uri string, "
                 "refers_to string, payload_bytes bigint, payload_digest string")


def write_pages(pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzip-compressed WARC files.

    Of pages with the same content of at least ``MIN_REVISIT_BYTES`` bytes the
    one with the smallest id is a response; the others are revisits that refer
    to it and hold only its HTTP header. A null html is written as empty.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), body.alias("html"),
                        F.octet_length(body).cast("bigint").alias("size"), F.sha2(body.cast("binary"), 256).alias("digest"))
    firsts = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("uses"))
              .where("uses > 1").select("digest", "first_id"))
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", uri(F.col("page_id"))),
        line("WARC-Date", F.lit(captured_at)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", uri(F.col("first_id"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n\r\n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [gzip.compress(bytes(r.as_buffer()), compresslevel=1, mtime=0) for r in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    ship_package(pages.sparkSession)
    members = rows.join(firsts, "digest", "left").select(record.cast("binary").alias("record")).mapInArrow(compress, "member binary")
    (members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", SEPARATOR.decode("latin-1"))
     .option("encoding", "ISO-8859-1").text(folder))


class _Archive:
    """Bytes of one file at any offset; the last chunk is kept, as records are mostly read in order."""

    def __init__(self, path: str):
        system, inner = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path) if ":" in path else f"file://{path}")
        self.file = system.open_input_file(inner)
        self.size = self.file.size()
        self.begin, self.chunk = 0, b""

    def read(self, offset: int, size: int) -> bytes:
        if offset < self.begin or min(offset + size, self.size) > self.begin + len(self.chunk):
            self.file.seek(min(offset, self.size))
            self.begin, self.chunk = offset, self.file.read(max(size, CHUNK))
        return self.chunk[offset - self.begin: offset - self.begin + size]

    def find(self, pattern: re.Pattern, offset: int) -> int:
        """Offset of the next match at or after ``offset``, or the end of the file."""
        while offset < self.size:
            chunk = self.read(offset, CHUNK)
            if found := pattern.search(chunk):
                return offset + found.start()
            offset += max(len(chunk) - 16, 1) if offset + len(chunk) < self.size else len(chunk)
        return self.size


_MEMBER, _VERSION = re.compile(rb"\x1f\x8b\x08"), re.compile(rb"WARC/1\.[01]\r\n")


class Damaged(ValueError):
    """A record that fails a check."""


def _member(archive: _Archive, offset: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``offset``."""
    unzip, parts, at = zlib.decompressobj(31), [], offset
    while not unzip.eof:
        chunk = archive.read(at, PIECE)
        if not chunk:
            raise Damaged("member is cut off")
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error as error:
            raise Damaged("member fails its checksum or can't be unpacked") from error
        if at == offset and parts[0] and not parts[0].startswith(b"WARC/1."[: len(parts[0])]):
            raise Damaged("member holds no record")
        at += len(chunk)
    return b"".join(parts), at - len(unzip.unused_data)


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in header.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _record(archive: _Archive, offset: int) -> tuple[dict | None, int]:
    """The record at ``offset`` and where it ends; None for an empty gzip member."""
    start = archive.read(offset, 3)
    if start == b"\x1f\x8b\x08":
        content, end = _member(archive, offset)
        if not content:
            return None, end
        head, found, rest = content.partition(b"\r\n\r\n")
    else:
        head, found, rest = archive.read(offset, PIECE).partition(b"\r\n\r\n")
        end = None
    if not found and end is None:
        head, found, rest = archive.read(offset, MAX_HEADER).partition(b"\r\n\r\n")
    if not found or not _VERSION.match(head + b"\r\n"):
        raise Damaged("no version line or header")
    fields = _fields(head)
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    size = int(fields["content-length"])
    if end is None:
        begin = offset + len(head) + 4
        end = begin + size + 4
        if end > archive.size:
            raise Damaged("record is cut off")
        rest = archive.read(begin, size + 4)
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise Damaged("content length is wrong")
    http, _, payload = rest[:size].partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", rest[:size])
    kind, stated = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":
        digest, length = stated.removeprefix("sha256:"), int(_fields(http).get("content-length", 0))
    elif stated.startswith("sha256:") and stated != f"sha256:{digest}":
        raise Damaged("payload differs from its digest")
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": length, "payload_digest": digest}, end


def salvage(path: str) -> Iterator[dict]:
    """All sound records of a file in order, and a row with a ``problem`` for each gap between them."""
    archive, offset = _Archive(path), 0
    gap, reason = None, ""
    while offset < archive.size:
        try:
            found, end = _record(archive, offset)
        except Damaged as error:
            if gap is None:
                gap, reason = offset, str(error)
            offset = archive.find(re.compile(_MEMBER.pattern + b"|" + _VERSION.pattern), offset + 1)
            continue
        if gap is not None:
            yield {"path": path, "offset": gap, "length": offset - gap, "problem": reason}
            gap = None
        if found:
            yield {"path": path, "offset": offset, "length": end - offset, **found}
        offset = end
    if gap is not None:
        yield {"path": path, "offset": gap, "length": archive.size - gap, "problem": reason}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all WARC files in ``folder``, gzip-compressed or plain.

    One row per sound record; rows whose ``problem`` is not null are byte ranges
    in which no sound record was found. A file is read by one task, a record at
    a time. Executors open the files through pyarrow's file systems.
    """
    ship_package(spark)
    names = [f.name for f in spark.createDataFrame([], RECORD_SCHEMA).schema.fields]
    files = spark.read.format("binaryFile").load(folder).select("path").where("length > 0")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for row in salvage(path):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(max(spark.sparkContext.defaultParallelism, 1), "path").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back and report each page's record.

    The files stay in a new folder below the shared checkpoint folder.
    """
    folder = work_dir(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    return read_archives(spark, folder).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
