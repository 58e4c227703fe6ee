"""Landing files byte for byte and measuring gzip sizes exactly."""

from __future__ import annotations

import gzip
import os
import zlib

from farelane.plans import landing


def test_uncompressed_size_counts_exact_bytes(spark, scratch):
    with gzip.open(os.path.join(scratch, "a.csv.gz"), "wb") as fh:
        fh.write(b"a,b\n1,2\n3,45678")  # 15 bytes, no final newline
    # Two gzip members back to back decompress as one file of 6 bytes.
    with open(os.path.join(scratch, "b.csv.gz"), "wb") as fh:
        for part in (b"abc", "déf".encode("utf-8")[:3]):
            c = zlib.compressobj(wbits=zlib.MAX_WBITS | 16)
            fh.write(c.compress(part) + c.flush())
    got = {r["file_name"]: (r["bytes"], r["mib"]) for r in landing.uncompressed_sizes(spark, f"{scratch}/*.csv.gz").collect()}
    assert got == {"a.csv.gz": (15, 0.0), "b.csv.gz": (6, 0.0)}


def test_land_files_copies_bytes_and_reports_missing(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    payloads = {"yellow_tripdata_2021-01.csv.gz": os.urandom(5000), "green_tripdata_2021-01.csv.gz": b"\x1f\x8b" + b"x" * 70}
    for name, data in payloads.items():
        with open(os.path.join(source, name), "wb") as fh:
            fh.write(data)
    manifest = spark.createDataFrame(
        [(n, f"{source}/{n}", f"raw/{n.split('_')[0]}/2021/{n}") for n in [*payloads, "yellow_tripdata_2021-02.csv.gz"]],
        "file_name string, source_url string, object_path string")
    raw = os.path.join(scratch, "raw-root")
    for run in range(2):
        status = landing.land_files(spark, manifest, raw, os.path.join(scratch, f"status{run}"), before_retry=lambda attempt: None)
        rows = {r["file_name"]: r for r in status.collect()}
        assert rows["yellow_tripdata_2021-02.csv.gz"]["status"] == "missing"
        assert rows["yellow_tripdata_2021-02.csv.gz"]["byte_count"] is None
        for name, data in payloads.items():
            assert rows[name]["status"] == "landed" and rows[name]["byte_count"] == len(data)
            with open(os.path.join(raw, rows[name]["object_path"]), "rb") as fh:
                assert fh.read() == data
    leftovers = [f for _, _, files in os.walk(raw) for f in files if ".incoming-" in f]
    assert leftovers == []
    audit = landing.audit_landed_files(spark, manifest, raw)
    assert [r["file_name"] for r in audit.collect()] == ["yellow_tripdata_2021-02.csv.gz"]


def test_only_failed_files_are_tried_again(spark, scratch):
    # Made-up sources: one is there at once, one turns up before the third try, one never does.
    sources = {name: os.path.join(scratch, f"site-{name}", "trips.bin") for name in ("early", "late", "never")}
    for name in ("early", "late"):
        os.makedirs(os.path.dirname(sources[name]))
    with open(sources["early"], "wb") as fh:
        fh.write(b"first edition")
    retries = []

    def before_retry(attempt):
        retries.append(attempt)
        os.rename(sources["early"], f"{sources['early']}-{attempt}") if attempt == 2 else None
        if attempt == 3:
            with open(sources["late"], "wb") as fh:
                fh.write(b"late")

    manifest = spark.createDataFrame([(n, url, f"raw/{n}") for n, url in sources.items()], "file_name string, source_url string, object_path string")
    status = landing.land_files(spark, manifest, f"{scratch}/root", f"{scratch}/status", before_retry=before_retry)
    assert {r.file_name: (r.attempts, r.status, r.byte_count) for r in status.collect()} == {
        "early": (1, "landed", 13), "late": (3, "landed", 4), "never": (3, "missing", None)}
    assert retries == [2, 3]
