"""CSV record scanning and classification, checked against a plain-Python restatement of the rules."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from farelane.plans import csv_reports
from farelane.sources import csv_records as C
from farelane.sources.tables import read_table
from tests import csv_rules_python as rules
from tests.conftest import data_dir

# A small malformed file made up for the test: short rows, long rows, a bad number, quoted commas and
# line breaks.
MALFORMED = ["id,amt,note", "1,1.5,ok", "2,2.5", "3,3.5,x,extra", "4,bad,y", '5,5.5,"two\nlines"',
             '6,6.5,"say ""hi"", ok"', "7,7.5,x,,z", '8,"8.5"', "9,9.5,"]
MALFORMED_TYPES = {"id": "bigint", "amt": "double", "note": "string"}


def records_frame(spark, lines, file_name="f.csv"):
    rows = [(i + 1, file_name, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "record_id long, file_name string, record_text string")


def test_malformed_fixture_classification(spark):
    recs = records_frame(spark, MALFORMED)
    classified = C.classify_variant(recs.where("record_id > 1"), ["id", "amt", "note"], lambda n: MALFORMED_TYPES[n])
    got = {r["record_id"]: (r["accepted"], r["reason"], r["column_name"], r["note"])
           for r in classified.collect()}
    accepted = {rid - 1 for rid, v in got.items() if v[0]}
    assert accepted == {1, 2, 5, 6, 8, 9}
    assert got[4][1:3] == ("too_many_fields", None)
    assert got[8][1:3] == ("too_many_fields", None)
    assert got[5][1:3] == ("bad_value", "amt")
    assert [got[i][3] for i in (3, 9, 10)] == [None, None, None]
    assert got[6][3] == "two\nlines" and got[7][3] == 'say "hi", ok'


def test_quote_inside_unquoted_field_counts_as_text(spark):
    recs = records_frame(spark, ["a,b,c", '1,ab"c,d"e'])
    classified = C.classify_variant(recs.where("record_id > 1"), ["a", "b", "c"], lambda n: "string")
    row = classified.collect()[0]
    assert row["accepted"] and row["b"] == 'ab"c' and row["c"] == 'd"e'


def _spark_rejects(df):
    return sorted((r["file_name"], r["record_id"], r["reason"], r["column_name"]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_profile_match_plain_python(spark, folder):
    path = data_dir(folder)
    rows = [tuple(r) for r in csv_reports.trip_file_records(spark, path)
            .select("record_id", "file_name", "record_text").collect()]
    judged = list(rules.classify(rows, C.trip_column_type))
    want = sorted((f, rid, reason, col) for f, rid, reason, col, _ in judged if reason)
    assert _spark_rejects(csv_reports.csv_rejected_records(spark, path)) == want

    profile = {r["file_name"]: r for r in csv_reports.csv_file_profile(spark, path).collect()}
    for file_name in {f for f, *_ in judged}:
        mine = [j for j in judged if j[0] == file_name]
        rejected = [j for j in mine if j[2]]
        p = profile[file_name]
        assert (p["records"], p["rejected"], p["accepted"]) == (len(mine), len(rejected), len(mine) - len(rejected))
        assert p["first_rejected_id"] == (min(j[1] for j in rejected) if rejected else None)
        assert p["over_budget"] == (len(rejected) > 1000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detected_types_match_plain_python(spark, folder):
    path = data_dir(folder)
    rows = [tuple(r) for r in csv_reports.trip_file_records(spark, path)
            .select("record_id", "file_name", "record_text").collect()]
    want = rules.detect(rows)
    got = {(r["file_name"], r["column_name"]): (r["position"], r["detected_type"])
           for r in csv_reports.csv_schema_detect(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("with_plain_file", [False, True])
def test_scan_round_trip_matches_records(spark, scratch, with_plain_file):
    records = read_table(spark, data_dir("odd"), "csv_records")
    names = [r[0] for r in records.select("file_name").distinct().collect()]
    chosen = [n for n in sorted(names) if n.endswith(".gz")]
    if with_plain_file:
        chosen = chosen[:6] + ["taxi_zone_lookup.csv"]
    expected = {}
    for name in set(chosen):
        texts = [r["record_text"] for r in records.where(F.col("file_name") == name)
                 .orderBy("record_id").select("record_text").collect()]
        expected[name] = texts
        data = "\n".join(texts).encode("utf-8")
        target = os.path.join(scratch, name)
        if name.endswith(".gz"):
            with gzip.open(target, "wb") as fh:
                fh.write(data)
        else:
            with open(target, "wb") as fh:
                fh.write(data)
    scanned = C.scan_csv_records(spark, [os.path.join(scratch, n) for n in set(chosen)])
    got = {}
    for r in scanned.orderBy("file_name", "record_id").collect():
        got.setdefault(r["file_name"], []).append(r["record_text"])
    for name, texts in expected.items():
        assert got[name] == [t for t in texts if t.strip()], name


def test_scan_keeps_every_record_and_its_text(spark, scratch):
    # Made-up records: a stray quote, quoted line breaks of each kind, doubled quotes and a blank record.
    records = ["id,text,n", '1,5" x,1', "2,plain,2", '3,"one\r\ntwo",3', '4,"one\rtwo\nthree ""x""",4', "", "5,short", '6,a"b"c,6,7,8', "7", '"c, d"', ",", '"",""', ",x", "8,"]
    path = os.path.join(scratch, "records.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(records))
    got = [r["record_text"] for r in C.scan_csv_records(spark, path).orderBy("record_id").collect()]
    assert got == [r for r in records if r]


def test_one_scan_judges_files_of_different_headers(spark):
    rows = [(1, "a_1", "id,amt"), (2, "a_1", "1,x"), (3, "a_1", "2,3,4"), (4, "a_1", "5"), (5, "b_1", "note,id,amt"), (6, "b_1", "x,y,3"),
            (7, "b_1", "x,1,3"), (8, "c_1", "id"), (9, "d_1", "only,id"), (10, "d_1", "1,2,3")]
    records = spark.createDataFrame(rows, "record_id long, file_name string, record_text string")
    judged = C.judged_records(records, C.file_headers(records), lambda n: {"id": "bigint", "amt": "double"}.get(n, "string"))
    assert sorted((r.record_id, r.reason, r.column_name) for r in judged.collect()) == [
        (2, "bad_value", "amt"), (3, "too_many_fields", None), (4, None, None), (6, "bad_value", "id"), (7, None, None), (10, "too_many_fields", None)]
    assert {(r.file_name, r.column_name, r.position, r.detected_type) for r in C.detect_schema(records).collect()} == {
        ("a_1", "id", 1, "bigint"), ("a_1", "amt", 2, "string"), ("b_1", "note", 1, "string"), ("b_1", "id", 2, "string"), ("b_1", "amt", 3, "bigint"),
        ("c_1", "id", 1, "string"), ("d_1", "only", 1, "string"), ("d_1", "id", 2, "string")}
