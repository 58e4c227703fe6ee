"""Single-file ingest: reader by suffix, datetime parsing, nullable ids and zone snapshot changes."""

from __future__ import annotations

import gzip
import os
import uuid

import pytest

from farelane.functions.coerce import coerce_nullable_int, normalize_datetimes
from farelane.plans import ingest


def test_normalize_datetimes(spark):
    df = spark.createDataFrame(
        [("2025-11-01 00:34:48", "x"), ("2025-11-01", "y"), ("junk", "z"), ("", "w"), ("2025-02-30 00:00:00", "v")],
        "pickup_datetime string, note string")
    out = normalize_datetimes(df)
    assert dict(out.dtypes) == {"pickup_datetime": "timestamp_ntz", "note": "string"}
    got = [r["pickup_datetime"] for r in out.collect()]
    assert [str(v) if v else None for v in got] == ["2025-11-01 00:34:48", "2025-11-01 00:00:00", None, None, None]
    # The name match is case-sensitive: this column stays text.
    other = normalize_datetimes(spark.createDataFrame([("2025-11-01 00:34:48",)], "Pickup_DateTime string"))
    assert other.dtypes == [("Pickup_DateTime", "string")]


def test_coerce_nullable_int(spark):
    whole = {"7": 7, "7.0": 7, " 12": 12, "12.00": 12, "1e2": 100, "1.5E1": 15, "-3": -3, str(2**63 - 1): 2**63 - 1, "0e5": 0}
    other = ["x", None, "", "1,5", "NaN", "12a"]
    df = spark.createDataFrame([(v,) for v in [*whole, *other]], "v string")
    assert [r[0] for r in df.select(coerce_nullable_int("v")).collect()] == [*whole.values(), *[None] * len(other)]


@pytest.mark.parametrize("text", ["7.5", str(2**63), "12345678901234567890", "1e40", "1e-30"])
def test_ids_that_would_change_fail_and_keep_the_table(spark, scratch, text):
    path, table = os.path.join(scratch, "taxi_zone_lookup.csv"), f"default.z_{uuid.uuid4().hex[:8]}"
    for value in ("1", text):
        with open(path, "w") as fh:
            fh.write(f'"LocationID","Zone"\n"{value}","Marsh"')
        if value == "1":
            ingest.ingest_zone_lookup(spark, path, table)
        else:
            with pytest.raises(Exception, match="not a whole 64-bit number"):
                ingest.ingest_zone_lookup(spark, path, table)
    assert [r[0] for r in spark.table(table).select("LocationID").collect()] == [1]


def test_trip_columns_have_their_declared_types(spark, scratch):
    path = os.path.join(scratch, "green_tripdata_2025-11.csv.gz")
    with gzip.open(path, "wt") as fh:
        fh.write("store_and_fwd_flag,trip_distance,VendorID,passenger_count,own\n,5,1,1.0,2\n,7,2,2.0,3\n")
    assert ingest.read_trip_file(spark, path).dtypes == [
        ("store_and_fwd_flag", "string"), ("trip_distance", "double"), ("VendorID", "bigint"), ("passenger_count", "double"), ("own", "bigint")]


def test_unknown_suffix_fails_and_creates_nothing(spark, scratch):
    path = os.path.join(scratch, "green_tripdata_2025-11.csv")
    with open(path, "w") as fh:
        fh.write("a,b\n1,2\n")
    table = f"default.t_{uuid.uuid4().hex[:8]}"
    with pytest.raises(ingest.UnsupportedFileType):
        ingest.ingest_trip_file(spark, path, table)
    assert not spark.catalog.tableExists(table)


def test_csv_and_parquet_forms_give_same_rows(spark, scratch):
    # Made-up trips with a null column, a bad timestamp and a quoted comma.
    rows = [(2, "2025-11-26 13:10:48", "N", 5, None, 8.79, None), (1, "not a time", None, None, 2, 10.0, None),
            (2, "2025-11-27 01:00:00", "Y,Z", 1, 1, 0.5, None)]
    df = spark.createDataFrame(rows, "VendorID long, lpep_pickup_datetime string, store_and_fwd_flag string, "
                                     "RatecodeID long, passenger_count long, fare_amount double, ehail_fee double")
    typed = normalize_datetimes(df)
    typed.coalesce(1).write.parquet(os.path.join(scratch, "p"))
    part = [f for f in os.listdir(os.path.join(scratch, "p")) if f.endswith(".parquet")][0]
    parquet_path = os.path.join(scratch, "green_tripdata_2025-11.parquet")
    os.rename(os.path.join(scratch, "p", part), parquet_path)
    csv_dir = os.path.join(scratch, "c")
    df.coalesce(1).write.options(header=True, compression="gzip", escape='"').csv(csv_dir)
    part = [f for f in os.listdir(csv_dir) if f.endswith(".csv.gz")][0]
    csv_path = os.path.join(scratch, "green_tripdata_2025-11.csv.gz")
    os.rename(os.path.join(csv_dir, part), csv_path)

    a = ingest.ingest_trip_file(spark, parquet_path, f"default.p_{uuid.uuid4().hex[:8]}")
    b = ingest.ingest_trip_file(spark, csv_path, f"default.c_{uuid.uuid4().hex[:8]}")
    assert a.rows_written == b.rows_written == 3
    assert a.table.dtypes == b.table.dtypes
    assert sorted(map(tuple, a.table.collect()), key=str) == sorted(map(tuple, b.table.collect()), key=str)
    # Replacing, not appending: a second run leaves three rows.
    name = f"default.c2_{uuid.uuid4().hex[:8]}"
    ingest.ingest_trip_file(spark, csv_path, name)
    again = ingest.ingest_trip_file(spark, csv_path, name)
    assert again.rows_written == 3 and again.table.count() == 3


def test_zone_csv_coercion_and_snapshot(spark, scratch):
    # A made-up zone file: quoted fields, ids written as 12.0 or with a blank, a line break, a junk id.
    text = ('"LocationID","Borough","Zone","service_zone"\n"1","Isle","Marsh","EWR"\n'
            '"2.0","Riverside","Rowan\nNorth","Boro Zone"\n" 3","Northgate","","Yellow Zone"\n'
            '"4","N/A",,\n"x","junk","junk","junk"')
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w") as fh:
        fh.write(text)
    table = f"default.z_{uuid.uuid4().hex[:8]}"
    result = ingest.ingest_zone_lookup(spark, path, table)
    assert result.rows_written == 5
    got = sorted((r["LocationID"], r["Zone"], r["service_zone"]) for r in result.table.collect()
                 if r["LocationID"] is not None)
    assert got == [(1, "Marsh", "EWR"), (2, "Rowan\nNorth", "Boro Zone"), (3, "", "Yellow Zone"), (4, None, None)]

    current = spark.createDataFrame(
        [(1, "Isle", "Marsh", "EWR"), (2, "Riverside", "Rowan North", "Boro Zone"), (3, "Northgate", "", "Yellow Zone"),
         (5, "Isle", "Gone", "EWR"), (None, "N/A", None, None)],
        "LocationID long, Borough string, Zone string, service_zone string")
    changes = ingest.zone_snapshot_changes(current, ingest.read_zone_csv(spark, path))
    twice = ingest.read_zone_csv(spark, path).unionByName(ingest.read_zone_csv(spark, path))
    assert ingest.zone_snapshot_changes(current, twice).where("LocationID = 2").count() == 1
    assert sorted(((r[0] is None, r[0] or 0), r[1]) for r in changes.collect()) == sorted([
        ((False, 2), "changed"), ((False, 4), "added"), ((False, 5), "removed"),
        ((True, 0), "null_id"), ((True, 0), "null_id")])
