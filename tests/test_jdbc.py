"""JDBC export, checked against an in-memory Derby database inside the test's own JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from farelane.plans.common import yellow
from farelane.sinks.jdbc import read_jdbc, write_jdbc
from tests.conftest import data_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_replace_then_append(spark):
    url = f"jdbc:derby:memory:trips{uuid.uuid4().hex[:8]};create=true"
    trips = yellow(spark, data_dir("sf0.001")).select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount", "source_file")
    n = trips.count()
    write_jdbc(trips, url, "YELLOW_TRIPS", mode="overwrite", batch_size=500, connections=2, properties=DERBY)
    write_jdbc(trips, url, "YELLOW_TRIPS", mode="overwrite", batch_size=500, connections=2, properties=DERBY)
    back = read_jdbc(spark, url, "YELLOW_TRIPS", DERBY)
    assert back.count() == n
    want = trips.agg(F.sum("total_amount"), F.min("tpep_pickup_datetime")).first()
    got = back.agg(F.sum("total_amount"), F.min("tpep_pickup_datetime")).first()
    assert abs(want[0] - got[0]) < 1e-6 and str(want[1]) == str(got[1])
    write_jdbc(trips, url, "YELLOW_TRIPS", mode="append", properties=DERBY)
    assert read_jdbc(spark, url, "YELLOW_TRIPS", DERBY).count() == 2 * n
