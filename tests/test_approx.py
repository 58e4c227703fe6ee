"""Approximate summaries against exact answers, within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.plans import approx
from farelane.plans.common import yellow
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_pairs_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {r[0]: r[1] for r in yellow(spark, path)
             .where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy("source_file").agg(F.count_distinct("PULocationID", "DOLocationID")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_zone_pairs(spark, path).collect()}
    assert got.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    values = {}
    for r in yellow(spark, path).where(F.col("trip_distance").isNotNull()).select("source_file", "trip_distance").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_trip_distance_quantiles(spark, path).collect():
        vals = values[r["source_file"]]
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_zones(spark, folder):
    path = data_dir(folder)
    trips = yellow(spark, path)
    n = trips.count()
    counts = {r[0]: r[1] for r in trips.groupBy("PULocationID").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_pickup_zones(spark, path).collect()}
    for zone, c in counts.items():
        if c >= 0.05 * n:
            assert zone in got
        if c < 0.04 * n:
            assert zone not in got
    for zone, c in got.items():
        assert abs(c - counts[zone]) <= 0.005 * n
