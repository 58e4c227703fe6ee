"""Generated records: the Spark classifier and the plain-Python rules agree on every one."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelane.sources import csv_records as C
from tests import csv_rules_python as rules

NAMES = ["VendorID", "tpep_pickup_datetime", "trip_distance", "store_and_fwd_flag"]

# Made-up field values: good and bad numbers and timestamps, text needing quotes, empties.
VALUES = st.one_of(
    st.sampled_from(["1", "-7", "+3", "007", "1.5", ".5", "1e3", "2.", "N/A", "1,5", "", " 2",
                     "2021-03-01 10:00:00", "2021-02-30 10:00:00", "03/01/2021 10:00:00 PM", "x"]),
    st.text(alphabet='ab ,"\n', max_size=6),
)


def to_record(fields: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(VALUES, min_size=1, max_size=6), min_size=1, max_size=40))
def test_generated_records_classify_like_the_rules(spark, rows):
    texts = [",".join(NAMES)] + [to_record(r) for r in rows]
    data = [(i + 1, "gen.csv", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(data, "record_id long, file_name string, record_text string")
    got = sorted((r["record_id"], r["reason"], r["column_name"])
                 for r in C.judged_records(df, C.file_headers(df)).collect())
    want = sorted((rid, reason, col) for _, rid, reason, col, _ in
                  rules.classify([(rid, f, t) for rid, f, t in data], C.trip_column_type))
    assert got == want
