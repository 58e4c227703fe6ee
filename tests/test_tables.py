"""Table replacement, month dates and rounding."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from farelane.functions.columns import bytes_to_mib
from farelane.sinks import tables
from farelane.sinks.tables import replace_table


def test_failed_replacement_keeps_the_old_rows(spark):
    name = f"kept_rows_{uuid.uuid4().hex[:8]}"
    replace_table(spark.range(3), name)
    with pytest.raises(Exception, match="stops here"):
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stops here"))).alias("id")),
                      name)
    assert spark.table(name).count() == 3
    assert replace_table(spark.table(name).where("id > 0"), name).count() == 2


def test_mebibytes_round_once(spark):
    sizes = spark.createDataFrame([(26214,), (25559 * 8,), (1048576,), (5243,)], "n long")
    assert [r[0] for r in sizes.select(bytes_to_mib("n")).collect()] == [0.02, 0.19, 1.0, 0.01]


def test_repeated_and_interrupted_appends_add_each_file_once(spark, scratch, monkeypatch):
    database = f"appends_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/warehouse'")
    name = f"{database}.trips"
    tables.create_empty_table(spark, name, "id bigint")
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, source_file string")
    held = lambda: sorted(map(tuple, spark.table(name).collect()))
    assert tables.append_files(rows.where("source_file = 'a'"), name).count() == 2

    # The next append stops after its rows are written and before its file is recorded.
    monkeypatch.setattr(spark.catalog.__class__, "refreshTable", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        tables.append_files(rows, name)
    monkeypatch.undo()
    for _ in range(2):
        tables.append_files(rows, name)
        assert held() == [(1, "a"), (1, "a"), (2, "b")]
    assert sorted(map(tuple, spark.table(f"{name}_files").collect())) == [("a", 2), ("b", 1)]
    assert tables.create_empty_table(spark, name, "id bigint").count() == 0
