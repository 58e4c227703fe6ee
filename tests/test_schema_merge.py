"""Files with changed columns, all made up, merged into one table."""

import decimal
import uuid

from farelane.plans import schema_merge
from farelane.sinks.tables import create_empty_table

COLUMNS = {"id": "bigint", "Fee": "double", "note": "string"}


def test_values_survive_and_misfits_stay_out(spark, scratch):
    number = decimal.Decimal
    files = {
        "t_2024-01.parquet": ([(1, 2.5, "a"), (1, 2.5, "a")], "id bigint, fee double, note string"),
        "t_2024-02.parquet": ([("b", number("2.0")), (None, None)], "note string, ID decimal(20,1)"),
        "t_2024-03.parquet": ([(3, number("1.5"), 1)], "Fee int, id decimal(20,1), other int"),
        "t_2024-04.parquet": ([(float("nan"), 1.0)], "Fee double, id double"),
        "t_2024-05.parquet": ([(2**53 + 1,)], "Fee bigint"),
    }
    paths = []
    for name, (rows, schema) in files.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
        paths.append(f"{scratch}/{name}")
    table = f"default.merged_{uuid.uuid4().hex[:8]}"
    create_empty_table(spark, table, "id bigint, Fee double, note string, source_month string")
    for order in (paths[::-1], paths):
        assert schema_merge.merge_files(spark, order, table, COLUMNS) == {"t_2024-03.parquet": "id", "t_2024-05.parquet": "Fee"}
        assert sorted(repr(tuple(r)[:4]) for r in spark.table(table).collect()) == [
            "(1, 2.5, 'a', '2024-01')", "(1, 2.5, 'a', '2024-01')", "(1, nan, None, '2024-04')", "(2, None, 'b', '2024-02')", "(None, None, None, '2024-02')"]
