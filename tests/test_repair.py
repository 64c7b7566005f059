"""Repaired ledgers keep every row and need no second repair."""

import os

from sitecost.plans import maintenance
from sitecost.sources.schemas import SCHEMAS
from sitecost.sources.tables import read_table, table_path

from conftest import data_root


def test_repair_keeps_rows_and_is_final(spark, tmp_path):
    root, first, second = os.path.join(data_root(), "odd"), str(tmp_path / "a"), str(tmp_path / "b")
    found = {r.table_name: r for r in maintenance.repair_input_codes(spark, root, first).collect()}
    read_table(spark, root, "input_catalog").write.parquet(table_path(first, "input_catalog"))
    again = {r.table_name: r for r in maintenance.repair_input_codes(spark, first, second).collect()}
    assert sum(r.rows_repaired for r in found.values()) > 0
    for name, column in maintenance.CODE_COLUMNS.items():
        before, after = read_table(spark, root, name), spark.read.parquet(table_path(first, name))
        assert after.schema.names == SCHEMAS[name].names
        assert after.count() == before.count() == found[name].rows_read
        assert before.drop(column).exceptAll(after.drop(column)).count() == 0
        assert (again[name].rows_repaired, again[name].rows_unmatched) == (0, found[name].rows_unmatched)
