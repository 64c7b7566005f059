"""The command-line runner writes a job's result."""

import os

from sitecost.__main__ import main

from conftest import data_root


def test_cli_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "billable")
    main(["billable_items", os.path.join(data_root(), "sf0.001"), out, "--companies", "44"])
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert written.select("company_id").distinct().collect()[0][0] == 44
