"""Writing jobs: resumable per-company refresh and incremental upsert."""

import os
import re

from pyspark.sql import functions as F

from sitecost.plans import maintenance, reports
from sitecost.sources.schemas import TABLE_NAMES
from sitecost.sources.tables import Tables, conform, read_table, table_path
from sitecost.testing import bag, diff

from conftest import data_root


def small():
    return os.path.join(data_root(), "sf0.001")


def rows(df):
    return bag(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_refresh_resumes_without_redoing_finished_companies(spark, tmp_path):
    out = str(tmp_path / "refresh")
    tables = Tables.load(spark, small())
    first = maintenance.report_refresh_by_company(spark, small(), out, companies=[44], max_items_per_job=1)
    assert rows(first) == rows(reports.combined_cost_report(tables, [44], reports.COMPANY_SITES))
    # A second run over more companies skips company 44, which is already marked done.
    both = maintenance.report_refresh_by_company(spark, small(), out, companies=[44, 5], max_items_per_job=1)
    done = spark.read.parquet(f"{out}/done").groupBy("company_id").count().collect()
    assert sorted((r[0], r[1]) for r in done) == [(5, 1), (44, 1)]
    want = reports.combined_cost_report(tables, [44, 5], reports.COMPANY_SITES)
    assert rows(both) == rows(want), diff(rows(both), rows(want))


def _changed_copy(spark, target):
    """The sf0.001 ledger with a few edits: made-up changes for the test."""
    t = Tables.load(spark, small())
    contracts = [r[0] for r in t.contract_items.where("company_id = 44").select("contract_id").distinct().orderBy("contract_id").limit(3).collect()]
    edited = {
        "contract_items": t.contract_items.withColumn(
            "qty", F.when(F.col("contract_id") == contracts[0], F.col("qty") + 1).otherwise(F.col("qty"))
        ),
        "measurement_items": t.measurement_items.where(F.col("contract_id") != contracts[1]),
        "progress_records": t.progress_records.unionByName(
            t.progress_records.where(F.col("contract_id") == contracts[2]).limit(1)
        ),
    }
    for name in TABLE_NAMES:
        df = conform(edited.get(name, read_table(spark, small(), name)), name)
        df.write.mode("overwrite").parquet(table_path(target, name))
    return contracts


def test_incremental_upsert_matches_full_recompute(spark, tmp_path):
    state = str(tmp_path / "state")
    first = maintenance.report_incremental_upsert(spark, small(), state)
    assert rows(first) == rows(reports.combined_cost_report(Tables.load(spark, small())))

    changed_root = str(tmp_path / "ledger")
    touched = _changed_copy(spark, changed_root)
    second = maintenance.report_incremental_upsert(spark, changed_root, state)
    want = reports.combined_cost_report(Tables.load(spark, changed_root))
    assert rows(second) == rows(want), diff(rows(second), rows(want))
    log = sorted(tuple(r) for r in spark.read.parquet(f"{state}/log").collect())
    assert log[0][0] == 0 and log[1][0] == 1
    # Only the contracts whose rows were edited are recomputed (all of them changed).
    assert 1 <= log[1][1] <= len(touched)


def test_company_batches_never_split_a_company():
    sizes = [(1, 10), (2, 5), (3, 100), (4, 1), (5, 1)]
    assert maintenance.company_batches(sizes, 20) == [[1, 2], [3], [4, 5]]
    assert maintenance.company_batches([], 20) == []


def test_refresh_jobs_read_a_company_snapshot(spark, tmp_path):
    out = str(tmp_path / "refresh")
    tables = Tables.load(spark, small())
    got = maintenance.report_refresh_by_company(spark, small(), out, companies=[44, 5, 7], max_items_per_job=1)
    want = reports.combined_cost_report(tables, [44, 5, 7], reports.COMPANY_SITES)
    assert rows(got) == rows(want), diff(rows(got), rows(want))
    (snapshot,) = os.listdir(f"{out}/snapshot")
    staged = spark.read.parquet(table_path(f"{out}/snapshot/{snapshot}", "measurement_items"))
    assert sorted(r[0] for r in staged.select("company_id").distinct().collect()) == [5, 7, 44]
    # A job over one company lists only that company's folder of the snapshot.
    snap = maintenance.company_snapshot(spark, tables, f"{out}/snapshot", [44, 5, 7])
    scan = snap.measurement_items.where(F.col("company_id") == 5)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(company_id#\d+\), \(company_id#\d+ = 5\)\]", scan), scan
    assert rows(snap.measurement_items.where(F.col("company_id") == 5)) == rows(
        tables.measurement_items.where(F.col("company_id") == 5)
    )


def test_snapshot_of_companies_without_rows_in_a_table(spark, tmp_path):
    tables = Tables.load(spark, small())
    no_amendments = tables.with_frames(amendment_lines=tables.amendment_lines.where(F.lit(False)))
    snap = maintenance.company_snapshot(spark, no_amendments, str(tmp_path / "snapshot"), [44])
    assert snap.amendment_lines.count() == 0
    got = reports.combined_cost_report(snap, [44], reports.COMPANY_SITES)
    want = reports.combined_cost_report(no_amendments, [44], reports.COMPANY_SITES)
    assert rows(got) == rows(want), diff(rows(got), rows(want))


def test_finished_snapshot_is_reused(spark, tmp_path):
    tables = Tables.load(spark, small())
    folder = str(tmp_path / "snapshot")
    maintenance.company_snapshot(spark, tables, folder, [5])
    (key,) = os.listdir(folder)
    written = {
        f: os.path.getmtime(os.path.join(d, f))
        for d, _, files in os.walk(os.path.join(folder, key))
        for f in files
    }
    again = maintenance.company_snapshot(spark, tables, folder, [5])
    rewritten = {
        f: os.path.getmtime(os.path.join(d, f))
        for d, _, files in os.walk(os.path.join(folder, key))
        for f in files
    }
    assert written == rewritten
    assert rows(again.contract_items) == rows(tables.contract_items.where(F.col("company_id") == 5))
