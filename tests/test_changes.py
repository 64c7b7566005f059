"""Jobs stay right when the ledger, the scope or Spark's plan changes between runs.

The ledgers here are a few made-up rows, and the expected figures are worked
out by hand.
"""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitecost.operators.amendments import GROUP, newest_first, rank_amendments
from sitecost.plans import maintenance, reports
from sitecost.plans.storage import read_or_none
from sitecost.sources.schemas import MEASUREMENT_ITEMS, SCHEMAS
from sitecost.sources.tables import Tables, read_table, table_path
from sitecost.streaming import ledgers
from sitecost.testing import bag

from conftest import data_root
from ledger_builder import D, Ledger

DAY = datetime(2024, 3, 1, 12, 0, 0, 123456)


def ledger(qty=100, companies=(44, 1), executed=(10,), **header):
    """One linked and one unlinked item, each of 100 at 10, in every company."""
    lg = Ledger()
    lg.add("input_catalog", input_code="CEM", description="Cement", input_type=3, unit="UN")
    for c in companies:
        values = {"site_id": "60100", "subject": "S", "stage": 1, "status": 1, "situation": 0, **header}
        lg.add("contracts", company_id=c, contract_id=7, start_date=DAY.date(), updated_at=DAY, **values)
        for item in (1, 2):
            lg.add("contract_items", company_id=c, contract_id=7, item_no=item, input_code="CEM", unit="UN", qty=qty, unit_price=10)
            for no, done in enumerate(executed, 1):
                lg.add("progress_records", company_id=c, contract_id=7, measurement_no=no, item_no=item, input_code="CEM", qty=done, recorded_at=DAY)
        for no in range(1, len(executed) + 1):
            lg.add("measurements", company_id=c, contract_id=7, measurement_no=no, status=2, measured_at=DAY)
        lg.add("plan_links", company_id=c, contract_id=7, item_no=1, site_id="60100", plan_input_code="CEM", plan_item="1", amount=1000)
    return lg


def store(spark, lg, folder):
    tables = lg.tables(spark)
    for name in SCHEMAS:
        tables.get(name).write.mode("overwrite").parquet(table_path(str(folder), name))
    return str(folder)


def rows(df):
    return bag(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranking_does_not_depend_on_reused_exchanges(spark, tmp_path, reuse):
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "amendment_lines")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rank_amendments(lines).write.parquet(str(tmp_path / "ranked"))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = lines.withColumn("rn", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*newest_first())))
    # Lines equal in the whole order may swap numbers, so the other columns are compared without theirs.
    got = spark.read.parquet(str(tmp_path / "ranked"))
    order = GROUP + ["amendment_no", "item_no", "qty", "unit_price", "contract_value", "amendment_value", "rn"]
    assert rows(got.select(*order)) == rows(want.select(*order))
    assert rows(got.drop("rn")) == rows(lines)


def test_refresh_follows_the_ledger(spark, tmp_path):
    out = str(tmp_path / "out")
    path = store(spark, ledger(), tmp_path / "ledger")
    first = maintenance.report_refresh_by_company(spark, path, out)
    assert {r[0] for r in first.select("company_id").distinct().collect()} == {44, 1}
    # A finished run over an unchanged ledger is read, not built again.
    again = maintenance.report_refresh_by_company(spark, path, out)
    assert rows(again) == rows(first) and spark.read.parquet(f"{out}/done").count() == 2
    store(spark, ledger(qty=50, companies=(44,)), path)
    later = maintenance.report_refresh_by_company(spark, path, out)
    assert rows(later) == rows(reports.combined_cost_report(Tables.load(spark, path), [44], reports.COMPANY_SITES))
    totals = {(r.link_kind, r.adjusted_total) for r in later.collect()}
    assert totals == {(reports.INSIDE_TAG, D(1000)), (reports.OUTSIDE_TAG, D(500))}


def test_refresh_moves_each_ledger_row_once(spark, tmp_path):
    lg = ledger(companies=(44, 1), executed=(10, 5))
    # Made-up gaps and copies: an item without a number, a line without a measurement, a header twice.
    lg.add("contract_items", company_id=44, contract_id=7, item_no=None, input_code="CEM", unit="UN", qty=3, unit_price=10)
    lg.add("plan_links", company_id=44, contract_id=7, item_no=2, site_id=None, plan_input_code="CEM", plan_item="1", amount=5)
    lg.add("measurements", company_id=44, contract_id=7, measurement_no=1, status=2, measured_at=DAY)
    for no in (1, None):
        lg.add("measurement_items", company_id=44, contract_id=7, measurement_no=no, item_no=2, input_code="CEM", qty=2, unit_price=9, recorded_at=DAY)
    path = store(spark, lg, tmp_path / "ledger")
    session = maintenance.joining_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    report = reports.combined_cost_report(Tables.load(session, path), [44, 1], reports.COMPANY_SITES)
    assert rows(report) == rows(reports.combined_cost_report(Tables.load(spark, path), [44, 1], reports.COMPANY_SITES))
    plan = report._jdf.queryExecution().executedPlan().toString().split("\n")
    for table, column in (("measurement_items", "unit_price"), ("progress_records", "qty")):
        scans = [line for line in plan if "FileScan" in line and f"{table}.parquet" in line and column in line]
        assert len(scans) <= 1, scans
    moved = [line for line in plan if " Exchange hashpartitioning(" in line and "item_no" in line.split("hashpartitioning(")[1]]
    assert moved == []


def test_refresh_stopped_between_jobs_resumes_on_one_copy(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    path = store(spark, ledger(companies=(44, 1, 5)), tmp_path / "ledger")
    build, calls = reports.combined_cost_report, []

    def stops(tables, batch, sites):
        calls.append(batch)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return build(tables, batch, sites)

    monkeypatch.setattr(reports, "combined_cost_report", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        maintenance.report_refresh_by_company(spark, path, out, max_items_per_job=1)
    whole = maintenance.report_refresh_by_company(spark, path, out, max_items_per_job=1)
    assert calls == [[1], [5], [5], [44]]
    assert len(os.listdir(f"{out}/snapshot")) == 1
    assert rows(whole) == rows(build(Tables.load(spark, path), [1, 5, 44], reports.COMPANY_SITES))


def test_upsert_sees_values_that_move_between_null_columns(spark, tmp_path):
    state = str(tmp_path / "state")
    path = store(spark, ledger(stage=None, status=1), tmp_path / "ledger")
    maintenance.report_incremental_upsert(spark, path, state)
    store(spark, ledger(stage=1, status=None), path)
    second = maintenance.report_incremental_upsert(spark, path, state)
    assert {(r.stage_label, r.status_label) for r in second.collect()} == {("01 - Em Andamento", None)}


def test_upsert_recomputes_for_another_scope(spark, tmp_path):
    state = str(tmp_path / "state")
    path = store(spark, ledger(), tmp_path / "ledger")
    for companies in ([44], [1], [1, 44], [1]):
        got = maintenance.report_incremental_upsert(spark, path, state, companies=companies)
        assert rows(got) == rows(reports.combined_cost_report(Tables.load(spark, path), companies))
        assert got.count() == 2 * len(companies)


def test_large_executed_quantities_keep_their_figures(spark):
    tables = ledger(companies=(44,), executed=(6 * 10**11, 6 * 10**11)).tables(spark)
    (inside,) = reports.inside_report(tables).collect()
    (outside,) = reports.outside_report(tables).collect()
    done = D(12 * 10**11)
    assert (inside.measured_qty, inside.measured_value) == (done, 10 * done)
    assert (inside.balance_qty, inside.balance_value) == (0, 0)
    assert (outside.measured_qty, outside.measured_value) == (done, 10 * done)
    assert (outside.balance_qty, outside.balance_value) == (100 - done, 10 * (100 - done))


def lines(spark, *times):
    row = {"company_id": 44, "contract_id": 7, "measurement_no": 1, "item_no": 1, "input_code": "CEM", "qty": D(2), "unit_price": D(10)}
    data = [tuple({**row, "recorded_at": t}[f.name] for f in MEASUREMENT_ITEMS.fields) for t in times]
    return spark.createDataFrame(data, MEASUREMENT_ITEMS)


def test_streamed_lines_a_microsecond_apart_both_stay(spark, tmp_path):
    source = str(tmp_path / "in")
    lines(spark, DAY, DAY, DAY + timedelta(microseconds=1)).write.parquet(source)
    got = ledgers.stream_dedup_measurement_lines(spark, source, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert sorted(r.recorded_at for r in got.collect()) == [DAY, DAY + timedelta(microseconds=1)]


def test_daily_value_counts_each_line_once_across_restarts(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    os.mkdir(source)
    run = lambda: [(r.day, r.n_lines, r.measured_value) for r in ledgers.stream_daily_recorded_value(spark, source, out, ckpt).collect()]
    assert run() == []
    lines(spark, DAY, DAY).write.mode("append").parquet(source)
    assert run() == [(DAY.date(), 2, D(40))]
    lines(spark, DAY).write.mode("append").parquet(source)
    assert run() == run() == [(DAY.date(), 3, D(60))]


def test_rejected_row_comes_back_whole(spark, tmp_path):
    lg = ledger(companies=(44,))
    lg.add("progress_records", company_id=None, contract_id=7, measurement_no=1, item_no=1, input_code="CEM", qty=3, recorded_at=DAY)
    path, out = store(spark, lg, tmp_path / "ledger"), str(tmp_path / "out")
    counts = {r.table_name: r.rows_rejected for r in maintenance.ingest_contract_tables(spark, path, out).collect()}
    assert counts == {name: int(name == "progress_records") for name in SCHEMAS}
    stored = read_or_none(spark, f"{out}/quarantine")
    back = stored.select(F.from_json("row_json", SCHEMAS["progress_records"], maintenance.QUARANTINE_JSON).alias("r"), "reason").first()
    assert back.reason == "company_id is null"
    assert (back.r.company_id, back.r.contract_id, back.r.qty, back.r.recorded_at) == (None, 7, D(3), DAY)


def test_deduplicated_ledgers_are_written_whole(spark, tmp_path):
    path, out = str(tmp_path / "ledger"), str(tmp_path / "out")
    store(spark, ledger(companies=(44,), executed=(3, 3)), path)
    lines(spark, DAY, DAY, DAY + timedelta(days=1)).write.mode("overwrite").parquet(table_path(path, "measurement_items"))
    counts = {r.table_name: (r.rows_in, r.rows_out, r.duplicates_removed) for r in maintenance.deduplicate_ledgers(spark, path, out).collect()}
    assert counts == {"measurement_items": (3, 2, 1), "progress_records": (4, 4, 0)}
    assert sorted(r.recorded_at for r in spark.read.parquet(f"{out}/measurement_items").collect()) == [DAY, DAY + timedelta(days=1)]
