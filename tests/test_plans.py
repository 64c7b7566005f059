"""Plan checks: the jobs stay on the JVM and never pair rows wholesale."""

import inspect
import os

import pytest

from sitecost.plans import jobs

from conftest import data_root

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]
JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__]


def test_filters_reach_the_scans(spark):
    df = jobs.inside_report(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,44)" in plan
    assert "EqualTo(status,2)" in plan


# Made-up ledger for the skew check: one purchase input, bought and planned by
# a third of all items, stands for a hot input that outgrows one task.
HOT_CODE = "HOT"
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _hot_input_ledger(spark):
    from ledger_builder import Ledger

    ledger = Ledger()
    for c in range(1, 61):
        ledger.add("contracts", company_id=44, contract_id=c, site_id="60100", status=1)
        for i in range(1, 31):
            code = HOT_CODE if i <= 10 else f"C{c:03d}{i:02d}"
            ledger.add(
                "contract_items", company_id=44, contract_id=c, item_no=i, input_code=code, unit="m", qty=2, unit_price=3
            )
            ledger.add(
                "plan_links", company_id=44, contract_id=c, item_no=i, site_id="60100",
                plan_input_code=code, plan_item="1", amount=6,
            )
            if i > 10:
                ledger.add("input_catalog", input_code=code, description="other", input_type=1, unit="m")
    ledger.add("input_catalog", input_code=HOT_CODE, description="hot", input_type=3, unit="m")
    t = ledger.tables(spark)
    # Several map tasks per side, so a hot reduce partition can be split between them.
    return t.with_frames(contract_items=t.contract_items.repartition(8), plan_links=t.plan_links.repartition(8))


def _with_settings(spark, settings, action):
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return action()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_input_joins_are_split(spark):
    """With no broadcast, adaptive execution splits the joins on a hot input code and keeps every row."""
    from sitecost.plans import reports
    from sitecost.testing import bag

    tables = _hot_input_ledger(spark)

    def run(split):
        settings = {**SKEW_SETTINGS, "spark.sql.adaptive.skewJoin.enabled": str(split).lower()}

        def action():
            df = reports.inside_report(tables, [44], ["60100"])
            rows = bag(tuple(r) for r in df.collect())
            return rows, df._jdf.queryExecution().executedPlan().toString()

        return _with_settings(spark, settings, action)

    split_rows, plan = run(True)
    plain_rows, _ = run(False)
    assert "SortMergeJoin(skew=true) [input_code" in plan
    assert "SortMergeJoin(skew=true) [plan_input_code" in plan
    assert sum(split_rows.values()) == 60 * 30
    assert split_rows == plain_rows
