"""Properties of the reports that hold whatever the data."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitecost.plans import reports
from sitecost.sources.schemas import TABLE_NAMES
from sitecost.sources.tables import Tables
from sitecost.testing import bag, diff

from conftest import data_root


def rows(df):
    return bag(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def base(spark):
    return Tables.load(spark, os.path.join(data_root(), "odd"))


@pytest.fixture(scope="module")
def base_reports(base):
    return rows(reports.inside_report(base)), rows(reports.outside_report(base))


def test_results_do_not_depend_on_partitioning(base, base_reports):
    shuffled = base.with_frames(
        **{n: base.get(n).repartition(7).sortWithinPartitions(F.rand(seed=3)) for n in TABLE_NAMES}
    )
    inside, outside = base_reports
    assert rows(reports.inside_report(shuffled)) == inside
    assert rows(reports.outside_report(shuffled)) == outside


def test_unapproved_measurements_do_not_change_the_inside_report(base, base_reports):
    # Copies of every line in a new measurement that is not approved (status 1).
    new_no = F.lit(10_000)
    headers = base.measurements.select("company_id", "contract_id").distinct().select(
        "company_id", "contract_id", new_no.alias("measurement_no"), F.lit(1).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("measured_at"),
    )
    extra_lines = base.measurement_items.withColumn("measurement_no", new_no)
    extra_progress = base.progress_records.withColumn("measurement_no", new_no)
    more = base.with_frames(
        measurements=base.measurements.unionByName(headers),
        measurement_items=base.measurement_items.unionByName(extra_lines),
        progress_records=base.progress_records.unionByName(extra_progress),
    )
    got = rows(reports.inside_report(more))
    assert got == base_reports[0], diff(got, base_reports[0])


def test_an_older_amendment_changes_nothing(base, base_reports):
    older = base.amendment_lines.withColumn("amendment_no", F.lit(-1)).withColumn(
        "amendment_value", F.lit(Decimal("12345.000000"))
    )
    more = base.with_frames(amendment_lines=base.amendment_lines.unionByName(older))
    assert rows(reports.inside_report(more)) == base_reports[0]
    assert rows(reports.outside_report(more)) == base_reports[1]


def test_rank_numbers_each_group_without_gaps(spark, base):
    from sitecost.operators.amendments import rank_amendments

    lines = base.amendment_lines
    # One made-up hot group: every line copied into a single contract and input.
    hot = lines.withColumn("company_id", F.lit(999)).withColumn("contract_id", F.lit(1).cast("bigint")).withColumn(
        "input_code", F.lit("HOT")
    )
    ranked = rank_amendments(lines.unionByName(hot))
    per_group = ranked.groupBy("company_id", "contract_id", "input_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
        F.count_distinct("rn").alias("d"),
    )
    assert per_group.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
    # The order matches the window definition of newest first.
    from pyspark.sql import Window
    from sitecost.operators.amendments import GROUP, newest_first

    w = Window.partitionBy(*GROUP).orderBy(*newest_first())
    want = lines.unionByName(hot).withColumn("rn", F.row_number().over(w))
    # Lines tied on every ordering column may take their numbers in any order,
    # so compare on the ordering columns and rn only.
    cols = GROUP + ["amendment_no", "item_no", "qty", "unit_price", "contract_value", "amendment_value", "rn"]
    assert rows(ranked.select(*cols)) == rows(want.select(*cols))


def test_billable_items_split_into_inside_outside_and_uncovered(base):
    from sitecost.operators.items import billable_items
    from sitecost.operators.quality import uncovered_items

    key = ["company_id", "contract_id", "item_no"]
    inside = {tuple(r) for r in reports.inside_report(base).select(*key).collect()}
    outside = {tuple(r) for r in reports.outside_report(base).select(*key).collect()}
    uncovered = uncovered_items(
        base.contract_items, base.plan_links, base.input_catalog, base.contracts, [44], ["60100", "O4120"]
    )
    lost = {tuple(r) for r in uncovered.select(*key).collect()}
    billable = {tuple(r) for r in billable_items(base.contract_items, [44]).select(*key).collect()}
    assert not (lost & (inside | outside))
    assert inside | outside | lost == billable
