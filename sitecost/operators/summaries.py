"""Cost summaries and ledger analytics.

Everything here is an aggregation that Spark can combine partially before the
shuffle. Ranked outputs (top-k per company) rank already-aggregated rows and
use ``row_number() <= k``, which Spark evaluates as a per-task group limit
before the exchange, so a company with a third of the rows still ships at
most k rows per task to the final ranking.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecost.functions.numeric import line_value, round_money, weighted_price, zero_if_null
from sitecost.operators.measurements import APPROVED, HEADER_KEY, ITEM_INPUT, approved_headers, approved_rows
from sitecost.operators.measurements import executed_qty as approved_executed_qty
from sitecost.operators.measurements import with_header_status
from sitecost.operators.items import nonzero
from sitecost.operators.running import running_total
from sitecost.sources.schemas import CK, IK

def zero_money():
    return F.lit(Decimal(0)).cast("decimal(38,14)")


def contract_values(contracts: DataFrame, items: DataFrame, lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per contract header: item count, contracted and approved measured value, unrounded."""
    contracted = items.groupBy(*CK).agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(line_value("qty", "unit_price")).alias("contracted")
    )
    measured = (
        approved_rows(lines, measurements)
        .groupBy(*CK)
        .agg(F.sum(line_value("qty", "unit_price")).alias("measured"))
    )
    return (
        contracts.select(*CK, "site_id")
        .join(contracted, CK, "left")
        .join(measured, CK, "left")
        .select(
            *CK,
            "site_id",
            F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
            F.coalesce("contracted", zero_money()).alias("contracted"),
            F.coalesce("measured", zero_money()).alias("measured"),
        )
    )


def contract_cost_summary(contracts, items, lines, measurements) -> DataFrame:
    """Contracted, approved measured and remaining value per contract header, to cents."""
    return contract_values(contracts, items, lines, measurements).select(
        *CK,
        "site_id",
        "n_items",
        round_money("contracted").alias("contracted_value"),
        round_money("measured").alias("measured_value"),
        round_money(F.col("contracted") - F.col("measured")).alias("remaining_value"),
    )


def site_cost_summary(contracts, items, lines, measurements) -> DataFrame:
    """Contracted and approved measured value per company and header site, to cents."""
    return (
        contract_values(contracts, items, lines, measurements)
        .groupBy("company_id", "site_id")
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.sum("contracted").alias("contracted"),
            F.sum("measured").alias("measured"),
        )
        .select(
            "company_id",
            "site_id",
            "n_contracts",
            round_money(zero_if_null("contracted")).alias("contracted_value"),
            round_money(zero_if_null("measured")).alias("measured_value"),
        )
    )


def top_contracts_by_remaining_value(contracts, items, lines, measurements, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the largest remaining value in each company."""
    w = Window.partitionBy("company_id").orderBy(F.col("remaining").desc(), F.col("contract_id").asc())
    return (
        contract_values(contracts, items, lines, measurements)
        .withColumn("remaining", F.col("contracted") - F.col("measured"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("company_id", "rank", "contract_id", round_money("remaining").alias("remaining_value"))
    )


def top_inputs_by_measured_value(lines: DataFrame, measurements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` input codes with the highest approved measured value in each company."""
    w = Window.partitionBy("company_id").orderBy(F.col("value").desc(), F.col("input_code").asc())
    return (
        approved_rows(lines, measurements)
        .groupBy("company_id", "input_code")
        .agg(zero_if_null(F.sum(line_value("qty", "unit_price"))).alias("value"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("company_id", "rank", "input_code", round_money("value").alias("measured_value"))
    )


def monthly_measured_value(lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Approved measured lines, quantity and value per company and month of the measurement."""
    headers = approved_headers(measurements).select(*HEADER_KEY, "measured_at")
    return (
        lines.join(headers, HEADER_KEY, "inner")
        .withColumn("month", F.trunc(F.to_date("measured_at"), "month"))
        .groupBy("company_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("qty").alias("measured_qty"),
            F.sum(line_value("qty", "unit_price")).alias("value"),
        )
        .select("company_id", "month", "n_lines", "measured_qty", round_money(zero_if_null("value")).alias("measured_value"))
    )


def input_price_variance(lines: DataFrame, measurements: DataFrame, items: DataFrame) -> DataFrame:
    """Approved measured average price against contracted average price per input code."""
    measured = (
        approved_rows(lines, measurements)
        .groupBy("input_code")
        .agg(F.sum(line_value("qty", "unit_price")).alias("m_total"), F.sum("qty").alias("m_qty"))
        .select("input_code", weighted_price("m_total", "m_qty").alias("measured_avg"))
    )
    contracted = (
        items.where(nonzero("qty", "unit_price"))
        .groupBy("input_code")
        .agg(F.sum(line_value("qty", "unit_price")).alias("c_total"), F.sum("qty").alias("c_qty"))
        .select("input_code", weighted_price("c_total", "c_qty").alias("contract_avg"))
    )
    ratio = F.try_divide(F.col("measured_avg").cast("double"), F.col("contract_avg").cast("double"))
    return measured.join(contracted, "input_code", "inner").select(
        "input_code", "measured_avg", "contract_avg", ratio.alias("ratio")
    )


def overrun_items(items: DataFrame, progress: DataFrame, measurements: DataFrame) -> DataFrame:
    """Items whose approved executed quantity exceeds their contracted quantity."""
    executed = approved_executed_qty(progress, measurements)
    return (
        items.where(F.col("qty") > 0)
        .join(executed, ITEM_INPUT, "inner")
        .where(F.col("executed_qty") > F.col("qty"))
        .select(*ITEM_INPUT, "qty", "executed_qty", (F.col("executed_qty") - F.col("qty")).alias("overrun_qty"))
    )


def unmeasured_items(items: DataFrame, lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Billable items with no approved measurement line."""
    measured_keys = approved_rows(lines, measurements).select(*ITEM_INPUT)
    return (
        items.where(nonzero("qty", "unit_price"))
        .join(measured_keys, ITEM_INPUT, "left_anti")
        .select(*ITEM_INPUT, "qty", "unit_price")
    )


def measurement_status_overview(measurements: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers, lines and line value per company and measurement status.

    Both sides are aggregated separately and combined by a union and a second
    aggregation, so the NULL status (headerless lines, NULL-status headers) is
    an ordinary group key rather than a join key.
    """
    headers = measurements.groupBy("company_id", "status").agg(F.count(F.lit(1)).alias("n_headers"))
    per_line = (
        with_header_status(lines, measurements)
        .groupBy("company_id", "status")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_value("qty", "unit_price")).alias("value"))
    )
    zero = F.lit(0).cast("bigint")
    both = headers.select("company_id", "status", "n_headers", zero.alias("n_lines"), F.lit(None).cast("decimal(38,14)").alias("value")).unionByName(
        per_line.select("company_id", "status", zero.alias("n_headers"), "n_lines", "value")
    )
    return both.groupBy("company_id", "status").agg(
        F.sum("n_headers").alias("n_headers"),
        F.sum("n_lines").alias("n_lines"),
        round_money(zero_if_null(F.sum("value"))).alias("value"),
    )


def pending_measurement_value(measurements: DataFrame, lines: DataFrame, approved: int = APPROVED) -> DataFrame:
    """Measured work of every measurement header not yet approved.

    One row per header whose status is not ``approved`` (NULL included), with
    its number of lines and their value (qty x unit price, lines with a NULL
    factor adding nothing, rounded to cents; 0 for a header without lines).
    This is the work the cost reports do not price yet. Lines are summed per
    header key, partially in each map task, before they meet the headers.
    """
    pending = measurements.where(~F.col("status").eqNullSafe(F.lit(approved)))
    per_header = lines.groupBy(*HEADER_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_value("qty", "unit_price")).alias("value")
    )
    return pending.join(per_header, HEADER_KEY, "left").select(
        *HEADER_KEY,
        "status",
        "measured_at",
        F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
        round_money(zero_if_null("value")).alias("measured_value"),
    )


def approx_distinct_inputs_by_company(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct input codes measured per company (HyperLogLog++)."""
    return lines.groupBy("company_id").agg(F.approx_count_distinct("input_code", rsd).alias("distinct_inputs"))


def approx_price_quantiles_by_input_type(lines: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of measured unit price per catalog input type."""
    priced = lines.where(F.col("unit_price").isNotNull()).select("input_code", "unit_price")
    typed = priced.join(catalog.select("input_code", "input_type"), "input_code", "left")
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (
        typed.groupBy("input_type")
        .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
        .select("input_type", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def progress_measurement_reconciliation(lines: DataFrame, progress: DataFrame, measurements: DataFrame) -> DataFrame:
    """Approved measured against approved executed quantity per item and input, where they differ."""
    measured = approved_rows(lines, measurements).groupBy(*ITEM_INPUT).agg(F.sum("qty").alias("m"))
    executed = approved_rows(progress, measurements).groupBy(*ITEM_INPUT).agg(F.sum("qty").alias("e"))
    zero = F.lit(Decimal(0)).cast("decimal(28,6)")
    return (
        measured.join(executed, ITEM_INPUT, "full")
        .select(
            *ITEM_INPUT,
            F.coalesce("m", zero).alias("measured_qty"),
            F.coalesce("e", zero).alias("executed_qty"),
        )
        .withColumn("difference", (F.col("measured_qty") - F.col("executed_qty")).cast("decimal(28,6)"))
        .where(F.col("difference") != 0)
    )


def cumulative_item_progress(progress: DataFrame, measurements: DataFrame, items: DataFrame) -> DataFrame:
    """Running approved executed quantity per item through each approved measurement.

    Progress is first summed per item and measurement; the running sum then
    spans several tasks when an item has very many measurements.
    """
    per_period = (
        approved_rows(progress, measurements)
        .groupBy(*IK, "measurement_no")
        .agg(F.sum("qty").alias("period_qty"))
    )
    contracted = items.select(*IK, F.col("qty").alias("item_qty"))
    pct = F.when(
        F.col("item_qty").isNotNull() & (F.col("item_qty") != 0),
        F.lit(100.0) * F.col("cumulative_qty").cast("double") / F.col("item_qty").cast("double"),
    )
    return (
        running_total(per_period, IK, "measurement_no", "period_qty", "cumulative_qty")
        .join(contracted, IK, "left")
        .select(*IK, "measurement_no", "period_qty", "cumulative_qty", pct.alias("pct_complete"))
    )


def plan_item_rollup(links: DataFrame) -> DataFrame:
    """Link amounts rolled up every level of the dot-separated plan item code.

    Links are first summed per company, site and full plan item; only those
    sums are expanded to their prefixes and summed again.
    """
    per_item = links.groupBy("company_id", "site_id", "plan_item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")
    )
    parts = F.split(F.col("plan_item"), r"\.", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("level"), F.array_join(F.slice(parts, 1, n), ".").alias("plan_prefix"))
    )
    return (
        per_item.select("company_id", "site_id", "n", "a", F.explode(prefixes).alias("p"))
        .groupBy("company_id", "site_id", F.col("p.level").alias("level"), F.col("p.plan_prefix").alias("plan_prefix"))
        .agg(F.sum("n").alias("n_links"), F.sum("a").alias("amount"))
    )
