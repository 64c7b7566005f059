"""Data-quality checks on the raw ledger.

Each check isolates one kind of dirt the cost reports are sensitive to:
lines without a header, items without a contract, codes missing from the
catalog or differing only in case and spacing, repeated lines, late lines,
links at the wrong site and links that do not add up to their item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.functions.numeric import line_value
from sitecost.operators.measurements import HEADER_KEY
from sitecost.sources.schemas import CK, IK

MICROS_PER_DAY = 86_400_000_000


def orphan_lines(measurement_items: DataFrame, progress: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measurement and progress lines whose measurement header does not exist."""
    headers = measurements.select(*HEADER_KEY)
    def orphans(rows: DataFrame, source: str) -> DataFrame:
        return rows.join(headers, HEADER_KEY, "left_anti").select(
            *IK, F.lit(source).alias("source"), "measurement_no", "input_code", "qty"
        )

    return orphans(measurement_items, "measurement_items").unionByName(orphans(progress, "progress_records"))


def items_without_contract(items: DataFrame, contracts: DataFrame) -> DataFrame:
    """Items whose contract header is missing."""
    return items.join(contracts.select(*CK), CK, "left_anti").select(*IK, "input_code", "qty", "unit_price")


def uncatalogued_codes(
    items: DataFrame, links: DataFrame, measurement_items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Input codes used by items, links or measurement lines that the catalog lacks.

    Each source is first reduced to one row per code (partial counts are
    combined map-side), so the anti-join against the catalog runs on distinct
    codes rather than on every line.
    """

    def codes(df: DataFrame, column: str, source: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "code", "rows")
        )

    used = (
        codes(items, "input_code", "item")
        .unionByName(codes(links, "plan_input_code", "plan_link"))
        .unionByName(codes(measurement_items, "input_code", "measurement_line"))
    )
    known = catalog.select(F.col("input_code").alias("code"))
    return used.join(known, "code", "left_anti").select("source", "code", "rows")


def normalized_code(c):
    """Code with surrounding white space removed and upper-cased (Unicode rules)."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def code_variants(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item codes missing from the catalog that match a catalog code once normalized."""
    counts = items.where(F.col("input_code").isNotNull()).groupBy(F.col("input_code").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("items")
    )
    exact = catalog.select(F.col("input_code").alias("raw_code"))
    misses = counts.join(exact, "raw_code", "left_anti").withColumn("norm", normalized_code(F.col("raw_code")))
    targets = catalog.select(F.col("input_code").alias("catalog_code")).withColumn(
        "norm", normalized_code(F.col("catalog_code"))
    )
    return misses.join(targets, "norm", "inner").select("raw_code", "catalog_code", "items")


def duplicate_lines(measurement_items: DataFrame) -> DataFrame:
    """Distinct measurement lines that occur more than once, with their number of copies."""
    cols = measurement_items.columns
    return (
        measurement_items.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_lines(measurement_items: DataFrame, measurements: DataFrame, min_days: int = 30) -> DataFrame:
    """Lines recorded more than ``min_days`` whole days after their measurement.

    Days are elapsed microseconds divided by a day's worth, truncated toward
    zero; timestamps carry no time zone, so no daylight-saving shift applies.
    """
    headers = measurements.select(*HEADER_KEY, "measured_at")
    lag = F.expr(f"timestampdiff(MICROSECOND, measured_at, recorded_at) div {MICROS_PER_DAY}")
    return (
        measurement_items.join(headers, HEADER_KEY, "inner")
        .withColumn("lag_days", lag)
        .where(F.col("lag_days") > min_days)
        .select(*IK, "measurement_no", "input_code", "measured_at", "recorded_at", "lag_days")
    )


def link_site_issues(links: DataFrame, contracts: DataFrame) -> DataFrame:
    """Links without a contract header, without a site, or at another site than the contract's."""
    headers = contracts.select(*CK, F.col("site_id").alias("contract_site_id"), F.lit(True).alias("has_header"))
    issue = (
        F.when(F.col("has_header").isNull(), F.lit("no_header"))
        .when(F.col("site_id").isNull(), F.lit("null_site"))
        .when(~F.col("site_id").eqNullSafe(F.col("contract_site_id")), F.lit("other_site"))
    )
    return (
        links.join(headers, CK, "left")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(*IK, "site_id", "contract_site_id", "plan_input_code", "issue")
    )


def link_amount_gaps(items: DataFrame, links: DataFrame) -> DataFrame:
    """Linked items whose link amounts do not add up to qty x unit price.

    Links are summed per item before the join, so the join sees one row per item.
    """
    per_item = links.groupBy(*IK).agg(
        F.count(F.lit(1)).alias("n_links"), F.sum("amount").alias("linked_amount")
    )
    return (
        items.join(per_item, IK, "inner")
        .select(
            *IK,
            "n_links",
            line_value("qty", "unit_price").alias("item_value"),
            "linked_amount",
        )
        .withColumn("gap", F.col("item_value") - F.col("linked_amount"))
        .where(F.col("gap").isNull() | (F.col("gap") != 0))
    )


def uncovered_items(
    items: DataFrame,
    links: DataFrame,
    catalog: DataFrame,
    contracts: DataFrame,
    companies=None,
    sites=None,
) -> DataFrame:
    """Billable items that appear in neither cost report, with the reason.

    An item is in the inside report when one of its links has a non-zero
    amount, a catalogued plan input and a site in ``sites``. It is in the
    outside report when it has no link or a link without a site, and its
    contract header is at one of ``sites`` (so an item can be in both). Every
    other billable item is returned: the billable items of ``companies`` are
    exactly those of the two reports plus these. ``sites=None`` accepts any
    non-NULL site. Reasons, first match:

    * ``no_contract_header``: unlinked (or with a site-less link) and no header
    * ``contract_site_out_of_scope``: unlinked (or with a site-less link) and a header elsewhere
    * ``links_out_of_scope``: every link has a site, none in scope
    * ``links_zero_or_uncatalogued``: links in scope, all zero or uncatalogued
    """

    def in_scope(c):
        return c.isNotNull() if sites is None else F.coalesce(c.isin(list(sites)), F.lit(False))

    described = catalog.where(F.col("description").isNotNull()).select(
        F.col("input_code").alias("plan_input_code"), F.lit(True).alias("catalogued")
    )
    site = F.col("site_id")
    live = in_scope(site) & F.coalesce(F.col("amount") != 0, F.lit(False)) & F.col("catalogued").isNotNull()
    stats = (
        links.join(described, "plan_input_code", "left")
        .groupBy(*IK)
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count(site).alias("n_sited"),
            F.count(F.when(in_scope(site), 1)).alias("n_in_scope"),
            F.count(F.when(live, 1)).alias("n_live"),
        )
    )
    headers = contracts.select(*CK, F.col("site_id").alias("contract_site_id"), F.lit(True).alias("has_header"))
    billable = items.where(F.coalesce((F.col("qty") != 0) & (F.col("unit_price") != 0), F.lit(False)))
    if companies is not None:
        billable = billable.where(F.col("company_id").isin(list(companies)))
    def n(c):
        return F.coalesce(F.col(c), F.lit(0))

    unlinked_style = (n("n_links") == 0) | (n("n_links") > n("n_sited"))
    not_inside = n("n_live") == 0
    reason = (
        F.when(not_inside & unlinked_style & F.col("has_header").isNull(), F.lit("no_contract_header"))
        .when(not_inside & unlinked_style & ~in_scope(F.col("contract_site_id")), F.lit("contract_site_out_of_scope"))
        .when(not_inside & ~unlinked_style & (n("n_in_scope") == 0), F.lit("links_out_of_scope"))
        .when(not_inside & ~unlinked_style, F.lit("links_zero_or_uncatalogued"))
    )
    return (
        billable.join(stats, IK, "left")
        .join(headers, CK, "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            *IK,
            "input_code",
            line_value("qty", "unit_price").alias("item_value"),
            n("n_links").alias("n_links"),
            "reason",
        )
    )
