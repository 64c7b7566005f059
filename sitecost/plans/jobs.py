"""Jobs: each reads the ledger under a folder and returns one result DataFrame.

Every job takes ``(spark, path)`` where ``path`` holds the eight tables as
``<name>.parquet``, plus optional scope parameters, and returns a lazy
DataFrame with a declared schema. Nothing is collected: the caller writes or
displays the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sitecost.functions.labels import situation_label, stage_label, status_label
from sitecost.operators import amendments as am
from sitecost.operators import activity, codes, descriptions, history, strays
from sitecost.operators import items as it
from sitecost.operators import measurements as ms
from sitecost.operators import quality as qa
from sitecost.operators import summaries as su
from sitecost.plans import reports, stages
from sitecost.plans.shape import shape
from sitecost.sources.schemas import CK
from sitecost.sources.tables import Tables

Companies = Sequence[int] | None
Sites = Sequence[str] | str | None

# --- measurement ledger -------------------------------------------------------


def measurement_lines_with_status(spark: SparkSession, path: str) -> DataFrame:
    """Each measurement line with its header's status, headerless lines kept (NULL status)."""
    t = Tables.load(spark, path)
    return shape(
        ms.with_header_status(t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, item_no int, measurement_no int, input_code string, "
        "qty decimal(18,6), unit_price decimal(18,8), status int",
    )


def approved_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Measurement headers with status 2 (approved)."""
    t = Tables.load(spark, path)
    return shape(
        ms.approved_headers(t.measurements),
        "company_id int, contract_id bigint, measurement_no int, status int, measured_at timestamp_ntz",
    )


def measured_total(spark: SparkSession, path: str) -> DataFrame:
    """Approved measured value (qty x unit price, unrounded) per item and input code."""
    t = Tables.load(spark, path)
    return shape(
        ms.measured_total(t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, item_no int, input_code string, measured_total decimal(38,14)",
    )


def average_price_approved(spark: SparkSession, path: str) -> DataFrame:
    """Quantity-weighted average unit price of approved lines per item and input code."""
    t = Tables.load(spark, path)
    return shape(
        ms.average_price_approved(t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, item_no int, input_code string, "
        "measured_total decimal(38,14), avg_price decimal(18,8)",
    )


def average_price_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Quantity-weighted average unit price per item, input code and header status."""
    t = Tables.load(spark, path)
    return shape(
        ms.average_price_by_status(t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, item_no int, input_code string, status int, "
        "measured_total decimal(38,14), avg_price decimal(18,8)",
    )


def approved_progress(spark: SparkSession, path: str) -> DataFrame:
    """Progress records of approved measurements, duplicates kept."""
    t = Tables.load(spark, path)
    return shape(
        ms.approved_rows(t.progress_records, t.measurements),
        "company_id int, contract_id bigint, item_no int, measurement_no int, input_code string, "
        "qty decimal(18,6), recorded_at timestamp_ntz",
    )


def executed_qty(spark: SparkSession, path: str) -> DataFrame:
    """Approved executed quantity per item and input code, from progress records."""
    t = Tables.load(spark, path)
    return shape(
        ms.executed_qty(t.progress_records, t.measurements),
        "company_id int, contract_id bigint, item_no int, input_code string, executed_qty decimal(28,6)",
    )


def effective_price(spark: SparkSession, path: str) -> DataFrame:
    """The price each item is valued at: approved measured average, else contract price."""
    t = Tables.load(spark, path)
    return shape(
        ms.effective_price(t.contract_items, t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, item_no int, input_code string, unit_price decimal(18,8), "
        "effective_price decimal(18,8), price_source string",
    )


# --- amendments ---------------------------------------------------------------

AMENDMENT_COLUMNS = (
    "company_id int, contract_id bigint, item_no int, amendment_no int, input_code string, qty decimal(18,6), "
    "unit_price decimal(18,8), contract_value decimal(18,6), amendment_value decimal(18,6)"
)


def rank_amendments(spark: SparkSession, path: str) -> DataFrame:
    """Amendment lines numbered newest first within each contract and input code."""
    t = Tables.load(spark, path)
    return shape(am.rank_amendments(t.amendment_lines), AMENDMENT_COLUMNS + ", rn int")


def latest_amendment(spark: SparkSession, path: str) -> DataFrame:
    """The latest amendment line per contract and input code, with both totals."""
    t = Tables.load(spark, path)
    return shape(
        am.latest_amendment(t.amendment_lines),
        "company_id int, contract_id bigint, input_code string, amendment_no int, item_no int, "
        "inside_total decimal(19,6), outside_total decimal(37,14)",
    )


def amended_total_by_item(spark: SparkSession, path: str) -> DataFrame:
    """Every item with its input's latest amendment totals, when that line names it."""
    t = Tables.load(spark, path)
    return shape(
        am.amended_total_by_item(t.contract_items, t.amendment_lines),
        "company_id int, contract_id bigint, item_no int, input_code string, "
        "inside_amended_total decimal(19,6), outside_amended_total decimal(37,14)",
    )


def amendment_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Contract input codes whose amendments touch several items or tie on the latest number."""
    t = Tables.load(spark, path)
    return shape(
        am.amendment_conflicts(t.amendment_lines),
        "company_id int, contract_id bigint, input_code string, n_items bigint, max_amendment_no int, "
        "lines_at_max bigint",
    )


def amendment_history(spark: SparkSession, path: str) -> DataFrame:
    """Amendment activity per contract item."""
    t = Tables.load(spark, path)
    return shape(
        am.amendment_history(t.amendment_lines),
        "company_id int, contract_id bigint, item_no int, n_amendments bigint, first_amendment_no int, "
        "last_amendment_no int, total_amendment_value decimal(28,6), last_signed_at timestamp_ntz",
    )


# --- items and links ----------------------------------------------------------


def billable_items(spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES) -> DataFrame:
    """Items of ``companies`` with non-zero quantity and unit price."""
    t = Tables.load(spark, path)
    return shape(
        it.billable_items(t.contract_items, companies),
        "company_id int, contract_id bigint, item_no int, input_code string, description string, "
        "cap_code string, category string, qty decimal(18,6), unit_price decimal(18,8)",
    )


def contracts_in_scope(
    spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES, sites: Sites = it.DEFAULT_SITES
) -> DataFrame:
    """Contract headers of ``companies`` at ``sites``."""
    t = Tables.load(spark, path)
    return shape(
        it.contracts_in_scope(t.contracts, companies, sites),
        "company_id int, contract_id bigint, site_id string, subject string, stage int, status int, "
        "situation int, notes string",
    )


def catalogued_plan_links(spark: SparkSession, path: str) -> DataFrame:
    """Plan links whose plan input has a catalog description, with it."""
    t = Tables.load(spark, path)
    return shape(
        it.catalogued_plan_links(t.plan_links, t.input_catalog),
        "company_id int, contract_id bigint, item_no int, site_id string, plan_input_code string, "
        "plan_input_description string, plan_service string, plan_item string, plan_product int, "
        "plan_contract int, amount decimal(18,6)",
    )


def item_link_rows(spark: SparkSession, path: str) -> DataFrame:
    """Billable items expanded to one row per non-zero link, with the plan input description."""
    t = Tables.load(spark, path)
    return shape(
        it.item_link_rows(t.contract_items, t.plan_links, t.input_catalog),
        "company_id int, contract_id bigint, item_no int, input_code string, site_id string, "
        "plan_input_code string, plan_input_description string, qty decimal(18,6), unit_price decimal(18,8), "
        "amount decimal(18,6)",
    )


def items_with_input_type(spark: SparkSession, path: str) -> DataFrame:
    """Every item with its catalog input type and label."""
    t = Tables.load(spark, path)
    return shape(
        it.with_input_type(t.contract_items, t.input_catalog),
        "company_id int, contract_id bigint, item_no int, input_code string, input_type int, input_type_label string",
    )


def plan_input_count(spark: SparkSession, path: str) -> DataFrame:
    """Distinct plan inputs per item and link site."""
    t = Tables.load(spark, path)
    return shape(
        it.plan_input_count(t.contract_items, t.plan_links),
        "company_id int, contract_id bigint, item_no int, input_code string, site_id string, n_plan_inputs bigint",
    )


def unlinked_items(spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES) -> DataFrame:
    """Billable items not linked to the cost plan at any site, as the outside report selects them."""
    t = Tables.load(spark, path)
    return shape(
        it.unlinked_items(t.contract_items, t.plan_links, companies),
        "company_id int, contract_id bigint, item_no int, input_code string, plan_input_code string",
    )


def link_contract_headers(spark: SparkSession, path: str) -> DataFrame:
    """Each link with its contract header when the header is at the link's site."""
    t = Tables.load(spark, path)
    return shape(
        it.link_contract_headers(t.plan_links, t.contracts),
        "company_id int, contract_id bigint, item_no int, site_id string, plan_input_code string, "
        "amount decimal(18,6), subject string, status int, contract_site_id string, header_found boolean",
    )


def contract_labels(spark: SparkSession, path: str) -> DataFrame:
    """Each contract's stage, approval status and situation decoded into report labels."""
    t = Tables.load(spark, path)
    return t.contracts.select(
        *CK,
        stage_label("stage").alias("stage_label"),
        status_label("status").alias("status_label"),
        situation_label("situation").alias("situation_label"),
    )


# --- data quality ---------------------------------------------------------------


def orphan_measurement_lines(spark: SparkSession, path: str) -> DataFrame:
    """Measurement and progress lines whose measurement header does not exist."""
    t = Tables.load(spark, path)
    return shape(
        qa.orphan_lines(t.measurement_items, t.progress_records, t.measurements),
        "company_id int, contract_id bigint, item_no int, source string, measurement_no int, input_code string, "
        "qty decimal(18,6)",
    )


def items_without_contract(spark: SparkSession, path: str) -> DataFrame:
    """Items whose contract header is missing."""
    t = Tables.load(spark, path)
    return shape(
        qa.items_without_contract(t.contract_items, t.contracts),
        "company_id int, contract_id bigint, item_no int, input_code string, qty decimal(18,6), "
        "unit_price decimal(18,8)",
    )


def uncatalogued_codes(spark: SparkSession, path: str) -> DataFrame:
    """Input codes used by items, links or measurement lines that the catalog lacks."""
    t = Tables.load(spark, path)
    return shape(
        qa.uncatalogued_codes(t.contract_items, t.plan_links, t.measurement_items, t.input_catalog),
        "source string, code string, rows bigint",
    )


def code_variants(spark: SparkSession, path: str) -> DataFrame:
    """Item codes that miss the catalog only by case or surrounding white space."""
    t = Tables.load(spark, path)
    return shape(qa.code_variants(t.contract_items, t.input_catalog), "raw_code string, catalog_code string, items bigint")


def duplicate_measurement_lines(spark: SparkSession, path: str) -> DataFrame:
    """Measurement lines that occur more than once as exact copies."""
    t = Tables.load(spark, path)
    return shape(
        qa.duplicate_lines(t.measurement_items),
        "company_id int, contract_id bigint, item_no int, measurement_no int, input_code string, "
        "qty decimal(18,6), unit_price decimal(18,8), recorded_at timestamp_ntz, copies bigint",
    )


def late_measurement_lines(spark: SparkSession, path: str, min_days: int = 30) -> DataFrame:
    """Measurement lines recorded more than ``min_days`` days after their measurement."""
    t = Tables.load(spark, path)
    return shape(
        qa.late_lines(t.measurement_items, t.measurements, min_days),
        "company_id int, contract_id bigint, item_no int, measurement_no int, input_code string, "
        "measured_at timestamp_ntz, recorded_at timestamp_ntz, lag_days bigint",
    )


def link_site_issues(spark: SparkSession, path: str) -> DataFrame:
    """Links without a header, without a site or at another site than their contract."""
    t = Tables.load(spark, path)
    return shape(
        qa.link_site_issues(t.plan_links, t.contracts),
        "company_id int, contract_id bigint, item_no int, site_id string, contract_site_id string, "
        "plan_input_code string, issue string",
    )


def link_amount_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Linked items whose link amounts do not add up to qty x unit price."""
    t = Tables.load(spark, path)
    return shape(
        qa.link_amount_gaps(t.contract_items, t.plan_links),
        "company_id int, contract_id bigint, item_no int, n_links bigint, item_value decimal(37,14), "
        "linked_amount decimal(28,6), gap decimal(38,14)",
    )


def uncovered_items(
    spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES, sites: Sites = it.DEFAULT_SITES
) -> DataFrame:
    """Billable items of ``companies`` that neither cost report shows for ``sites``, with the reason."""
    t = Tables.load(spark, path)
    return shape(
        qa.uncovered_items(t.contract_items, t.plan_links, t.input_catalog, t.contracts, companies, sites),
        "company_id int, contract_id bigint, item_no int, input_code string, item_value decimal(37,14), "
        "n_links bigint, reason string",
    )


def suggest_plan_links(spark: SparkSession, path: str) -> DataFrame:
    """A plan input for every billable item missing from the cost plan, by the company's own precedents."""
    t = Tables.load(spark, path)
    return shape(
        codes.suggest_plan_links(t.contract_items, t.plan_links, t.input_catalog),
        "company_id int, contract_id bigint, item_no int, input_code string, plan_input_code string, "
        "n_votes bigint, vote_share double",
    )


def match_item_descriptions(spark: SparkSession, path: str, min_similarity: float = 0.6) -> DataFrame:
    """A catalog input for every item with an unknown code, by likeness of description."""
    t = Tables.load(spark, path)
    return shape(
        descriptions.match_item_descriptions(t.contract_items, t.input_catalog, min_similarity),
        "company_id int, contract_id bigint, item_no int, input_code string, catalog_code string, "
        "similarity double, n_equal bigint",
    )


def contract_activity_spans(spark: SparkSession, path: str, max_gap_days: int = 45) -> DataFrame:
    """Working periods of every contract and the idle days between them."""
    t = Tables.load(spark, path)
    return shape(
        activity.contract_activity_spans(t.measurements, t.progress_records, max_gap_days),
        "company_id int, contract_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_measurements bigint, idle_days int",
    )


def match_stray_lines(spark: SparkSession, path: str) -> DataFrame:
    """Measurement numbers without a header, with the header their lines probably belong to."""
    t = Tables.load(spark, path)
    return shape(
        strays.match_stray_lines(t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, measurement_no int, n_lines bigint, header_measurement_no int, header_status int",
    )


def price_in_force_audit(spark: SparkSession, path: str) -> DataFrame:
    """Approved lines priced other than their item on the day of the measurement, and the money at stake."""
    t = Tables.load(spark, path)
    return shape(
        history.price_in_force_audit(t.measurement_items, t.measurements, t.contract_items, t.amendment_lines),
        "company_id int, contract_id bigint, measurement_no int, item_no int, input_code string, "
        "measured_at timestamp_ntz, qty decimal(18,6), unit_price decimal(18,8), price_in_force decimal(18,8), "
        "gap_value decimal(38,14)",
    )


def contract_position_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Contracted, measured and remaining value of every contract at the end of each active month."""
    t = Tables.load(spark, path)
    return shape(
        history.contract_position_by_month(
            t.contracts, t.contract_items, t.amendment_lines, t.measurements, t.measurement_items
        ),
        "company_id int, contract_id bigint, month date, contracted_value decimal(38,2), "
        "measured_value decimal(38,2), remaining_value decimal(38,2)",
    )


# --- report stages ----------------------------------------------------------------

STAGE_KEY = "company_id int, contract_id bigint, item_no int, input_code string"
LINK_KEY = STAGE_KEY + ", site_id string, plan_input_code string"


def inside_adjusted_totals(spark: SparkSession, path: str) -> DataFrame:
    """Adjusted total and quantity per non-zero link of a billable item, as the inside report computes them."""
    rows = stages.inside_link_rows(Tables.load(spark, path))
    return shape(rows, LINK_KEY + ", amount decimal(18,6), adjusted_total decimal(19,6), adjusted_qty decimal(18,6)")


def allocation_share(spark: SparkSession, path: str) -> DataFrame:
    """Fraction of each billable item attributed to each of its non-zero links."""
    rows = stages.inside_link_rows(Tables.load(spark, path))
    return shape(
        rows,
        LINK_KEY + ", n_plan_inputs bigint, qty decimal(18,6), adjusted_total decimal(19,6), "
        "effective_price decimal(18,8), share decimal(18,6)",
    )


def inside_measured_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Executed quantity and value prorated to each link by its rounded share."""
    rows = stages.inside_link_rows(Tables.load(spark, path))
    return shape(
        rows,
        LINK_KEY + ", share decimal(18,6), executed_qty decimal(28,6), effective_price decimal(18,8), "
        "measured_qty decimal(26,12), measured_value decimal(38,2)",
    )


def inside_balances(spark: SparkSession, path: str) -> DataFrame:
    """Remaining quantity and value per link, zeroed below the report's signed tolerances."""
    rows = stages.inside_link_rows(Tables.load(spark, path))
    return shape(
        rows,
        LINK_KEY + ", adjusted_total decimal(19,6), effective_price decimal(18,8), measured_qty decimal(26,12), "
        "balance_qty decimal(27,12), balance_value decimal(38,2)",
    )


def outside_adjusted_totals(spark: SparkSession, path: str) -> DataFrame:
    """Adjusted total and quantity per billable item, as the outside report computes them."""
    rows = stages.outside_adjusted_totals(Tables.load(spark, path))
    return shape(rows, STAGE_KEY + ", adjusted_total decimal(37,14), adjusted_qty decimal(18,6)")


def outside_measured_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Executed quantity valued at each measurement status's average price, per billable item."""
    rows = stages.outside_item_rows(Tables.load(spark, path), by_status=True)
    return shape(
        rows,
        STAGE_KEY + ", status int, effective_price decimal(18,8), measured_qty decimal(28,6), "
        "measured_value decimal(38,2)",
    )


def outside_balances(spark: SparkSession, path: str) -> DataFrame:
    """Remaining quantity and value per billable item, overruns shown as negatives."""
    rows = stages.outside_item_rows(Tables.load(spark, path), by_status=False)
    return shape(
        rows,
        STAGE_KEY + ", adjusted_qty decimal(18,6), measured_qty decimal(28,6), balance_qty decimal(29,6), "
        "balance_value decimal(38,14)",
    )


# --- reports ------------------------------------------------------------------------


def inside_report(
    spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES, sites: Sites = it.DEFAULT_SITES
) -> DataFrame:
    """Cost position per cost-plan link of linked items of ``companies`` at ``sites``."""
    return reports.inside_report(Tables.load(spark, path), companies, sites)


def outside_report(
    spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES, sites: Sites = it.DEFAULT_SITES
) -> DataFrame:
    """Cost position per unlinked item and measurement status of ``companies`` at ``sites``."""
    return reports.outside_report(Tables.load(spark, path), companies, sites)


def combined_cost_report(
    spark: SparkSession, path: str, companies: Companies = it.DEFAULT_COMPANIES, sites: Sites = it.DEFAULT_SITES
) -> DataFrame:
    """Inside and outside cost positions in one table."""
    return reports.combined_cost_report(Tables.load(spark, path), companies, sites)


# --- summaries --------------------------------------------------------------------


def contract_cost_summary(spark: SparkSession, path: str) -> DataFrame:
    """Contracted, approved measured and remaining value per contract header."""
    t = Tables.load(spark, path)
    return shape(
        su.contract_cost_summary(t.contracts, t.contract_items, t.measurement_items, t.measurements),
        "company_id int, contract_id bigint, site_id string, n_items bigint, contracted_value decimal(38,2), "
        "measured_value decimal(38,2), remaining_value decimal(38,2)",
    )


def site_cost_summary(spark: SparkSession, path: str) -> DataFrame:
    """Contracted and approved measured value per company and construction site."""
    t = Tables.load(spark, path)
    return shape(
        su.site_cost_summary(t.contracts, t.contract_items, t.measurement_items, t.measurements),
        "company_id int, site_id string, n_contracts bigint, contracted_value decimal(38,2), "
        "measured_value decimal(38,2)",
    )


def monthly_measured_value(spark: SparkSession, path: str) -> DataFrame:
    """Approved measured value per company and month of the measurement."""
    t = Tables.load(spark, path)
    return shape(
        su.monthly_measured_value(t.measurement_items, t.measurements),
        "company_id int, month date, n_lines bigint, measured_qty decimal(28,6), measured_value decimal(38,2)",
    )


def input_price_variance(spark: SparkSession, path: str) -> DataFrame:
    """Approved measured average price against contracted average price per input code."""
    t = Tables.load(spark, path)
    return shape(
        su.input_price_variance(t.measurement_items, t.measurements, t.contract_items),
        "input_code string, measured_avg decimal(18,8), contract_avg decimal(18,8), ratio double",
    )


def overrun_items(spark: SparkSession, path: str) -> DataFrame:
    """Items whose approved executed quantity exceeds their contracted quantity."""
    t = Tables.load(spark, path)
    return shape(
        su.overrun_items(t.contract_items, t.progress_records, t.measurements),
        STAGE_KEY + ", qty decimal(18,6), executed_qty decimal(28,6), overrun_qty decimal(29,6)",
    )


def unmeasured_items(spark: SparkSession, path: str) -> DataFrame:
    """Billable items with no approved measurement line."""
    t = Tables.load(spark, path)
    return shape(
        su.unmeasured_items(t.contract_items, t.measurement_items, t.measurements),
        STAGE_KEY + ", qty decimal(18,6), unit_price decimal(18,8)",
    )


def top_inputs_by_measured_value(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` input codes with the highest approved measured value per company."""
    t = Tables.load(spark, path)
    return shape(
        su.top_inputs_by_measured_value(t.measurement_items, t.measurements, k),
        "company_id int, rank int, input_code string, measured_value decimal(38,2)",
    )


def top_contracts_by_remaining_value(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the largest remaining value per company."""
    t = Tables.load(spark, path)
    return shape(
        su.top_contracts_by_remaining_value(t.contracts, t.contract_items, t.measurement_items, t.measurements, k),
        "company_id int, rank int, contract_id bigint, remaining_value decimal(38,2)",
    )


def measurement_status_overview(spark: SparkSession, path: str) -> DataFrame:
    """Headers, lines and line value per company and measurement status."""
    t = Tables.load(spark, path)
    return shape(
        su.measurement_status_overview(t.measurements, t.measurement_items),
        "company_id int, status int, n_headers bigint, n_lines bigint, value decimal(38,2)",
    )


def pending_measurement_value(spark: SparkSession, path: str) -> DataFrame:
    """Line count and measured value of every measurement header not yet approved."""
    t = Tables.load(spark, path)
    return shape(
        su.pending_measurement_value(t.measurements, t.measurement_items),
        "company_id int, contract_id bigint, measurement_no int, status int, measured_at timestamp_ntz, "
        "n_lines bigint, measured_value decimal(38,2)",
    )


def approx_distinct_inputs_by_company(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct input codes measured per company."""
    t = Tables.load(spark, path)
    return shape(su.approx_distinct_inputs_by_company(t.measurement_items), "company_id int, distinct_inputs bigint")


def approx_price_quantiles_by_input_type(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of measured unit price per input type."""
    t = Tables.load(spark, path)
    return shape(
        su.approx_price_quantiles_by_input_type(t.measurement_items, t.input_catalog),
        "input_type int, n_lines bigint, p50 decimal(18,8), p90 decimal(18,8)",
    )


def progress_measurement_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Approved measured against approved executed quantity where they differ."""
    t = Tables.load(spark, path)
    return shape(
        su.progress_measurement_reconciliation(t.measurement_items, t.progress_records, t.measurements),
        STAGE_KEY + ", measured_qty decimal(28,6), executed_qty decimal(28,6), difference decimal(28,6)",
    )


def cumulative_item_progress(spark: SparkSession, path: str) -> DataFrame:
    """Running approved executed quantity per item through each approved measurement."""
    t = Tables.load(spark, path)
    return shape(
        su.cumulative_item_progress(t.progress_records, t.measurements, t.contract_items),
        "company_id int, contract_id bigint, item_no int, measurement_no int, period_qty decimal(28,6), "
        "cumulative_qty decimal(28,6), pct_complete double",
    )


def plan_item_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Link amounts rolled up the plan item hierarchy per company and site."""
    t = Tables.load(spark, path)
    return shape(
        su.plan_item_rollup(t.plan_links),
        "company_id int, site_id string, level int, plan_prefix string, n_links bigint, amount decimal(28,6)",
    )

