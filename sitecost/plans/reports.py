"""The two cost-position reports and their union.

*Inside* the cost plan: one row per surviving cost-plan link of a billable
item, its amounts prorated by the link's share. *Outside*: one row per
billable item with no sited link, per measurement status of its lines.

Both reports are single lazy DataFrame plans. The large ledgers (measurement
lines, progress records, amendments) are reduced to one row per item and
input code *before* they meet the items, so the two ledgers never multiply
each other and every join after that is one-to-one on the item key.
Company filters are applied to every table, which is safe because every
per-contract aggregate is keyed by company; site filters apply only to the
rows themselves, never to the inputs of the plan-input count or of the
amendment ranking, because that would change which link or line wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecost.functions.labels import input_type_label, situation_label, stage_label, status_label
from sitecost.operators.amendments import latest_amendment
from sitecost.operators.items import (
    DEFAULT_COMPANIES,
    DEFAULT_SITES,
    billable_items,
    catalogued_plan_links,
    in_companies,
    nonzero,
    plan_inputs_per_site,
    without_sited_links,
)
from sitecost.operators.measurements import (
    APPROVED,
    ITEM_INPUT,
    average_price_approved,
    average_price_by_status,
    executed_qty,
)
from sitecost.operators.measures import (
    QTY_TOLERANCE,
    UNDER_AMENDMENT,
    VALUE_TOLERANCE,
    inside_measures,
    outside_measures,
)
from sitecost.sources.schemas import CK, IK
from sitecost.sources.tables import Tables

from sitecost.plans.shape import shape

INSIDE_TAG = "Vinculado por Dentro"
OUTSIDE_TAG = "Vinculado por Fora"

REPORT_COLUMNS = [
    "company_id",
    "site_id",
    "contract_id",
    "subject",
    "item_no",
    "input_code",
    "input_description",
    "plan_input_code",
    "plan_input_description",
    "cap_code",
    "plan_product",
    "plan_contract",
    "category",
    "plan_item",
    "plan_service",
    "input_type_label",
    "effective_price",
    "adjusted_qty",
    "adjusted_total",
    "share",
    "measured_qty",
    "measured_value",
    "balance_qty",
    "balance_value",
    "stage_label",
    "status_label",
    "situation_label",
    "notes",
    "link_kind",
]


# Scope value meaning "every site where the company has a contract header".
COMPANY_SITES = "company sites"


_TEXT_COLUMNS = (
    "company_id int, site_id string, contract_id bigint, subject string, item_no int, input_code string, "
    "input_description string, plan_input_code string, plan_input_description string, cap_code string, "
    "plan_product int, plan_contract int, category string, plan_item string, plan_service string, "
    "input_type_label string, "
)
_LABEL_COLUMNS = ", stage_label string, status_label string, situation_label string, notes string, link_kind string"

INSIDE_SCHEMA = (
    _TEXT_COLUMNS
    + "effective_price decimal(18,8), adjusted_qty decimal(18,6), adjusted_total decimal(19,6), share decimal(18,6), "
    "measured_qty decimal(26,12), measured_value decimal(38,2), balance_qty decimal(27,12), balance_value decimal(38,2)"
    + _LABEL_COLUMNS
)
OUTSIDE_SCHEMA = (
    _TEXT_COLUMNS
    + "effective_price decimal(18,8), adjusted_qty decimal(18,6), adjusted_total decimal(37,14), share decimal(18,6), "
    "measured_qty decimal(28,6), measured_value decimal(38,2), balance_qty decimal(29,6), balance_value decimal(38,14)"
    + _LABEL_COLUMNS
    + ", contract_site_id string"
)
# Wide enough for both reports, so the union never rounds a value.
COMBINED_SCHEMA = (
    _TEXT_COLUMNS
    + "effective_price decimal(18,8), adjusted_qty decimal(18,6), adjusted_total decimal(37,14), share decimal(18,6), "
    "measured_qty decimal(34,12), measured_value decimal(38,2), balance_qty decimal(35,12), balance_value decimal(38,14)"
    + _LABEL_COLUMNS
    + ", contract_site_id string"
)


def at_sites(
    df: DataFrame, site_column: str, sites: Sequence[str] | str | None, contracts: DataFrame
) -> DataFrame:
    """Rows whose ``site_column`` is one of ``sites``.

    ``None`` keeps every row. ``COMPANY_SITES`` keeps rows at any site where
    the row's company has a contract header; it is resolved with a semi-join,
    so no site list passes through the driver.
    """
    if sites is None:
        return df
    if sites != COMPANY_SITES:
        return df.where(F.col(site_column).isin(list(sites)))
    # Few distinct pairs, counted down before the shuffle, however many headers a site has.
    company_sites = (
        contracts.select("company_id", F.col("site_id").alias(site_column))
        .where(F.col(site_column).isNotNull())
        .distinct()
    )
    return df.join(company_sites, ["company_id", site_column], "left_semi")


# Tasks that share one contract's items, so a very large contract is not one task's work.
CONTRACT_PARTS = 4
_PART = "struct<id:bigint,part:int>"
JOIN_ON_ANY_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def _dealing(spark: SparkSession) -> bool:
    # Spark joins rows where they are only if they were dealt by the whole join
    # key, unless the session says that a part of it will do.
    return spark.conf.get(JOIN_ON_ANY_KEY, "true").lower() == "false"


def _dealt(df: DataFrame, part: Column) -> DataFrame:
    # A NULL contract stays NULL, so it still matches nothing.
    key = F.struct(F.col("contract_id").alias("id"), part.cast("int").alias("part"))
    dealt = df.withColumn("contract_id", F.when(F.col("contract_id").isNotNull(), key).cast(_PART))
    return dealt.repartition(*CK)


def by_part(rows: DataFrame) -> DataFrame:
    """Rows of items, dealt by contract and part; ``contract_id`` names both until ``whole_contracts``.

    The part follows from the item number. With every table dealt like this
    (headers with ``in_every_part``), all joins and sums by contract, item or
    measurement find their rows in the same task, and each row is moved once
    instead of once per join key. Rows stay as they are in a session whose
    joins would move them again (``JOIN_ON_ANY_KEY``).
    """
    if not _dealing(rows.sparkSession):
        return rows
    return _dealt(rows, F.coalesce(F.pmod(F.hash("item_no"), F.lit(CONTRACT_PARTS)), F.lit(0)))


def in_every_part(headers: DataFrame) -> DataFrame:
    """Headers of contracts or measurements, one copy for each part of their contract."""
    if not _dealing(headers.sparkSession):
        return headers
    parts = F.explode(F.array(*[F.lit(i) for i in range(CONTRACT_PARTS)]))
    return _dealt(headers.withColumn("_part", parts), F.col("_part")).drop("_part")


def whole_contracts(df: DataFrame) -> DataFrame:
    """``contract_id`` as the ledger has it."""
    return df.withColumn("contract_id", F.col("contract_id.id")) if _dealing(df.sparkSession) else df


def _purchase_input_types(tables: Tables) -> DataFrame:
    return tables.input_catalog.select("input_code", "input_type")


def _labels(df: DataFrame, tag: str) -> DataFrame:
    return df.withColumns(
        {
            "input_type_label": input_type_label("input_type"),
            "stage_label": stage_label("stage"),
            "status_label": status_label("contract_status"),
            "situation_label": situation_label("situation"),
            "link_kind": F.lit(tag),
        }
    )


def _items(t: Tables, companies: Sequence[int] | None, catalog: bool = True) -> DataFrame:
    """Billable items, with their input's type if the catalog is read."""
    items = billable_items(t.contract_items, companies).select(
        *IK,
        "input_code",
        F.col("description").alias("input_description"),
        "cap_code",
        "category",
        "qty",
        "unit_price",
    )
    return by_part(items.join(_purchase_input_types(t), "input_code", "left") if catalog else items)


def _measurement_headers(t: Tables, companies: Sequence[int] | None) -> DataFrame:
    return in_every_part(in_companies(t.measurements, companies).select(*CK, "measurement_no", "status"))


def _priced_lines(t: Tables, companies: Sequence[int] | None) -> DataFrame:
    lines = in_companies(t.measurement_items, companies)
    return by_part(lines.select(*IK, "measurement_no", "input_code", "qty", "unit_price"))


def _progress(t: Tables, companies: Sequence[int] | None) -> DataFrame:
    records = in_companies(t.progress_records, companies)
    return by_part(records.select(*IK, "measurement_no", "input_code", "qty"))


def inside_rows(
    tables: Tables,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
    approved_status: int = APPROVED,
    amended_status: int = UNDER_AMENDMENT,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
    catalog: bool = True,
) -> DataFrame:
    """Inside-report rows with every intermediate column still attached.

    With ``catalog=False`` the input catalog is not read: links whose plan
    input has no description stay too, and descriptions, types and labels are
    left out.
    """
    t = tables
    all_links = in_companies(t.plan_links, companies)
    live = at_sites(all_links.where(nonzero("amount")), "site_id", sites, in_companies(t.contracts, companies))
    links = by_part(catalogued_plan_links(live, t.input_catalog) if catalog else live)
    counted = by_part(all_links.select(*IK, "site_id", "plan_input_code"))

    measurements = _measurement_headers(t, companies)
    avg = average_price_approved(_priced_lines(t, companies), measurements, approved_status).select(
        *ITEM_INPUT, "avg_price"
    )
    executed = executed_qty(_progress(t, companies), measurements, approved_status)
    latest = by_part(
        latest_amendment(in_companies(t.amendment_lines, companies)).select(
            *CK, "input_code", "item_no", F.col("inside_total").alias("amended_total")
        )
    )
    headers = in_companies(t.contracts, companies).select(
        *CK,
        "site_id",
        "subject",
        "stage",
        F.col("status").alias("contract_status"),
        "situation",
        "notes",
        F.col("site_id").alias("contract_site_id"),
    )
    # Joins sharing a key run back to back, so rows that are not dealt by part
    # are shuffled once per key: item, item and site, item and input code, then
    # contract and site. The header join filters nothing and brings the widest
    # columns (subject, notes of several KB), so it comes last.
    rows = (
        _items(t, companies, catalog)
        .join(links, IK, "inner")
        .join(plan_inputs_per_site(counted), IK + ["site_id"], "left")
        .join(avg, ITEM_INPUT, "left")
        .join(executed, ITEM_INPUT, "left")
        .join(latest, ITEM_INPUT, "left")
        .join(in_every_part(headers), CK + ["site_id"], "left")
    )
    measured = inside_measures(whole_contracts(rows), qty_tolerance, value_tolerance, amended_status)
    return _labels(measured, INSIDE_TAG) if catalog else measured


def inside_report(
    tables: Tables,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
    approved_status: int = APPROVED,
    amended_status: int = UNDER_AMENDMENT,
    qty_tolerance: Decimal = QTY_TOLERANCE,
    value_tolerance: Decimal = VALUE_TOLERANCE,
) -> DataFrame:
    """Contracted, measured and remaining amounts per cost-plan link of linked items.

    One row per link of a billable item of ``companies`` with a non-zero
    amount, a catalogued plan input and a site in ``sites``. The contract
    header is attached only when its site is the link's, so a link at another
    site keeps its row but loses the header and with it any amendment.
    """
    rows = inside_rows(tables, companies, sites, approved_status, amended_status, qty_tolerance, value_tolerance)
    return shape(rows, INSIDE_SCHEMA)


def outside_rows(
    tables: Tables,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
    approved_status: int = APPROVED,
) -> DataFrame:
    """Outside-report rows with every intermediate column still attached."""
    t = tables
    contracts = in_companies(t.contracts, companies)
    headers = contracts.select(*CK, F.col("site_id").alias("contract_site_id"))
    # A header with a site is at one of its company's sites by definition.
    at_any = headers.where(F.col("contract_site_id").isNotNull())
    scope = at_any if sites == COMPANY_SITES else at_sites(headers, "contract_site_id", sites, contracts)
    # Joining on the site too keeps a contract's headers apart if it has several.
    details = contracts.select(
        *CK,
        F.coalesce("site_id", F.lit("")).alias("_site"),
        "subject",
        "stage",
        F.col("status").alias("contract_status"),
        "situation",
        "notes",
    )
    # The site scope comes first: it is inner in effect and shrinks the items
    # before the heavier joins.
    dealing = _dealing(t.spark)
    items = _items(t, companies, catalog=dealing).join(in_every_part(scope), CK, "inner")
    # Items with no link, or once per site-less link: an item with site-less
    # links is outside the plan even when it also has sited links.
    link_columns = ["site_id", "plan_input_code", "plan_product", "plan_contract", "plan_item", "plan_service"]
    links = in_companies(t.plan_links, companies)
    if dealing:
        # Links at a site only rule their item out, so they bring no more than key and site.
        shown = [F.when(F.col("site_id").isNull(), F.col(c)).alias(c) for c in link_columns[1:]]
        links = by_part(links.select(*IK, "site_id", *shown))
        unlinked = items.join(links, IK, "left").where(F.col("site_id").isNull())
    else:
        unlinked = without_sited_links(items, links, link_columns)
        unlinked = unlinked.join(_purchase_input_types(t), "input_code", "left")

    measurements = _measurement_headers(t, companies)
    prices = average_price_by_status(_priced_lines(t, companies), measurements).select(
        *ITEM_INPUT, F.col("status").alias("measurement_status"), "avg_price"
    )
    executed = executed_qty(_progress(t, companies), measurements, approved_status)
    latest = by_part(
        latest_amendment(in_companies(t.amendment_lines, companies)).select(
            *CK, "input_code", "item_no", F.col("outside_total").alias("amended_total")
        )
    )
    rows = (
        unlinked.join(latest, ITEM_INPUT, "left")
        .join(prices, ITEM_INPUT, "left")
        .join(executed, ITEM_INPUT, "left")
        .withColumn("_site", F.coalesce("contract_site_id", F.lit("")))
        .join(in_every_part(details), CK + ["_site"], "inner")
    )
    measured = outside_measures(whole_contracts(rows)).withColumn("plan_input_description", F.col("plan_input_code"))
    return _labels(measured, OUTSIDE_TAG)


def outside_report(
    tables: Tables,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
    approved_status: int = APPROVED,
) -> DataFrame:
    """Contracted, measured and remaining amounts of items outside the cost plan.

    One row per billable item of ``companies`` whose contract header is at one
    of ``sites`` and that has no sited link, repeated once per measurement
    status of its lines (the price is grouped by status but joined without
    it), and once if it was never measured. The report's site_id is the
    link's, so it is always NULL; contract_site_id carries the header's site.
    """
    return shape(outside_rows(tables, companies, sites, approved_status), OUTSIDE_SCHEMA)


def combined_cost_report(
    tables: Tables,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
) -> DataFrame:
    """Inside and outside rows in one cost position table.

    Column types are widened to hold both reports; ``link_kind`` tells the two
    apart and ``contract_site_id`` is the header's site on both sides (NULL
    inside when the header is at another site than the link).
    """
    inside = shape(inside_rows(tables, companies, sites), COMBINED_SCHEMA)
    outside = shape(outside_rows(tables, companies, sites), COMBINED_SCHEMA)
    return inside.unionByName(outside)
