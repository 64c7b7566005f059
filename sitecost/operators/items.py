"""Contract items and their cost-plan links.

An item is *billable* when its quantity and unit price are both known and
non-zero (negative values stay: they are credits). A cost-plan link charges
part of an item's value to a budgeted plan input at a construction site; an
item may have several links, one link per plan input, or none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.functions.labels import input_type_label
from sitecost.sources.schemas import CK, IK

DEFAULT_COMPANIES = (44,)
DEFAULT_SITES = ("60100", "O4120")


def in_companies(df: DataFrame, companies: Sequence[int] | None) -> DataFrame:
    """Rows of the listed companies; ``None`` keeps every company."""
    return df if companies is None else df.where(F.col("company_id").isin(list(companies)))


def nonzero(*cols: str):
    """True when every column is non-NULL and different from zero."""
    cond = None
    for c in cols:
        term = F.col(c) != 0
        cond = term if cond is None else cond & term
    return F.coalesce(cond, F.lit(False))


def billable_items(items: DataFrame, companies: Sequence[int] | None = DEFAULT_COMPANIES) -> DataFrame:
    """Items of ``companies`` whose qty and unit price are both non-NULL and non-zero."""
    return in_companies(items, companies).where(nonzero("qty", "unit_price"))


def contracts_in_scope(
    contracts: DataFrame,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | None = DEFAULT_SITES,
) -> DataFrame:
    """Contract headers of ``companies`` at one of ``sites`` (exact match)."""
    out = in_companies(contracts, companies)
    return out if sites is None else out.where(F.col("site_id").isin(list(sites)))


def described_inputs(catalog: DataFrame) -> DataFrame:
    """Catalog codes that carry a description."""
    return catalog.where(F.col("description").isNotNull()).select(
        F.col("input_code").alias("plan_input_code"), F.col("description").alias("plan_input_description")
    )


def catalogued_plan_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Links whose plan input has a catalog description, with that description."""
    return links.join(described_inputs(catalog), "plan_input_code", "inner").select(
        *IK,
        "site_id",
        "plan_input_code",
        "plan_input_description",
        "plan_service",
        "plan_item",
        "plan_product",
        "plan_contract",
        "amount",
    )


def item_link_rows(items: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Billable items expanded to one row per non-zero link, with the plan input's description."""
    billable = items.where(nonzero("qty", "unit_price")).select(*IK, "input_code", "qty", "unit_price")
    live = links.where(nonzero("amount")).select(*IK, "site_id", "plan_input_code", "amount")
    descriptions = catalog.select(
        F.col("input_code").alias("plan_input_code"), F.col("description").alias("plan_input_description")
    )
    return (
        billable.join(live, IK, "inner")
        .join(descriptions, "plan_input_code", "left")
        .select(
            *IK, "input_code", "site_id", "plan_input_code", "plan_input_description", "qty", "unit_price", "amount"
        )
    )


def with_input_type(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items with the catalog input type of their purchase input and its label."""
    types = catalog.select("input_code", "input_type")
    return items.join(types, "input_code", "left").withColumn("input_type_label", input_type_label("input_type"))


def plan_inputs_per_site(links: DataFrame) -> DataFrame:
    """Distinct plan inputs of each item per link site, counted from all its links.

    Zero-amount and uncatalogued links count too: the number decides whether a
    link takes the whole item (exactly one plan input at the site) or a share.
    """
    return links.groupBy(*IK, "site_id").agg(F.count_distinct("plan_input_code").alias("n_plan_inputs"))


def plan_input_count(items: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct plan inputs per item, input code and link site, for items with a quantity.

    An item without links gives one row with a NULL site and a count of 0.
    """
    counted = items.where(nonzero("qty")).select(*IK, "input_code")
    return (
        counted.join(links.select(*IK, "site_id", "plan_input_code"), IK, "left")
        .groupBy(*IK, "input_code", "site_id")
        .agg(F.count_distinct("plan_input_code").alias("n_plan_inputs"))
    )


def without_sited_links(items: DataFrame, links: DataFrame, link_columns: list[str]) -> DataFrame:
    """Items paired with their site-less links, plus items with no link at all.

    This equals left-joining every link and keeping rows whose link site is
    NULL, but only the few site-less links carry their columns through a
    shuffle; the full link table is reduced to distinct item keys for the
    anti-join.
    """
    siteless = links.where(F.col("site_id").isNull()).select(*IK, *link_columns)
    with_siteless = items.join(siteless, IK, "inner")
    linked = links.select(*IK).distinct()
    no_links = items.join(linked, IK, "left_anti").select(
        *items.columns, *[F.lit(None).cast(links.schema[c].dataType).alias(c) for c in link_columns]
    )
    return with_siteless.unionByName(no_links)


def unlinked_items(
    items: DataFrame, links: DataFrame, companies: Sequence[int] | None = DEFAULT_COMPANIES
) -> DataFrame:
    """Billable items with no sited link: one row per NULL-site link, or one if unlinked.

    This is how the outside report selects items, not a plain anti-join: an
    item whose links include site-less ones is outside the plan once per such
    link, even if it also has sited links.
    """
    billable = billable_items(items, companies)
    return without_sited_links(billable, links, ["site_id", "plan_input_code"]).select(
        *IK, "input_code", "plan_input_code"
    )


def link_contract_headers(links: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each link with its contract header, found only when the header's site is the link's."""
    headers = contracts.select(
        *CK,
        F.col("site_id"),
        "subject",
        "status",
        F.col("site_id").alias("contract_site_id"),
        F.lit(True).alias("header_found"),
    )
    return links.join(headers, CK + ["site_id"], "left").select(
        *IK,
        "site_id",
        "plan_input_code",
        "amount",
        "subject",
        "status",
        "contract_site_id",
        F.coalesce("header_found", F.lit(False)).alias("header_found"),
    )
