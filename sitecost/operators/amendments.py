"""Contract amendments: ranking, the latest line and the amended item totals.

Amendment lines are ranked per contract and *input code*, not per item, and the
winning line is then matched back to the item it names. When several items of
a contract buy the same input, only the item named by the latest line gets an
amended total; that is how the cost reports apply amendments.

Ties on the amendment number are broken by ascending item_no, qty,
unit_price, contract_value and amendment_value, NULLs last, so the winner never
depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecost.functions.numeric import line_value
from sitecost.sources.schemas import CK, IK

GROUP = CK + ["input_code"]
TIE_BREAK = ["item_no", "qty", "unit_price", "contract_value", "amendment_value"]


def newest_first() -> list[Column]:
    return [F.col("amendment_no").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TIE_BREAK]


def rank_amendments(amendments: DataFrame) -> DataFrame:
    """Every amendment line with rn, its 1-based position newest first in its group.

    A line's position is the number of the group's lines with a higher
    amendment number, or the same number and a lower item, plus its place among
    the lines that share both. The first part comes from counts, so no task
    sorts a whole group, even when one contract and input has most of the lines.
    """
    same = GROUP + ["amendment_no", "item_no"]
    earlier = (
        Window.partitionBy(*GROUP)
        .orderBy(F.col("amendment_no").desc_nulls_last(), F.col("item_no").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = amendments.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(c).alias(f"_k_{c}") for c in same], F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset")
    )
    match = F.lit(True)
    for c in same:
        match = match & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy(*newest_first()))
    return (
        amendments.withColumn("_place", place)
        .join(offsets, match, "inner")
        .select(*amendments.columns, (F.col("_offset") + F.col("_place")).cast("int").alias("rn"))
    )


def top_amendment_lines(amendments: DataFrame) -> DataFrame:
    """The newest line of each contract and input code.

    ``row_number() == 1`` lets Spark keep only the top line of each group in
    every map task before the shuffle, so even a group with most of the lines
    ships one row per task.
    """
    w = Window.partitionBy(*GROUP).orderBy(*newest_first())
    return amendments.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)


def latest_amendment(amendments: DataFrame) -> DataFrame:
    """The newest line per contract and input code, with its two totals.

    inside_total is contract value plus change; outside_total is the amended
    qty x unit_price.
    """
    return (
        top_amendment_lines(amendments)
        .select(
            *GROUP,
            "amendment_no",
            "item_no",
            (F.col("contract_value") + F.col("amendment_value")).alias("inside_total"),
            line_value("qty", "unit_price").alias("outside_total"),
        )
    )


def amended_total_by_item(items: DataFrame, amendments: DataFrame) -> DataFrame:
    """Each item with the totals of its input's latest amendment, when it names the item."""
    latest = latest_amendment(amendments).select(
        *GROUP,
        "item_no",
        F.col("inside_total").alias("inside_amended_total"),
        F.col("outside_total").alias("outside_amended_total"),
    )
    return items.join(latest, GROUP + ["item_no"], "left")


def amendment_conflicts(amendments: DataFrame) -> DataFrame:
    """Contract input codes where applying the latest amendment is ambiguous.

    A group is ambiguous when its lines touch several items or when several
    lines share the highest amendment number.
    """
    per_number = amendments.groupBy(*GROUP, "amendment_no").agg(F.count(F.lit(1)).alias("n_lines"))
    at_max = per_number.groupBy(*GROUP).agg(
        F.max("amendment_no").alias("max_amendment_no"),
        F.max_by("n_lines", "amendment_no").alias("lines_at_max"),
    )
    items = amendments.groupBy(*GROUP).agg(F.count_distinct("item_no").alias("n_items"))
    return (
        items.join(at_max, GROUP, "inner")
        .where((F.col("n_items") > 1) | (F.col("lines_at_max") > 1))
        .select(*GROUP, "n_items", "max_amendment_no", "lines_at_max")
    )


def amendment_history(amendments: DataFrame) -> DataFrame:
    """Amendment activity per item: count, first and last number, value, last signature."""
    return amendments.groupBy(*IK).agg(
        F.count_distinct("amendment_no").alias("n_amendments"),
        F.min("amendment_no").alias("first_amendment_no"),
        F.max("amendment_no").alias("last_amendment_no"),
        F.sum("amendment_value").alias("total_amendment_value"),
        F.max("signed_at").alias("last_signed_at"),
    )
