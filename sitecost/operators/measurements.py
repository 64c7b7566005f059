"""Measurement ledger: header status, approved averages and executed quantities.

A measurement line is a priced statement of work done; a progress record is an
unpriced executed quantity. Both belong to a measurement header, whose status
decides whether they count (status 2 is approved). The two ledgers are recorded
independently and need not agree: prices come from measurement lines and
executed quantities from progress records.

Every aggregate here is grouped by the item key plus input code, so Spark
combines partial sums map-side before the shuffle, and a hot input or company
only adds rows to partial aggregates rather than to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.functions.numeric import line_value, weighted_price
from sitecost.sources.schemas import CK, IK

APPROVED = 2
HEADER_KEY = CK + ["measurement_no"]
ITEM_INPUT = IK + ["input_code"]


def approved_headers(measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """Measurement headers whose status equals ``status`` (2, approved, by default)."""
    return measurements.where(F.col("status") == status)


def with_header_status(lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Each line with its header's status; NULL when the header is missing.

    A left equi-join on the header key: a line repeats once per matching
    header, and a NULL key never matches.
    """
    headers = measurements.select(*HEADER_KEY, "status")
    return lines.join(headers, HEADER_KEY, "left")


def approved_rows(rows: DataFrame, measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """Rows (measurement lines or progress records) whose header has ``status``.

    Each row is kept once however many header copies match, and no header column
    is carried through the shuffle. The join to distinct keys, unlike a
    semi-join, runs where the caller has dealt the rows.
    """
    keys = approved_headers(measurements, status).select(*HEADER_KEY).distinct()
    return rows.join(keys, HEADER_KEY, "inner").select(*rows.columns)


def price_aggregates(lines: DataFrame, keys: list[str]) -> DataFrame:
    """measured_total and avg_price of ``lines`` grouped by ``keys``.

    measured_total sums qty x unit_price over lines with both factors; the
    divisor sums every non-NULL qty, so a line without a price still weighs in.
    """
    return (
        lines.groupBy(*keys)
        .agg(
            F.sum(line_value("qty", "unit_price")).alias("measured_total"),
            F.sum("qty").alias("qty_sum"),
        )
        .select(*keys, "measured_total", weighted_price("measured_total", "qty_sum").alias("avg_price"))
    )


def average_price_approved(lines: DataFrame, measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """Approved quantity-weighted unit price per item and input code."""
    return price_aggregates(approved_rows(lines, measurements, status), ITEM_INPUT)


def average_price_by_status(lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Quantity-weighted unit price per item, input code and header status.

    Lines without a header, or with a NULL-status header, form the NULL group.
    """
    return price_aggregates(with_header_status(lines, measurements), ITEM_INPUT + ["status"])


def measured_total(lines: DataFrame, measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """Approved measured value (qty x unit_price, unrounded) per item and input."""
    return (
        approved_rows(lines, measurements, status)
        .groupBy(*ITEM_INPUT)
        .agg(F.sum(line_value("qty", "unit_price")).alias("measured_total"))
    )


def executed_qty(progress: DataFrame, measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """Approved executed quantity per item and input code, from progress records."""
    return (
        approved_rows(progress, measurements, status)
        .groupBy(*ITEM_INPUT)
        .agg(F.sum("qty").alias("executed_qty"))
    )


def effective_price(items: DataFrame, lines: DataFrame, measurements: DataFrame, status: int = APPROVED) -> DataFrame:
    """The price each item is valued at: approved average, else its contract price."""
    avg = average_price_approved(lines, measurements, status).select(*ITEM_INPUT, "avg_price")
    return items.join(avg, ITEM_INPUT, "left").select(
        *ITEM_INPUT,
        "unit_price",
        F.coalesce("avg_price", "unit_price").alias("effective_price"),
        F.when(F.col("avg_price").isNotNull(), F.lit("measured")).otherwise(F.lit("contract")).alias("price_source"),
    )
