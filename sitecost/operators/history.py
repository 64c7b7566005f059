"""What a contract was worth, and at which price, on a given day.

An amendment counts from the day it is signed, and of several signed by then
the one with the highest number holds, whichever was signed last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecost.functions.numeric import line_value
from sitecost.operators.measurements import APPROVED, HEADER_KEY, approved_headers
from sitecost.sources.schemas import CK, IK


def in_force(amendments: DataFrame, value: str, since: str) -> DataFrame:
    """(item key, since, until, value): the value that holds from each ``since`` on, until the next.

    ``amendments`` has the item key, amendment_no, ``since`` and ``value``.
    NULL values do not count; of equal amendment numbers the lowest value holds.
    """
    # A negated value makes the largest pair the highest number with its lowest value.
    best = F.max(F.struct("amendment_no", (-F.col(value)).alias("negated")))
    steps = amendments.where(F.col(value).isNotNull()).groupBy(*IK, since).agg(best.alias("best"))
    by_time = Window.partitionBy(*IK).orderBy(since)
    so_far = F.max("best").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select(*IK, since, F.lead(since).over(by_time).alias("until"), (-so_far["negated"]).alias(value))


def price_in_force_audit(lines: DataFrame, measurements: DataFrame, items: DataFrame, amendments: DataFrame) -> DataFrame:
    """Approved lines priced other than their item on the day of the measurement, with the money at stake.

    The price in force is the amended one, else the contract's. Lines without
    an item, or with either price NULL, are left out; repeated lines stay.
    """
    headers = approved_headers(measurements, APPROVED).select(*HEADER_KEY, "measured_at")
    contract = items.select(*IK, F.col("unit_price").alias("contract_price"))
    amended = in_force(amendments, "unit_price", "signed_at").withColumnRenamed("unit_price", "amended_price")
    priced = lines.join(headers, HEADER_KEY).join(contract, IK)
    same_item = [priced[c] == amended[c] for c in IK]
    holds = (priced["measured_at"] >= amended["signed_at"]) & (
        amended["until"].isNull() | (priced["measured_at"] < amended["until"])
    )
    for condition in same_item:
        holds = holds & condition
    found = priced.join(amended.select(*IK, "signed_at", "until", "amended_price"), holds, "left").select(
        *[priced[c] for c in priced.columns], F.coalesce("amended_price", "contract_price").alias("price_in_force")
    )
    return found.where("unit_price <> price_in_force").withColumn(
        "gap_value", F.col("qty") * (F.col("unit_price") - F.col("price_in_force"))
    )


def contract_position_by_month(
    contracts: DataFrame, items: DataFrame, amendments: DataFrame, measurements: DataFrame, lines: DataFrame
) -> DataFrame:
    """Contracted, measured and remaining value of each contract at the end of its active months.

    A month is active when a measurement approved since is dated in it, or an
    amendment was signed. Each month brings a change of either value; the
    position is the sum of the changes so far, so no history is kept per item.
    """
    money = "decimal(37,14)"
    month = lambda c: F.trunc(c, "month").alias("month")
    none = F.lit(0).cast(money)
    base = items.select(*IK, F.coalesce(line_value("qty", "unit_price"), none).alias("base"))
    start = base.groupBy(*CK).agg(F.sum("base").alias("start"))

    totals = amendments.select(
        *IK, "amendment_no", month("signed_at"), (F.col("contract_value") + F.col("amendment_value")).cast(money).alias("total")
    )
    by_month = in_force(totals, "total", "month").join(base, IK)
    before = F.coalesce(F.lag("total").over(Window.partitionBy(*IK).orderBy("month")), F.col("base"))
    amended = by_month.select(*CK, "month", (F.col("total") - before).alias("contracted"), none.alias("measured"))

    headers = approved_headers(measurements, APPROVED).select(*HEADER_KEY, month("measured_at"))
    measured = lines.join(headers, HEADER_KEY).select(
        *CK, "month", none.alias("contracted"), line_value("qty", "unit_price").alias("measured")
    )
    active = headers.select(*CK, "month").union(totals.select(*CK, "month")).select("*", none, none)
    changes = amended.union(measured).union(active).groupBy(*CK, "month").agg(
        F.sum("contracted").alias("contracted"), F.sum("measured").alias("measured")
    )
    so_far = Window.partitionBy(*CK).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = changes.select(
        *CK, "month", F.sum("contracted").over(so_far).alias("contracted"), F.sum("measured").over(so_far).alias("measured")
    )
    contracted = F.coalesce("start", none) + F.col("contracted")
    return (
        contracts.select(*CK)
        .join(position, CK)
        .join(start, CK, "left")
        .select(
            *CK,
            "month",
            F.round(contracted, 2).alias("contracted_value"),
            F.round("measured", 2).alias("measured_value"),
            F.round(contracted - F.col("measured"), 2).alias("remaining_value"),
        )
    )
