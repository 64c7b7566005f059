"""Input codes: proposals for the cost plan, and repair of mistyped ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.operators.items import billable_items, described_inputs
from sitecost.operators.quality import normalized_code
from sitecost.sources.schemas import IK

BUYER = ["company_id", "input_code"]


def suggest_plan_links(items: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """A plan input for every billable item without any link, by what the company did before.

    Items of the same company and input code with a catalogued link each vote
    once for every plan input they are linked to. Most votes win, then the
    lowest code. Votes are counted per code, so items never meet one another.
    """
    known = described_inputs(catalog).select("plan_input_code")
    usable = links.select(*IK, "plan_input_code").join(known, "plan_input_code", "left_semi").distinct()
    buyers = items.select(*IK, "input_code")
    votes = buyers.join(usable, IK).groupBy(*BUYER, "plan_input_code").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy(*BUYER).agg(F.min(F.struct((-F.col("n")).alias("less"), "plan_input_code")).alias("best"))
    precedents = buyers.join(usable, IK, "left_semi").groupBy(*BUYER).agg(F.count(F.lit(1)).alias("precedents"))
    chosen = best.join(precedents, BUYER).select(
        *BUYER, F.col("best.plan_input_code"), (-F.col("best.less")).alias("n_votes"), "precedents"
    )
    unlinked = billable_items(items, None).select(*IK, "input_code").join(links, IK, "left_anti")
    return unlinked.join(chosen, BUYER, "left").select(
        *IK,
        "input_code",
        "plan_input_code",
        F.coalesce("n_votes", F.lit(0)).alias("n_votes"),
        (F.col("n_votes") / F.col("precedents")).cast("double").alias("vote_share"),
    )


def missing_codes(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """(code, repaired) for every distinct code that the catalog lacks.

    ``repaired`` is the one catalog code that is equal after trimming and upper
    case, or NULL if none or several are. ``codes`` has a single column.
    """
    known = catalog.select("input_code").distinct()
    by_plain = known.groupBy(normalized_code(F.col("input_code")).alias("plain")).agg(
        F.count(F.lit(1)).alias("n"), F.min("input_code").alias("repaired")
    )
    absent = codes.toDF("code").distinct().join(known, F.col("code") == F.col("input_code"), "left_anti")
    return absent.withColumn("plain", normalized_code(F.col("code"))).join(by_plain.where("n = 1"), "plain", "left").select("code", "repaired")
