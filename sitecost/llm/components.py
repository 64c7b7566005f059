"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.llm.shared import cut_lineage


def _signature(edges: DataFrame) -> tuple:
    """A value that differs, but for hash collisions, when the edge set differs."""
    h = F.xxhash64("high", "low")
    row = edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge to another node.

    ``edges`` has two bigint columns; direction, repeats, loops and null ends
    do not matter. The component is the smallest node reachable. An empty
    table gives an empty result.

    Alternating star contraction: every round hangs each node's neighbours on
    the smallest node it sees, so paths halve in length, and a round is two
    aggregations and two equality joins. A node with very many edges only adds
    rows to a partial minimum and to the split side of a join.
    """
    a, b = edges.columns[:2]
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    stars = cut_lineage(
        ends.select(F.greatest("x", "y").alias("high"), F.least("x", "y").alias("low")).distinct()
    )
    before = _signature(stars)
    while before[0]:
        both = stars.select("high", "low").union(stars.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        root = hung.groupBy("high").agg(F.min("low").alias("m"))
        passed = hung.join(root, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        stars = cut_lineage(passed.union(root.select("high", "m")).distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
