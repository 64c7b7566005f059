"""Gapless row numbers without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: Column, part: Column, order: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name`` counting from 0 within ``group``.

    ``part`` cuts every group into pieces whose numbers follow each other in
    the order of ``part``. Only a piece is sorted at once, by ``order``; the
    pieces' offsets come from their counts.
    """
    rows = df.withColumn("_group", group).withColumn("_part", part)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_group", "_part").count()
    offsets = counts.select("_group", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_group", "_part").orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["_group", "_part"])
        .withColumn(name, F.col("_offset") + F.col("_row") - 1)
        .drop("_group", "_part", "_row", "_offset")
    )
