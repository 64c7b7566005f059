"""Running totals that never put a whole group into one task.

A running total is a window over an ordered group, and a window holds its
whole group in one task. Here the integer order column is cut into blocks of
fixed width: each row gets the running total inside its (group, block), a
window of at most ``width`` rows, and each block adds the totals of the
group's earlier blocks, summed over a table of one row per (group, block).
The blocks are hash-partitioned like any key, so a group with a third of all
rows spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_WIDTH = 4096


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """``df`` with ``out``, the sum of ``value`` over the rows of its group up to and including it.

    ``order`` is an integer column, unique and non-NULL within a group. NULL
    values add nothing; ``out`` is NULL while every value so far is NULL, as a
    windowed ``sum`` gives, and has the type ``sum`` gives.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(width)))
    inside = Window.partitionBy(*group, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = blocked.groupBy(*group, "_block").agg(F.sum(value).alias("_block_total"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in group],
        F.col("_block").alias("_k_block"),
        F.sum("_block_total").over(earlier).alias("_offset"),
    )
    cond = F.col("_block") == F.col("_k_block")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    total = F.when(F.col("_prefix").isNull() & F.col("_offset").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_prefix"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
    )
    return (
        blocked.withColumn("_prefix", F.sum(value).over(inside))
        .join(offsets, cond, "inner")
        .select(*df.columns, total.cast(_sum_type(df.schema[value].dataType)).alias(out))
    )


def _sum_type(t: T.DataType) -> T.DataType:
    """The type Spark's ``sum`` returns for a column of type ``t``."""
    if isinstance(t, T.DecimalType):
        return T.DecimalType(min(38, t.precision + 10), t.scale)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()
