"""When work on a contract went on, and when it stood still."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitecost.operators.measurements import HEADER_KEY
from sitecost.sources.schemas import CK


def contract_activity_spans(headers: DataFrame, progress: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Working periods of every contract, with the whole idle days up to the next one.

    A measurement shows work if its progress has a quantity above 0. One that
    follows the one before by more than ``max_gap_days`` times 24 hours starts
    a new period. Windows hold one row per measurement of a contract, as the
    progress ledger only decides which measurements count.
    """
    worked = headers.join(progress.where("qty > 0").select(*HEADER_KEY), HEADER_KEY, "left_semi")
    by_time = Window.partitionBy(*CK).orderBy("measured_at", "measurement_no")
    gap = F.col("measured_at") - F.lag("measured_at").over(by_time)
    starts = worked.select(*CK, "measured_at", "measurement_no", (gap > F.make_dt_interval(F.lit(max_gap_days))).alias("apart"))
    periods = starts.withColumn("period", F.count(F.when(F.col("apart"), 1)).over(by_time))
    spans = periods.groupBy(*CK, "period").agg(
        F.min("measured_at").alias("started_at"), F.max("measured_at").alias("ended_at"), F.count("*").alias("n_measurements")
    )
    following = F.lead("started_at").over(Window.partitionBy(*CK).orderBy("period"))
    return spans.withColumn("idle_days", F.extract(F.lit("DAY"), following - F.col("ended_at"))).drop("period")
