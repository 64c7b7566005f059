"""Table reads and lineage cuts the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecost.plans.storage import shared_dir


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` under ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def text_hash(docs: DataFrame) -> Column:
    """64 bits that tell texts under one doc_id apart; never null."""
    return F.xxhash64(docs["text"])


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps then neither recompute it nor lose it with an executor. Spark
    deletes the files once the result is no longer referenced when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
