"""Spark settings the jobs are designed for.

The jobs never change session settings themselves. ``recommended_settings``
lists what a cluster session should carry; ``build_session`` applies them to
a builder for convenience (values already set by spark-submit win, since a
builder only fills options it is given). ``partition_settings`` sizes shuffle
and scan partitions from the ledger's size on storage; ``fit_partitions``
applies them to a session, as the command-line runner does with
``--fit-partitions``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at runtime from measured sizes: broadcast small sides, coalesce
    # small shuffle partitions and split skewed join partitions (hot inputs,
    # the largest company).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitioned rewrites replace only the partitions they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (one entry per item and input, or every distinct line
    # for de-duplication) lives on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Decimal arithmetic must fail loudly rather than wrap.
    "spark.sql.ansi.enabled": "true",
}


def recommended_settings() -> dict[str, str]:
    return dict(RECOMMENDED)


def build_session(app_name: str = "sitecost", checkpoint_dir: str | None = None, **extra: str) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` should be shared storage."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


# Bytes of shuffled rows per reduce task the sizing aims at; adaptive execution
# coalesces smaller neighbours up to the advisory size at run time.
TARGET_SHUFFLE_BYTES = 1024**3
# The largest shuffle carries keys, quantities and prices of one ledger table,
# partly summed: about a quarter of the ledger's bytes on storage.
SHUFFLED_SHARE = 0.25
# Every scan task writes a block for every reduce task, and the Spark driver
# keeps track of all of them, so both counts stay low on a very large ledger.
SCAN_SPLIT_BYTES = 1024**3
MIN_SHUFFLE_PARTITIONS = 200


def partition_settings(input_bytes: int, target_bytes: int = TARGET_SHUFFLE_BYTES) -> dict[str, str]:
    """Shuffle and scan partition sizes for jobs over a ledger of ``input_bytes`` on storage.

    100 TB give some 26,000 reduce tasks. Adaptive execution merges partitions
    of smaller stages and splits skewed ones. At that size the ledger should
    also be laid out by company and contract, so that scans skip what a job
    does not ask for.
    """
    shuffled = max(int(input_bytes), 0) * SHUFFLED_SHARE
    partitions = max(MIN_SHUFFLE_PARTITIONS, math.ceil(shuffled / target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(target_bytes, 256 * 1024**2)),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
    }


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def fit_partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """Apply ``partition_settings`` for the ledger at ``path`` to the session; returns them."""
    settings = partition_settings(stored_bytes(spark, path))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
