"""Partition sizing follows the ledger's size on storage."""

import os

from sitecost.__main__ import main
from sitecost.session import (
    MIN_SHUFFLE_PARTITIONS,
    SHUFFLED_SHARE,
    TARGET_SHUFFLE_BYTES,
    partition_settings,
    stored_bytes,
)

from conftest import data_root

TB = 1024**4


def test_small_ledgers_keep_the_floor():
    settings = partition_settings(10 * 1024 * 1024)
    assert settings["spark.sql.shuffle.partitions"] == str(MIN_SHUFFLE_PARTITIONS)
    assert settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(MIN_SHUFFLE_PARTITIONS)


def test_large_ledgers_get_partitions_of_the_target_size():
    settings = partition_settings(100 * TB)
    partitions = int(settings["spark.sql.shuffle.partitions"])
    assert 100 * TB * SHUFFLED_SHARE / partitions <= TARGET_SHUFFLE_BYTES
    # The Spark driver tracks a block for every pair of scan and reduce tasks.
    scans = 100 * TB / int(settings["spark.sql.files.maxPartitionBytes"])
    assert partitions < 50_000 and scans * partitions < 5e9


def test_stored_bytes_counts_every_file(spark):
    root = os.path.join(data_root(), "sf0.001")
    on_disk = sum(
        os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files
    )
    assert stored_bytes(spark, root) == on_disk


def test_cli_fits_partitions_before_running(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = str(tmp_path / "items")
        main(["billable_items", root, out, "--companies", "44", "--fit-partitions"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(MIN_SHUFFLE_PARTITIONS)
        assert spark.read.parquet(out).count() > 0
    finally:
        for key in (
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.files.maxPartitionBytes",
        ):
            spark.conf.unset(key)
        spark.conf.set("spark.sql.shuffle.partitions", before)
