"""Streaming jobs reach the batch result across restarts, without double counting."""

import os

import pyarrow.parquet as pq
import pytest

from sitecost.operators import measurements as ms
from sitecost.sources.tables import read_table, table_path
from sitecost.streaming import ledgers
from sitecost.testing import bag, diff

from conftest import data_root

PARTS = 4


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Measurement lines and progress records split into files in a scrambled order."""
    root = os.path.join(data_root(), "odd")
    out = {}
    for name in ("measurement_items", "progress_records"):
        table = pq.read_table(table_path(root, name))
        folder = tmp_path_factory.mktemp(name)
        chunks = []
        for i in range(PARTS):
            rows = [j for j in range(table.num_rows) if (j * 7919) % PARTS == i]
            chunk = folder / f"part-{i}.parquet.pending"
            pq.write_table(table.take(rows), chunk)
            chunks.append(chunk)
        out[name] = (folder, chunks)
    return root, out


def release(chunks, upto):
    """Make the first ``upto`` pending files visible to the stream, as arrivals."""
    for chunk in chunks[:upto]:
        if chunk.exists():
            chunk.rename(chunk.with_suffix(""))


def rows(df, cols):
    return bag(tuple(r) for r in df.select(*cols).collect())


def test_average_price_survives_restart(spark, landed, tmp_path):
    root, files = landed
    folder, chunks = files["measurement_items"]
    headers = read_table(spark, root, "measurements")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(folder / "*.parquet")
    release(chunks, 2)
    ledgers.stream_average_price_approved(spark, source, headers, out, ckpt, max_files_per_trigger=1)
    release(chunks, PARTS)
    ledgers.stream_average_price_approved(spark, source, headers, out, ckpt, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    result = ledgers.stream_average_price_approved(spark, source, headers, out, ckpt, max_files_per_trigger=1)
    cols = ms.ITEM_INPUT + ["measured_total", "avg_price"]
    want = ms.average_price_approved(read_table(spark, root, "measurement_items"), headers)
    assert rows(result, cols) == rows(want, cols), diff(rows(result, cols), rows(want, cols))
    assert spark.read.parquet(f"{out}/changes").select("batch_id").distinct().count() == PARTS


def test_executed_qty_survives_restart(spark, landed, tmp_path):
    root, files = landed
    folder, chunks = files["progress_records"]
    headers = read_table(spark, root, "measurements")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(folder / "*.parquet")
    release(chunks, 1)
    ledgers.stream_executed_qty(spark, source, headers, out, ckpt, max_files_per_trigger=1)
    release(chunks, PARTS)
    result = ledgers.stream_executed_qty(spark, source, headers, out, ckpt, max_files_per_trigger=1)
    cols = ms.ITEM_INPUT + ["executed_qty"]
    want = ms.executed_qty(read_table(spark, root, "progress_records"), headers)
    assert rows(result, cols) == rows(want, cols)


def test_dedup_stream_keeps_each_row_once(spark, landed, tmp_path):
    root, files = landed
    folder, chunks = files["measurement_items"]
    release(chunks, PARTS)
    out, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    source = str(folder / "*.parquet")
    ledgers.stream_dedup_measurement_lines(spark, source, out, ckpt, max_files_per_trigger=1)
    result = ledgers.stream_dedup_measurement_lines(spark, source, out, ckpt, max_files_per_trigger=1)
    table = read_table(spark, root, "measurement_items")
    assert rows(result, table.columns) == rows(table.distinct(), table.columns)


def test_row_digest_separates_exactly_the_distinct_rows(spark):
    for folder in ("odd", "sf0.01"):
        lines = read_table(spark, os.path.join(data_root(), folder), "measurement_items")
        digests = lines.select(ledgers.row_digest(lines).alias("d"))
        assert digests.distinct().count() == lines.distinct().count()


def test_row_digest_tells_where_a_null_sits(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), (None, None), (None, None)], "a string, b string")
    assert df.select(ledgers.row_digest(df).alias("d")).distinct().count() == 3


def test_compacted_result_equals_the_batch_result(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    table = pq.read_table(table_path(root, "progress_records"))
    folder = tmp_path / "landing"
    folder.mkdir()
    parts = [[j for j in range(table.num_rows) if j % PARTS == i] for i in range(PARTS)]
    headers = read_table(spark, root, "measurements")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    source = str(folder / "*.parquet")

    pq.write_table(table.take(parts[0]), folder / "part-0.parquet")
    ledgers.stream_executed_qty(spark, source, headers, out, ckpt, max_files_per_trigger=1, compact_every=2)
    for i in range(1, PARTS):
        pq.write_table(table.take(parts[i]), folder / f"part-{i}.parquet")
    result = ledgers.stream_executed_qty(spark, source, headers, out, ckpt, max_files_per_trigger=1, compact_every=2)

    versions = sorted(r[0] for r in spark.read.parquet(f"{out}/compacted_log").collect())
    assert versions == [PARTS - 1]
    cols = ms.ITEM_INPUT + ["executed_qty"]
    want = ms.executed_qty(read_table(spark, root, "progress_records"), headers)
    assert rows(result, cols) == rows(want, cols), diff(rows(result, cols), rows(want, cols))
    # One more batch after the compaction is read on top of the compacted copy.
    extra = table.take(parts[0])
    pq.write_table(extra, folder / "part-again.parquet")
    again = ledgers.stream_executed_qty(spark, source, headers, out, ckpt, max_files_per_trigger=1, compact_every=2)
    doubled = read_table(spark, root, "progress_records").unionByName(
        spark.read.schema(read_table(spark, root, "progress_records").schema).parquet(str(folder / "part-0.parquet"))
    )
    want_again = ms.executed_qty(doubled, headers)
    assert rows(again, cols) == rows(want_again, cols), diff(rows(again, cols), rows(want_again, cols))
