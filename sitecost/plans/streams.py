"""Streaming jobs over a ledger folder, run to completion over what has landed.

Each job streams one ledger table file of the folder, keeps its checkpoint and
output under the shared working folder, and returns the current result. Run
again over the same folder, it resumes from its checkpoint: files already read
are not read again, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecost.plans.shape import shape
from sitecost.plans.storage import single_file_glob, work_dir
from sitecost.sources.tables import read_table, table_path
from sitecost.streaming import ledgers


def _dirs(spark: SparkSession, job: str, path: str) -> tuple[str, str]:
    base = work_dir(spark, job, path)
    return f"{base}/out", f"{base}/checkpoint"


def stream_average_price_approved(spark: SparkSession, path: str) -> DataFrame:
    """Approved average price per item and input, maintained from streamed measurement lines."""
    out, ckpt = _dirs(spark, "stream_average_price_approved", path)
    source = single_file_glob(table_path(path, "measurement_items"))
    result = ledgers.stream_average_price_approved(spark, source, read_table(spark, path, "measurements"), out, ckpt)
    return shape(
        result,
        "company_id int, contract_id bigint, item_no int, input_code string, measured_total decimal(38,14), "
        "avg_price decimal(18,8)",
    )


def stream_executed_qty(spark: SparkSession, path: str) -> DataFrame:
    """Approved executed quantity per item and input, maintained from streamed progress records."""
    out, ckpt = _dirs(spark, "stream_executed_qty", path)
    source = single_file_glob(table_path(path, "progress_records"))
    result = ledgers.stream_executed_qty(spark, source, read_table(spark, path, "measurements"), out, ckpt)
    return shape(result, "company_id int, contract_id bigint, item_no int, input_code string, executed_qty decimal(28,6)")


def stream_daily_recorded_value(spark: SparkSession, path: str) -> DataFrame:
    """Measured value recorded per company and day, maintained from streamed measurement lines."""
    out, ckpt = _dirs(spark, "stream_daily_recorded_value", path)
    source = single_file_glob(table_path(path, "measurement_items"))
    result = ledgers.stream_daily_recorded_value(spark, source, out, ckpt)
    return shape(result, "company_id int, day date, n_lines bigint, measured_value decimal(38,2)")


def stream_dedup_measurement_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distinct measurement lines, appended to a clean table as they stream in."""
    out, ckpt = _dirs(spark, "stream_dedup_measurement_lines", path)
    source = single_file_glob(table_path(path, "measurement_items"))
    result = ledgers.stream_dedup_measurement_lines(spark, source, out, ckpt)
    return shape(
        result,
        "company_id int, contract_id bigint, item_no int, measurement_no int, input_code string, "
        "qty decimal(18,6), unit_price decimal(18,8), recorded_at timestamp_ntz",
    )
