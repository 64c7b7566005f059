"""Ledger aggregates maintained incrementally with Structured Streaming.

Measurement lines and progress records arrive as Parquet files in a landing
folder, in any order and possibly late. Headers are a static table. No row is
dropped for lateness, so aggregations carry no watermark: their state holds
one entry per key (item and input, or company and day), which is bounded by
the ledger's dimensions, not by its history. Use a disk-backed state store
(RocksDB) for large key counts.

Exactly-once results come from two pieces:

* the checkpoint records which files each micro-batch read, so a restarted
  query never reads a file twice and resumes its state where it stopped;
* aggregates are written by ``foreachBatch`` into ``<out>/changes/batch_id=N``,
  overwriting that folder, so a batch replayed after a failure replaces its
  own earlier attempt. The current result is the newest row per key.

Every ``compact_every`` batches the changes are folded into one versioned copy
of the current rows, so reading the result costs the number of keys plus the
batches since, not the whole history of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecost.functions.numeric import line_value, round_money, weighted_price
from sitecost.operators.measurements import HEADER_KEY, ITEM_INPUT, approved_headers
from sitecost.plans.storage import read_or_none
from sitecost.sources.schemas import MEASUREMENT_ITEMS, PROGRESS_RECORDS


def arriving(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet rows landing under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def approved_only(rows: DataFrame, measurements: DataFrame) -> DataFrame:
    """Streamed rows whose (static) header has status 2: a stream-static semi-join."""
    return rows.join(approved_headers(measurements).select(*HEADER_KEY), HEADER_KEY, "left_semi")


def _write_changes(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    return write


def run_update_stream(aggregated: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Start ``aggregated`` in update mode, writing each batch's changed keys under ``out``.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the caller owns it.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(out))
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


COMPACT_EVERY = 10
COMPACTED_LOG = T.StructType([T.StructField("version", T.LongType())])


def _compacted_version(spark: SparkSession, out: str) -> int | None:
    """The newest batch id folded into a finished compacted copy, if any."""
    log = read_or_none(spark, f"{out}/compacted_log", COMPACTED_LOG)
    return None if log is None else log.agg(F.max("version")).first()[0]


def _latest_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Newest row per key, with the batch_id that wrote it.

    Reads the newest compacted copy plus only the change batches written after
    it (``batch_id`` is the folder partition, so older folders are pruned).
    """
    changes = spark.read.parquet(f"{out}/changes")
    version = _compacted_version(spark, out)
    if version is not None:
        base = spark.read.parquet(f"{out}/compacted/v={version}")
        changes = base.unionByName(changes.where(F.col("batch_id") > version).select(*base.columns))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def compact(spark: SparkSession, out: str, keys: list[str], every: int = COMPACT_EVERY) -> int | None:
    """Fold the change batches into one copy of the current rows once ``every`` batches piled up.

    Without it, reading the current result costs the whole history of
    changes. The copy for version N holds the newest row per key through
    batch N; it counts only once its log entry is written, so an interrupted
    compaction is simply redone. Returns the version now current, if any.
    """
    version = _compacted_version(spark, out)
    changes = read_or_none(spark, f"{out}/changes")
    if changes is None:
        return version
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - (-1 if version is None else version) < every:
        return version
    (
        _latest_rows(spark, out, keys)
        .where(F.col("batch_id") <= newest)
        .write.mode("overwrite")
        .parquet(f"{out}/compacted/v={newest}")
    )
    spark.createDataFrame([(newest,)], COMPACTED_LOG).write.mode("append").parquet(f"{out}/compacted_log")
    return newest


def current(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest written row of every key: the result table of an update stream."""
    return _latest_rows(spark, out, keys).drop("batch_id")


def _result(aggregated: DataFrame, out: str, keys: list[str], compact_every: int) -> DataFrame:
    """The current rows after a run, or an empty table while nothing has arrived yet."""
    spark = aggregated.sparkSession
    if read_or_none(spark, f"{out}/changes") is None:
        return spark.createDataFrame([], aggregated.schema)
    compact(spark, out, keys, compact_every)
    return current(spark, out, keys)


def average_price_state(lines: DataFrame, measurements: DataFrame) -> DataFrame:
    """Running approved sums per item and input code."""
    return (
        approved_only(lines, measurements)
        .groupBy(*ITEM_INPUT)
        .agg(F.sum(line_value("qty", "unit_price")).alias("measured_total"), F.sum("qty").alias("qty_sum"))
        .select(*ITEM_INPUT, "measured_total", weighted_price("measured_total", "qty_sum").alias("avg_price"))
    )


def executed_qty_state(progress: DataFrame, measurements: DataFrame) -> DataFrame:
    """Running approved executed quantity per item and input code."""
    return approved_only(progress, measurements).groupBy(*ITEM_INPUT).agg(F.sum("qty").alias("executed_qty"))


def daily_value_state(lines: DataFrame) -> DataFrame:
    """Running line count and value per company and calendar day of recording."""
    return (
        lines.groupBy("company_id", F.to_date("recorded_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(line_value("qty", "unit_price")).alias("value"))
        .select("company_id", "day", "n_lines", round_money(F.coalesce("value", F.lit(0))).alias("measured_value"))
    )


def stream_average_price_approved(
    spark: SparkSession, source: str, measurements: DataFrame, out: str, checkpoint: str, max_files_per_trigger=None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain the approved average price per item and input from arriving measurement lines."""
    lines = arriving(spark, source, MEASUREMENT_ITEMS, max_files_per_trigger)
    state = average_price_state(lines, measurements)
    run_update_stream(state, out, checkpoint)
    return _result(state, out, ITEM_INPUT, compact_every)


def stream_executed_qty(
    spark: SparkSession, source: str, measurements: DataFrame, out: str, checkpoint: str, max_files_per_trigger=None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain the approved executed quantity per item and input from arriving progress records."""
    progress = arriving(spark, source, PROGRESS_RECORDS, max_files_per_trigger)
    state = executed_qty_state(progress, measurements)
    run_update_stream(state, out, checkpoint)
    return _result(state, out, ITEM_INPUT, compact_every)


def stream_daily_recorded_value(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger=None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain the measured value recorded per company and day, late lines included."""
    lines = arriving(spark, source, MEASUREMENT_ITEMS, max_files_per_trigger)
    state = daily_value_state(lines)
    run_update_stream(state, out, checkpoint)
    return _result(state, out, ["company_id", "day"], compact_every)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole row, as 32 bytes: equal exactly when the rows are equal, NULLs included.

    The row is rendered as JSON with field names, so NULL and non-NULL fields
    never collide. Values are turned to text first, which keeps timestamps to
    the microsecond; JSON's own format stops at the millisecond.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])), 256))


def stream_dedup_measurement_lines(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger=None
) -> DataFrame:
    """Append every distinct arriving measurement line once to the clean table at ``out``.

    A repeat may arrive any time later, so no watermark bounds the state: it
    remembers every distinct row seen. It keeps each row's 32-byte digest
    rather than the row itself, which keeps the state store a fraction of the
    ledger's size; the file sink's commit log makes the appends exactly-once
    across restarts.
    """
    lines = arriving(spark, source, MEASUREMENT_ITEMS, max_files_per_trigger)
    distinct = lines.withColumn("_digest", row_digest(lines)).dropDuplicates(["_digest"]).drop("_digest")
    query = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(MEASUREMENT_ITEMS).parquet(out)
