"""Jobs that write: ingestion, deduplication, per-company refresh, incremental upsert.

Every write is a whole-job commit (Spark's file committer publishes a job's
files only when all its tasks succeeded), so a lost executor only costs the
tasks it ran, and a job that dies leaves the previous output in place.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecost.operators.codes import missing_codes
from sitecost.operators.items import DEFAULT_COMPANIES, DEFAULT_SITES, in_companies
from sitecost.plans import reports
from sitecost.plans.storage import read_or_none, source_state, work_dir
from sitecost.sources.schemas import CK, KEY_COLUMNS, SCHEMAS, TABLE_NAMES
from sitecost.sources.tables import Tables, read_table, table_path

COUNT_SCHEMA = "table_name string, rows_read bigint, rows_accepted bigint, rows_rejected bigint"


# --- ingestion ------------------------------------------------------------------

# JSON writes timestamps to the millisecond unless told otherwise. Reading the
# rows back with ``from_json`` takes the same options.
QUARANTINE_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def split_complete_keys(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of table ``name``: rejected rows have a NULL key column."""
    missing = None
    for c in KEY_COLUMNS[name]:
        term = F.col(c).isNull()
        missing = term if missing is None else missing | term
    return df.where(~missing), df.where(missing)


def quarantine_rows(rejected: DataFrame, name: str) -> DataFrame:
    """Rejected rows in one shape for every table: table, reason and the row as JSON."""
    keys = KEY_COLUMNS[name]
    reason = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in keys])
    return rejected.select(
        F.lit(name).alias("table_name"),
        reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in rejected.columns]), QUARANTINE_JSON).alias("row_json"),
    )


def ingest_contract_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the eight tables with their declared schemas, write accepted rows and a quarantine.

    Accepted rows go unchanged to ``<out>/accepted/<table>``: no deduplication,
    trimming or case change. Rows with a NULL key column go to
    ``<out>/quarantine`` with the table name, the reason and the row as JSON.
    Returns one row per table with the counts, read back from what was written.
    """
    out = out or work_dir(spark, "ingest_contract_tables", path)
    for i, name in enumerate(TABLE_NAMES):
        source = read_table(spark, path, name)
        accepted, rejected = split_complete_keys(source, name)
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/{name}")
        quarantine_rows(rejected, name).write.mode("overwrite" if i == 0 else "append").parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    sides = {}
    for name in TABLE_NAMES:
        sides[(name, "rows_accepted")] = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/accepted/{name}")
        sides[(name, "rows_rejected")] = quarantine.where(F.col("table_name") == name)
    counts = tally(spark, sides, ["rows_accepted", "rows_rejected"])
    return counts.select(
        "table_name",
        (F.col("rows_accepted") + F.col("rows_rejected")).alias("rows_read"),
        "rows_accepted",
        "rows_rejected",
    )


def tally(spark: SparkSession, sides: dict[tuple[str, str], DataFrame], measures: list[str]) -> DataFrame:
    """Row counts of several DataFrames as one row per table with one column per measure.

    Each DataFrame contributes a narrow tagged row per input row; a seed row per
    table makes empty tables show up with zeros. One aggregation sums them.
    """
    zero = [F.lit(0).cast("bigint").alias(m) for m in measures]
    tagged = []
    for (table, measure), df in sides.items():
        cols = [F.lit(1 if m == measure else 0).cast("bigint").alias(m) for m in measures]
        tagged.append(df.select(F.lit(table).alias("table_name"), *cols))
    tables = sorted({t for t, _ in sides})
    seed = spark.createDataFrame([(t,) for t in tables], "table_name string").select("table_name", *zero)
    out = seed
    for part in tagged:
        out = out.unionByName(part)
    return out.groupBy("table_name").agg(*[F.sum(m).alias(m) for m in measures])


# --- deduplication ------------------------------------------------------------------

LEDGERS = ("measurement_items", "progress_records")


def deduplicate_ledgers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write measurement lines and progress records without exact duplicate rows.

    Rows equal in every column (NULL equal to NULL) are kept once. The
    de-duplication is a hash aggregation on all columns, so copies of one row
    collapse inside each map task before the shuffle however many there are.
    Returns rows in, rows out and duplicates removed per table.
    """
    out = out or work_dir(spark, "deduplicate_ledgers", path)
    sides = {}
    for name in LEDGERS:
        source = read_table(spark, path, name)
        source.dropDuplicates().write.mode("overwrite").parquet(f"{out}/{name}")
        sides[(name, "rows_in")] = source
        sides[(name, "rows_out")] = spark.read.schema(SCHEMAS[name]).parquet(f"{out}/{name}")
    counts = tally(spark, sides, ["rows_in", "rows_out"])
    return counts.withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))


# --- code repair ----------------------------------------------------------------------

CODE_COLUMNS = {
    "contract_items": "input_code",
    "plan_links": "plan_input_code",
    "measurement_items": "input_code",
    "progress_records": "input_code",
    "amendment_lines": "input_code",
}


def repair_input_codes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the ledger tables with mistyped input codes as the catalog writes them.

    A code that the catalog lacks is replaced by the one catalog code that
    equals it after trimming and upper case; if none or several do, it stays.
    Every row is written once to ``<out>/<table>.parquet``. Returns rows read,
    repaired and still unmatched per table. Only the few codes missing from the
    catalog are joined, so a code on many rows stays where it is.
    """
    out = out or work_dir(spark, "repair_input_codes", path)
    catalog = read_table(spark, path, "input_catalog")
    totals = None
    for name, column in CODE_COLUMNS.items():
        rows = read_table(spark, path, name)
        counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        missing = missing_codes(rows.select(column), catalog)
        repaired = rows.join(missing, rows[column] == missing["code"], "left").select(
            *[F.coalesce("repaired", rows[c]).alias(c) if c == column else rows[c] for c in rows.columns]
        )
        repaired.write.mode("overwrite").parquet(table_path(out, name))
        found = counts.join(missing, counts[column] == missing["code"], "left")
        absent = F.col("code").isNotNull()
        part = found.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.when(absent & F.col("repaired").isNotNull(), F.col("n"))), F.lit(0)).alias("rows_repaired"),
            F.coalesce(F.sum(F.when(absent & F.col("repaired").isNull(), F.col("n"))), F.lit(0)).alias("rows_unmatched"),
        )
        totals = part if totals is None else totals.unionByName(part)
    return totals


# --- per-company refresh ------------------------------------------------------------

COMPANIES = T.StructType([T.StructField("company_id", T.IntegerType())])
DONE_SCHEMA = T.StructType([T.StructField("company_id", T.IntegerType()), T.StructField("run", T.StringType())])


def company_batches(sizes: list[tuple[int, int]], max_rows: int) -> list[list[int]]:
    """Companies in id order, packed into batches of at most ``max_rows`` items each.

    A company larger than ``max_rows`` gets a batch of its own; it is never split.
    """
    batches, current, rows = [], [], 0
    for company, n in sorted(sizes):
        if current and rows + n > max_rows:
            batches.append(current)
            current, rows = [], 0
        current.append(company)
        rows += n
    if current:
        batches.append(current)
    return batches


def company_snapshot(
    spark: SparkSession, tables: Tables, folder: str, companies: Sequence[int], run: str = "ledger"
) -> Tables:
    """The rows of ``companies`` copied once under ``folder``/``run``, partitioned by company.

    Without a company layout, every job that filters on a few companies still
    scans the whole ledger; reading the copy lists and reads only those
    companies' directories. The companies copied are marked last, so a resumed
    run adds only those that are missing and rewrites an interrupted copy. All
    jobs of a run read the same copy even if the source changes meanwhile. The
    catalog is not keyed by company and is copied whole.
    """
    base = f"{folder}/{run}"
    marks = read_or_none(spark, f"{base}/_complete", COMPANIES)
    copied = set() if marks is None else {r[0] for r in marks.distinct().collect()}
    missing = sorted(set(companies) - copied)
    keyed = [n for n in TABLE_NAMES if n != "input_catalog"]
    if missing:
        if marks is None:
            tables.input_catalog.write.mode("overwrite").parquet(table_path(base, "input_catalog"))
        for name in keyed:
            (
                in_companies(tables.get(name), missing)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("company_id")
                .parquet(table_path(base, name))
            )
        spark.createDataFrame([(c,) for c in missing], COMPANIES).write.mode("append").parquet(f"{base}/_complete")
    return stored_snapshot(spark, base)


def stored_snapshot(spark: SparkSession, base: str) -> Tables:
    """The tables that ``company_snapshot`` copied under ``base``."""
    # The declared schema also reads a table none of the companies has rows in,
    # which a partitioned write leaves without data files.
    frames = {name: spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name)) for name in TABLE_NAMES}
    return Tables.of(spark, **frames)


def joining_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose joins leave rows dealt by contract where they are.

    The caller's own session keeps its settings.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(reports.JOIN_ON_ANY_KEY, "false")
    # Both reports then read a table with the same filters, so they share its shuffled rows.
    session.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return session


def report_refresh_by_company(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    companies: Sequence[int] | None = None,
    max_items_per_job: int = 50_000_000,
) -> DataFrame:
    """Rebuild both reports for every company at all its sites, one partition per company.

    A run belongs to one state of the source files: while they stay as they
    are, a call goes on with the companies not yet done, and once any of them
    changes, the next call starts a new run and builds every company again. The
    run's companies are copied first (``company_snapshot``), so all its jobs,
    resumed ones too, read the same rows, and only their own companies'.

    Companies are packed into jobs of at most ``max_items_per_job`` contract
    items. Each job replaces its companies' partitions of ``<out>/report/<run>``
    and then appends them to ``<out>/done``; a job interrupted between the two
    is simply rebuilt. Only the per-company item counts (one row per company)
    reach the driver. Returns the report of ``companies``, or of all.
    """
    out = out or work_dir(spark, "report_refresh_by_company", path)
    sources = [table_path(path, name) for name in TABLE_NAMES]
    run = source_state(spark, sources)
    tables = Tables.load(spark, path)
    counts = tables.contract_items.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = [(r[0], r[1]) for r in in_companies(counts, companies).where(F.col("company_id").isNotNull()).collect()]
    marks = read_or_none(spark, f"{out}/done", DONE_SCHEMA)
    done = set() if marks is None else {r[0] for r in marks.where(F.col("run") == run).select("company_id").distinct().collect()}
    waiting = [(c, n) for c, n in sizes if c not in done]
    if waiting:
        company_snapshot(spark, tables, f"{out}/snapshot", [c for c, _ in waiting], run)
        # Whole companies are joined, so rows are dealt once instead of once per join key.
        tables = stored_snapshot(joining_session(spark), f"{out}/snapshot/{run}")
        if source_state(spark, sources) != run:
            raise RuntimeError(f"the ledger under {path} changed while it was copied; start the refresh again")
    for batch in company_batches(waiting, max_items_per_job):
        report = reports.combined_cost_report(tables, batch, reports.COMPANY_SITES)
        (
            report.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("company_id")
            .parquet(f"{out}/report/{run}")
        )
        spark.createDataFrame([(c, run) for c in batch], DONE_SCHEMA).write.mode("append").parquet(f"{out}/done")
    stored = read_or_none(spark, f"{out}/report/{run}")
    if stored is None:
        return reports.combined_cost_report(tables, [], reports.COMPANY_SITES)
    return in_companies(stored, companies).select(*reports.REPORT_COLUMNS, "contract_site_id")


# --- incremental upsert -------------------------------------------------------------

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("changed_contracts", T.LongType()),
        T.StructField("scope", T.StringType()),
    ]
)


def _row_hash(df: DataFrame, name: str):
    # The hash skips NULLs, so each column says whether it is one; else a value
    # that moves from one column to a NULL one beside it would go unseen.
    parts = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(name), *parts).cast("decimal(20,0)")


def contract_fingerprints(tables: Tables) -> DataFrame:
    """An order-independent fingerprint of every source row that feeds a contract's report rows.

    Per contract: the sum of 64-bit hashes of its rows in the seven
    contract-keyed tables, plus those of the catalog entries its items and
    links name. Any added, removed, repeated or edited row changes the sum.
    """
    t = tables
    keyed = [n for n in TABLE_NAMES if n != "input_catalog"]
    hashed = None
    for name in keyed:
        df = t.get(name)
        part = df.select(*CK, _row_hash(df, name).alias("h"))
        hashed = part if hashed is None else hashed.unionByName(part)
    catalog = t.input_catalog
    catalog_hash = catalog.groupBy(F.col("input_code").alias("code")).agg(F.sum(_row_hash(catalog, "input_catalog")).alias("h"))
    codes = (
        t.contract_items.select(*CK, F.col("input_code").alias("code"))
        .unionByName(t.plan_links.select(*CK, F.col("plan_input_code").alias("code")))
        .distinct()
    )
    referenced = codes.join(catalog_hash, "code", "inner").select(*CK, "h")
    return hashed.unionByName(referenced).groupBy(*CK).agg(F.sum("h").alias("fingerprint"))


def report_incremental_upsert(
    spark: SparkSession,
    path: str,
    state: str | None = None,
    companies: Sequence[int] | None = DEFAULT_COMPANIES,
    sites: Sequence[str] | str | None = DEFAULT_SITES,
) -> DataFrame:
    """Keep a stored combined report current, recomputing only contracts whose inputs changed.

    Each run fingerprints every contract, compares with the fingerprints
    stored by the previous run, recomputes the report for the changed, new
    and removed contracts only (every report row belongs to one contract and
    every input but the catalog is keyed by contract), and writes a new
    version = unchanged stored rows + recomputed rows. The version becomes
    current only once its files and its log entry are committed, so a failed
    run leaves the previous version current. Returns the current report.

    The stored report belongs to one scope; asking for other companies or sites
    recomputes it in full. Only contracts of ``companies`` are fingerprinted.

    ``state`` should be given explicitly when successive snapshots of the
    ledger live in different folders; by default it is keyed by ``path``.
    """
    state = state or work_dir(spark, "report_incremental_upsert", path)
    tables = Tables.load(spark, path)
    if companies is not None:
        keyed = {n: in_companies(tables.get(n), companies) for n in TABLE_NAMES if n != "input_catalog"}
        tables = tables.with_frames(**keyed)
    scope = json.dumps([x if x is None or isinstance(x, str) else sorted(set(x)) for x in (companies, sites)])
    log = read_or_none(spark, f"{state}/log", LOG_SCHEMA)
    last = None if log is None else log.orderBy(F.col("version").desc()).first()
    version = 0 if last is None else last["version"] + 1
    previous = last["version"] if last is not None and last["scope"] == scope else None
    target = f"{state}/v={version}"

    # Fingerprints are written first: the comparison and the scoping below read
    # the stored copy instead of rehashing the ledger.
    contract_fingerprints(tables).write.mode("overwrite").parquet(f"{target}/fingerprints")
    fingerprints = spark.read.parquet(f"{target}/fingerprints")
    if previous is None:
        changed, kept = fingerprints.select(*CK), None
    else:
        old = spark.read.parquet(f"{state}/v={previous}/fingerprints")
        differing = (
            fingerprints.alias("n")
            .join(old.alias("o"), CK, "full")
            .where(~F.col("n.fingerprint").eqNullSafe(F.col("o.fingerprint")))
            .select(*CK)
        )
        # Stored as well, so its many uses below know its size and do not compare again.
        differing.write.mode("overwrite").parquet(f"{target}/changed")
        changed = spark.read.schema(fingerprints.select(*CK).schema).parquet(f"{target}/changed")
        kept = spark.read.parquet(f"{state}/v={previous}/report").join(changed, CK, "left_anti")

    # On the first run every contract is new, so the whole ledger is read as
    # it is instead of semi-joining every table with the list of all contracts.
    scoped = tables
    if kept is not None:
        scoped = tables.with_frames(
            **{n: tables.get(n).join(changed, CK, "left_semi") for n in TABLE_NAMES if n != "input_catalog"}
        )
    fresh = reports.combined_cost_report(scoped, companies, sites)
    new_report = fresh if kept is None else kept.select(*fresh.columns).unionByName(fresh)
    new_report.write.mode("overwrite").parquet(f"{target}/report")
    entry = spark.createDataFrame([(version, changed.count(), scope)], LOG_SCHEMA)
    entry.write.mode("append").parquet(f"{state}/log")
    return spark.read.parquet(f"{target}/report")
