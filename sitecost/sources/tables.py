"""Loading the ledger tables.

``Tables`` is a lazy bundle: each attribute is a ``DataFrame`` read on first
use with the declared schema, so a job only scans the tables it touches and
Catalyst prunes the columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecost.sources.schemas import SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their types.

    Casting is a no-op when the source already has the declared types; extra
    source columns are dropped so every operator sees the same shape.
    """
    schema = SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    The reader applies the schema itself (columns, order and types), so no
    further projection is needed.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Tables:
    """The eight ledger tables, read lazily from a folder or supplied directly."""

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Bundle caller-supplied DataFrames, conformed to the declared schemas."""
        return cls(spark, None, {n: conform(df, n) for n, df in frames.items()})

    def get(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}; expected one of {TABLE_NAMES}")
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced, e.g. restricted to a set of contracts."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


    contracts = property(lambda self: self.get("contracts"))
    contract_items = property(lambda self: self.get("contract_items"))
    plan_links = property(lambda self: self.get("plan_links"))
    input_catalog = property(lambda self: self.get("input_catalog"))
    measurements = property(lambda self: self.get("measurements"))
    measurement_items = property(lambda self: self.get("measurement_items"))
    progress_records = property(lambda self: self.get("progress_records"))
    amendment_lines = property(lambda self: self.get("amendment_lines"))
