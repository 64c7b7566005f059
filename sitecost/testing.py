"""Helpers for checking jobs against DuckDB statements and against each other.

Results are compared as bags of rows: order never matters, duplicates do.
Decimals compare by value, doubles to 12 significant digits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from sitecost.sources.schemas import TABLE_NAMES
from sitecost.sources.tables import table_path

_DUCK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def duckdb_type(t: str) -> str:
    """DuckDB type name -> Spark simple type name."""
    t = str(t).upper()
    m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", t)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    return _DUCK_TYPES.get(t, t.lower())


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    return v


def bag(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[tuple[str, str]], Counter]:
    schema = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return schema, bag(tuple(r) for r in df.collect())


def duckdb_connection(root: str):
    """A DuckDB connection with one view per ledger table found under ``root``."""
    import os

    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(con, sql: str) -> tuple[list[tuple[str, str]], Counter]:
    rel = con.sql(sql)
    schema = [(c, duckdb_type(t)) for c, t in zip(rel.columns, rel.types)]
    return schema, bag(rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in first ({sum((left - right).values())}): {only_left}\nonly in second ({sum((right - left).values())}): {only_right}"
