"""Declared output schemas of the jobs.

Every job ends with ``shape(df, SCHEMA)``: the listed columns in order, cast to
the declared types, so a job's schema never depends on how Spark widened an
intermediate decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def columns(schema: str) -> list[tuple[str, str]]:
    """``"a int, b decimal(18,6)"`` -> ``[("a", "int"), ("b", "decimal(18,6)")]``."""
    out, depth, token = [], 0, ""
    for ch in schema:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token)
            token = ""
        else:
            token += ch
    if token.strip():
        out.append(token)
    return [tuple(t.strip().split(" ", 1)) for t in out]


def shape(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order, each cast to its declared type."""
    return df.select(*[F.col(name).cast(dtype.strip()).alias(name) for name, dtype in columns(schema)])
