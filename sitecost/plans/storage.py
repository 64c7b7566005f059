"""Where jobs that write keep their output, and how they read it back.

Writing jobs take explicit output folders. When a caller leaves them out, the
job works under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
in a subfolder named for the job and for the input it read, so runs over
different inputs never mix and a repeated run over the same input resumes.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bumped when the layout or the figures of anything a job stores change, so old state is not reused.
LAYOUT_VERSION = "4"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    raise ValueError(
        "no output folder given and spark.checkpoint.dir is not set; "
        "pass an explicit folder or set spark.checkpoint.dir to a shared location"
    )


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source`` under the shared folder."""
    key = hashlib.sha256(f"{LAYOUT_VERSION}:{source}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/sitecost/{job}/{key}"


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """A name for what ``paths`` hold now: it changes when any file is added, removed or rewritten.

    Only names, sizes and times are read, by Spark, so any store it can read works.
    """
    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        h = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
        parts.append(files.agg(F.count(F.lit(1)), F.bit_xor(h)).first())
    return hashlib.sha256(repr([tuple(r) for r in parts]).encode()).hexdigest()[:16]


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path is reported here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def single_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``.

    File stream sources read every file under a directory; a glob lets one
    stand on a single existing file (``x.parquet`` -> ``x.parque[t]``).
    """
    return f"{path[:-1]}[{path[-1]}]"
