"""Embeddings as whole-number matrices, for operators that work on batches of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole steps per unit of an embedding's entries.
GRID = 1024


def complete_vectors(embeddings: DataFrame) -> DataFrame:
    """``embeddings`` without rows whose ``embedding`` is null, empty, or has a null or non-finite entry."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return embeddings.where((F.size("embedding") > 0) & finite)


def width_of(vectors: DataFrame) -> int:
    """Number of entries of any one vector; 0 if there is none."""
    first = vectors.select(F.size("embedding")).first()
    return first[0] if first else 0


def on_grid(column: pa.ListArray, width: int, largest: int) -> np.ndarray:
    """The vectors of a batch as rows of whole grid steps, rounded down.

    A vector of another width, or an entry of more than ``largest`` steps, is an error.
    """
    if (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError(f"vectors of different lengths; {width} entries expected")
    steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * GRID)
    if steps.size and np.abs(steps).max() > largest:
        raise ValueError(f"an entry is too large for exact arithmetic: over {largest / GRID:g}")
    return steps.astype(np.int64).reshape(-1, width)
