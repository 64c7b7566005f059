"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are rows of a matrix too tall for one machine. Every pass
sums their products, factors that small matrix, and later passes see the rows
divided by the factors so far (triangular solves), until the columns are
orthonormal. The factors multiplied give R of a QR decomposition, whose
singular values and vectors are those of all rows. Only matrices as wide as a
vector reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.llm.vectors import complete_vectors, on_grid, width_of

# Added to every entry on the grid.
OFFSET = 100_000
LARGEST = 2**40
PASSES = 4
# Directions shorter than this share of the longest one are rounding, not data.
LEAST_LENGTH = 1e-11

SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), "
    "whitened double, explained double, identity_error double"
)


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The matrix that, times the upper triangular ``factor``, gives ``rows``."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def upper_factor(products: np.ndarray, shift: bool) -> np.ndarray:
    """Cholesky factor; a small multiple of the identity is added where asked or needed."""
    width = len(products)
    if not shift:
        try:
            return np.linalg.cholesky(products).T
        except np.linalg.LinAlgError:
            pass
    small = 11 * width * (width + 1) * np.finfo(float).eps * np.linalg.norm(products, 2)
    return np.linalg.cholesky(products + small * np.eye(width)).T


class Centred:
    """The vectors of a table less their mean, in exact steps until the last division."""

    def __init__(self, vectors: DataFrame) -> None:
        self.vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        self.width = width = width_of(vectors)

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, sums, largest = 0, np.zeros(width, np.int64), 0
            for batch in batches:
                x = on_grid(batch.column("embedding"), width, LARGEST) + OFFSET
                count += len(x)
                sums += x.sum(0)
                largest = max(largest, int(np.abs(x).max(initial=0)))
            if count:
                columns = [np.arange(width), sums, np.full(width, count), np.full(width, largest)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "total", "n", "largest"])

        found = self.vectors.mapInArrow(totals, "place bigint, total bigint, n bigint, largest bigint")
        rows = found.groupBy("place").agg(F.sum("total"), F.sum("n"), F.max("largest")).orderBy("place").collect()
        self.n = rows[0][2] if rows else 0
        self.sums = np.array([row[1] for row in rows], np.int64)
        if rows and 2 * self.n * rows[0][3] >= 2**63:
            raise ValueError("too many vectors of too large entries for exact arithmetic")

    def steps(self, column: pa.ListArray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        return self.n * (on_grid(column, self.width, LARGEST) + OFFSET) - self.sums

    def products(self, change) -> np.ndarray:
        """Mean of the products of every two columns of the rows after ``change``."""
        steps, n = self.steps, self.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                rows = change(steps(batch.column("embedding")) / n)
                total = total + rows.T @ rows
            if np.ndim(total):
                cells = np.arange(total.size)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

        cells = self.embeddings_only().mapInArrow(run, "cell bigint, value double")
        values = [row[1] for row in cells.groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()]
        side = math.isqrt(len(values))
        return np.array(values).reshape(side, side) / n

    def embeddings_only(self) -> DataFrame:
        return self.vectors.select("embedding")

    def __getstate__(self) -> dict:
        """Tasks need the figures, not the table."""
        return {k: v for k, v in self.__dict__.items() if k != "vectors"}


def triangular_factor(centred: Centred) -> np.ndarray:
    """R of the QR decomposition of the centred rows, divided by the root of their number."""
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows

    composed = np.eye(centred.width)
    for number in range(PASSES):
        products = centred.products(orthogonalised)
        if number and np.abs(products - np.eye(len(products))).max() < 1e-14 * len(products):
            break
        if not products.any():
            return np.zeros_like(products)
        factors.append(upper_factor(products, shift=number == 0))
        composed = factors[-1] @ composed
    return composed


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's place along the ``components`` strongest directions, at unit variance.

    One row per vector and component, numbered from 1 by falling variance:
    vec_id, component, n (vectors), deviation (the sum of the squared exact
    distances from the mean, each times n), whitened, explained (the
    component's share of all variance) and identity_error (how far the
    covariance of ``whitened`` is from the identity at most).

    Entries are taken on a grid of whole steps. Vectors that are null, empty or
    not finite throughout are dropped; repeated rows and null ids count like
    others. Directions in which the vectors do not differ are no components, so
    equal vectors and empty tables give no rows. Vectors of different lengths
    are an error. A component's largest entry is positive. Other columns are
    not read.
    """
    centred = Centred(complete_vectors(embeddings))
    empty = embeddings.sparkSession.createDataFrame([], SCHEMA)
    if not centred.n:
        return empty
    _, lengths, directions = np.linalg.svd(triangular_factor(centred))
    kept = int((lengths[:components] > LEAST_LENGTH * lengths[0]).sum())
    if not kept:
        return empty
    directions = directions[:kept]
    signs = np.sign(directions[np.arange(kept), np.abs(directions).argmax(1)])
    projection = (directions * signs[:, None]).T / lengths[:kept]
    explained = lengths[:kept] ** 2 / (lengths**2).sum()
    error = float(np.abs(centred.products(lambda rows: rows @ projection) - np.eye(kept)).max())
    steps, n, width = centred.steps, centred.n, centred.width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = steps(batch.column("embedding"))
            fits = width * int(np.abs(moved).max(initial=0)) ** 2 < 2**63
            exact = moved if fits else moved.astype(object)
            deviation = pa.array([Decimal(int(d)) for d in (exact * exact).sum(1)], pa.decimal128(38, 0))
            rows = np.repeat(np.arange(len(moved)), kept)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(moved))),
                pa.array(np.full(len(rows), n)),
                deviation.take(pa.array(rows)),
                pa.array((moved / n @ projection).ravel()),
                pa.array(np.tile(explained, len(moved))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

    return centred.vectors.mapInArrow(run, SCHEMA)
