"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Codebooks are fitted by rounds of nearest-entry assignment and averaging over
all vectors. The distances of every part to a few fixed pivots are worked out
once. By the triangle inequality, the difference between a part's and an
entry's distance to a pivot is never more than the distance between the two.
The entry with the least bound is therefore compared first, and afterwards only
entries whose bound is within that distance. Comparisons are exact, in whole numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.llm.shared import cut_lineage
from sitecost.llm.vectors import complete_vectors, on_grid, width_of

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
# Rows compared at once, with every entry that the bounds leave to one of them.
BLOCK = 256


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    return np.sqrt(((rows[:, None, :] - points) ** 2).sum(2).astype(np.float64))


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every point, for whole numbers."""
    largest = max(int(np.abs(rows).max(initial=0)), int(np.abs(points).max(initial=0)))
    if 4 * rows.shape[1] * largest**2 < 2**53:
        # Doubles hold all these whole numbers, and their matrix product is much faster.
        rows, points = rows.astype(np.float64), points.astype(np.float64)
    return (rows**2).sum(1)[:, None] - 2 * (rows @ points.T) + (points**2).sum(1)


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each the farthest from those before it."""
    chosen = [points[0]]
    nearest = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(points)):
        chosen.append(points[int(nearest.argmax())])
        nearest = np.minimum(nearest, ((points - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


@dataclass
class Codebook:
    """Entries for one part of the vectors, with the pivots that bound distances to them."""

    entries: np.ndarray
    pivots: np.ndarray

    def nearest(self, rows: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) nearest to each row; of equal ones the lowest entry."""
        entries_to_pivots = distances(self.entries, self.pivots)
        codes, errors = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        # Rows near the same pivot need much the same entries.
        order = np.lexsort((to_pivots.min(1), to_pivots.argmin(1)))
        for start in range(0, len(rows), BLOCK):
            at = order[start : start + BLOCK]
            codes[at], errors[at] = self._nearest(rows[at], to_pivots[at], entries_to_pivots)
        return codes, errors

    def _nearest(self, rows: np.ndarray, to_pivots: np.ndarray, entries_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.zeros((len(rows), len(self.entries)))
        for pivot in range(len(self.pivots)):
            apart = np.subtract.outer(to_pivots[:, pivot], entries_to_pivots[:, pivot])
            np.maximum(bounds, np.abs(apart, out=apart), out=bounds)
        likely = self.entries[bounds.argmin(1)]
        reach = np.sqrt(((rows - likely) ** 2).sum(1).astype(np.float64))
        # Roots are rounded, so entries just out of reach are compared too.
        reach += 1e-12 * (reach + to_pivots.max(initial=0) + entries_to_pivots.max(initial=0))
        needed = np.flatnonzero((bounds <= reach[:, None]).any(0))
        squares = squared_distances(rows, self.entries[needed])
        nearest = squares.argmin(1)
        return needed[nearest], squares[np.arange(len(rows)), nearest].astype(np.int64)


def _assign(books: list[Codebook], batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, codes, errors) of every part of a prepared batch."""
    count = batch.num_rows
    steps = batch.column("steps").flatten().to_numpy().reshape(count, len(books), -1)
    to_pivots = batch.column("to_pivots").flatten().to_numpy().reshape(count, len(books), -1)
    for part, book in enumerate(books):
        rows = np.ascontiguousarray(steps[:, part])
        yield rows, *book.nearest(rows, to_pivots[:, part])


def _lists(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _prepared(vectors: DataFrame, books: list[Codebook], width: int, largest: int) -> DataFrame:
    """Vectors in whole steps with their parts' distances to the pivots, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = on_grid(batch.column("embedding"), width, largest)
            parts = np.split(steps, len(books), axis=1)
            to_pivots = np.hstack([distances(part, book.pivots) for part, book in zip(parts, books)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), _lists(steps), _lists(to_pivots)],
                ["vec_id", "label", "steps", "to_pivots"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return cut_lineage(vectors.mapInArrow(run, f"vec_id bigint, label {label}, steps array<bigint>, to_pivots array<double>"))


def _averaged(prepared: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros_like(book.entries) for book in books]
        members = [np.zeros(len(book.entries), np.int64) for book in books]
        for batch in batches:
            for part, (rows, codes, _) in enumerate(_assign(books, batch)):
                np.add.at(totals[part], codes, rows)
                members[part] += np.bincount(codes, minlength=len(members[part]))
        total, member = np.stack(totals), np.stack(members)
        part, entry, place = (i.ravel() for i in np.indices(total.shape))
        columns = [part, entry, place, total.ravel(), np.repeat(member.ravel(), total.shape[2])]
        used = columns[4] > 0
        yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], ["part", "entry", "place", "total", "members"])

    sums = prepared.select("steps", "to_pivots").mapInArrow(
        run, "part bigint, entry bigint, place bigint, total bigint, members bigint"
    )
    entries = [book.entries.copy() for book in books]
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("members")).collect():
        entries[row[0]][row[1], row[2]] = row[3] // row[4]
    return [Codebook(e, book.pivots) for e, book in zip(entries, books)]


def compress(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, code, error, label_error, codebooks_sha256) for every complete vector.

    Vectors are taken in whole grid steps and cut into equal consecutive parts.
    A part's codebook starts with those of the vectors with the smallest ids
    (repeated ids by content, null ids last) and is refitted a fixed number of
    times. ``code`` names the nearest entry of every part, two hexadecimal
    digits each; ``error`` is the squared distance to them, ``label_error`` its
    sum over the vectors with that label (nulls are one label), and
    ``codebooks_sha256`` tells whether two runs used the same codebooks.

    Vectors that are null, empty or not finite throughout are dropped; repeated
    rows each count, an empty table gives no rows, other columns are not read.
    Vectors of different lengths, of a length that the parts do not divide, or
    with entries too large for exact sums are an error.
    """
    vectors = complete_vectors(embeddings).select(F.col("vec_id").cast("bigint"), "label", "embedding")
    width = width_of(vectors)
    if width % PARTS:
        raise ValueError(f"vectors of {width} entries cannot be cut into {PARTS} equal parts")
    largest = math.isqrt(2**62 // max(width, 1)) // 2
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    if not first:
        return embeddings.sparkSession.createDataFrame(
            [], "vec_id bigint, label int, code string, error bigint, label_error bigint, codebooks_sha256 string"
        )
    starts = on_grid(pa.array([row["embedding"] for row in first], pa.list_(pa.float64())), width, largest)
    books = [Codebook(entries, spread_out(entries, PIVOTS)) for entries in np.split(starts, PARTS, axis=1)]
    prepared = _prepared(vectors, books, width, largest)
    for _ in range(ROUNDS):
        books = _averaged(prepared, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, errors = zip(*_assign(books, batch))
            written = [bytes(code).hex() for code in np.stack(codes, axis=1).astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(written, pa.string()), pa.array(sum(errors))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    coded = cut_lineage(prepared.mapInArrow(run, f"vec_id bigint, label {label}, code string, error bigint"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    components = ",".join(str(step) for book in books for step in book.entries.ravel().tolist())
    digest = hashlib.sha256(components.encode()).hexdigest()
    return (
        coded.join(totals, coded["label"].eqNullSafe(totals["_label"]))
        .drop("_label")
        .withColumn("codebooks_sha256", F.lit(digest))
    )
