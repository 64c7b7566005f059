"""Find benchmark items inside documents: MinHash containment, then exact shingles.

An item is a short text and a document may be very long, so likeness of the two
sets says little; what counts is the share of the item's five-word shingles
that the document contains. Items are partitioned by their number of shingles.
An item's sketch is its least hash values, and its partition sets how many:
one more than an item of that size can lack and still be contained. So every
contained item has a sketch value in the document, however long that is, and
only such pairs are checked shingle by shingle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items are searched in blocks of up to so many characters, which bounds what tasks hold.
BLOCK_CHARS = 16_000_000
FILTER_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: list[str], length: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash for every run of ``length`` words, by its first word's place."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * MULTIPLIER + one[i : i + n]
    return total ^ (total >> np.uint64(32))


def sketch_size(shingles: int, containment: float) -> int:
    """Least hashes kept for items of this size's partition, whose bound is a power of two."""
    largest = 1 << (shingles - 1).bit_length()
    return min(shingles, int(largest * (1 - containment) + 1e-9) + 1)


class Items:
    """A block of items ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], containment: float) -> None:
        self.containment = containment
        self.shingles: dict[int, set[tuple[str, ...]]] = {}
        self.hashes: dict[int, np.ndarray] = {}
        self.by_value: dict[int, list[int]] = defaultdict(list)
        for place, (_, text) in enumerate(items):
            words = WORD.findall(text.lower())
            values = np.unique(shingle_hashes(words))
            if not len(values):
                continue
            self.shingles[place] = {tuple(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
            self.hashes[place] = values
            for value in values[: sketch_size(len(values), containment)].tolist():
                self.by_value[value].append(place)
        self.ids = [item_id for item_id, _ in items]
        self.sketch = np.array(sorted(self.by_value), np.uint64)
        # Most shingles of a document are told apart by these bits alone.
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slot(self.sketch)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)

    def search(self, text: str) -> list[tuple[int, float, int]]:
        """(item_id, containment, first word) of every item that the text contains."""
        words = WORD.findall(text.lower())
        values = shingle_hashes(words)
        maybe = values[self.seen[self._slot(values)]]
        found = np.intersect1d(maybe, self.sketch)
        hits = []
        for place in sorted({place for value in found.tolist() for place in self.by_value[value]}):
            at = np.flatnonzero(np.isin(values, self.hashes[place]))
            wanted = self.shingles[place]
            there = {s: i for i in at[::-1].tolist() if (s := tuple(words[i : i + SHINGLE_WORDS])) in wanted}
            share = len(there) / len(wanted)
            if share >= self.containment:
                hits.append((self.ids[place], share, min(there.values())))
        return hits


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment, first_word) for every item found in a document.

    Words are runs of letters, digits and underscores in lower case, so marks
    and line ends between them do not matter. ``containment`` is the share of
    the item's distinct shingles that the whole document has; first_word is the
    first place of any of them. Items with fewer than five words have no
    shingle and are never found; null texts neither. Repeated rows on either
    side each count. Other columns are not read; empty tables give no rows.

    The items are the stated query set: they are read in blocks of bounded size
    and each block is searched for in one pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    schema = "doc_id bigint, item_id bigint, containment double, first_word bigint"

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ready = Items(shared.value, containment)
            for batch in batches:
                pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                hits = [(doc_id, *hit) for doc_id, text in pairs for hit in ready.search(text)]
                columns = list(zip(*hits)) or [[]] * 4
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.replace(",", "").split()[::2])

        return rows.mapInArrow(run, schema)

    found, block, size = None, [], 0
    for item in items.select(F.col("item_id").cast("bigint"), "text").where("text is not null").toLocalIterator():
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
        if size >= BLOCK_CHARS:
            found, block, size = search(block) if found is None else found.union(search(block)), [], 0
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    return found
