"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two 64-bit fingerprints at most ``d`` bits apart, cut into ``d // 2 + 1``
segments, differ in at most one bit in at least one of the segments. So each
fingerprint is indexed under every segment with one bit left out, fingerprints
that meet under such a key are compared in full, and pairs close enough are
links. Documents linked through any chain form one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecost.llm.components import connected_components
from sitecost.llm.shared import cut_lineage, text_hash

BITS = 64
# Fingerprints compared with each other at once; a fuller key is cut into cells.
CELL = 16384
# Runs up to this length are compared by shifting whole batches.
SHORT_RUN = 32


def text_fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The unsigned SimHash of a UTF-8 text; 0 when it has no word.

    Words are runs of anything but ASCII white space, A-Z in lower case. A bit
    is set when more than half of the shingles' XXH64 values (seed 42) have it.
    Repeated shingles count each time; a text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, text_hash, fingerprint as bigint) for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (text_fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist())
            values = pa.array(np.fromiter(prints, np.uint64, len(batch)).view(np.int64))
            columns = [batch.column("doc_id"), batch.column("text_hash"), values]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint"), text_hash(docs).alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _segments(distance: int) -> list[range]:
    """Bit positions of the segments, of which one differs by at most a bit."""
    count = distance // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def _variants(fingerprint: Column, distance: int) -> list[Column]:
    """One key for every bit: the bit's number and the rest of its segment."""
    keys = []
    for segment in _segments(distance):
        mask = sum(1 << bit for bit in segment)
        for bit in segment:
            kept = mask & ~(1 << bit)
            signed = kept - (1 << BITS) if kept >> (BITS - 1) else kept
            rest = F.shiftrightunsigned(fingerprint.bitwiseAND(F.lit(signed).cast("bigint")), segment.start)
            keys.append(F.xxhash64(F.lit(bit), rest) if len(segment) > 57 else rest.bitwiseOR(F.lit(bit << 57)))
    return keys


def _close_in_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that stand under the same key; keys are sorted.

    Short runs are compared pair by pair. In a long run every fingerprint is
    compared only with those not reached yet, so a dense group costs little.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    lengths = np.diff(np.append(starts, len(keys)))
    left, right = [], []
    at = np.flatnonzero(np.repeat(lengths <= SHORT_RUN, lengths))
    for shift in range(1, SHORT_RUN):
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
        left.append(prints[close])
        right.append(prints[close + shift])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        waiting, reached = prints[start : start + length], []
        while len(waiting):
            one = reached.pop() if reached else waiting[0]
            close = np.bitwise_count(waiting ^ one) <= distance
            found, waiting = waiting[close], waiting[~close]
            left.append(np.full(len(found), one, np.uint64))
            right.append(found)
            reached.extend(found)
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def _forest(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """The links that join two groups not joined before, in the given order."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = top(a), top(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct fingerprints. Not every close pair is returned, but
    any close pair is connected through returned ones, each of them verified.
    """
    # Few small rows become many, so they are dealt out first.
    dealt = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    variants = dealt.select("fingerprint", F.explode(F.array(*_variants(F.col("fingerprint"), distance))).alias("key"))
    full = variants.groupBy("key").count().where(F.col("count") > CELL)
    full = full.select("key", F.ceil(F.col("count") / CELL).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    cells = (
        variants.join(full, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "fingerprint")
    )

    def compare(cell: np.ndarray, fingerprint: np.ndarray) -> pa.RecordBatch:
        found = _close_in_runs(cell, fingerprint.view(np.uint64), distance)
        kept = np.array(_forest(*found), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(kept[:, 0]), pa.array(kept[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their cell; the last cell of a batch waits for the next batch.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in filter(len, batches):
            cell, fingerprint = (column.to_numpy() for column in batch.columns)
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut or held and held[-1][0][-1] != cell[-1]:
                held.append((cell[:cut], fingerprint[:cut]))
                yield compare(*map(np.concatenate, zip(*held)))
                held = []
            held.append((cell[cut:], fingerprint[cut:]))
        if held:
            yield compare(*map(np.concatenate, zip(*held)))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and (fingerprint, first_doc, component) of the different ones."""
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(links(distinct.select("fingerprint"), distance))
    member = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return prints, member.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by up to ``distance`` differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id reachable over links, itself
    included. Null, empty and blank texts share fingerprint zero and link like
    any other. Repeated rows stay, each with the same group. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    prints, member = _grouped(docs, shingle_words, distance)
    smallest = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with a single row of every group of near-duplicates, the one with the smallest doc_id.

    A row without a doc_id stays only where its whole group has none. Of
    repeated rows one stays; different texts under one doc_id are judged each
    on its own. All columns pass through; an empty table gives an empty result.
    """
    prints, member = _grouped(docs, shingle_words, distance)
    rows = prints.join(member.select("fingerprint", "component"), "fingerprint")
    rows = rows.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "copies")
    first = cut_lineage(rows.groupBy("component").agg(F.min(order).alias("first")).select("first.*"))

    def chosen(wanted: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (text_hash(docs) == wanted["text_hash"])
        return docs.join(wanted, same, "left_semi")

    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return chosen(first)
    return chosen(first.where("copies = 1")).union(chosen(repeated).dropDuplicates(["doc_id", "text"]))
