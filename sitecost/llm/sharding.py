"""Even shards that keep linked documents together: balanced label propagation.

Documents with the same link are neighbours. Each round a document asks for
the shard that most of its neighbours are in; every shard takes documents up to
its quota, and the rest fill what others left free, neighbours next to each
other. Documents without neighbours are placed last and make the counts even.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecost.llm.numbering import numbered
from sitecost.llm.shared import cut_lineage

# Pieces of a shard's numbering: by link, and each link's documents again.
LINK_PARTS = 64
ROWS_A_PART = 1_000_000


def _part(rows: int) -> Column:
    """Pieces in which neighbours follow each other, however many they are."""
    spread = max(16, -(-rows // ROWS_A_PART))
    return F.pmod(F.xxhash64("link"), F.lit(LINK_PARTS)) * spread + F.pmod(F.xxhash64("doc_id"), F.lit(spread))


def _fill(df: DataFrame, free: list[int], rows: int) -> DataFrame:
    """Place ``df`` into the shards' free rows, one shard after the other."""
    full_at = F.array(*[F.lit(n).cast("bigint") for n in accumulate(free)])
    placed = numbered(df, F.lit(0), _part(rows), ["link", "doc_id"], "_place")
    shard = F.size(F.filter(full_at, lambda end: end <= F.col("_place"))).cast("int")
    return placed.withColumn("shard", shard).drop("_place")


def _counts(df: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}
    return [found.get(i, 0) for i in range(shards)]


def balanced_shards(docs: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """(doc_id, link, other columns, shard) with row counts at most one apart.

    ``docs`` has doc_id and link; documents with an equal, non-null link are
    neighbours, and a null link means none. Columns named ``shard`` or starting with an
    underscore are replaced. Repeated rows are placed one by one, as neighbours
    if their link says so. A group larger than a shard fills whole shards. An
    empty table gives an empty result. Rounds end when no more documents sit
    with most of their neighbours than before, or after ``rounds``.
    """
    docs = docs.drop("shard")
    total = docs.count()
    quota = [total // shards + (i < total % shards) for i in range(shards)]
    sizes = docs.where("link is not null").groupBy("link").count().where("count > 1").select("link")
    linked = docs.join(sizes, "link", "left_semi")
    alone = docs.join(sizes, "link", "left_anti")

    state = cut_lineage(linked.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")))
    settled = -1
    for _ in range(rounds):
        votes = state.groupBy("link", "shard").count()
        # Ties go to a shard that depends on the link, so they spread evenly.
        weight = F.col("count") * 2**20 + F.pmod(F.xxhash64("link", "shard"), F.lit(2**20))
        wanted = votes.groupBy("link").agg(F.max_by("shard", weight).alias("wanted"))
        asking = cut_lineage(
            numbered(state.join(wanted, "link"), F.col("wanted"), _part(total), ["link", "doc_id"], "_rank")
        )
        limit = F.element_at(F.array(*map(F.lit, quota)), F.col("wanted") + 1)
        taken = asking.where(F.col("_rank") < limit).withColumn("shard", F.col("wanted"))
        free = [q - n for q, n in zip(quota, _counts(taken, shards))]
        rest = _fill(asking.where(F.col("_rank") >= limit), free, total)
        state = cut_lineage(taken.unionByName(rest).drop("wanted", "_rank"))
        now = asking.where(F.col("_rank") < limit).count()
        if now == settled:
            break
        settled = now
    free = [q - n for q, n in zip(quota, _counts(state, shards))]
    return state.unionByName(_fill(alone, free, total))


def text_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard whole documents, equal texts being neighbours.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has
    none), text_crc32, law (``rows``: counts at most one apart), shard, slot
    (position in the shard, gapless from 0) and grown_shard (null: this law
    moves rows when a shard is added).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col("doc_id").cast("bigint"),
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        )
    )
    placed = cut_lineage(balanced_shards(rows, shards))
    pieces = F.pmod(F.xxhash64("doc_id"), F.lit(max(16, -(-rows.count() // ROWS_A_PART))))
    return numbered(placed, F.col("shard"), pieces, ["doc_id", "text_crc32"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
