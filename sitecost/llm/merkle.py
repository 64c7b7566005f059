"""Document fingerprints as Merkle trees over sections, paragraphs and pieces.

A text is cut into sections at blank lines, a section into paragraphs at line
ends, and a paragraph into pieces of up to eight words. The root is a SHA-256
over the sections' digests, each over its paragraphs' digests, so equal roots
mean equal texts. The pieces' short digests follow the root in the fingerprint,
so that two fingerprints alone tell how alike texts are and where they differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecost.llm.shared import cut_lineage

PIECE = r"\s*+(?:\S++\s*+){1,8}|\s++"
ROOT_DIGITS = 64
# Documents whose neighbours are found in one window: 2**8 consecutive ids.
ID_BITS = 8
LEVEL_BITS = 20
BROADCAST_ROWS = 1_000_000


def fingerprint(text: Column) -> Column:
    """``root:pieces``; pieces are parted by ``,``, paragraphs by ``;``, sections by ``|``.

    A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def paragraphs(section: Column) -> Column:
        return F.split(section, "\n", -1)

    def digest(parts: Column) -> Column:
        return F.sha2(F.array_join(parts, ""), 256)

    def pieces(paragraph: Column) -> Column:
        short = lambda piece: F.lpad(F.lower(F.hex(F.xxhash64(piece).bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
        return F.array_join(F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), short), ",")

    sections = F.split(text, "\n\n", -1)
    root = digest(F.transform(sections, lambda s: digest(F.transform(paragraphs(s), lambda p: F.sha2(p, 256)))))
    branches = F.transform(sections, lambda s: F.array_join(F.transform(paragraphs(s), pieces), ";"))
    return F.concat(root, F.lit(":"), F.array_join(branches, "|"))


def _branches(mark: Column, separators: str) -> Column:
    return F.split(F.substr(mark, F.lit(ROOT_DIGITS + 2)), f"[{separators}]", -1)


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    left, right = (F.array_distinct(_branches(mark, ",;|")) for mark in (a, b))
    shared = 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    # Pieces may recur in another order, so only equal roots give a full 1.
    different = F.least(shared, F.lit(0.999999))
    return F.when(F.left(a, F.lit(ROOT_DIGITS)) == F.left(b, F.lit(ROOT_DIGITS)), F.lit(1.0)).otherwise(different)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions from 0 of the paragraphs of ``a`` whose branch ``b`` lacks.

    Lacking branches are dealt into about as many groups as each then holds, so
    that a text of very many lines takes little longer per line. An edited
    paragraph of a single piece goes unnoticed in the rare case that the 32 bits
    kept of it equal those of another such paragraph in ``b``.
    """
    old, new = (_branches(mark, ";|") for mark in (a, b))
    once = lambda value, use: F.transform(F.array(value), use)[0]

    def positions(both: Column) -> Column:
        old, lacking = both["old"], both["lacking"]
        n = F.ceil(F.sqrt(F.size(lacking) + 1)).cast("int")
        group = lambda branch: F.pmod(F.xxhash64(branch), n).cast("int")
        groups = F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.filter(lacking, lambda branch: group(branch) == k))
        found = lambda dealt: F.transform(old, lambda branch, i: F.when(F.array_contains(dealt[group(branch)], branch), i))
        return F.array_compact(once(groups, found))

    split = once(F.struct(old.alias("old"), new.alias("new")), lambda s: F.struct(s["old"].alias("old"), F.array_except(s["old"], s["new"]).alias("lacking")))
    return once(split, positions)


def _next_lower(buckets: DataFrame) -> DataFrame:
    """(bucket, next_id): the highest id below each bucket; below the lowest, the highest of all.

    ``buckets`` has bucket and its highest id. Each level looks within groups
    of 2**20 neighbouring keys and passes a group's lowest on to the next, so no
    task sorts more, however the ids are spread.
    """
    level = buckets.select("bucket", F.col("bucket").alias("key"), "high")
    found = []
    for step in range(4):
        group = F.shiftright("key", LEVEL_BITS) if step < 3 else F.lit(0).cast("bigint")
        level = level.withColumn("group", group)
        seen = level.withColumn("below", F.lag("high").over(Window.partitionBy("group").orderBy("key")))
        found.append(seen.select("bucket", "below"))
        level = level.groupBy("group").agg(F.min("bucket").alias("bucket"), F.max("high").alias("high"))
        level = level.withColumnRenamed("group", "key")
    found.append(level.select("bucket", F.col("high").alias("below")))
    every = found[0].withColumn("step", F.lit(0))
    for step, part in enumerate(found[1:], 1):
        every = every.union(part.withColumn("step", F.lit(step)))
    known = every.where("below is not null")
    return known.groupBy("bucket").agg(F.min_by("below", "step").alias("next_id"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, mark, next_text, next_mark): texts and fingerprints of each document and the next.

    Next is the next lower doc_id; the lowest is followed by the highest.
    Repeated ids follow each other by text. A row without an id has no next.
    """
    docs = docs.select("doc_id", "text")
    bucket = F.shiftright("doc_id", ID_BITS)
    ends = docs.where("doc_id is not null").groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("high"))
    before = cut_lineage(_next_lower(cut_lineage(ends)))
    if before.count() <= BROADCAST_ROWS:
        before = F.broadcast(before)
    # The document before a bucket joins it as a guest, so one shuffle serves all.
    guests = docs.join(before, F.col("doc_id") == F.col("next_id")).select("bucket", F.lit(0), "doc_id", "text")
    rows = docs.select(bucket.alias("bucket"), F.lit(1).alias("own"), "doc_id", "text").union(guests)
    # Fingerprints are made after the shuffle, so they do not travel.
    marked = rows.repartition("bucket").withColumn("mark", fingerprint(F.col("text")))
    order = Window.partitionBy("bucket").orderBy("own", "doc_id", "text")
    beside = marked.withColumn("next_text", F.lag("text").over(order)).withColumn("next_mark", F.lag("mark").over(order))
    known = F.col("doc_id").isNotNull()
    return beside.where("own = 1").select(
        "doc_id", "text", "mark", *(F.when(known, F.col(c)).alias(c) for c in ("next_text", "next_mark"))
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and again after its second half is overwritten.

    The last half of the code points (rounded down) is replaced by as many from
    the start of the next document in descending doc_id order, or all it has.
    Returns doc_id, n_chars, edited_sha256, both fingerprints, how alike the
    document is to its edited text and to the next document, and the positions
    of the paragraphs that the edit touched. Null texts count as empty; other
    columns are not read; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts)
    n_chars = F.length("text").cast("bigint")
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.substr("text", F.lit(1), F.length("text") - half)
    edited = F.concat(start, F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.select("doc_id", n_chars.alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
    rows = rows.select("*", fingerprint(F.col("edited")).alias("edited_mark"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("mark").alias("fingerprint"),
        F.col("edited_mark").alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        F.coalesce(likeness(F.col("mark"), F.col("next_mark")), F.lit(0.0)).alias("near_next"),
        changed_paragraphs(F.col("mark"), F.col("edited_mark")).alias("changed_paragraphs"),
    )
