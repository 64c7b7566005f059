"""Remove passages that other documents already have, by chunks of lines.

Every two neighbouring lines with something in them are a chunk, so chunks
overlap and each depends on its own lines alone. A repeated passage of several
lines is therefore found whole, whatever stands around it in each document. A
line of fifty words or more is a passage by itself and also a chunk.

Short lines such as closing brackets or the answers of a form repeat everywhere
without being a passage. Repeated chunks that touch are therefore joined, and
only go if they have ``PASSAGE_WORDS`` words together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecost.llm.shared import cut_lineage, text_hash

LONG_LINE_WORDS = 50
PASSAGE_WORDS = 30


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _long(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= LONG_LINE_WORDS - 1


def chunks(text: Column) -> Column:
    """Chunks of a text, as array<struct<at, end, key>>.

    ``at`` and ``end`` are the places of the first and last line, from 0. Blank
    lines between the two belong to the chunk. ``key`` is the SHA-256 digest of
    its bytes.
    """

    def key(part: Column) -> Column:
        return F.unhex(F.sha2(part, 256)).alias("key")

    def cut(lines: Column) -> Column:
        filled = F.filter(F.transform(lines, lambda line, i: F.when(F.btrim(line, F.lit(" \t\r\n")) != "", i)), lambda i: i.isNotNull())
        long = F.filter(filled, lambda i: _long(lines[i]))
        singles = F.transform(long, lambda i: F.struct(i.alias("at"), i.alias("end"), key(lines[i])))

        def pairs(places: Column) -> Column:
            spans = F.arrays_zip(places.alias("at"), F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))).alias("end"))
            body = lambda s: F.array_join(F.slice(lines, s["at"] + 1, s["end"] - s["at"] + 1), "\n")
            whole = F.filter(spans, lambda s: s["end"].isNotNull())
            return F.transform(whole, lambda s: F.struct(s["at"].alias("at"), s["end"].alias("end"), key(body(s))))

        return F.concat(_bound(filled, pairs), singles)

    return _bound(_lines(text), cut)


def _passages(lines: Column, spans: Column) -> Column:
    """Line spans joined where they share a line, as array<struct<at, end>>, without those of too few words."""

    def joined(ordered: Column) -> Column:
        # Ends never fall along the order, as spans are neighbouring lines or single ones.
        starts = F.filter(ordered, lambda s, i: (i == 0) | (s["at"] > F.get(ordered, i - 1)["end"]))
        ends = F.filter(ordered, lambda s, i: F.coalesce(F.get(ordered, i + 1)["at"] > s["end"], F.lit(True)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a["at"].alias("at"), b["end"].alias("end")))

    def words(s: Column) -> Column:
        return F.regexp_count(F.array_join(F.slice(lines, s["at"] + 1, s["end"] - s["at"] + 1), "\n"), F.lit(r"\S+"))

    return F.filter(_bound(F.array_sort(spans), joined), lambda s: words(s) >= PASSAGE_WORDS)


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage kept only where it comes first.

    First means the smallest doc_id, and the first place within it. All other
    places lose the passage if it has ``PASSAGE_WORDS`` words; the rest of the
    text stays byte for byte. The first place of a line is never lost, as no
    earlier chunk can hold it. Adds ``removed_chunks``, the number of passages
    removed, where overlapping chunks count as one. Null texts
    and rows without a doc_id stay as they are. Repeated rows count as one
    document; different texts under one doc_id count as different documents, in
    the order of their hashes. An empty table gives an empty result; other
    columns pass through, clashing names included, but for removed_chunks,
    which is replaced.
    """
    docs = docs.drop("removed_chunks")
    document = F.struct(docs["doc_id"], text_hash(docs).alias("text_hash")).alias("document")
    cut = docs.select(document, F.explode(chunks(docs["text"])).alias("chunk")).where(docs["doc_id"].isNotNull() & docs["text"].isNotNull())
    # Cutting texts is the costly part, so the places are kept rather than found twice.
    rows = cut_lineage(cut.select("document", "chunk.*"))

    first = F.min(F.struct("document", "at", "end")).alias("first")
    repeated = rows.groupBy("key").agg(first, F.count("*").alias("n")).where("n > 1").select("key", "first")
    # A place that overlaps the first one would cut into it.
    gone = rows.join(repeated, "key").where("document <> first.document or at > first.end")
    lists = gone.groupBy("document.doc_id", "document.text_hash").agg(F.collect_set(F.struct("at", "end")).alias("_gone"))

    same = (docs["doc_id"] == lists["doc_id"]) & (text_hash(docs) == lists["text_hash"])
    joined, places = docs.join(lists, same, "left"), lists["_gone"]

    def rest(lines: Column) -> Column:
        def cut(passages: Column) -> Column:
            lost = F.flatten(F.transform(passages, lambda span: F.sequence(span["at"], span["end"])))
            kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)
            text = F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
            return F.struct(text.alias("text"), F.size(passages).alias("removed"))

        return _bound(_passages(lines, places), cut)

    found = joined.withColumn("_rest", F.when(places.isNotNull(), _bound(_lines(docs["text"]), rest)))
    changed = found["_rest"]["removed"] > 0
    text = F.when(changed, found["_rest"]["text"]).otherwise(docs["text"])
    return found.select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(found["_rest"]["removed"], F.lit(0)).alias("removed_chunks"),
    )
