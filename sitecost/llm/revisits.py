"""Resolve "not modified" crawl records to the full responses they stand for.

A revisit record has headers but no body. It stands for the latest earlier full
response of the same canonical URL, if the two records' validators agree. The
result joins that response's body with its headers, as the revisit updates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A URL's records are looked through a day at a time.
BLOCK_SECONDS = 86_400
# Scheme, host with port, path and query.
URL_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?([^/?]*)([^?]*)(?:\?(.*))?$"
# Headers that describe the stored body or one connection; a revisit never changes them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host; no fragment, default port or closing slash; sorted query."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    part = lambda i: F.regexp_extract(bare, URL_PARTS, i)
    site = F.concat(F.lower(part(1)), F.lit("://"), F.lower(part(2)))
    site = F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$|^(.*):$", "$1$2$3")
    query = F.array_join(F.array_sort(F.split(part(4), "&")), "&")
    return F.concat(
        site, F.regexp_replace(part(3), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")
    )


def lower_headers(headers: Column) -> Column:
    """The map with lower-case names; of names that differ in case only, the map's last counts. Null is an empty map."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    last = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def validators_agree(old: Column, new: Column) -> Column:
    """Whether a revisit's headers ``new`` confirm the response with headers ``old``.

    The first validator that the revisit carries decides: entity tag (weak or
    strong alike), modification date, payload digest. A revisit without any
    confirms only a response that has none either.
    """
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    date = lambda h: h["last-modified"]
    digest = lambda h: h["warc-payload-digest"]
    agree = F.lit(None).cast("boolean")
    for value in (digest, date, tag):
        agree = F.when(value(new).isNotNull(), F.coalesce(value(old) == value(new), F.lit(False))).otherwise(agree)
    return F.coalesce(agree, tag(old).isNull() & date(old).isNull() & digest(old).isNull())


def _latest_full(records: DataFrame) -> DataFrame:
    """(record_id, refers_to) of every revisit; null when no full response is earlier.

    Earlier records of the same day are found in one window, and the last full
    response of the days before comes from one row a day, so a URL crawled very
    often is spread over many tasks.
    """
    rows = records.select("record_id", "canonical", "fetched_at", "revisit").withColumn(
        "day", F.floor(F.unix_seconds("fetched_at") / BLOCK_SECONDS)
    )
    full = F.when(~F.col("revisit"), F.col("record_id"))
    earlier = lambda by, order: Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_day = earlier(["canonical", "day"], ["fetched_at", "revisit", "record_id"])
    marked = rows.withColumn("same_day", F.last(full, ignorenulls=True).over(same_day))
    days = rows.where("not revisit").groupBy("canonical", "day").agg(
        F.max_by("record_id", F.struct("fetched_at", "record_id")).alias("last_full")
    )
    asked = marked.where("revisit and same_day is null").select("canonical", "day").distinct()
    line = days.join(asked, ["canonical", "day"], "full")
    before = line.select(
        "canonical", "day", F.last("last_full", ignorenulls=True).over(earlier(["canonical"], ["day"])).alias("day_before")
    )
    return (
        marked.where("revisit")
        .join(before, ["canonical", "day"], "left")
        .select("record_id", F.coalesce("same_day", "day_before").alias("refers_to"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record, with the response it stands for.

    ``records`` has record_id (unique), url, fetched_at, status, headers
    (map<string,string>) and body; status 304 marks a revisit. Returns
    record_id, url, fetched_at, refers_to, outcome, headers and body. Outcomes:
    ``resolved``; ``changed`` (the validators disagree, so the body is another
    one); ``missing`` (no earlier full response, or no URL or time to find it
    by). Only resolved rows have a body; the others keep their own headers. Of
    records at the same time, full responses come first, then the lower
    record_id. Only status 200 counts as a full response. Other columns are not
    read; an empty table gives an empty result.
    """
    rows = records.select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical"),
        "fetched_at",
        (F.col("status") == 304).alias("revisit"),
        lower_headers(F.col("headers")).alias("headers"),
        "body",
    ).where(F.col("status").isin(200, 304))
    usable = rows.where("canonical is not null and fetched_at is not null")
    links = _latest_full(usable)
    stored = rows.where("not revisit").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("old"), F.col("body").alias("stored_body")
    )
    asked = rows.where("revisit").drop("body", "canonical", "revisit").join(links, "record_id", "left")
    joined = asked.join(stored, "refers_to", "left")
    agree = validators_agree(F.col("old"), F.col("headers"))
    outcome = F.when(F.col("refers_to").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda name, _: ~name.isin(KEPT_HEADERS))
    unchanged = F.map_filter("old", lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "fetched_at",
        "refers_to",
        "outcome",
        F.when(resolved, F.map_concat(unchanged, updates)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"),
    )
