"""Main text of web pages by wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over a site's tags and texts: tags
in order, optional and repeated groups, and text slots. It starts as one page's
token stream. Every further page of the host is aligned with it; a part that
one side lacks becomes optional, a part that comes again becomes a repeated
group, and texts that differ become a slot. The wrapper then tells which slots
hold the article and which hold menus, notices or what every page repeats, and
each page's texts are read from the slots they fall into.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.llm.shared import cut_lineage

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?[a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>""",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Tags that do not end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output "
    "progress q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base col embed hr link meta param source track".split())
# A start tag ends an open element of these kinds, up to the container named last.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Elements that never hold article text, by tag and by a word of their class, id or role.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "button"}
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Article elements carry their topics as classes, so only these words count there.
ASIDE_ARTICLES = {"ad", "advert", "comment", "comments", "related", "reply", "sponsored", "teaser"}
# Elements that hold page headers unless they stand inside the article.
HEADER_WORDS = {"header", "banner"}
MAIN_WORDS = {"main", "articlebody"}
# Deeper elements count as part of the one around them.
MAX_DEPTH = 60
QUOTES = "\"'"
# A child with this share of the text is looked into for the article.
DENSE = 0.6
# These are parts of an article, never all of it.
TEXT_TAGS = set("p ul ol li dl table blockquote pre h1 h2 h3 h4 h5 h6".split())
# A text equal on this many pages, while others differ, belongs to the template.
TEMPLATE_PAGES = 5
SALTS = 32
BROADCAST_CHARS = 16_000_000


def _signature(tag: str, attributes: str) -> str:
    """Tag and marks of an element; numbers that name single pages count as equal."""
    marks = []
    for name, value in ATTRIBUTE.findall(attributes):
        page_number = r"\d+" if name.lower() == "id" else r"\d{3,}"
        marks.append(f"{name}={re.sub(page_number, '0', value.strip(QUOTES))}".lower())
    return " ".join([tag, *marks]).replace("/", "|")[:200]


def blocks(page: str | None) -> Iterator[tuple[str, str, int]]:
    """(path, text, characters in links) of each block of text in page order.

    The path names the elements around the text from the outside in. Character
    references are decoded and white space becomes single spaces.
    """
    page = page or ""
    stack: list[tuple[str, str]] = []
    too_deep = at = links = 0
    in_link = False
    parts: list[str] = []

    def flush() -> Iterator[tuple[str, str, int]]:
        nonlocal links
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                yield "/".join(s for _, s in stack), text, min(links, len(text))
            parts.clear()
        links = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            links += (token.start() - at) * in_link
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        tag = name.lstrip("/")
        if tag in INLINE:
            if tag == "a":
                in_link = name == "a"
            elif tag == "br":
                parts.append(" ")
            continue
        yield from flush()
        if name[0] == "/":
            if too_deep:
                too_deep -= 1
            elif any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        ends, within = CLOSES.get(tag, ((), ()))
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in within:
                break
            if stack[i][0] in ends:
                del stack[i:]
                break
        if len(stack) < MAX_DEPTH:
            stack.append((tag, _signature(tag, token[3])))
        elif tag != "p":
            too_deep += 1
    parts.append(page[at:])
    yield from flush()


def _node() -> dict:
    """Pages that have the part, whether it repeats, its text's size and digest, and the parts within."""
    return {"pages": 0, "again": False, "chars": 0, "links": 0, "text": None, "parts": {}}


def page_wrapper(page: str | None) -> dict:
    """A page's own expression: recurring siblings are one repeated group already."""
    root = _node() | {"pages": 1}
    for path, text, links in blocks(page):
        node, steps = root, path.split("/")
        for step in steps:
            node = node["parts"].setdefault(step, _node())
            node["pages"] = 1
        node["again"] |= node["text"] is not None
        node["chars"] += len(text)
        node["links"] += links
        node["text"] = xxhash.xxh64_intdigest(text, seed=(node["text"] or 0) & (2**64 - 1))
    return root


def align(wrapper: dict, other: dict) -> dict:
    """``wrapper`` widened to match all that ``other`` matches.

    A part on fewer pages than the one around it is optional. A slot's text is
    a digest while all pages agree, and -1 once they differ.
    """
    if wrapper["text"] is None or other["text"] is None:
        wrapper["text"] = other["text"] if wrapper["text"] is None else wrapper["text"]
    elif wrapper["text"] != other["text"]:
        wrapper["text"] = -1
    for key in ("pages", "chars", "links"):
        wrapper[key] += other[key]
    wrapper["again"] |= other["again"]
    for name, part in other["parts"].items():
        if name in wrapper["parts"]:
            align(wrapper["parts"][name], part)
        else:
            wrapper["parts"][name] = part
    return wrapper


def expression(wrapper: dict) -> str:
    """The wrapper as text: ``#`` is a text slot, ``?`` optional, ``+`` repeated, ``*`` both."""
    out = "" if wrapper["text"] is None else "#" if wrapper["text"] == -1 else "text"
    for name, part in wrapper["parts"].items():
        optional, again = part["pages"] < wrapper["pages"], part["again"]
        mark = {(True, True): "*", (True, False): "?", (False, True): "+", (False, False): ""}[optional, again]
        inner = f"<{name}>{expression(part)}</{name.split(' ')[0]}>"
        out += f"({inner}){mark}" if mark else inner
    return out


def _words(signature: str) -> set[str]:
    return set(re.split(r"[^a-z]+", signature.partition(" ")[2])) - {"class", "id", "role", "itemprop"}


def _aside(signature: str, in_article: bool) -> bool:
    tag, words = signature.split(" ")[0], _words(signature)
    if tag == "article":
        return bool(words & ASIDE_ARTICLES)
    if tag in ASIDE_TAGS or words & (ASIDE_WORDS - HEADER_WORDS if in_article else ASIDE_WORDS):
        return True
    return not in_article and (tag == "header" or bool(words & HEADER_WORDS))


def _slots(node: dict, path: str, in_article: bool, template: bool = False) -> Iterator[tuple[str, dict]]:
    """Text slots at and under ``node`` but for asides and, if asked, what all pages repeat."""
    if node["text"] is not None and not (template and node["text"] != -1 and node["pages"] >= TEMPLATE_PAGES):
        yield path, node
    for name, part in node["parts"].items():
        if not _aside(name, in_article):
            yield from _slots(part, f"{path}/{name}" if path else name, in_article, template)


def _articles(node: dict, path: str, wanted) -> Iterator[tuple[str, dict]]:
    """Outermost elements that ``wanted`` accepts; those in asides do not count."""
    for name, part in node["parts"].items():
        here = f"{path}/{name}" if path else name
        if wanted(name) and not _aside(name, True):
            yield here, part
        # "has-sidebar" and the like name what stands beside the article in this element.
        elif name.split(" ")[0] not in ASIDE_TAGS and (_words(name) & {"has", "with"} or not _aside(name, True)):
            yield from _articles(part, here, wanted)


def article_slots(wrapper: dict) -> list[str]:
    """Paths of the slots that hold the article.

    An article or main element names it. Without one it is found by its weight:
    from the outside in, the part with most of the text that differs from page
    to page and stands outside links.
    """
    is_article = lambda s: s.split(" ")[0] == "article" or "articlebody" in _words(s)
    is_main = lambda s: s.split(" ")[0] == "main" or bool(_words(s) & MAIN_WORDS)
    for wanted in (is_article, is_main):
        kept = [slot for path, node in _articles(wrapper, "", wanted) for slot, _ in _slots(node, path, True)]
        if kept:
            return kept

    differs = any(node["text"] == -1 for _, node in _slots(wrapper, "", False))

    def weight(node: dict) -> int:
        return sum(slot["chars"] - 2 * slot["links"] for _, slot in _slots(node, "", False, differs) if slot["chars"] > 2 * slot["links"])

    node, path = wrapper, ""
    while total := weight(node):
        inner = [(weight(part), name) for name, part in node["parts"].items() if not _aside(name, False)]
        most, name = max(inner, default=(0, ""))
        if most < DENSE * total or name.split(" ")[0] in TEXT_TAGS:
            break
        node, path = node["parts"][name], f"{path}/{name}" if path else name
    return [slot for slot, _ in _slots(node, path, True, differs)]


def article_text(page: str | None, slots: set[str]) -> str:
    """The page's article, a line for each block; by the page's own wrapper if no slot matches."""
    found = list(blocks(page))
    text = "\n".join(text for path, text, _ in found if path in slots)
    if text or not found:
        return text
    own = set(article_slots(page_wrapper(page)))
    return "\n".join(text for path, text, _ in found if path in own)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper as JSON) aligned over all pages of each host.

    Every task aligns the pages it reads, and two more steps align the tasks'
    wrappers, so the pages of a large host never meet in one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, dict] = {}

        def out() -> pa.RecordBatch:
            salt = TaskContext.get().partitionId() % SALTS
            rows = [(host, salt, json.dumps(w)) for host, w in wrappers.items()]
            wrappers.clear()
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.string(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "salt", "wrapper"])

        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                own = page_wrapper(page)
                wrappers[host] = align(wrappers[host], own) if host in wrappers else own
            if len(wrappers) > 2000:
                yield out()
        yield out()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        rows = iter(group["wrapper"].sort_values())
        merged = json.loads(next(rows))
        for row in rows:
            align(merged, json.loads(row))
        return group.iloc[:1].assign(wrapper=json.dumps(merged))

    partial = pages.select("host", "html").mapInArrow(read, "host string, salt bigint, wrapper string")
    salted = partial.groupBy("host", "salt").applyInPandas(merge, "host string, salt bigint, wrapper string")
    return salted.select("host", "wrapper").groupBy("host").applyInPandas(merge, "host string, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is the article with a line for each block, or empty if there is
    none; a null page counts as empty. Pages whose URL names no host share one
    wrapper. Repeated rows stay; other columns are not read; an empty table
    gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [article_slots(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(slots, pa.list_(pa.string()))], names=["host", "slots"])

    chosen = cut_lineage(host_wrappers(rows).mapInArrow(choose, "host string, slots array<string>"))
    size = chosen.agg(F.sum(F.length(F.array_join("slots", "")) + F.length("host"))).first()[0] or 0
    if size <= BROADCAST_CHARS:
        chosen = F.broadcast(chosen)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("html").to_pylist(), batch.column("slots").to_pylist())
            texts = pa.array([article_text(page, set(slots or ())) for page, slots in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    texts = rows.join(chosen, "host", "left").select("page_id", "url", "html", "slots")
    found = texts.mapInArrow(extract, "page_id bigint, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
