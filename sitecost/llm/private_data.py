"""Find personal data in texts, also where it is disguised, at its place in the source.

Four kinds are found: mail addresses, IP addresses, payment cards and phone
numbers. Plain ones are matched in the text itself. Disguised ones are matched
in a rewritten text: transducers turn look-alike characters into the plain
ones, spelled digits into digits, and written-out "at" and "dot" into their
signs. Every rewriting keeps what it replaced, so that a match is reported by
the characters of the source that it stands for.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Matches can only start where a run of their characters starts, which the
# look-behinds state; so a very long run is read once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like the Latin ones below them.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕԁԛԝһӏАВЕКМНОРСТУХІЈЅԌΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανιρ",
    "aeopcyxijsdqwhlABEKMHOPCTYXIJSGABEZHIKMNOPTYXoavip",
)
# Signs that look like those in an identifier.
LOOKALIKES |= str.maketrans("‐‑‒–—−․。﹒﹫", "------...@")
INVISIBLE = "­​‌‍⁠﻿"

# Names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {name: str(value) for names in DIGIT_NAMES for value, name in enumerate(names.split())} | {"oh": "0"}
DIGIT_NAME = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
ONE_DIGIT_NAME = re.compile(DIGIT_NAME, re.I)
# Two names or more in a row, or one tied to digits: a single name in a sentence is a word.
SPELLED = re.compile(
    rf"\b{DIGIT_NAME}(?:(?:[ ,-]{{1,2}}|\.){DIGIT_NAME})+\b|(?<=[0-9])[ -]?{DIGIT_NAME}(?=[ -]?[0-9])"
    rf"|(?<=[0-9]\.){DIGIT_NAME}\b|\b{DIGIT_NAME}(?=\.[0-9])",
    re.I,
)
# Letters typed for 0 and 1 within a number.
LETTER_DIGITS = re.compile(r"[0-9]([OoIl]+)(?=[0-9])")
WORD = re.compile(r"[0-9]+|[^\W0-9_]+")

AT = r"(?:at|ät|arroba|arobase)"
DOT_WORDS = ("dot", "punkt", "point", "punto")
DOT = f"(?:{'|'.join(DOT_WORDS)})"
DISGUISED_DOT = re.compile(
    rf"(?<=[A-Za-z0-9])(?:\s*[\[({{<]\s*(?:{DOT}|\.)\s*[\])}}>]\s*|\s+{DOT}\s+|[-_]{DOT}[-_])(?=[A-Za-z0-9])", re.I
)
DISGUISED_AT = re.compile(
    rf"(?<=[A-Za-z0-9._%+-])(?:\s*[\[({{<]\s*(?:{AT}|@)\s*[\])}}>]\s*|\s+@\s*|@\s+|(?P<word>\s+{AT}\s+|[-_]{AT}[-_]))"
    r"(?=(?P<host>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))",
    re.I,
)

# Cheap signs that a text may have a disguised dot or a domain at all.
BRACKETED_DOT = re.compile(r"[\[({<]\s*\.")
DOTTED = re.compile(r"\.[A-Za-z0-9-]")

Span = tuple[int, int]
Edit = tuple[int, int, str]


def _plain_character(code: int) -> str | None:
    """The ASCII character that a full-width, mathematical or foreign digit form stands for."""
    c = chr(code)
    value = unicodedata.decimal(c, None)
    if value is not None:
        return str(value)
    plain = unicodedata.normalize("NFKC", c)
    return plain if len(plain) == 1 and plain.isascii() else None


def _character_forms() -> dict[int, str]:
    """Look-alikes of ASCII characters, each to be replaced by one character."""
    forms = {code: chr(plain) for code, plain in LOOKALIKES.items()}
    # Digits of all scripts lie below 0x1FC00, as do the mathematical letters.
    for code in [*range(0x660, 0x1E00), *range(0x2000, 0x2010), *range(0xA620, 0x10000), *range(0x10000, 0x1FC00)]:
        written = 0xFF01 <= code <= 0xFF5E or 0x1D400 <= code <= 0x1D7FF or 0x2000 <= code <= 0x200A
        if written or unicodedata.decimal(chr(code), None) is not None:
            plain = _plain_character(code)
            if plain:
                forms[code] = plain
    return forms | {0xA0: " ", 0x202F: " "}


FORMS = _character_forms()
FORMS |= dict.fromkeys(map(ord, INVISIBLE), "")
DISGUISED_CHARACTERS = frozenset(map(chr, FORMS))


class Rewriting:
    """A text with some stretches replaced by at most one character each."""

    def __init__(self, source: str, edits: list[Edit]) -> None:
        parts, done, length = [], 0, 0
        self.starts, self.edits = [], edits
        for start, end, new in edits:
            parts += source[done:start], new
            length += start - done
            self.starts.append(length)
            length += len(new)
            done = end
        self.text = "".join(parts) + source[done:]

    def _character(self, place: int) -> Span:
        """Where in the source the character at ``place`` comes from."""
        k = bisect_right(self.starts, place) - 1
        if k < 0:
            return place, place + 1
        start, end, new = self.edits[k]
        after = place - self.starts[k] - len(new)
        return (start, end) if after < 0 else (end + after, end + after + 1)

    def to_source(self, span: Span) -> Span:
        return self._character(span[0])[0], self._character(span[1] - 1)[1]

    def wrote_within(self, start: int, end: int) -> bool:
        """Whether anything from ``start`` to ``end`` of the new text was replaced."""
        return bisect_left(self.starts, start) < bisect_left(self.starts, end)


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of an account, "@" and a dotted domain, found from the "@"."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        domain = DOMAIN.match(text, sign)
        if domain:
            start = sign
            while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
                start -= 1
            if start < sign:
                yield start, domain.end()
                done = domain.end()
        sign = text.find("@", max(sign + 1, done))


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield m.span()


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


FINDERS = (emails, ips, cards, phones)


def plain_characters(text: str) -> list[Edit]:
    """Look-alike characters by the plain ones; invisible ones go."""
    if text.isascii() or DISGUISED_CHARACTERS.isdisjoint(text):
        return []
    return [(i, i + 1, FORMS[ord(c)]) for i, c in enumerate(text) if c in DISGUISED_CHARACTERS]


def has_spelled_digits(text: str) -> bool:
    """Whether a digit's name stands next to another one or to a number."""
    words = WORD.findall(text.lower())
    return any(
        word in DIGITS and any(w in DIGITS or w[0] in "0123456789" for w in (*words[max(i - 1, 0) : i], *words[i + 1 : i + 2]))
        for i, word in enumerate(words)
    )


def written_digits(text: str) -> list[Edit]:
    """Spelled digits by digits, without the spaces between them."""
    edits = []
    for m in SPELLED.finditer(text) if has_spelled_digits(text) else ():
        done = m.start()
        for name in ONE_DIGIT_NAME.finditer(text, m.start(), m.end()):
            if name.start() > done and text[done] != ".":
                edits.append((done, name.start(), ""))
            edits.append((name.start(), name.end(), DIGITS[name[0].lower()]))
            done = name.end()
    edits += [(i, i + 1, "0" if text[i] in "Oo" else "1") for m in LETTER_DIGITS.finditer(text) for i in range(*m.span(1))]
    return sorted(edits)


def written_dots(text: str) -> list[Edit]:
    """Disguised dots between letters or digits by dots."""
    lower = text.lower()
    if not any(word in lower for word in DOT_WORDS) and not BRACKETED_DOT.search(text):
        return []
    return [(m.start(), m.end(), ".") for m in DISGUISED_DOT.finditer(text)]


def written_ats(text: str, digits: Rewriting, dots: Rewriting) -> list[Edit]:
    """Disguised "@" before a domain.

    The bare word "at" counts only before a domain that ends in a name, and
    where the domain's dots were disguised too or an account name with a digit,
    dot or underscore comes first: "see us at example.com" names no address.
    """
    edits = []
    for m in DISGUISED_AT.finditer(text) if DOTTED.search(text) else ():
        if m["word"] and m["host"].rpartition(".")[2].isdigit():
            continue
        if m["word"] and not dots.wrote_within(*digits.to_source(m.span("host"))):
            start = m.start()
            while start and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if not re.search(r"[0-9._]", text[start : m.start()].strip(".")):
                continue
        edits.append((m.start(), m.end(), "@"))
    return edits


def disguised(text: str) -> list[tuple[int, Span]]:
    """(kind, source span) of every match in the rewritten text; none if nothing was rewritten."""
    steps = []
    for transducer in (plain_characters, written_dots, written_digits):
        steps.append(Rewriting(text, transducer(text)))
        text = steps[-1].text
    steps.append(Rewriting(text, written_ats(text, steps[2], steps[1])))
    if not any(step.edits for step in steps):
        return []
    found = []
    for kind, finder in enumerate(FINDERS):
        for span in finder(steps[-1].text):
            for step in reversed(steps):
                span = step.to_source(span)
            found.append((kind, span))
    return found


def personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, disguised) in order; disguised ones only where no plain one covers them."""
    plain = [list(finder(text)) for finder in FINDERS]
    found = [(start, kind, end, False) for kind, spans in enumerate(plain) for start, end in spans]
    for kind, (start, end) in disguised(text):
        k = bisect_right(plain[kind], (start, len(text) + 1)) - 1
        if k < 0 or plain[kind][k][1] < end:
            found.append((start, kind, end, True))
    return sorted(found)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``.

    ``spans`` lists each find by start, then kind in the order of ``KINDS``:
    its kind, start and end in code points (end exclusive), and whether it was
    disguised. Plain finds of one kind never overlap; a disguised one may reach
    beyond a plain one that it contains. Null and empty texts have no spans,
    repeated rows each give a row, an empty table gives none, and other columns
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end, "disguised": hidden} for start, kind, end, hidden in personal_data(t)]
                for t in texts
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
