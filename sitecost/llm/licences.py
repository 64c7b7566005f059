"""Recognise licences by their sentences.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the identifiers found, in order, are matched against
licence rules. A rule names the sentences that a licence shows one after the
other; the longest rule that fits wins, so a full text is one finding and not
one for each sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifier and pattern of each known sentence, after normalisation.
SENTENCES = {
    "all-rights-reserved": r"all rights reserved",
    "copyright-line": r"(portions )?(copyright|\(c\)|©).*\d{4}.*|copyright (\(c\)|©) .*",
    "spdx": r"spdx-license-identifier: [a-z0-9.+() -]+",
    "mit-name": r"(this \w+ is |it is )?(released|licensed|distributed|available) under the (terms of the )?mit licen[sc]e|the mit licen[sc]e( \(mit\))?|mit licen[sc]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files .*",
    "mit-condition": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": r"the software is provided \"?as is\"?, without warranty of any kind.*",
    "mit-liability": r"in no event shall the authors or copyright holders be liable for any claim.*",
    "apache2-name": r"(this \w+ is |it is )?(released|licensed|distributed|available) under the (terms of the )?apache licen[sc]e,? (version )?2\.0( \(the \"?license\"?\))?|apache licen[sc]e,? (version )?2\.0(, january 2004)?",
    "apache2-condition": r"you may not use this file except in compliance with the licen[sc]e",
    "apache2-copy": r"you may obtain a copy of the licen[sc]e at( .*)?",
    "apache2-address": r"<?https?://(www\.)?apache\.org/licenses/license-2\.0(\.txt|\.html)?>?",
    "apache2-warranty": r"unless required by applicable law or agreed to in writing, software distributed under the licen[sc]e is distributed on an \"?as is\"? basis.*",
    "apache2-terms": r"see the licen[sc]e for the specific language governing permissions and limitations under the licen[sc]e",
    "gpl3-name": r"(this \w+ is |it is )?(released|licensed|distributed|available) under the (terms of the )?(gnu general public licen[sc]e|gnu gpl|gpl),? ?(version |v)?3(\.0)?",
    "gpl2-name": r"(this \w+ is |it is )?(released|licensed|distributed|available) under the (terms of the )?(gnu general public licen[sc]e|gnu gpl|gpl),? ?(version |v)?2(\.0)?",
    "gpl-grant-3": r".*redistribute it and/or modify it under the terms of the gnu general public licen[sc]e.* version 3 .*",
    "gpl-grant-2": r".*redistribute it and/or modify it under the terms of the gnu general public licen[sc]e.* version 2 .*",
    "gpl-warranty": r"this program is distributed in the hope that it will be useful, but without any warranty.*",
    "gpl-details": r"see the gnu general public licen[sc]e for more details",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.*",
    "bsd-source": r"redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-advert": r"all advertising materials mentioning features or use of this software must display.*",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products.*",
    "bsd-warranty": r"this software is provided by .* \"?as is\"? and any express or implied warranties.*",
    "bsd-liability": r"in no event shall .* be liable for any direct, indirect.*",
    "cc-by": r".*(licensed|available|released) under (a |the )?(cc[ -]by|creative commons attribution)( licen[sc]e)?( \d\.\d)?( international)?( licen[sc]e)?",
    "cc-by-sa": r".*(licensed|available|released) under (a |the )?(cc[ -]by-sa|creative commons attribution-sharealike)( licen[sc]e)?( \d\.\d)?( international)?( licen[sc]e)?",
    "cc-by-nc": r".*(licensed|available|released) under (a |the )?(cc[ -]by-nc|creative commons attribution-noncommercial)( licen[sc]e)?( \d\.\d)?( international)?( licen[sc]e)?",
    "cc0": r".*(cc0|dedicated to the public domain|released into the public domain).*",
}

# What the BSD licences begin with.
BSD = ["copyright-line?", "all-rights-reserved?", "bsd-grant", "bsd-source", "bsd-binary"]
# Licence and the sentences that show it, in order; "?" marks one that may be missing.
RULES = [
    ("MIT", ["mit-name?", "copyright-line?", "all-rights-reserved?", "mit-grant", "mit-condition?", "mit-warranty?", "mit-liability?"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache2-name", "apache2-condition?", "apache2-copy?", "apache2-address?", "apache2-warranty?", "apache2-terms?"]),
    ("GPL-3.0", ["gpl-grant-3", "gpl-warranty?", "gpl-details?"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-2.0", ["gpl-grant-2", "gpl-warranty?", "gpl-details?"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("BSD-4-Clause", [*BSD, "bsd-advert", "bsd-endorse", "bsd-warranty?", "bsd-liability?"]),
    ("BSD-3-Clause", [*BSD, "bsd-endorse", "bsd-warranty?", "bsd-liability?"]),
    ("BSD-2-Clause", [*BSD, "bsd-warranty?", "bsd-liability?"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC0", ["cc0"]),
    ("SPDX", ["spdx"]),
    ("all rights reserved", ["copyright-line?", "all-rights-reserved"]),
]

# Every known sentence has one of these; texts without any are not cut into sentences.
HINT = re.compile(
    r"licen[sc]e|copyright|©|\(c\)|rights|warrant|redistribut|permission|liable|public\s[\s#*/;]*domain|cc0"
    r"|gpl|cc[\s-][\s#*/;]*by|creative\s|endorse|advertising",
    re.I,
)
# A sentence ends at a blank line, after a stop that is not an initial's, or where the Apache notice has a semicolon.
# A line end alone ends it only before a capital, digit or mark, since long sentences are wrapped. Comment marks at the
# start of a line count as space.
MARKS = r"[ \t]*(?:(?:#+|//+|\*+|;+|--+)(?=\s)[ \t]*)?"
ENDS = re.compile(
    rf"\n\s*\n|\n{MARKS}\r?\n|(?<=[.!?])(?<!\s[A-Z]\.)\s+|(?<=;)\s+(?=(?:[#*/;]+\s+)?[Yy]ou may not use)|(?P<line>\n(?={MARKS}[A-Z0-9*©(]))"
)
LIST_NUMBER = re.compile(r"[\s#/*;-]*\(?(?:\d{1,2}|[a-z])[.)]")
# Sentences that begin so may go on after a line end before a capital, as in texts all in capitals.
OPENING = re.compile(
    r"permission is hereby|the above copyright|the software is|in no event|apache licen|unless required|you may|this software is"
    r"|this program is|redistribution|neither the name|all advertising|see the|(this \w+ is |it is )?(released|licensed|distributed|available) under"
    r"|.*redistribute it"
)
# The longest known sentence has some 650 characters.
LONGEST = 1500
KNOWN = {name: re.compile(pattern, re.S) for name, pattern in SENTENCES.items()}
OPTIONAL = "?"


def normalised(sentence: str) -> str:
    """Lower case, plain quotes, single spaces, no comment marks, list number or stop at the end."""
    plain = re.sub(r"[“”]|''|``", '"', sentence.lower())
    plain = re.sub(r"\s+(?:[#*/;]+\s+)*", " ", plain).strip(" \t\r\n#/*.!;-")
    return re.sub(r"^\(?(?:\d{1,2}|[a-z])[.)] ", "", plain)


def sentences(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, open) of every sentence with something in it; an open one may go on in the next line."""
    start = 0
    for cut in ENDS.finditer(text):
        # A list number belongs to the sentence after it.
        if cut.start() - start < 20 and LIST_NUMBER.fullmatch(text, start, cut.start()):
            continue
        if text[start : cut.start()].strip():
            yield start, cut.start(), cut["line"] is not None
        start = cut.end()
    if text[start:].strip():
        yield start, len(text), False


def sentence_id(sentence: str) -> str | None:
    """The known sentence that this one is, or None."""
    if not HINT.search(sentence):
        return None
    plain = normalised(sentence)
    if plain.startswith("spdx"):
        return "spdx"
    return next((name for name, pattern in KNOWN.items() if pattern.fullmatch(plain)), None)


def identified(text: str) -> Iterator[tuple[int, int, str | None]]:
    """(start, end, identifier) of every sentence, with those that go on over line ends in one."""
    parts = list(sentences(text))
    at = 0
    while at < len(parts):
        start, end, more = parts[at]
        name = sentence_id(text[start:end])
        last = at
        if more and name not in ("copyright-line", "spdx") and OPENING.match(normalised(text[start:end])):
            for i in range(at + 1, len(parts)):
                if not more or parts[i][1] - start > LONGEST or sentence_id(text[parts[i][0] : parts[i][1]]):
                    break
                whole = sentence_id(text[start : parts[i][1]])
                if whole and name in (None, whole):
                    name, last = whole, i
                more = parts[i][2]
        yield start, parts[last][1], name
        at = last + 1


def _length(rule: list[str], ids: list[str | None], at: int) -> int:
    """How many identifiers from ``at`` on the rule takes; 0 if it does not fit."""
    start = at
    for wanted in rule:
        if at < len(ids) and ids[at] == wanted.rstrip(OPTIONAL):
            at += 1
        elif not wanted.endswith(OPTIONAL):
            return 0
    return at - start


def find_licences(text: str | None) -> list[dict]:
    """Licences in order of place: licence, start, end (code points) and the sentences' identifiers."""
    if not text or not HINT.search(text):
        return []
    spans = list(identified(text))
    ids = [name for _, _, name in spans]
    found, at = [], 0
    while at < len(ids):
        length, licence = max(((_length(rule, ids, at), name) for name, rule in RULES), key=lambda x: x[0]) if ids[at] else (0, "")
        if length:
            start, end = spans[at][0], spans[at + length - 1][1]
            if licence == "SPDX":
                licence = text[start:end].split(":", 1)[1].split("\n")[0].strip(" \t*/#.")
            found.append({"licence": licence, "start": start, "end": end, "sentences": ids[at : at + length]})
        at += max(1, length)
    return found


FINDING = "struct<licence: string, start: bigint, end: bigint, sentences: array<string>>"


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, findings) for every row, over whole texts.

    ``licences`` lists each licence once, in alphabetical order; ``findings``
    has each place with the sentences that show it. Both are empty for null
    texts and texts without a known licence sentence. Repeated rows stay; other
    columns are not read; an empty table gives an empty result.
    """
    finding = pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("sentences", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licences(text) for text in batch.column("text").to_pylist()]
            names = pa.array([sorted({f["licence"] for f in places}) for places in found], pa.list_(pa.string()))
            places = pa.array(found, pa.list_(finding))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, places], names=["doc_id", "licences", "findings"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, f"doc_id bigint, licences array<string>, findings array<{FINDING}>")
