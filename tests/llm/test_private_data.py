"""Personal data against plain patterns, and disguises written for the test. All identifiers are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sitecost.llm.private_data import disguised, find_personal_data, passes_luhn, personal_data, written

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_finds(text):
    """Every kind by its pattern alone, left to right."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    keep = {
        0: lambda s: True,
        1: lambda s: all(int(p) <= 255 for p in s.split(".")),
        2: lambda s: 12 <= len(digits(s)) <= 19 and passes_luhn(digits(s)),
        3: lambda s: 9 <= len(digits(s)) <= 15,
    }
    patterns = enumerate((EMAIL, IP, CARD, PHONE))
    return sorted((m.start(), kind, m.end()) for kind, p in patterns for m in re.finditer(p, text) if keep[kind](m[0]))


def test_plain_finds_equal_the_patterns():
    rng = random.Random(5)
    pieces = ["a", "Z", "7", "42", "255", "256", ".", ".", "@", "@", "-", " ", "+", "+1", "(", ")", "é", "4111 1111 1111 1111", "1.2.3.4", "x@y.z"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert [f[:3] for f in personal_data(text) if not f[3]] == plain_finds(text), text


@pytest.mark.parametrize(
    ("source", "kind", "find"),
    [
        ("Write to ann.lee (at) mail (dot) example (dot) com today", 0, "ann.lee (at) mail (dot) example (dot) com"),
        ("ann AT example DOT com", 0, "ann AT example DOT com"),
        ("ann [@] example [.] com", 0, "ann [@] example [.] com"),
        ("ann_at_example_dot_com", 0, "ann_at_example_dot_com"),
        ("ann.9 at example.com", 0, "ann.9 at example.com"),
        ("mail аnn@exаmple.com", 0, "аnn@exаmple.com"),
        ("mail a​nn@example.com", 0, "a​nn@example.com"),
        ("at ten dot 1 or 10 dot 0 dot 0 dot 7", 1, "10 dot 0 dot 0 dot 7"),
        ("one nine two dot one six eight dot one dot one", 1, "one nine two dot one six eight dot one dot one"),
        ("pay ４１１１ １１１１ １１１１ １１１１ now", 2, "４１１１ １１１１ １１１１ １１１１"),
        ("pay 4l11111l11111111 now", 2, "4l11111l11111111"),
        ("four one one one 1111 1111 one one one one", 2, "four one one one 1111 1111 one one one one"),
        ("call +four nine (drei null) 555 0199", 3, "+four nine (drei null) 555 0199"),
    ],
)
def test_disguises_are_found_at_their_place(source, kind, find):
    start = source.index(find)
    assert (start, kind, start + len(find), True) in personal_data(source)


@pytest.mark.parametrize(
    "text",
    ["See us at example.com.", "Meet at one. Two dots (.) at most", "one of two at home dot", "Größe 3,5 – drei von vier", "No one, six or so: 12 at 5.30"],
)
def test_ordinary_text_is_left_alone(text):
    assert personal_data(text) == []


def test_plain_find_stays_beside_a_longer_disguised_one():
    text = "аnn.lee@example.com +1 (555) 555-0199 one more"
    spans = [(text[start:end], hidden) for start, _, end, hidden in personal_data(text)]
    assert spans == [("аnn.lee@example.com", True), ("nn.lee@example.com", False), ("+1 (555) 555-0199", False)]


def test_very_long_runs_are_read_once():
    for unit in ("x", "7", "7 ", "1.", "+1", "x@", "one ", " at ", " dot ", "a.b", "é"):
        disguised(unit * 100_000)
        personal_data(unit * 100_000)


def test_every_row_gets_an_answer(spark):
    rows = [(1, None, "x"), (1, "", None), (None, "ann@example.com 1.2.3.4", "x"), (2, "ann@example.com", "y"), (2, "ann@example.com", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    found = find_personal_data(docs).select("doc_id", written(F.col("spans"))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, ""), (1, ""), (None, "email:0:15,ip:16:23"), (2, "email:0:15"), (2, "email:0:15")], key=str
    )
    assert find_personal_data(docs.limit(0)).collect() == []
