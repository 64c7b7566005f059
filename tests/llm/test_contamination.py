"""Contained items against comparing every item with every document."""

import random
import re

from sitecost.llm import contamination


def plain_share(text, item):
    shingles = lambda t: {tuple(w[i : i + 5]) for w in [re.findall(r"\w+", t.lower())] for i in range(len(w) - 4)}
    wanted = shingles(item)
    return len(wanted & shingles(text)) / len(wanted) if wanted else 0.0


def test_finds_what_comparing_all_finds(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 2000)
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(300)]
    items = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 5, 9, 17, 40, 200]))) for _ in range(60)]
    docs = []
    for _ in range(150):
        doc = [rng.choice(words) for _ in range(rng.choice([0, 20, 3000]))]
        copied = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            copied[rng.randrange(len(copied))] = "Other"
        at = rng.randint(0, len(doc))
        docs.append(" ".join(doc[:at] + [w.upper() + ",\n" for w in copied] + doc[at:]))
    left = spark.createDataFrame([(i, t, None) for i, t in enumerate(docs)], "doc_id bigint, text string, item_id string")
    right = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in contamination.contained_items(left, right).collect()}
    shares = {(i, j): plain_share(d, t) for i, d in enumerate(docs) for j, t in enumerate(items)}
    expected = {pair: share for pair, share in shares.items() if share >= 0.8}
    assert got == expected and len(expected) > 50


def test_sketch_always_outnumbers_what_may_lack():
    for n in range(1, 3000):
        assert contamination.sketch_size(n, 0.8) == n or contamination.sketch_size(n, 0.8) > n * 0.2


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, None), (8, ""), (9, "A b c, d e")], "item_id bigint, text string")
    assert [tuple(r) for r in contamination.contained_items(docs, items).collect()] == [(None, 9, 1.0, 0)]
    assert contamination.contained_items(docs, items.limit(0)).collect() == []
    assert contamination.contained_items(docs.limit(0), items).collect() == []
