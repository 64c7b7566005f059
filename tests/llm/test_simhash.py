"""Fingerprints against a plain count of bits, groups against comparing all pairs."""

import random

import xxhash

from sitecost.llm import simhash
from sitecost.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\v", " ").split(" ")]
    words = [w for part in words for w in part.replace("\t", "\n").replace("\r", "\n").replace("\f", "\n").split("\n") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_counts_bits_of_all_shingles():
    for text in ("", " \n", "One", "a B c", "a b c d e", "É é x Y z w\tv", "go go go go go go stop", "x " * 300 + "y"):
        assert simhash.text_fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "one"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([6, 60, 300]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 7, t, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t or "") for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 4)


def test_dense_groups_and_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 40)
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:3]:
        for _ in range(120):
            flipped = centre
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), 4)
    for a, b in found.collect():
        assert bin((a ^ b) & (2**64 - 1)).count("1") <= 4
    grouped = {r.node: r.component for r in connected_components(found).collect()}
    expected = plain_groups({p: p & (2**64 - 1) for p in signed}, 4)
    assert {p: grouped.get(p, p) for p in signed} == expected


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    rows = [(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (2**60 + 1, "a b c d e")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (3, 3), (2**60 + 1, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_one_row_of_each_group_stays(spark):
    schema = "doc_id bigint, text string, text_hash string, fingerprint string"
    text, other = "a b c d e", "v w x y z"
    rows = [(5, text), (3, text), (3, text), (None, text), (3, other), (9, other), (None, "k l m n o"), (7, None), (8, "")]
    docs = spark.createDataFrame([(*row, "x", None) for row in rows], schema)
    got = simhash.one_of_each_group(docs)
    assert got.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted(kept, key=str) == sorted([(3, text), (3, other), (None, "k l m n o"), (7, None)], key=str)
    assert simhash.one_of_each_group(docs.limit(0)).collect() == []
