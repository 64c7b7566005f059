"""Shards are even, complete and keep equal texts together."""

import zlib
from collections import Counter, defaultdict

from sitecost.llm import sharding


def shard(spark, rows, shards=24):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    return sharding.text_shards(docs, shards).collect()


def check_even(got, n, shards):
    counts = Counter(r.shard for r in got)
    assert len(got) == n
    assert {counts.get(i, 0) for i in range(shards)} <= {n // shards, -(-n // shards)}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_stay_whole_and_counts_even(spark):
    rows = [(i, f"alone {i}", None) for i in range(700)]
    rows += [(1000 + i, f"group {i % 60} é", None) for i in range(300)]
    rows += [(5000 + i, None, "x") for i in range(4)] + [(6000, "", None)]
    got = shard(spark, rows)
    check_even(got, len(rows), 24)
    texts = {i: t for i, t, _ in rows}
    places = defaultdict(set)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
        places[raw].add(r.shard)
    assert sum(len(p) - 1 for p in places.values()) <= 1


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}", None) for i in range(1200)]
    got = shard(spark, rows, 10)
    check_even(got, 1200, 10)
    assert len({r.shard for r in got if r.doc_id % 3 == 0}) <= 5


def test_few_repeated_and_no_rows(spark):
    check_even(shard(spark, [(1, "a", None), (1, "a", None), (None, "b", None)]), 3, 24)
    assert shard(spark, []) == []
