"""Vector codes against rounds that compare every part with every entry."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from sitecost.llm.vector_codes import Codebook, compress, distances, spread_out

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain(rows):
    """{position in rows: (code, error)} and the codebooks' digest, without bounds."""
    kept = [(i, r) for i, r in enumerate(rows) if r[1] and all(c is not None and np.isfinite(c) for c in r[1])]
    x = np.floor(np.array([r[1] for _, r in kept], np.float32).astype(float) * 1024).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda k: (kept[k][1][0] is None, kept[k][1][0] or 0, kept[k][1][1]))
    parts = np.split(x, 4, axis=1)
    books = [part[order[:256]].copy() for part in parts]
    for last in [False] * 4 + [True]:
        squares = [((part[:, None] - book) ** 2).sum(2) for part, book in zip(parts, books)]
        codes = [s.argmin(1) for s in squares]
        for part, book, code in zip(parts, books, codes) if not last else ():
            for entry in set(code):
                book[entry] = part[code == entry].sum(0) // (code == entry).sum()
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    return {
        i: ("".join(f"{c[k]:02x}" for c in codes), int(sum(s[k].min() for s in squares))) for k, (i, _) in enumerate(kept)
    }, digest


def check(spark, rows):
    got = compress(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    expected, digest = plain(rows)
    by_label = defaultdict(int)
    for i, (_, error) in expected.items():
        by_label[rows[i][2]] += error
    wanted = [(rows[i][0], rows[i][2], code, error, by_label[rows[i][2]], digest) for i, (code, error) in expected.items()]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_equals_comparing_everything(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 12)).astype(np.float32)
    check(spark, [(int(i), v.tolist(), int(i) % 3) for i, v in zip(rng.permutation(700), vectors)])


def test_ties_repeats_and_incomplete_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-2, 3, size=(400, 8)) / 1024
    rows = [(i // 2 or None, v.tolist(), None if i % 5 == 0 else i % 2) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (2, [], 1), (3, [None] * 8, 1), (4, [float("nan")] * 8, 1), (5, [float("inf")] * 8, None)]
    check(spark, rows)


def test_few_vectors_and_none(spark):
    check(spark, [(3, [0.1, 0.2, 0.3, 0.4], None)])
    assert compress(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [0.1] * 6, 1, "x")], SCHEMA))


def test_bounds_rule_out_only_entries_that_are_farther():
    rng = np.random.default_rng(9)
    entries, rows = rng.integers(-10**8, 10**8, size=(256, 3)), rng.integers(-10**8, 10**8, size=(3000, 3))
    rows[:256] = entries
    pivots = spread_out(entries, 8)
    codes, errors = Codebook(entries, pivots).nearest(rows, distances(rows, pivots))
    squares = ((rows[:, None] - entries) ** 2).sum(2)
    assert (codes == squares.argmin(1)).all() and (errors == squares.min(1)).all()
