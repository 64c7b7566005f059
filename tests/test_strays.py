"""Pairs of stray measurement numbers and empty headers against a walk over all pairs."""

import random

from sitecost.operators.strays import closest_pairs


def all_pairs(strays, headers):
    """The same by ranking every pair."""
    ranked = sorted((abs(s[0] - h[0]), s[1], h[1]) for s in strays for h in headers)
    held, taken, used = [], set(), set()
    for _, stray, header in ranked:
        if stray not in taken and header not in used:
            held.append((stray, header))
            taken.add(stray)
            used.add(header)
    return held


def test_pairs_equal_a_walk_over_all_pairs():
    rng = random.Random(3)
    for _ in range(3000):
        span = rng.choice([3, 12, 1000])
        sides = [[(rng.randrange(span), number) for number in rng.sample(range(50), rng.randrange(9))] for _ in range(2)]
        assert sorted(closest_pairs(*sides)) == sorted(all_pairs(*sides))


def test_many_rows_of_one_contract_are_paired():
    rng = random.Random(4)
    sides = [[(rng.randrange(10**12), number) for number in range(50_000)] for _ in range(2)]
    assert len(closest_pairs(*sides)) == 50_000
