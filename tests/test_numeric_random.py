"""Decimal helpers agree with exact rational rounding on random values."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitecost.functions.numeric import as_decimal, divide_round, weighted_price


def exact(n: Decimal, d: Decimal, places: int):
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def fitting(pairs, places, digits):
    """Pairs whose quotient has at most ``digits`` before the point; others stop the job."""
    return [(n, d) for n, d in pairs if (v := exact(n, d, places)) is None or abs(v) < Decimal(10) ** digits]


def decimals(int_digits: int, scale: int):
    bound = 10 ** (int_digits + scale) - 1
    return st.integers(-bound, bound).map(lambda u: Decimal(u).scaleb(-scale))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(decimals(12, 14), decimals(10, 6)), min_size=1, max_size=200))
def test_weighted_price_matches_exact_rounding(spark, pairs):
    pairs = fitting(pairs, 8, 10)
    df = spark.createDataFrame(pairs, "t decimal(38,14), q decimal(28,6)")
    got = [r[0] for r in df.select(weighted_price("t", "q")).collect()]
    want = [exact(t, q, 8) for t, q in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(decimals(12, 6), decimals(6, 8)), min_size=1, max_size=200))
def test_quantity_at_a_price_matches_exact_rounding(spark, pairs):
    # adjusted quantity = total / price to 6 places, as the inside report computes it
    pairs = fitting(pairs, 6, 12)
    df = spark.createDataFrame(pairs, "a decimal(19,6), p decimal(18,8)")
    got = [r[0] for r in df.select(as_decimal(divide_round("a", "p", 6), 18, 6)).collect()]
    want = [exact(a, p, 6) for a, p in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(decimals(14, 14), decimals(6, 8)), min_size=1, max_size=200))
def test_outside_quantity_matches_exact_rounding(spark, pairs):
    # outside adjusted quantity = (qty x price) / contract price to 6 places
    pairs = fitting(pairs, 6, 12)
    df = spark.createDataFrame(pairs, "u decimal(37,14), p decimal(18,8)")
    got = [r[0] for r in df.select(as_decimal(divide_round(as_decimal("u", 30, 14), "p", 6), 18, 6)).collect()]
    want = [exact(u, p, 6) for u, p in pairs]
    assert got == want


def test_a_value_that_does_not_fit_stops_the_job(spark):
    df = spark.createDataFrame([(Decimal("10000"), Decimal("0.000001"))], "t decimal(38,14), q decimal(28,6)")
    with pytest.raises(Exception, match="does not fit decimal"):
        df.select(weighted_price("t", "q")).collect()
