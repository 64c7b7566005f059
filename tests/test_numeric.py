"""Exact decimal rounding of quotients and money."""

from decimal import Decimal
from sitecost.functions.numeric import divide_round, round_money, weighted_price


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


def test_weighted_price_is_exact_to_eight_places(spark):
    schema = "t decimal(38,14), q decimal(28,6)"
    assert one(spark, weighted_price("t", "q"), schema, Decimal(32), Decimal(3)) == Decimal("10.66666667")
    assert one(spark, weighted_price("t", "q"), schema, Decimal("0.000000025"), Decimal(1)) == Decimal("0.00000003")
    assert one(spark, weighted_price("t", "q"), schema, Decimal("-0.000000025"), Decimal(1)) == Decimal("-0.00000003")
    assert one(spark, weighted_price("t", "q"), schema, Decimal(5), Decimal(0)) is None
    assert one(spark, weighted_price("t", "q"), schema, None, Decimal(2)) is None


def test_division_rounds_half_away_from_zero(spark):
    schema = "a decimal(18,6), b decimal(18,8)"
    assert one(spark, divide_round("a", "b", 6), schema, Decimal("1.000001"), Decimal(2)) == Decimal("0.500001")
    assert one(spark, divide_round("a", "b", 6), schema, Decimal("0.000001"), Decimal(2)) == Decimal("0.000001")
    assert one(spark, divide_round("a", "b", 6), schema, Decimal("-0.000001"), Decimal(2)) == Decimal("-0.000001")


def test_money_rounds_half_away_from_zero(spark):
    schema = "a decimal(18,6)"
    assert one(spark, round_money("a"), schema, Decimal("1.005")) == Decimal("1.01")
    assert one(spark, round_money("a"), schema, Decimal("-1.005")) == Decimal("-1.01")
    assert one(spark, round_money("a"), schema, Decimal("2.004999")) == Decimal("2.00")
