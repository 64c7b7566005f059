"""Exact decimal arithmetic for cost measures.

All money and quantities stay decimal end to end; doubles would make sums and
half-way roundings depend on evaluation order. Spark widens decimal results
and, past 38 digits, trades fractional digits for integer ones, so each helper
narrows its inputs first and states the result type it returns.

Rounding is ``round`` (half away from zero), never ``bround``. Division is
``try_divide``: a zero divisor gives NULL instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def as_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Cast to DECIMAL(precision, scale); a value that does not fit stops the job.

    The check does not depend on the session's ANSI setting: a figure must never
    turn into NULL because its column is too narrow.
    """
    value = _col(c)
    fits = value.try_cast(dec(precision, scale))
    message = F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "), value.cast("string"))
    return F.when(value.isNotNull() & fits.isNull(), F.raise_error(message).cast(dec(precision, scale))).otherwise(fits)


def line_value(qty: ColumnLike, price: ColumnLike) -> Column:
    """qty x unit price, exact: DECIMAL(18,6) x DECIMAL(18,8) is DECIMAL(37,14)."""
    return _col(qty) * _col(price)


def divide_round(numerator: ColumnLike, denominator: ColumnLike, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    NULL when the denominator is zero or either side is NULL. The quotient is
    taken at the widest scale Spark keeps for the operand types and rounded once.
    """
    return F.round(F.try_divide(_col(numerator), _col(denominator)), scale)


def weighted_price(total: ColumnLike, qty_sum: ColumnLike) -> Column:
    """Quantity-weighted average price, 8 places, as DECIMAL(18,8).

    ``total`` is a sum of qty x price (DECIMAL(38,14)) and ``qty_sum`` a sum of
    quantities (DECIMAL(28,6)); their quotient is computed at 8 or more places
    and rounded, so 32 / 3 gives 10.66666667.
    """
    return as_decimal(divide_round(total, qty_sum, 8), 18, 8)


def round_money(c: ColumnLike, precision: int = 38) -> Column:
    """Round to cents, half away from zero, as DECIMAL(precision, 2)."""
    return as_decimal(F.round(_col(c), 2), precision, 2)


def zero_if_null(c: ColumnLike) -> Column:
    return F.coalesce(_col(c), F.lit(0))
