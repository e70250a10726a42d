"""Money and ratio expressions.

Money is summed exactly as decimal and reported as decimal(38,2).  Means and
ratios are computed in full double precision from the exact sum, and a zero or
NULL divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """Quantity times unit price of one invoice line; NULL if either is NULL."""
    return _col(quantity) * _col(price)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column as decimal(38,2); NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, from the exact sum, as a double."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 as a double; NULL when the divisor is 0 or NULL."""
    return ratio(numerator, denominator) * F.lit(100.0)
