"""Money arithmetic in exact decimals.

Prices are ``decimal(10,2)``; revenue and its sums are ``decimal(18,2)`` so a
year of sales never overflows. Ratios are rounded half up from the exact
quotient in integer arithmetic, so no result depends on an intermediate
rounding, however many rows a group holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(10,2)"
AMOUNT = "decimal(18,2)"


def to_money(c: Column | str) -> Column:
    """A raw double price as ``decimal(10,2)``, half up from its shortest text form."""
    return F.col(c).cast(PRICE) if isinstance(c, str) else c.cast(PRICE)


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times the already rounded price, exact."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q * p).cast(AMOUNT)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column; NULL over no rows."""
    return F.sum(c).cast(AMOUNT)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(AMOUNT)


def _unscaled(c: Column, scale: int) -> Column:
    """The integer a decimal of the given scale stands for (value x 10^scale)."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def ratio_half_up(numerator: Column, num_scale: int, denominator: Column, den_scale: int,
                  places: int, result_type: str) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``.

    Both operands are decimals (or integers, scale 0) of known scale. The
    quotient is computed on their unscaled integers, so the rounding is exact.
    A zero or NULL denominator gives NULL.
    """
    n = _unscaled(numerator, num_scale)
    d = _unscaled(denominator, den_scale)
    shift = den_scale - num_scale + places
    if shift > 0:
        n = (n * F.lit(10 ** shift).cast("decimal(38,0)")).cast("decimal(38,0)")
    elif shift < 0:
        d = (d * F.lit(10 ** (-shift)).cast("decimal(38,0)")).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    # floor((2|n| + |d|) / (2|d|)) with an exact remainder, so no decimal
    # division ever rounds before the half-up step.
    x = (two * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    y = (two * F.abs(d)).cast("decimal(38,0)")
    quotient = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = signed * F.lit(Decimal(1).scaleb(-places)) if places else signed
    return F.when(d == 0, F.lit(None)).otherwise(scaled).cast(result_type)


def mean_half_up(total: Column, count: Column, places: int = 2,
                 result_type: str = AMOUNT, total_scale: int = 2) -> Column:
    """Mean of money values from their sum and count, half up; NULL when count is 0."""
    return ratio_half_up(total, total_scale, count, 0, places, result_type)


def fraction(numerator: Column, denominator: Column) -> Column:
    """Unrounded ratio as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
