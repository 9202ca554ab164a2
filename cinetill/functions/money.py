"""Money arithmetic. Amounts are decimals, rounded to cents with ties away from zero."""

import json
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction
from math import log

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
TAX_RATE_TYPE = "decimal(5,2)"

# Tax rate for new carts and loyalty point accrual rate for purchases, in percent.
CART_TAX_PERCENT = 15
LOYALTY_PERCENT = 5

_HUNDREDTH = Decimal("0.01")

# Inflation adjustments use ratios of integers with at most 19 digits.
_RATIO_LIMIT = 10**19
_CENTS_LIMIT = 10**18

# Conservative bound on the relative error of a double compounded over thousands of years.
_DOUBLE_ERROR = 1e-10


def to_money(amount: Column) -> Column:
    """Round an amount to cents."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def percent_of(amount: Column, percent: Column) -> Column:
    """Compute an exact percentage of an amount, then round it to cents."""
    return to_money(amount * percent * F.lit(_HUNDREDTH))


def with_tax(net_amount: Column, tax_percent: Column) -> Column:
    """Add tax to a net amount."""
    return percent_of(net_amount, 100 + tax_percent)


def line_price(unit_price: Column, quantity: Column) -> Column:
    """Compute an order line total. Stored line prices are totals, never unit prices."""
    return (unit_price * quantity).cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, the unit used for balances and loyalty points."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount, returning null on overflow."""
    return (cents * F.lit(_HUNDREDTH)).try_cast(MONEY_TYPE)


def points_earned(total: Column) -> Column:
    """Compute the loyalty points earned on a paid total, rounded half up."""
    return F.floor(total * LOYALTY_PERCENT + F.lit(Decimal("0.5"))).cast("bigint")


def deflate_price(
    price: Column, years: Column, rate: float, year_offsets: Iterable[int]
) -> Column:
    """Deflate a price by ``years`` of annual inflation, returning null on overflow.

    ``year_offsets`` lists the values that occur in ``years``. Uses double precision where
    floating-point error cannot change the rounded result. Otherwise, multiplies the cents by an
    integer ratio in decimal arithmetic, so ties round exactly and even the largest price keeps
    full precision for any year offset.
    """
    growth_factor = 1 + Fraction(str(rate))
    # Beyond this bound, every price rounds to zero or overflows, which doubles also detect.
    bounded_offsets = [
        offset
        for offset in year_offsets
        if abs(offset * log(growth_factor)) < log(8 * _CENTS_LIMIT)
    ]
    ratios_json = json.dumps(
        {
            offset: _to_mixed_fraction(growth_factor**-offset)
            for offset in bounded_offsets
        }
    )
    ratio = F.from_json(F.lit(ratios_json), "map<string, array<decimal(20,0)>>")[
        years.cast("string")
    ]
    integer_part, numerator, denominator = (ratio[i] for i in range(3))

    cents = F.abs(to_cents(price))
    estimate = F.try_divide(cents, F.pow(F.lit(1 + rate), years)) + 0.5
    fractional_term = F.call_function(
        "div", 2 * cents * numerator + denominator, 2 * denominator
    )
    exact = cents * integer_part.cast("bigint") + fractional_term
    is_near_tie = F.abs(estimate - F.rint(estimate)) <= estimate * _DOUBLE_ERROR
    rounded = F.when(
        estimate < 2 * _CENTS_LIMIT,
        F.when(is_near_tie, exact).otherwise(F.floor(estimate)),
    )
    return from_cents(rounded * F.when(price < 0, -1).otherwise(1))


def _to_mixed_fraction(factor: Fraction) -> tuple[int, int, int]:
    """Split a factor into (integer part, numerator, denominator), accurate to about 36 places."""
    integer_part, remainder = divmod(factor, 1)
    return integer_part, *remainder.limit_denominator(_RATIO_LIMIT).as_integer_ratio()
