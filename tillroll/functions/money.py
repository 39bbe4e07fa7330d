"""Exact money arithmetic.

Sums use decimal types and ties round away from zero, so results do not depend on the order in
which partial aggregates are merged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    coalesce,
    lit,
    try_divide,
    when,
)

AMOUNT = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_to_zero(amount: Column) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, replacing null with zero."""
    return coalesce(amount.cast(MONEY_TYPE), lit(0).cast(MONEY_TYPE))


def sum_ticket_amount(items: Column) -> Column:
    """Sum a ticket's non-null item amounts, returning zero if there are none."""
    amounts = array_compact(items["amount"])
    return coalesce_to_zero(
        aggregate(amounts, lit(0).cast(MONEY_TYPE), lambda acc, x: acc + x)
    )


def unit_price(amount: Column, units: Column) -> Column:
    """Return the unrounded unit price. ``amount`` is the line total."""
    return try_divide(amount.cast("double"), units)


def rounded_price(amount: Column, units: Column, places: int = 2) -> Column:
    """Return the unit price as a decimal rounded to ``places`` decimal places."""
    # Decimal division is slow, so skip it for the common single-unit case.
    return when(units == 1, amount).otherwise(
        F.round(try_divide(amount, units), places)
    )


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a decimal quotient rounded to two places as a double, or null for a zero denominator.

    Dividing high-precision decimals can reduce the scale to six, and rounding that result again
    can round up a value just below the midpoint. Integer division avoids this double rounding.
    """
    divisor = F.abs(denominator)
    hundredths = call_function(
        "div", F.abs(numerator) * 200 + divisor, when(divisor != 0, divisor * 2)
    )
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return sign * hundredths / 100.0


def share_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is zero."""
    return rounded_ratio(part * 100, total)
