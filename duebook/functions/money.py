"""Monetary arithmetic. All amounts are decimals, rounded half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)
WHOLE_NUMBER_TYPE = DecimalType(38, 0)
USD_AMOUNT_TYPE = DecimalType(19, 2)

Amount = Decimal | int | float | str


def to_decimal(amount: Amount) -> Decimal:
    """Convert to ``Decimal`` via ``str``, so a float such as 16.1 carries no binary representation error."""
    return Decimal(str(amount))


def total(amount: Column | str) -> Column:
    """Aggregate: sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def sum_counts(counts: Column | str) -> Column:
    """Aggregate: sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(counts), lit(0))


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: return the sum of the amounts in integer cents."""
    return (F.sum(amount) * 100).cast(WHOLE_NUMBER_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, or null if the divisor is zero."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def divide_cents(
    cents: Column, divisor: Column, result_type: DecimalType = USD_AMOUNT_TYPE
) -> Column:
    """Divide integer cents by a positive integer and return a monetary amount, or null if the divisor is zero.

    Decimal division would round to its own scale and then to cents. This double rounding can be off by a cent.
    """
    numerator = 2 * cents + when(cents < 0, -divisor).otherwise(divisor)
    return try_divide(numerator - try_mod(numerator, 2 * divisor), 200 * divisor).cast(
        result_type
    )


def mean(
    amount: Column | str,
    result_type: DecimalType = USD_AMOUNT_TYPE,
    count: Column | None = None,
) -> Column:
    """Aggregate: return the mean of the non-null amounts rounded to the cent, or null if there are none.

    For pre-aggregated rows, pass ``count`` as an aggregate expression for the number of underlying amounts.
    """
    return divide_cents(
        sum_cents(amount), F.count(amount) if count is None else count, result_type
    )


def format_money(amount: Column, prefix: str) -> Column:
    """Format an amount as currency, e.g. ``$1,234.50`` or ``R -0.75``. Null amounts return null."""
    # Round first, because format_number uses half-even rounding.
    return concat(lit(prefix), format_number(F.round(amount, 2), 2))
