"""Exact decimal arithmetic for monetary amounts. Results are rounded once, half away from zero."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    when,
)

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"

# Source API formats: an amount in major currency units, a count or amount in cents, and any JSON number.
AMOUNT_PATTERN = r"-?\d{1,10}(?:\.\d{1,2})?"
INTEGER_PATTERN = r"-?\d{1,8}"
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d{1,3})?"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_match(pattern: str, *cols: Column | str) -> Column:
    """Check whether all values in the string or string array columns fully match the pattern, ignoring nulls.

    Values are matched as one delimited string because a lambda would exclude the filter from codegen.
    The second condition rejects a value that contains the delimiter and could match as two values.
    """
    delimited = concat_ws(";", *cols, lit(""))
    concatenated = concat_ws("", *cols)
    return delimited.rlike(rf"^(?:{pattern};)*+\z") & ~concatenated.contains(";")


def parse_amount(text: Column | str) -> Column:
    """Cast a validated amount string to ``MONEY_TYPE``, treating null as 0."""
    return coalesce(text, lit("0")).try_cast(MONEY_TYPE)


def parse_integer(text: Column | str, default: int = 0) -> Column:
    """Cast a validated integer string to ``bigint``, treating null as ``default``."""
    return coalesce(text, lit(str(default))).try_cast("bigint")


def parse_number(text: Column | str, decimal_type: str) -> Column:
    """Cast an unvalidated string to ``decimal_type``, returning null if it is non-numeric or overflows."""
    return when(
        _to_column(text).rlike(rf"^{NUMBER_PATTERN}\z"),
        _to_column(text).try_cast(decimal_type),
    )


def to_money(value: Column | str) -> Column:
    """Cast an exact numeric value to ``MONEY_TYPE``, rounding to cents."""
    return _to_column(value).cast(MONEY_TYPE)


def from_cents(cents: Column | str) -> Column:
    return to_money(_to_column(cents) * Decimal("0.01"))


def money_sum(value: Column | str) -> Column:
    """Sum a column as ``MONEY_TYPE``, returning 0 if there are no non-null values."""
    return to_money(coalesce(F.sum(value), lit(0)))


def array_sum(values: Column, number_type: str = MONEY_TYPE) -> Column:
    """Sum an array that has no null elements, returning 0 for a null or empty array."""
    zero = lit(0).cast(number_type)
    return coalesce(
        aggregate(values, zero, lambda acc, value: (acc + value).cast(number_type)),
        zero,
    )


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 2,
    otherwise: object = 0,
) -> Column:
    """Divide and round to ``scale`` decimal places, or return ``otherwise`` if the denominator is not positive.

    Spark's decimal division already rounds, and double rounding can change the last digit. Truncating
    the quotient to one extra digit keeps exactly the precision needed to round correctly.
    """
    digits = scale + 1
    truncated = call_function(
        "div", _to_column(numerator) * 10**digits, denominator
    ) * Decimal(1).scaleb(-digits)
    return (
        when(_to_column(denominator) > 0, truncated)
        .otherwise(otherwise)
        .cast(f"decimal(18,{scale})")
    )


def percent(
    part: Column | str, total: Column | str, scale: int, otherwise: object = 0
) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``otherwise`` if the total is not positive."""
    return ratio(_to_column(part) * 100, total, scale, otherwise)


def conversion_rate(rate: Column | str) -> Column:
    """Return the exchange rate if it is positive, otherwise 1 so that amounts are unchanged."""
    return when(_to_column(rate) > 0, _to_column(rate)).otherwise(1).cast(RATE_TYPE)


@dataclass(frozen=True)
class FeeSchedule:
    """Assumed payment processing fees: a fraction of the total plus a fixed fee per order."""

    share: Decimal = Decimal("0.029")
    per_order: Decimal = Decimal("0.30")

    def fee(self, total_charged: Column | str, order_count: Column | str) -> Column:
        """Calculate the fee for ``order_count`` orders with a combined value of ``total_charged``."""
        return to_money(
            _to_column(total_charged) * self.share
            + _to_column(order_count) * self.per_order
        )


CARD_FEES = FeeSchedule()
