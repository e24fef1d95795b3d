"""Numeric validation, parsing and arithmetic. Invalid values yield null or false instead of raising an error."""

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapewatch.functions.columns import ColumnOrName, as_column
from tapewatch.schemas import MONEY_TYPE

BASIS_POINTS = 10_000

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite: false for NaN and +/-Infinity, null for null."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a value is finite and positive. The upper bound excludes NaN, which Spark orders highest."""
    value = as_column(value)
    return (value > 0) & (value <= sys.float_info.max)


def is_near_decimal_limit(value: Column, decimal_type: str) -> Column:
    """Check whether a double's magnitude is at least half the decimal type's limit. Smaller values always fit."""
    precision, scale = map(int, re.findall(r"\d+", decimal_type))
    return F.abs(value) >= 0.5 * 10 ** (precision - scale)


def overflows_decimal(value: Column, decimal_type: str) -> Column:
    """Check whether a double overflows a decimal type after rounding. The slow cast only runs near the limit."""
    return (
        is_near_decimal_limit(value, decimal_type)
        & value.try_cast(decimal_type).isNull()
    )


def parse_integer(text: Column) -> Column:
    """Strictly parse a 64-bit integer. A plain cast would also accept surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a double from decimal notation. A plain cast would also accept `NaN`, `1d` and hexadecimal."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    return F.when(text == "true", True).when(text == "false", False)


def saturating_subtract(minuend: ColumnOrName, subtrahend: ColumnOrName) -> Column:
    """Subtract two 64-bit integers, clamping the result to the 64-bit range on overflow."""
    minuend = as_column(minuend)
    subtrahend = as_column(subtrahend)
    limit = F.when(minuend > subtrahend, 2**63 - 1).when(minuend < subtrahend, -(2**63))
    return F.coalesce(F.try_subtract(minuend, subtrahend), limit)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0. Decimal division would reduce the scale."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def change_bps(base: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the relative change from `base` to `value`, in basis points."""
    return BASIS_POINTS * safe_divide(as_column(value) - as_column(base), base)


def exact_notional(price: Column, quantity: Column) -> Column:
    """Multiply a decimal price and quantity, rounding once to cents. Return null on overflow.

    The full product has 40 digits and Spark would round it to 38 first. Multiplying the integer and
    fractional parts of the price separately preserves full precision until the final rounding.
    """
    integer_part = F.floor(price)
    fractional_part = (price - integer_part).cast("decimal(8,8)")
    return (
        (integer_part * quantity).try_cast("decimal(27,8)") + fractional_part * quantity
    ).try_cast(MONEY_TYPE)
