"""Strict numeric parsing. Spark's built-in casts also accept 'NaN', '1d' and '0x1p3'."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from entrymart.functions.text import is_full_match

INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def read_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, or return null if invalid or out of range."""
    return when(is_full_match(text, INTEGER), text.try_cast("int"))


def read_decimal(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse a decimal string as a double, or return null if invalid."""
    return when(is_full_match(text, pattern), text.try_cast("double"))


def whole_part(number: Column) -> Column:
    """Truncate a number to an integer, or return null on NaN or 32-bit overflow."""
    return number.try_cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))
