"""Locale-independent number formatting. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, translate


def count_text(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def format_decimal(value: Column, decimal_places: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators, e.g. ``1234.57``."""
    return translate(format_number(value, decimal_places), ",", "")


def percent_text(percentage: Column) -> Column:
    """Format a percentage to one decimal place, e.g. ``40.0%``."""
    return concat(format_decimal(percentage, 1), lit("%"))


def dollar_text(amount: Column) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))
