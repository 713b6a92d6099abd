"""Zero-based encoding and decoding of categorical values with a fixed domain."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, nullif, when


def encode_category(value: Column, domain: Sequence[str]) -> Column:
    """Return the value's zero-based index in the domain, or null if it is not found."""
    position = array_position(lit(list(domain)), value)
    return (nullif(position, lit(0)) - 1).cast("int")


def decode_category(code: Column, domain: Sequence[str]) -> Column:
    """Return the category at index ``code``, or null if the index is out of range."""
    return get(lit(list(domain)), code.try_cast("int"))


def null_if_out_of_domain(value: Column, domain: Sequence[str]) -> Column:
    """Replace values outside the domain with null."""
    return when(value.isin(*domain), value)
