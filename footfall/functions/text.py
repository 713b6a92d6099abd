"""Word tokenisation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, lit, lower, regexp_extract_all

# Matches two or more consecutive Unicode letters, numbers or underscores. Java's \w matches ASCII only.
TOKEN_PATTERN = r"[\w\p{L}\p{N}]{2,}"


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, since plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def tokens(text: Column) -> Column:
    """Return all lowercased tokens in order, or an empty array if the text is null."""
    return regexp_extract_all(
        lower_case(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0
    )
