"""Unicode-aware expressions for extracting regex matches, hashtags and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match.

    Returning an empty string instead would make a downstream cast throw and catch an exception.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` would depend on each executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def hashtags(caption: Column) -> Column:
    """Extract hashtags (letters, marks, digits and underscores following a ``#``), preserving case."""
    return F.regexp_extract_all(caption, F.lit(r"#([\p{L}\p{M}\p{Nd}_]++)"), 1)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words of two or more letters."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}]{2,}+"), 0)
