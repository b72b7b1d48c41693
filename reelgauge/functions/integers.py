"""Parse strings as 64-bit integers without precision loss. Invalid or out-of-range values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.functions.text import regexp_extract_or_null


def plain_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and optional space padding (the metadata id format)."""
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("long"))


def parse_formatted_integer(text: Column) -> Column:
    """Parse like ``plain_integer``, but also allow other surrounding whitespace and ``_`` between digits."""
    number = regexp_extract_or_null(text, r"\A\s*+([+-]?[0-9]++(?:_[0-9]++)*+)\s*+\z")
    return F.replace(number, F.lit("_")).try_cast("long")


def unsigned_integer(text: Column) -> Column:
    """Parse a string that contains only ASCII digits."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long"))
