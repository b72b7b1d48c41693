"""Typed accessors for individual JSON values.

Values are read as strings, which is the fastest way to parse them but does not distinguish ``3.7`` from
``"3.7"``. To recover the type, the document is parsed again into variants, which preserve JSON types.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.functions.integers import parse_formatted_integer


class JsonValue(NamedTuple):
    """A value in a JSON document. ``text`` holds the decoded string, or the JSON text for other types."""

    text: Column
    variant: Column

    @property
    def is_quoted(self) -> Column:
        return F.schema_of_variant(self.variant) == "STRING"


def json_string(value: JsonValue) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return F.when(value.is_quoted, value.text)


def json_integer(value: JsonValue) -> Column:
    """Return a JSON number as a long if it has no fraction or exponent and fits in 64 bits, otherwise null."""
    return F.when(~value.is_quoted, value.text.try_cast("long"))


def coerce_integer(value: JsonValue) -> Column:
    """Coerce a value from a model response to an integer, or null if it cannot be converted.

    Numbers are truncated toward zero, ``true`` and ``false`` map to 1 and 0 whether quoted or not, and
    other strings must parse as integers. No range is enforced.
    """
    text = value.text
    # Spark casts the double 2^63 to the maximum long instead of treating it as an overflow.
    overflows = (F.schema_of_variant(value.variant) == "DOUBLE") & (
        value.variant.try_cast("double") == 2.0**63
    )
    return F.coalesce(
        parse_formatted_integer(text),
        F.when(
            text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean").cast("long")
        ),
        F.when(
            text.rlike(r"\A-?[0-9]++[.eE]") & ~value.is_quoted & ~overflows,
            value.variant.try_cast("long"),
        ),
    )
