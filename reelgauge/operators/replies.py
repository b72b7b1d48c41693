"""Parse raw model replies into the twelve typed answer columns. Supports streaming DataFrames."""

from pyspark.sql import DataFrame

from reelgauge.operators.json_text import with_coerced_integers, with_json_object
from reelgauge.rubric import ANSWER_COLUMNS, DESCRIPTION, INTEGER_COLUMNS, NOT_AVAILABLE

CALL_KEY = ["path", "attempt"]


def successful_calls(call_log: DataFrame) -> DataFrame:
    """Return distinct successful calls. Redeliveries are exact duplicates, so they are dropped before parsing."""
    return (
        call_log.filter("status = 'ok'")
        .select(*CALL_KEY, "called_at", "response")
        .distinct()
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Parse each ``response`` into a ``json`` struct of raw answer strings, with any error in ``json_problem``."""
    return with_json_object(calls, "response", ANSWER_COLUMNS)


def _description_sql() -> str:
    """Build the SQL expression for the description text.

    The parser renders numbers that overflow a double as Infinity, so those are extracted from the raw response.
    """
    raw_numbers = rf"""regexp_extract_all(response, r'"{DESCRIPTION}"\s*+:\s*+(-?[0-9][0-9.eE+-]*+)')"""
    overflows = f"""json.{DESCRIPTION} IN ('"Infinity"', '"-Infinity"')"""
    return f"coalesce(IF({overflows}, try_element_at({raw_numbers}, -1), NULL), json.{DESCRIPTION}, '{NOT_AVAILABLE}')"


def coerce_answers(parsed: DataFrame) -> DataFrame:
    """Add the answer columns to parsed replies; they are all null where there is a ``json_problem``.

    An invalid number becomes null. A missing description becomes ``N/A``, and a non-string
    description is kept as its JSON text.
    """
    description = f"IF(json IS NULL, NULL, {_description_sql()}) AS {DESCRIPTION}"
    return with_coerced_integers(parsed, "response", INTEGER_COLUMNS).selectExpr(
        f"* EXCEPT ({', '.join(INTEGER_COLUMNS)})",
        *(description if name == DESCRIPTION else name for name in ANSWER_COLUMNS),
    )


def with_answers(calls: DataFrame) -> DataFrame:
    """Add ``json_problem`` and the twelve typed answer columns parsed from ``response``."""
    return coerce_answers(parse_replies(calls)).drop("json")


def normalize_replies(call_log: DataFrame) -> DataFrame:
    """Return typed answers for successful calls with a parseable reply, one row per path and attempt."""
    return (
        with_answers(successful_calls(call_log))
        .filter("json_problem IS NULL")
        .drop("response", "json_problem")
    )
