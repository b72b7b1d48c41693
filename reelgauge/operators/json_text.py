"""Strict JSON parsing inside the JVM.

Spark's parsers stop after the first value and ignore trailing content. To require exactly one
value, the text is parsed inside an array, between sentinels derived from its own hash. Text cannot
feasibly contain its own hash, so the sentinels are parsed at the expected positions only if there
is exactly one complete value between them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.json_values import (
    JsonValue,
    coerce_integer,
    json_integer,
    json_string,
)
from reelgauge.rubric import NOT_AVAILABLE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def with_json_object(df: DataFrame, document: str, keys: Sequence[str]) -> DataFrame:
    """Parse the column ``document`` once, adding ``json`` and ``json_problem``.

    ``json`` is a struct with the top-level values of ``keys`` as strings; duplicate keys take the
    last value. It is null unless the document is exactly one JSON object, and ``json_problem`` then
    gives the reason: ``not_object`` for other valid JSON, otherwise ``bad_json``.
    """
    sentinel = f"xxhash64({document})"
    wrapped = f"""concat('{{"items":[{{"_seal":', {sentinel}, '}},', {document}, ',{{"_seal":', {sentinel}, '}}]}}')"""
    item_fields = ", ".join(f"{key}: string" for key in (*keys, "_seal"))
    parsed = F.from_json(
        F.expr(wrapped),
        f"items array<struct<{item_fields}>>, error string",
        _STRICT_JSON_OPTIONS,
    )
    is_object = f"""
        _parsed.error IS NULL AND get(_parsed.items, 1) IS NOT NULL
        AND get(_parsed.items, 0)._seal = string({sentinel}) AND get(_parsed.items, 2)._seal = string({sentinel})"""
    options_sql = f"map({', '.join(repr(part) for option in _STRICT_JSON_OPTIONS.items() for part in option)})"
    values = f"from_json(concat('[', {document}, ',', {sentinel}, ']'), 'array<string>', {options_sql})"
    is_single_value = f"get({values}, 1) = string({sentinel})"
    error_reason = f"CASE WHEN {is_object} THEN NULL WHEN {is_single_value} THEN 'not_object' ELSE 'bad_json' END"
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse the text again.
    return df.withColumn("_parsed", F.explode(F.array(parsed))).selectExpr(
        "* EXCEPT (_parsed)",
        f"IF({is_object}, get(_parsed.items, 1), NULL) AS json",
        f"{error_reason} AS json_problem",
    )


def _with_values(
    parsed: DataFrame,
    document: str,
    keys: Sequence[str],
    use_fast_path: Column,
    fast_path_sql: str,
    fallback_parser: Callable[[JsonValue], Column],
) -> DataFrame:
    """Add a column per key to the result of ``with_json_object``.

    Nearly all rows satisfy ``use_fast_path`` and only need the ``fast_path_sql`` template applied to
    each value's text. For the rest, all keys share one ``fallback_parser`` expression; repeating it
    per key would generate more code than the JVM will compile.
    """

    def build_value_array(template: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(text=f'json.{key}') for key in keys)})"
        )

    variant_struct = (
        f"from_json({document}, '{', '.join(f'{key} variant' for key in keys)}')"
    )
    variants = F.expr(
        f"transform(array({variant_struct}), typed -> array({', '.join(f'typed.{key}' for key in keys)}))[0]"
    )
    fallback = F.zip_with(
        build_value_array("{text}"),
        variants,
        lambda text, variant: fallback_parser(JsonValue(text, variant)),
    )
    return parsed.withColumn(
        "_values",
        F.when(use_fast_path, build_value_array(fast_path_sql)).otherwise(fallback),
    ).selectExpr(
        "* EXCEPT (_values)",
        *(f"_values[{index}] AS {key}" for index, key in enumerate(keys)),
    )


def _no_value_starts_with(
    document: str, keys: Sequence[str], prefix_pattern: str
) -> Column:
    """Return whether no value of ``keys``, or of any key with Unicode escapes, starts with ``prefix_pattern``."""
    return ~F.col(document).rlike(
        rf'"(?:{"|".join(keys)}|\w*+\\u[\w\\]*+)"\s*+:\s*+{prefix_pattern}'
    )


def with_json_strings(
    parsed: DataFrame, document: str, keys: Sequence[str]
) -> DataFrame:
    """Add a column per key, parsed with ``json_string`` semantics."""
    only_strings_and_nulls = _no_value_starts_with(document, keys, '[^"n]')
    return _with_values(
        parsed, document, keys, only_strings_and_nulls, "{text}", json_string
    )


def with_json_integers(
    parsed: DataFrame, document: str, keys: Sequence[str]
) -> DataFrame:
    """Add a column per key, parsed with ``json_integer`` semantics."""
    no_quoted_values = _no_value_starts_with(document, keys, '"')
    return _with_values(
        parsed,
        document,
        keys,
        no_quoted_values,
        "try_cast({text} AS bigint)",
        json_integer,
    )


def with_coerced_integers(
    parsed: DataFrame, document: str, keys: Sequence[str]
) -> DataFrame:
    """Add a column per key, parsed with ``coerce_integer`` semantics."""
    concatenated = F.expr(f"concat_ws('', {', '.join(f'json.{key}' for key in keys)})")
    only_digits_or_na = concatenated.rlike(rf"\A(?:[0-9]++|{NOT_AVAILABLE})*+\z")
    cast_sql = f"try_cast(nullif({{text}}, '{NOT_AVAILABLE}') AS bigint)"
    return _with_values(
        parsed, document, keys, only_digits_or_na, cast_sql, coerce_integer
    )
