"""Validate input schemas before processing, and convert small tables between local rows and DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.errors import InvalidInputError

MAX_SETTINGS_ROWS = 10_000


def require_columns(rows: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """Return ``rows`` unchanged, or raise an error listing all missing required columns."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise InvalidInputError(f"{table}: missing column {', '.join(missing)}")
    return rows


def enforce_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the columns of ``schema`` in order. Type mismatches raise an error instead of being cast."""
    rows = require_columns(rows, schema.names, table).selectExpr(
        *(f"`{name}`" for name in schema.names)
    )
    for expected, actual in zip(schema, rows.schema):
        expected_type = expected.dataType.simpleString()
        actual_type = actual.dataType.simpleString()
        if expected_type != actual_type:
            raise InvalidInputError(
                f"{table}: column {expected.name} is {actual_type}, not {expected_type}"
            )
    return rows


def collect_config_table(rows: DataFrame, table: str) -> list[Row]:
    """Collect a config table, such as prompts or model settings. Raises if it exceeds ``MAX_SETTINGS_ROWS``."""
    collected_rows = rows.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(collected_rows) > MAX_SETTINGS_ROWS:
        raise InvalidInputError(
            f"{table}: more than {MAX_SETTINGS_ROWS} rows of settings"
        )
    return collected_rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. Its size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
