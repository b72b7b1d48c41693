"""Calibrate each model configuration's rating levels to the human scale using isotonic regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.stats import is_valid_rating
from reelgauge.rubric import HUMAN_FIELDS, LEVELS
from reelgauge.sources.inputs import collect_config_table


def _human_mean_sql(min_level: int, max_level: int) -> str:
    return (
        f"avg(IF(model_rating BETWEEN {min_level} AND {max_level}, human_rating, NULL))"
    )


def _level_summary_sql(level: int) -> str:
    """Build a level's summary SQL. The isotonic fit is the max over start <= level of the min mean over end >= level."""
    min_mean_exprs = (
        f"array_min(array({', '.join(_human_mean_sql(start, end) for end in LEVELS if end >= level)}))"
        for start in LEVELS
        if start <= level
    )
    return f"""struct(
        {level}L AS model_rating, count_if(model_rating = {level}) AS n_cases,
        {_human_mean_sql(level, level)} AS human_mean, array_max(array({', '.join(min_mean_exprs)})) AS calibrated)"""


def fit_calibration(cases: DataFrame) -> DataFrame:
    """Fit a non-decreasing least-squares mapping per configuration and field, in a single aggregation."""
    return (
        cases.filter(is_valid_rating("model_rating"))
        .groupBy("config_id", "field")
        .agg(F.expr(f"array({', '.join(map(_level_summary_sql, LEVELS))}) AS levels"))
        .selectExpr("config_id", "field", "inline(levels)")
        .filter("n_cases > 0")
    )


def apply_calibration(
    results: DataFrame, mapping: DataFrame, config_id: str | None
) -> DataFrame:
    """Add ``calibrated_<field>`` columns to one configuration's results. Levels not seen in fitting map to null."""
    levels = collect_config_table(
        mapping.filter(F.col("config_id") == config_id), "calibration"
    )
    calibrated_columns = {}
    for field, rating in HUMAN_FIELDS.items():
        branches = (
            F.when(F.col(rating) == row.model_rating, row.calibrated)
            for row in levels
            if row.field == field
        )
        calibrated_columns[f"calibrated_{field}"] = F.coalesce(
            *branches, F.lit(None).cast("double")
        )
    return results.withColumns(calibrated_columns)
