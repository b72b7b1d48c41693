"""Reports on the model's rubric answers: correlations, rescoring consistency, invalid answers and drift."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.instants import REPORTING_ZONE, local_date
from reelgauge.functions.stats import is_valid_rating
from reelgauge.operators.cases import Cases
from reelgauge.operators.joins import join_lookup
from reelgauge.operators.replies import (
    coerce_answers,
    normalize_replies,
    parse_replies,
    successful_calls,
)
from reelgauge.rubric import (
    INTEGER_COLUMNS,
    LEVELS,
    NOT_AVAILABLE,
    RATING_COLUMNS,
    SECONDS_TO_SURPRISE,
)


def rubric_correlations(results: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of ratings, over the results where both are valid."""
    cases = Cases(["rating_a", "rating_b"], combinations(sorted(RATING_COLUMNS), 2))
    pair_counts = (
        cases.stack(results, ["a", "b"])
        .filter(is_valid_rating("a") & is_valid_rating("b"))
        .groupBy("case_no", "a", "b")
        .count()
    )

    def scaled_covariance_sql(x_col: str, y_col: str) -> str:
        # Use integer arithmetic so that a constant rating gives exactly 0.
        n = "CAST(count AS decimal(19, 0))"
        return f"double(sum({n}) * sum({n} * ({x_col} * {y_col})) - sum({n} * {x_col}) * sum({n} * {y_col}))"

    correlations = pair_counts.groupBy("case_no").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr(
            f"try_divide({scaled_covariance_sql('a', 'b')}, sqrt({scaled_covariance_sql('a', 'a')} * {scaled_covariance_sql('b', 'b')})) AS correlation"
        ),
    )
    return cases.complete(correlations, ["n_rows"])


def rescoring_consistency(results: DataFrame) -> DataFrame:
    """Compute the exact agreement rate and mean absolute difference between repeated scorings of a video.

    Videos are weighted equally. Per-video value counts avoid a self-join: they give the number of
    matching pairs directly, and the sum of differences adds each value once per smaller value and
    subtracts it once per larger value.
    """
    cases = Cases(["rating"], RATING_COLUMNS)
    rescored = join_lookup(
        results.select("video_id", *RATING_COLUMNS),
        results.groupBy("video_id").count().filter("count > 1").select("video_id"),
        ["video_id"],
    )
    values = cases.stack(rescored, ["value"], keep=["video_id"]).filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy("case_no", "video_id", "value").count()
    video_window = "PARTITION BY case_no, video_id ORDER BY value"
    cumulative_counts = value_counts.selectExpr(
        "*",
        f"sum(count) OVER ({video_window}) - count AS n_smaller",
        f"double(value) - first(value) OVER ({video_window}) AS excess",
    )
    video_stats = cumulative_counts.groupBy("case_no", "video_id").agg(
        F.expr("sum(count) * (sum(count) - 1) div 2 AS n_pairs"),
        F.expr("sum(count * (count - 1) div 2) AS n_equal"),
        F.expr(
            "sum(excess * count * (2 * n_smaller + count)) - sum(excess * count) * sum(count) AS total_diff"
        ),
    )
    rating_stats = (
        video_stats.filter("n_pairs > 0")
        .groupBy("case_no")
        .agg(
            F.expr("count(*) AS n_videos"),
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("avg(n_equal / n_pairs) AS exact_rate"),
            F.expr("avg(total_diff / n_pairs) AS mean_abs_diff"),
        )
    )
    return cases.complete(rating_stats, ["n_videos", "n_pairs"])


def answer_field_quality(call_log: DataFrame) -> DataFrame:
    """Count missing, declined, unparseable, out-of-range and valid answers for each numeric question."""
    cases = Cases(["field"], [(column, f"json.{column}") for column in INTEGER_COLUMNS])
    replies = coerce_answers(
        parse_replies(successful_calls(call_log)).filter("json_problem IS NULL")
    )
    in_range = f"IF(case_no = {INTEGER_COLUMNS.index(SECONDS_TO_SURPRISE)}, number >= 0, number IN {LEVELS})"
    count_conditions = {
        "n_replies": "true",
        "n_absent": "text IS NULL",
        "n_declined": f"text = '{NOT_AVAILABLE}'",
        "n_unusable": f"text <> '{NOT_AVAILABLE}' AND number IS NULL",
        "n_off_scale": f"NOT {in_range}",
        "n_valid": in_range,
    }
    field_counts = (
        cases.stack(replies, ["number", "text"])
        .groupBy("case_no")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return cases.complete(field_counts, list(count_conditions))


def rating_drift(call_log: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Compute the total variation distance between each rating's daily distribution and that of all prior days."""
    cases = Cases(["rating"], RATING_COLUMNS)
    replies = normalize_replies(call_log).withColumn(
        "call_date", local_date(F.col("called_at"), zone)
    )
    values = cases.stack(replies, ["value"], keep=["call_date"]).filter(
        is_valid_rating("value")
    )
    daily_stats = values.groupBy("call_date", "case_no").agg(
        F.expr("count(*) AS n_values"),
        F.expr("avg(value) AS mean_value"),
        *(F.expr(f"count_if(value = {level}) AS n_{level}") for level in LEVELS),
    )
    # Window partitions stay small, with one row per calendar day.
    prior_days_window = "OVER (PARTITION BY case_no ORDER BY call_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    abs_diffs = (
        f"abs(n_{level} / n_values - sum(n_{level}) {prior_days_window} / sum(n_values) {prior_days_window})"
        for level in LEVELS
    )
    return cases.label(
        daily_stats.selectExpr(
            "call_date",
            "case_no",
            "n_values",
            "mean_value",
            f"coalesce(sum(n_values) {prior_days_window}, 0) AS n_earlier",
            f"({' + '.join(abs_diffs)}) / 2 AS distance",
        )
    )
