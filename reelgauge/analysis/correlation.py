"""Rank correlations and trend lines between videos' mean ratings and mean engagement."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.stats import log_bucket, varies
from reelgauge.operators.cases import Cases
from reelgauge.operators.facts import Facts
from reelgauge.operators.ordering import assign_range_slices, with_cumulative_weight
from reelgauge.rubric import MAIN_RATINGS, RATING_COLUMNS, UNEXPECTEDNESS
from reelgauge.schemas import COUNTS, METRICS
from reelgauge.sources.inputs import create_small_dataframe

_BOTH_NOT_NULL = "x IS NOT NULL AND y IS NOT NULL"


def _aggregate_pair_weights(
    pairs: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each distinct ``(x, y)`` per group as ``weight`` and assign range slices for ranking."""
    return assign_range_slices(
        pairs.groupBy(*group_cols, "x", "y").agg(
            F.count("*").alias("weight"), *extra_aggs
        ),
        [*group_cols, "y"],
    )


def _rank_correlation(pair_weights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` per group from ``_aggregate_pair_weights`` output, using average ranks for ties.

    The high-cardinality metric ``y`` is ranked in parallel. Its ranks are then summed per value
    of the rating ``x``, leaving one row per distinct mean rating to rank. The many ties on a
    five-level scale therefore reduce the work instead of causing skew. Ranks are centred on 0, so
    a constant column has ranks of exactly 0.
    """
    ranked = with_cumulative_weight(pair_weights, group_cols, "y").withColumn(
        "rank_y", F.expr("(below + up_to - total) / 2")
    )
    sums_by_rating = ranked.groupBy(*group_cols, "x").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("max(total) AS total"),
        F.expr("sum(weight * rank_y) AS sum_y"),
        F.expr("sum(weight * rank_y * rank_y) AS sum_yy"),
    )
    rank_x = F.expr(
        f"sum(weight) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY x) - (weight + total) / 2"
    )
    correlations = (
        sums_by_rating.withColumn("rank_x", rank_x)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(weight) AS n_videos"),
            F.expr(
                "try_divide(sum(rank_x * sum_y), sqrt(sum(weight * rank_x * rank_x) * sum(sum_yy))) AS rho"
            ),
        )
    )
    return correlations.withColumn("rho", F.expr("IF(abs(rho) > 1, signum(rho), rho)"))


def _exact_spearman(video_means: DataFrame, cases: Cases) -> DataFrame:
    pair_weights = _aggregate_pair_weights(
        cases.stack(video_means, ["x", "y"]).filter(_BOTH_NOT_NULL), ["case_no"]
    )
    return cases.complete(_rank_correlation(pair_weights, ["case_no"]), ["n_videos"])


def rating_spearman(
    video_means: DataFrame,
    ratings: Sequence[str] = MAIN_RATINGS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Compute the exact Spearman correlation for each rating and metric, over the videos where both are non-null."""
    return _exact_spearman(
        video_means, Cases(["rating", "metric"], product(ratings, metrics))
    )


def spearman_by_language(
    facts: Facts, rating: str = UNEXPECTEDNESS, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the Spearman correlation of one rating with each metric, ranking within each language."""
    cases = Cases(["metric"], metrics)
    video_means = facts.per_video(by=["lang"], mean=[rating, *metrics])
    pair_weights = _aggregate_pair_weights(
        cases.stack(video_means, ["y"], keep=["lang", f"{rating} AS x"]),
        ["lang", "case_no"],
    )
    correlations = _rank_correlation(
        pair_weights.filter(_BOTH_NOT_NULL), ["lang", "case_no"]
    )
    groups = pair_weights.select("lang", "case_no").distinct()
    return cases.label(
        groups.join(correlations, ["lang", "case_no"], "left").fillna(0, ["n_videos"])
    )


def approx_spearman(
    video_means: DataFrame,
    ratings: Sequence[str] = RATING_COLUMNS,
    metrics: Sequence[str] = COUNTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Approximate Spearman correlations for many pairs to within ``tolerance``, using a bounded-size histogram.

    Metric values in the same narrow bucket are ranked as ties. This rotates the rank vector by an
    angle derived from the bucket sizes, and that angle bounds the error. Any pair whose error bound
    exceeds the tolerance falls back to the exact computation.
    """
    bucketed = video_means.withColumns(
        {f"band_{metric}": log_bucket(metric, 3 * tolerance) for metric in metrics}
    )
    cases = Cases(
        ["rating", "metric"],
        [(r, m, f"band_{m}") for r, m in product(ratings, metrics)],
    )
    pairs = cases.stack(bucketed, ["x", "value", "y"]).filter(_BOTH_NOT_NULL)
    pair_weights = _aggregate_pair_weights(
        pairs,
        ["case_no"],
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    bucket_stats = pair_weights.groupBy("case_no", "y").agg(
        F.expr("double(sum(weight)) AS n"),
        F.expr("min(lowest) < max(highest) AS is_mixed"),
    )
    lost_variance = "sum(IF(is_mixed, pow(n, 3) - n, 0))"
    retained_variance = "(pow(sum(n), 3) - sum(pow(n, 3)))"
    tolerance_checks = bucket_stats.groupBy("case_no").agg(
        F.expr(f"{lost_variance} > {tolerance**2} * {retained_variance} AS too_coarse")
    )
    estimates = cases.complete(
        _rank_correlation(pair_weights, ["case_no"]).join(tolerance_checks, "case_no"),
        ["n_videos"],
    )

    estimate_rows = estimates.collect()
    rows_within_tolerance = [row[:-1] for row in estimate_rows if not row.too_coarse]
    result = create_small_dataframe(
        video_means.sparkSession,
        rows_within_tolerance,
        estimates.drop("too_coarse").schema,
    )
    fallback_pairs = [
        (row.rating, row.metric) for row in estimate_rows if row.too_coarse
    ]
    return (
        result.unionByName(
            _exact_spearman(video_means, Cases(["rating", "metric"], fallback_pairs))
        )
        if fallback_pairs
        else result
    )


def rating_trend(
    video_means: DataFrame,
    ratings: Sequence[str] = MAIN_RATINGS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Fit a least-squares regression of each metric on each rating, returning the slope, intercept and R-squared."""
    cases = Cases(["rating", "metric"], product(ratings, metrics))
    regressions = (
        cases.stack(video_means, ["x", "y"])
        .filter(_BOTH_NOT_NULL)
        .groupBy("case_no")
        .agg(
            F.count("*").alias("n_videos"),
            F.when(varies("x"), F.regr_slope("y", "x")).alias("slope"),
            F.when(varies("x"), F.regr_intercept("y", "x")).alias("intercept"),
            F.when(varies("x") & varies("y"), F.regr_r2("y", "x")).alias("r2"),
        )
    )
    return cases.complete(regressions, ["n_videos"])
