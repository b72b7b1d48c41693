"""Engagement by video duration, rating, timing of the surprise and posting week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.instants import (
    REPORTING_ZONE,
    parse_iso_timestamp,
    local_date,
    monday_of,
)
from reelgauge.functions.stats import is_valid_rating, weighted_mean
from reelgauge.operators.cases import Cases
from reelgauge.operators.facts import Facts, pooled_mean
from reelgauge.operators.ordering import (
    exact_median,
    assign_range_slices,
    weighted_quantiles,
    with_cumulative_weight,
)
from reelgauge.rubric import (
    UNEXPECTED_DESIRABILITY,
    EXPECTED_DESIRABILITY,
    INTENSITY,
    MAIN_RATINGS,
    SECONDS_TO_SURPRISE,
    UNEXPECTEDNESS,
)
from reelgauge.schemas import METRICS

_SHORT_NAMES = {UNEXPECTEDNESS: "unexpectedness", INTENSITY: "intensity"}


def _avg_name(column: str) -> str:
    return f"avg_{_SHORT_NAMES.get(column, column.removeprefix('video_'))}"


def _row_count_and_means(metrics: Sequence[str]) -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        *(pooled_mean(metric).alias(_avg_name(metric)) for metric in metrics),
    ]


def engagement_by_duration(facts: Facts, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Average each metric over the fact rows, grouped by video duration in whole seconds."""
    return (
        facts.per_video(by=["duration"], pool=metrics)
        .groupBy("duration")
        .agg(*_row_count_and_means(metrics))
    )


def peak_duration(
    facts: Facts, metrics: Sequence[str] = METRICS, min_videos: int = 1
) -> DataFrame:
    """Find the duration with the highest mean for each metric.

    Only durations with at least ``min_videos`` videos qualify. Ties go to the shorter duration.
    """
    summaries_sql = ", ".join(
        f"""struct('{metric}' AS metric, try_divide(sum(sum_{metric}), sum(count_{metric})) AS mean_value,
                   sum(count_{metric}) AS n_rows, count_if(count_{metric} > 0) AS n_videos)"""
        for metric in metrics
    )
    return (
        facts.per_video(by=["duration"], pool=metrics)
        .filter("duration IS NOT NULL")
        .groupBy("duration")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("duration", "inline(summaries)")
        .filter(f"n_videos >= {max(min_videos, 1)}")
        .groupBy("metric")
        .agg(
            F.expr(
                "min_by(struct(duration, mean_value, n_rows, n_videos), struct(-mean_value, duration)) AS peak"
            )
        )
        .select("metric", "peak.*")
    )


def aggregate_by_video(
    facts: Facts, columns: Sequence[str] = (*MAIN_RATINGS, *METRICS)
) -> DataFrame:
    """Return one row per video with the mean of each column over its fact rows, keeping the column names."""
    return facts.per_video(mean=columns)


def video_averages(video_means: DataFrame) -> DataFrame:
    """Rename the per-video mean columns to the names used in charts, such as ``avg_plays``."""
    return video_means.withColumnsRenamed(
        {
            c: _avg_name(c)
            for c in video_means.columns
            if c not in ("video_id", "n_rows")
        }
    )


def engagement_by_rating(
    facts: Facts,
    ratings: Sequence[str] = MAIN_RATINGS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Average each metric by rating and level, including out-of-range levels."""
    cases = Cases(["rating"], ratings)
    videos = facts.per_video(by=ratings, pool=metrics)
    levels = cases.stack(videos, ["level"], keep=videos.drop(*ratings).columns).filter(
        "level IS NOT NULL"
    )
    return cases.label(
        levels.groupBy("case_no", "level").agg(*_row_count_and_means(metrics))
    )


def engagement_quantiles(facts: Facts, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute the p50, p90 and p99 of each metric per surprise level. These are robust to viral outliers."""
    cases = Cases(["metric"], metrics)
    rated_facts = facts.weighted(UNEXPECTEDNESS, *metrics).filter(
        is_valid_rating(UNEXPECTEDNESS)
    )
    values = cases.stack(
        rated_facts, ["value"], keep=[f"{UNEXPECTEDNESS} AS level", "weight"]
    )
    return cases.label(
        weighted_quantiles(
            values, ["level", "case_no"], "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
        )
    )


def engagement_cube(facts: Facts, band_seconds: int = 15) -> DataFrame:
    """Compute totals and exact distinct counts by language, duration band and surprise level, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (language = 4, band = 2, level = 1), which
    distinguishes subtotals from nulls in the data.

    Spark's ``cube`` with two distinct counts would shuffle up to 24 copies of each row. Instead, each
    video and each creator is pre-aggregated at the finest grain, then rolled up within its partition.
    """
    dimension_bits = {"lang": 4, "duration_band": 2, "level": 1}
    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_rows", "total_plays", "total_likes")
    ]
    members = facts.weighted(
        "lang", "duration", "user_id", "video_plays", "video_likes", UNEXPECTEDNESS
    ).selectExpr(
        "lang",
        f"duration - pmod(duration, {band_seconds}) AS duration_band",
        f"{UNEXPECTEDNESS} AS level",
        """stack(2, true, video_id, weight, video_plays * weight, video_likes * weight,
                    false, user_id, NULL, NULL, NULL) AS (is_video, member, n_rows, total_plays, total_likes)""",
    )
    rolled_up = (
        members.groupBy("is_video", "member", *dimension_bits)
        .agg(*sum_aggs)
        .repartition("member")
        .withColumn(
            "rolled_up",
            F.expr(f"explode(sequence(0L, {sum(dimension_bits.values())}L))"),
        )
        .withColumns(
            {
                name: F.expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy("is_video", "member", "rolled_up", *dimension_bits)
        .agg(*sum_aggs)
    )
    cube = rolled_up.groupBy("rolled_up", *dimension_bits).agg(
        *sum_aggs,
        F.expr("count_if(is_video) AS n_videos"),
        F.expr("count(member) FILTER (WHERE NOT is_video) AS n_creators"),
    )
    return cube.select(
        "rolled_up",
        *dimension_bits,
        "n_rows",
        "n_videos",
        "n_creators",
        "total_plays",
        "total_likes",
    )


def surprise_timing_engagement(facts: Facts) -> DataFrame:
    """Aggregate plays and shares by when the surprise occurs, in tenths of the video's duration."""
    valid_facts = facts.weighted(
        "duration", "video_plays", "video_shares", SECONDS_TO_SURPRISE
    ).filter(
        f"duration > 0 AND {SECONDS_TO_SURPRISE} BETWEEN 0 AND duration AND video_plays IS NOT NULL"
    )
    timing_bucket = F.expr(
        f"least(10 * CAST({SECONDS_TO_SURPRISE} AS decimal(19, 0)) div duration, 9) AS tenth"
    )
    plays_histogram = valid_facts.groupBy(timing_bucket, "video_plays").agg(
        F.expr("sum(weight) AS weight"),
        F.expr("sum(double(video_shares) * weight) AS sum_shares"),
        F.expr("sum(IF(video_shares IS NULL, 0, weight)) AS count_shares"),
    )
    cumulative_weights = with_cumulative_weight(
        assign_range_slices(plays_histogram, ["tenth", "video_plays"]),
        ["tenth"],
        "video_plays",
    )
    return cumulative_weights.groupBy("tenth").agg(
        F.sum("weight").alias("n_rows"),
        weighted_mean("video_plays").alias("avg_plays"),
        exact_median("video_plays").alias("median_plays"),
        pooled_mean("shares").alias("avg_shares"),
    )


def desirability_gap_engagement(facts: Facts) -> DataFrame:
    """Compute likes, shares and comments per play by surprise level and desirability gap (unexpected - expected)."""
    rate_metrics = {
        "like_rate": "video_likes",
        "share_rate": "video_shares",
        "comment_rate": "video_comments",
    }
    rate_terms = {}
    for rate, metric in rate_metrics.items():
        has_valid_counts = F.expr(f"video_plays > 0 AND {metric} >= 0")
        rate_terms[f"{rate}_count"] = F.when(has_valid_counts, F.col(metric))
        rate_terms[f"{rate}_plays"] = F.when(has_valid_counts, F.col("video_plays"))
    return (
        facts.derive(**rate_terms)
        .per_video(
            by=[EXPECTED_DESIRABILITY, UNEXPECTED_DESIRABILITY, UNEXPECTEDNESS],
            pool=list(rate_terms),
        )
        .filter(
            is_valid_rating(EXPECTED_DESIRABILITY)
            & is_valid_rating(UNEXPECTED_DESIRABILITY)
            & is_valid_rating(UNEXPECTEDNESS)
        )
        .groupBy(
            F.expr(f"{UNEXPECTED_DESIRABILITY} - {EXPECTED_DESIRABILITY} AS gap"),
            F.expr(f"{UNEXPECTEDNESS} AS level"),
        )
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            *(
                F.expr(f"sum(sum_{rate}_count) / sum(sum_{rate}_plays) AS {rate}")
                for rate in rate_metrics
            ),
        )
    )


def weekly_trend(facts: Facts, zone: str = REPORTING_ZONE) -> DataFrame:
    """Compute mean surprise and plays per local posting week, with a trailing four-week moving average of plays.

    Rows with an unparseable posting time are grouped under a null ``week_start``.
    """
    week_start = monday_of(
        local_date(parse_iso_timestamp(F.col("create_time_iso")), zone)
    )
    videos = facts.derive(week_start=week_start).per_video(
        by=["week_start"], pool=[UNEXPECTEDNESS, "video_plays"]
    )
    weekly_stats = videos.groupBy("week_start").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_videos"),
        pooled_mean(UNEXPECTEDNESS).alias("avg_unexpectedness"),
        pooled_mean("video_plays").alias("avg_plays"),
        F.expr("sum(sum_video_plays) AS sum_plays"),
        F.expr("sum(count_video_plays) AS count_plays"),
    )
    # Explode each week so its plays also count towards the next three, handling missing weeks without a global sort.
    exploded_weeks = weekly_stats.selectExpr(
        "*", "explode(sequence(0, 3)) AS weeks_later"
    )
    return (
        exploded_weeks.groupBy(
            F.expr("date_add(week_start, 7 * weeks_later) AS week_start")
        )
        .agg(
            F.expr(
                "max(IF(weeks_later = 0, struct(n_rows, n_videos, avg_unexpectedness, avg_plays), NULL)) AS own"
            ),
            pooled_mean("plays").alias("moving"),
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "week_start",
            "own.*",
            "IF(week_start IS NULL, NULL, moving) AS avg_plays_4w",
        )
    )
