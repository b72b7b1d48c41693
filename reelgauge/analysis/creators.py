"""Reports by creator. All are plain aggregations, so map-side partial aggregation handles skewed creator keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.stats import log_count, is_valid_rating, weighted_mean
from reelgauge.operators.cases import Cases
from reelgauge.operators.facts import Facts
from reelgauge.operators.star import distinct_members
from reelgauge.rubric import LEVELS, UNEXPECTEDNESS
from reelgauge.schemas import METRICS, PROFILE


def within_creator_effect(
    facts: Facts, rating: str = UNEXPECTEDNESS, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the pooled and within-creator (fixed effects) slopes of log engagement on a rating.

    If the within-creator slope is much flatter, the association comes from differences between
    creators rather than from the surprise itself.
    """
    cases = Cases(["metric"], metrics)
    videos = facts.per_video(mean=[rating, *metrics], least=["user_id"])
    log_transformed = videos.withColumns(
        {metric: log_count(metric) for metric in metrics}
    )
    observations = cases.stack(
        log_transformed, ["y"], keep=["min_user_id AS creator", f"{rating} AS x"]
    ).dropna()
    creator_stats = observations.groupBy("case_no", "creator").agg(
        F.expr("count(*) AS n"),
        F.expr("min(x) AS lowest"),
        F.expr("max(x) AS highest"),
        F.expr("sum(x) AS sx"),
        F.expr("sum(y) AS sy"),
        F.expr("regr_sxx(y, x) AS sxx"),
        F.expr("regr_sxy(y, x) AS sxy"),
    )
    pooled_sxy = "sum(sxy + sx * sy / n) - sum(sx) * sum(sy) / sum(n)"
    pooled_sxx = "sum(sxx + sx * sx / n) - sum(sx) * sum(sx) / sum(n)"
    slopes = creator_stats.groupBy("case_no").agg(
        F.expr("sum(n) AS n_videos"),
        F.expr("count(*) AS n_creators"),
        F.expr(
            f"IF(min(lowest) < max(highest), try_divide({pooled_sxy}, {pooled_sxx}), NULL) AS pooled_slope"
        ),
        F.expr(
            "IF(bool_or(lowest < highest), try_divide(sum(sxy), sum(sxx)), NULL) AS within_slope"
        ),
    )
    return cases.complete(slopes, ["n_videos", "n_creators"])


def creator_scorecard(facts: Facts, profiles: DataFrame) -> DataFrame:
    """Summarize each creator's reach and surprise ratings, counting each video once.

    ``profiles`` is the metadata or ``dim_user``; it also covers videos that were never scored.
    """
    videos = (
        facts.weighted("user_id", "video_plays", UNEXPECTEDNESS)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id", "video_id")
        .agg(
            F.max("video_plays").alias("plays"),
            weighted_mean(UNEXPECTEDNESS).alias("surprise"),
        )
    )
    creator_stats = videos.groupBy("user_id").agg(
        F.expr("count(*) AS n_videos"),
        F.expr("sum(plays) AS total_plays"),
        F.expr("avg(surprise) AS avg_unexpectedness"),
        F.expr(
            "min_by(video_id, IF(plays IS NULL, NULL, struct(-plays, video_id))) AS top_video_id"
        ),
    )
    profile_stats = (
        distinct_members(profiles, "user_id", *PROFILE)
        .groupBy("user_id")
        .agg(
            F.expr("max(user_followers) AS max_followers"),
            F.expr("count(*) AS n_profiles"),
        )
    )
    return creator_stats.join(profile_stats, "user_id")


def approx_distinct_creators(facts: Facts, precision: int = 14) -> DataFrame:
    """Estimate the distinct creators and videos at or above each surprise level, per language.

    Each row is added only to the HyperLogLog sketches for its own level, which are then merged
    into the lower levels. The default ``precision`` has a standard error of 0.8%.
    """
    level_sketches = (
        facts.weighted("lang", "user_id", UNEXPECTEDNESS)
        .filter(is_valid_rating(UNEXPECTEDNESS))
        .groupBy("lang", UNEXPECTEDNESS)
        .agg(
            F.expr("sum(weight) AS n_rows"),
            F.expr(f"hll_sketch_agg(user_id, {precision}) AS creators"),
            F.expr(f"hll_sketch_agg(video_id, {precision}) AS videos"),
        )
    )
    exploded_sketches = level_sketches.selectExpr(
        "*", f"explode(sequence({LEVELS[0]}L, {UNEXPECTEDNESS})) AS min_level"
    )
    return exploded_sketches.groupBy("lang", "min_level").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(creators)) AS approx_creators"),
        F.expr("hll_sketch_estimate(hll_union_agg(videos)) AS approx_videos"),
    )
