"""Reconcile files, metadata and results, and report how mismatches would affect a rebuild.

Sources are unioned and aggregated rather than joined, so duplicate keys cannot cause fan-out.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge import schemas
from reelgauge.functions.paths import is_video, video_id_of
from reelgauge.operators.manifest import (
    drop_invalid_ids,
    filter_media,
    with_batch,
    with_video_id,
)
from reelgauge.operators.star import with_metadata_key
from reelgauge.rubric import LEVELS, RATING_COLUMNS
from reelgauge.sources.inputs import require_columns

# Maps (table, check) to a SQL expression for the number of flagged rows per video or creator.
_CHECKS = {
    ("video_metadata", "id_null"): "id_null",
    ("video_metadata", "id_unreadable"): "id_unreadable",
    (
        "video_metadata",
        "id_repeated",
    ): "IF(video_id IS NOT NULL AND video_metadata > 1, video_metadata, 0)",
    ("video_metadata", "lang_null"): "lang_null",
    ("video_metadata", "profile_conflict"): "profile_conflict",
    (
        "video_metadata",
        "unscored",
    ): "IF(video_id IS NOT NULL AND ai_results = 0, video_metadata, 0)",
    ("ai_results", "id_repeated"): "IF(ai_results > 1, ai_results, 0)",
    ("ai_results", "no_metadata"): "IF(video_metadata = 0, ai_results, 0)",
    ("ai_results", "rating_null"): "rating_null",
    ("ai_results", "off_scale"): "off_scale",
}


def _union_sources(*sources: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def check_star_inputs(metadata: DataFrame, results: DataFrame) -> DataFrame:
    """Count the input rows that would fail a star schema rebuild, be dropped from it or cause join fan-out."""
    require_columns(metadata, schemas.VIDEO_METADATA.names, "video metadata")
    require_columns(results, schemas.RESULTS.names, "results")
    ratings_sql = ", ".join(RATING_COLUMNS)
    flags = _union_sources(
        with_metadata_key(metadata).selectExpr(
            "video_id",
            "true AS video_metadata",
            "id IS NULL AS id_null",
            "id IS NOT NULL AND video_id IS NULL AS id_unreadable",
            "lang IS NULL AS lang_null",
        ),
        results.selectExpr(
            "video_id",
            "true AS ai_results",
            f"{' OR '.join(f'{rating} IS NULL' for rating in RATING_COLUMNS)} AS rating_null",
            f"least({ratings_sql}) < {LEVELS[0]} OR greatest({ratings_sql}) > {LEVELS[-1]} AS off_scale",
        ),
    )
    video_flag_counts = flags.groupBy("video_id").agg(
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in flags.columns[1:])
    )
    profile_conflicts = (
        metadata.filter("user_id IS NOT NULL")
        .groupBy("user_id", *schemas.PROFILE)
        .count()
        .groupBy("user_id")
        .agg(F.expr("IF(count(*) > 1, sum(count), 0) AS profile_conflict"))
    )
    checks_sql = ", ".join(
        f"""struct('{table}' AS table_name, '{check}' AS check_name,
                   coalesce(sum({table}), 0) AS n_rows, coalesce(sum({flagged_sql}), 0) AS n_flagged)"""
        for (table, check), flagged_sql in _CHECKS.items()
    )
    return (
        _union_sources(video_flag_counts, profile_conflicts)
        .selectExpr(f"array({checks_sql}) AS report")
        .selectExpr("inline(report)")
    )


def reconcile_sources(
    listing: DataFrame, prefix: str, metadata: DataFrame, results: DataFrame
) -> DataFrame:
    """Count each video's files, metadata rows and results, and the fact rows that a rebuild would produce."""
    files = drop_invalid_ids(with_video_id(filter_media(with_batch(listing, prefix))))
    sources = _union_sources(
        files.groupBy("video_id", "batch").agg(
            F.expr("count(*) AS files"), F.expr("sum(size_bytes) AS bytes")
        ),
        drop_invalid_ids(with_metadata_key(metadata)).selectExpr(
            "video_id", "lang IS NOT NULL AS has_lang"
        ),
        results.selectExpr("video_id", "true AS is_result"),
    )
    return sources.groupBy("video_id").agg(
        F.expr("coalesce(sum(files), 0) AS n_files"),
        F.expr("count(batch) AS n_batches"),
        F.expr("coalesce(sum(bytes), 0) AS total_bytes"),
        F.expr("count(has_lang) AS n_metadata"),
        F.expr("count(is_result) AS n_results"),
        F.expr("count_if(has_lang) * count(is_result) AS n_fact"),
    )


def batch_funnel(
    listing: DataFrame,
    prefix: str,
    call_log: DataFrame,
    metadata: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Count each batch's objects by funnel stage: listed, video file, valid id, answered, stored, in the fact table."""
    path = F.col("path")
    answered_paths = (
        call_log.filter("status = 'ok'")
        .selectExpr("path", "true AS answered")
        .distinct()
    )
    object_counts = (
        with_batch(listing.select("path"), prefix)
        .filter("batch IS NOT NULL")
        .join(answered_paths, "path", "left")
        .withColumn("is_video", is_video(path))
        .withColumn("video_id", F.when(F.col("is_video"), video_id_of(path)))
        .groupBy("batch", "video_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(is_video) AS videos"),
            F.expr("count(answered) AS answered"),
        )
    )
    sources = _union_sources(
        results.selectExpr("video_id", "true AS stored"),
        with_metadata_key(metadata)
        .filter("lang IS NOT NULL")
        .selectExpr("video_id", "true AS described"),
    )
    video_status = sources.groupBy("video_id").agg(
        F.expr("any(stored) AS stored"), F.expr("any(described) AS described")
    )
    return (
        object_counts.join(video_status, "video_id", "left")
        .groupBy("batch")
        .agg(
            F.expr("sum(n) AS n_objects"),
            F.expr("sum(videos) AS n_videos"),
            F.expr("sum(IF(video_id IS NOT NULL, n, 0)) AS n_named"),
            F.expr("sum(IF(video_id IS NOT NULL, answered, 0)) AS n_answered"),
            F.expr("sum(IF(stored, n, 0)) AS n_stored"),
            F.expr("sum(IF(stored AND described, n, 0)) AS n_in_fact"),
        )
    )
