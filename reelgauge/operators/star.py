"""The star schema: three dimensions and a fact table built from metadata and model results."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelgauge import schemas
from reelgauge.errors import InvalidInputError
from reelgauge.functions.instants import REPORTING_ZONE, timestamp_literal, local_date
from reelgauge.functions.integers import plain_integer
from reelgauge.operators.joins import (
    HotKey,
    is_hot,
    join_dimension,
    select_hot_keys,
    salted_join,
)
from reelgauge.operators.ordering import with_surrogate_key
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently
from reelgauge.sources.inputs import require_columns

_INVALID_ID_CONDITION = "id IS NOT NULL AND video_id IS NULL"


def with_metadata_key(metadata: DataFrame) -> DataFrame:
    """Add ``video_id``: the string or integer ``id`` as a 64-bit integer, or null if it cannot be parsed."""
    raw_id = F.col("id")
    is_integer = isinstance(metadata.schema["id"].dataType, IntegralType)
    return metadata.withColumn(
        "video_id",
        raw_id.cast("long") if is_integer else plain_integer(raw_id.cast("string")),
    )


def _prepare_metadata(metadata: DataFrame) -> DataFrame:
    return with_metadata_key(
        require_columns(metadata, schemas.VIDEO_METADATA.names, "video metadata")
    )


def validate_metadata(metadata: DataFrame) -> DataFrame:
    """Apply ``with_metadata_key``, raising on a missing column or an unparseable id. Null ids are allowed."""
    posts = _prepare_metadata(metadata)
    n_invalid, example_id = (
        posts.filter(_INVALID_ID_CONDITION).selectExpr("count(*)", "min(id)").first()
    )
    if n_invalid:
        raise InvalidInputError(
            f"video metadata: {n_invalid} ids are not 64-bit integers, such as {example_id!r}"
        )
    return posts


class StarInputs(NamedTuple):
    """Validated metadata keyed by ``video_id``, its distinct languages, and the hot video keys to salt in joins."""

    posts: DataFrame
    languages: DataFrame
    hot_videos: list[HotKey]


def prepare_star_inputs(metadata: DataFrame, results: DataFrame) -> StarInputs:
    """Run the ``validate_metadata`` checks and find languages and hot keys in one column-pruned scan.

    ``results`` is only used to detect hot keys, so it may include the ids of pending results.
    """
    posts = _prepare_metadata(metadata)
    tagged_keys = (
        posts.selectExpr(
            "video_id",
            "lang",
            f"explode(array(if({_INVALID_ID_CONDITION}, 'bad_id', 'video'), 'lang')) AS about",
        )
        .selectExpr(
            "about",
            "if(about = 'video', video_id, NULL)",
            "if(about = 'lang', lang, NULL)",
            "true",
        )
        .union(results.selectExpr("'video'", "video_id", "NULL", "false"))
        .toDF("about", "video_id", "lang", "is_post")
    )
    key_counts = tagged_keys.groupBy("about", "video_id", "lang").agg(
        F.expr("greatest(count_if(is_post), 1) AS n_left"),
        F.expr("greatest(count_if(NOT is_post), 1) AS n_right"),
    )
    summary = materialize(
        key_counts.filter(
            (F.col("about") != "video") | (F.isnotnull("video_id") & is_hot())
        )
    )
    all_ids_valid, hot_videos = run_concurrently(
        metadata.sparkSession,
        summary.filter("about = 'bad_id'").isEmpty,
        lambda: select_hot_keys(
            summary.filter("about = 'video'").select("video_id", "n_left", "n_right")
        ),
    )
    languages = summary.filter("about = 'lang'").select("lang")
    return StarInputs(
        posts if all_ids_valid else validate_metadata(metadata), languages, hot_videos
    )


def with_run_stamp(
    df: DataFrame, run_at: datetime, time_zone: str | None = None
) -> DataFrame:
    """Add the run timestamp as ``created_at`` and, given a time zone, its local date as ``analysis_date``."""
    run_timestamp = timestamp_literal(run_at)
    with_date = (
        df.withColumn("analysis_date", local_date(run_timestamp, time_zone))
        if time_zone
        else df
    )
    return with_date.withColumn("created_at", run_timestamp)


def distinct_members(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``. Nulls are kept, and strings are compared exactly."""
    return metadata.select(*columns).distinct()


def join_scores(
    posts: DataFrame, results: DataFrame, hot_keys: list[HotKey] | None = None
) -> DataFrame:
    """Inner-join metadata to results on ``video_id``. Duplicate keys on either side fan out."""
    return salted_join(posts, results, ["video_id"], hot_keys)


def lookup_lang(posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``lang_id`` from the language dimension. The inner join drops rows with a null language."""
    return join_dimension(posts, languages.select("lang", "lang_id"), ["lang"])


def build_language_dimension(metadata: DataFrame, run_at: datetime) -> DataFrame:
    """Build one row per language, including null, with surrogate keys 1..n."""
    languages = with_surrogate_key(
        distinct_members(metadata, "lang"), ["lang"], "lang_id"
    )
    return with_run_stamp(languages.select("lang_id", "lang"), run_at)


def build_new_language_rows(
    metadata: DataFrame, existing: DataFrame, run_at: datetime
) -> DataFrame:
    """Build dimension rows for languages missing from ``existing``, with surrogate keys above its maximum."""
    max_lang_id = existing.agg(F.max("lang_id")).first()[0] or 0
    new_languages = (
        distinct_members(metadata, "lang").dropna().join(existing, "lang", "left_anti")
    )
    return build_language_dimension(new_languages, run_at).withColumn(
        "lang_id", F.col("lang_id") + max_lang_id
    )


def build_user_dimension(metadata: DataFrame, run_at: datetime) -> DataFrame:
    """Build one row per distinct profile, so a creator whose profile changed has several rows."""
    return with_run_stamp(
        distinct_members(metadata, "user_id", *schemas.PROFILE), run_at
    )


def build_video_dimension(
    posts: DataFrame,
    results: DataFrame,
    run_at: datetime,
    hot_keys: list[HotKey] | None = None,
) -> DataFrame:
    """Return the caption and file location of scored videos, one row per metadata row and matching result."""
    scored = join_scores(
        posts.select("video_id", "text", "gcs_path"),
        results.select("video_id"),
        hot_keys,
    )
    return with_run_stamp(scored, run_at)


def build_fact_rows(
    posts: DataFrame,
    results: DataFrame,
    languages: DataFrame,
    run_at: datetime,
    time_zone: str = REPORTING_ZONE,
    hot_keys: list[HotKey] | None = None,
) -> DataFrame:
    """Join engagement counts to model answers, one row per result and matching metadata row with a language."""
    measures = lookup_lang(
        posts.selectExpr("video_id", "user_id", "lang", *schemas.MEASURES), languages
    )
    scored = join_scores(
        measures.drop("lang"), results.selectExpr(*schemas.RESULTS.names), hot_keys
    )
    return with_run_stamp(scored, run_at, time_zone).selectExpr(*schemas.FACT.names)
