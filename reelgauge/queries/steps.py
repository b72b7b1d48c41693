"""Queries that run each step of the nightly pipeline in isolation, so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.functions.instants import REPORTING_ZONE
from reelgauge.operators import manifest, star
from reelgauge.operators.cases import Cases
from reelgauge.operators.ordering import with_position
from reelgauge.operators.replies import (
    CALL_KEY,
    coerce_answers,
    parse_replies,
    successful_calls,
)
from reelgauge.plans.star import rebuild_dim_lang
from reelgauge.queries import sql
from reelgauge.queries.dataset import MEDIA_URI_ROOT, RUN_AT, Dataset
from reelgauge.rubric import ANSWER_COLUMNS, INTEGER_COLUMNS
from reelgauge.schemas import DETAILS, PROFILE
from reelgauge.scoring.runs import score_media
from reelgauge.sources.warehouse import Warehouse, format_run_id

_VIDEOS_SUBQUERY = f"(SELECT * FROM media_files WHERE {sql.IS_VIDEO})"


def filter_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the file listing to videos, regardless of path prefix."""
    return manifest.filter_media(Dataset(spark, data_dir)["media_files"])


FILTER_MEDIA_SQL = f"SELECT * FROM {_VIDEOS_SUBQUERY}"


def with_media_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the URI and MIME type used to send each video to the model."""
    return manifest.with_media_uri(filter_media(spark, data_dir), MEDIA_URI_ROOT)


WITH_MEDIA_URI_SQL = f"SELECT *, 'store://videos/' || path AS uri, 'video/mp4' AS mime_type FROM {_VIDEOS_SUBQUERY}"


def with_video_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``video_id`` parsed from each file name, or null if it cannot be parsed."""
    return manifest.with_video_id(filter_media(spark, data_dir))


WITH_VIDEO_ID_SQL = f"SELECT *, {sql.FILE_VIDEO_ID} AS video_id FROM {_VIDEOS_SUBQUERY}"


def drop_invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop videos whose file name has no valid id."""
    return manifest.drop_invalid_ids(with_video_id(spark, data_dir))


DROP_INVALID_IDS_SQL = f"{WITH_VIDEO_ID_SQL} WHERE video_id IS NOT NULL"


def split_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's successfully scored and rejected videos by stage and reason."""
    data = Dataset(spark, data_dir)
    outcomes = Warehouse(spark, data.output).outcomes(format_run_id(RUN_AT))
    records, rejects = score_media(
        data.store.manifest(), outcomes, data.nightly_scoring()
    )
    statuses = records.selectExpr("'done' AS stage", "'record' AS reason").union(
        rejects.select("stage", "reason")
    )
    return statuses.groupBy("stage", "reason").agg(F.count("*").alias("n_videos"))


SPLIT_FAILURES_SQL = f"""
WITH {sql.OUTCOMES_CTE}
SELECT fate[1] AS stage, fate[2] AS reason, count(*) AS n_videos
FROM (SELECT {sql.json_kind('response')} AS kind,
             CASE WHEN status IS NULL THEN ['name', 'bad_id'] WHEN status <> 'ok' THEN ['call', status]
                  WHEN kind IS NULL THEN ['parse', 'bad_json'] WHEN kind <> 'OBJECT' THEN ['parse', 'not_object']
                  ELSE ['done', 'record'] END AS fate
      FROM manifest LEFT JOIN outcomes USING (path))
GROUP BY ALL"""


def _load_parsed_replies(data: Dataset) -> DataFrame:
    return parse_replies(successful_calls(data["model_responses"]))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve raw answers from each response that is a single JSON object."""
    valid_replies = _load_parsed_replies(Dataset(spark, data_dir)).filter(
        "json_problem IS NULL"
    )
    return valid_replies.selectExpr(
        *CALL_KEY, *(f"json.{column}" for column in ANSWER_COLUMNS)
    )


PARSE_RESPONSES_SQL = f"""
WITH {sql.REPLIES_CTE}
SELECT path, attempt, {", ".join(f"{sql.member(repr(column))} ->> '$' AS {column}" for column in ANSWER_COLUMNS)}
FROM replies WHERE kind = 'OBJECT'"""


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by numeric question and coerced integer value, including null."""
    cases = Cases(["field"], INTEGER_COLUMNS)
    answers = coerce_answers(
        _load_parsed_replies(Dataset(spark, data_dir)).filter("json_problem IS NULL")
    )
    return cases.label(
        cases.stack(answers, ["value"])
        .groupBy("case_no", "value")
        .agg(F.count("*").alias("n_replies"))
    )


COERCE_RATINGS_SQL = f"""
WITH {sql.REPLIES_CTE}
SELECT field, {sql.coerce_integer(sql.member('field'))} AS value, count(*) AS n_replies
FROM (SELECT *, {sql.names(INTEGER_COLUMNS)} AS field FROM replies WHERE kind = 'OBJECT') GROUP BY ALL"""


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the permanent results table, validate and append the results, and return its contents."""
    data = Dataset(spark, data_dir)
    table = Warehouse(spark, data.output).results
    table.create()
    table.append(data["ai_results"])
    return table.read()


APPEND_RESULTS_SQL = "SELECT * FROM ai_results"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metadata table, validating that no column is missing."""
    return Dataset(spark, data_dir)["video_metadata"]


SCAN_TABLE_SQL = "SELECT * FROM video_metadata"


def with_metadata_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata id as a 64-bit ``video_id``, failing on an invalid id."""
    return star.validate_metadata(scan_table(spark, data_dir))


WITH_METADATA_KEY_SQL = f"WITH {sql.POSTS_CTE} SELECT * FROM posts"


def with_run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's timestamp and local date to the results."""
    return star.with_run_stamp(
        Dataset(spark, data_dir)["ai_results"], RUN_AT, REPORTING_ZONE
    )


WITH_RUN_STAMP_SQL = f"SELECT *, DATE '2024-01-31' AS analysis_date, {sql.RUN_TIMESTAMP} AS created_at FROM ai_results"


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct creator profiles in the metadata."""
    return star.distinct_members(scan_table(spark, data_dir), "user_id", *PROFILE)


DISTINCT_MEMBERS_SQL = (
    f"SELECT DISTINCT user_id, {sql.PROFILE_LIST} FROM video_metadata"
)


def with_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys 1..n to the sorted creator profiles, since ``user_id`` is not a unique key."""
    profiles = distinct_members(spark, data_dir)
    return with_position(profiles, profiles.columns, "profile_id")


WITH_SURROGATE_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {", ".join(f"{c} NULLS FIRST" for c in ("user_id", *PROFILE))}) AS profile_id
FROM ({DISTINCT_MEMBERS_SQL})"""


def join_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the metadata to the results on ``video_id`` (many-to-many), producing one denormalized table."""
    data = Dataset(spark, data_dir)
    posts = star.validate_metadata(data["video_metadata"]).select("video_id", *DETAILS)
    return star.join_scores(posts, data["ai_results"])


JOIN_SCORES_SQL = f"""
WITH {sql.POSTS_CTE} SELECT video_id, {sql.DETAIL_LIST}, {sql.ANSWER_LIST} FROM posts JOIN ai_results USING (video_id)"""


def lookup_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``dim_lang`` and look up the ``lang_id`` of each metadata row that has a language."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output)
    rebuild_dim_lang(warehouse, data["video_metadata"], RUN_AT)
    return star.lookup_lang(data["video_metadata"], warehouse.dim_lang.read()).select(
        "id", "lang", "lang_id"
    )


LOOKUP_LANG_WITHOUT_KEYS_SQL = (
    "SELECT id, lang FROM video_metadata WHERE lang IS NOT NULL"
)
