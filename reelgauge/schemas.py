"""Schema definitions for the input and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelgauge.rubric import HUMAN_FIELDS, MAIN_RATINGS, QUESTIONS

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP, DATE = TimestampType(), DateType()
EMBEDDING = ArrayType(FloatType())


def schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


METRICS = ("video_plays", "video_likes", "video_shares", "video_comments")
COUNTS = (
    "video_likes",
    "video_shares",
    "video_plays",
    "video_bookmarks",
    "video_comments",
)

ANSWERS = {q.column: STRING if q.kind == "text" else LONG for q in QUESTIONS}
PROFILE = {
    "user_name": STRING,
    "user_nickname": STRING,
    "user_signature": STRING,
    "user_followers": LONG,
    "user_videos": LONG,
}
MEASURES = {"create_time_iso": STRING, "duration": LONG, **dict.fromkeys(COUNTS, LONG)}
DETAILS = {
    "text": STRING,
    "gcs_path": STRING,
    "lang": STRING,
    "user_id": LONG,
    **PROFILE,
    **MEASURES,
}

MEDIA_FILES = schema(path=STRING, size_bytes=LONG, updated_at=TIMESTAMP)
VIDEO_METADATA = schema(id=STRING, **DETAILS)
METADATA_FEED = schema(record_id=LONG, fetched_at=TIMESTAMP, payload=STRING)
CALL_LOG = schema(
    path=STRING,
    attempt=LONG,
    called_at=TIMESTAMP,
    status=STRING,
    latency_ms=LONG,
    response=STRING,
)
RESULTS = schema(video_id=LONG, **ANSWERS)
HUMAN_LABELS = schema(
    video_id=LONG,
    rater_id=LONG,
    **dict.fromkeys(HUMAN_FIELDS, LONG),
    rated_at=TIMESTAMP
)
VALIDATION_RATINGS = schema(
    config_id=STRING, video_id=LONG, **dict.fromkeys(MAIN_RATINGS, LONG)
)
SWEEP_RESPONSES = schema(config_id=STRING, video_id=LONG, response=STRING)
KNOWLEDGE_DOCS = schema(doc_id=LONG, text=STRING, embedding=EMBEDDING)
SCORING_CONFIGS = schema(
    config_id=STRING,
    temperature=DOUBLE,
    top_p=DOUBLE,
    prompt_version=STRING,
    use_context=BOOLEAN,
)
RUBRIC_PROMPTS = schema(
    prompt_version=STRING,
    prompt_no=LONG,
    field_name=STRING,
    prompt_text=STRING,
    embedding=EMBEDDING,
)

INPUT_TABLES = {
    "media_files": MEDIA_FILES,
    "video_metadata": VIDEO_METADATA,
    "metadata_feed": METADATA_FEED,
    "model_responses": CALL_LOG,
    "ai_results": RESULTS,
    "human_labels": HUMAN_LABELS,
    "validation_ratings": VALIDATION_RATINGS,
    "sweep_responses": SWEEP_RESPONSES,
    "knowledge_docs": KNOWLEDGE_DOCS,
    "scoring_configs": SCORING_CONFIGS,
    "rubric_prompts": RUBRIC_PROMPTS,
}

STAMPED_RESULTS = schema(video_id=LONG, **ANSWERS, created_at=TIMESTAMP)
REJECTS = schema(
    path=STRING,
    stage=STRING,
    reason=STRING,
    attempts=LONG,
    response=STRING,
    error=STRING,
)
STAMPED_REJECTS = StructType([*REJECTS, *schema(created_at=TIMESTAMP)])
DIM_LANG = schema(lang_id=LONG, lang=STRING, created_at=TIMESTAMP)
DIM_USER = schema(user_id=LONG, **PROFILE, created_at=TIMESTAMP)
DIM_VIDEO = schema(video_id=LONG, text=STRING, gcs_path=STRING, created_at=TIMESTAMP)
FACT = schema(
    video_id=LONG,
    user_id=LONG,
    lang_id=LONG,
    **MEASURES,
    **ANSWERS,
    analysis_date=DATE,
    created_at=TIMESTAMP
)
FEED_RECORDS = schema(record_id=LONG, fetched_at=TIMESTAMP, video_id=LONG, **DETAILS)
FEED_QUARANTINE = schema(
    record_id=LONG, fetched_at=TIMESTAMP, payload=STRING, reason=STRING
)
MERGED_METADATA = schema(
    video_id=LONG, **DETAILS, record_id=LONG, fetched_at=TIMESTAMP, outcome=STRING
)
APPLIED_CHANGES = schema(
    video_id=LONG, fetched_at=TIMESTAMP, record_id=LONG, build=STRING
)
PROFILE_HISTORY = schema(
    user_id=LONG, version_no=LONG, **PROFILE, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)
