"""Tables maintained by the streaming jobs."""

from pyspark.sql import SparkSession

from reelgauge.rubric import HUMAN_FIELDS
from reelgauge.schemas import (
    ANSWERS,
    BOOLEAN,
    DETAILS,
    DOUBLE,
    FEED_QUARANTINE,
    LONG,
    REJECTS,
    STRING,
    TIMESTAMP,
    schema,
)
from reelgauge.sources.tables import Table

_CALL = {
    "path": STRING,
    "attempt": LONG,
    "called_at": TIMESTAMP,
    "video_id": LONG,
    "outcome": STRING,
}
_SPAN = {
    "started_at": TIMESTAMP,
    "ended_at": TIMESTAMP,
    "n_calls": LONG,
    "n_files": LONG,
    "n_ok": LONG,
}

SCORED_MEDIA = schema(
    path=STRING, batch=STRING, updated_at=TIMESTAMP, video_id=LONG, **ANSWERS
)
CLEANED_REPLIES = schema(**_CALL, **ANSWERS)
REPLY_QUARANTINE = schema(**_CALL, response=STRING)
CALL_HEALTH = schema(
    window_start=TIMESTAMP,
    **dict.fromkeys(("n_calls", "n_ok", "n_quota", "n_error", "n_retries"), LONG),
    quota_rate=DOUBLE,
    avg_latency_ms=DOUBLE,
)
ANSWER_TIMES = schema(path=STRING, answered_at=TIMESTAMP)
SCORING_DELAYS = schema(
    path=STRING,
    updated_at=TIMESTAMP,
    answered_at=TIMESTAMP,
    delay_ms=LONG,
    overdue=BOOLEAN,
)
FILE_SLOTS = schema(batch=STRING, path=STRING, slot=LONG)
BATCH_SLOTS = schema(batch=STRING, slot=LONG, previous_slot=LONG, **_SPAN)
SCORING_SESSIONS = schema(batch=STRING, **_SPAN)
LATEST_METADATA = schema(
    video_id=LONG,
    record_id=LONG,
    fetched_at=TIMESTAMP,
    first_fetched_at=TIMESTAMP,
    n_records=LONG,
    **DETAILS,
)
BENCHMARKS = schema(video_id=LONG, n_labels=LONG, **dict.fromkeys(HUMAN_FIELDS, LONG))
SETTING_ACCURACY = schema(
    config_id=STRING, n_cases=LONG, n_pairs=LONG, total_error=DOUBLE, mae=DOUBLE
)


class LiveTables:
    """The streaming jobs' tables under one root directory. Each is created by its first micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.scored_media = Table(spark, f"{root}/scored_media", SCORED_MEDIA)
        self.media_rejects = Table(spark, f"{root}/media_rejects", REJECTS)
        self.cleaned_replies = Table(spark, f"{root}/cleaned_replies", CLEANED_REPLIES)
        self.reply_quarantine = Table(
            spark, f"{root}/reply_quarantine", REPLY_QUARANTINE
        )
        self.call_health = Table(
            spark, f"{root}/call_health", CALL_HEALTH, key=["window_start"]
        )
        self.answer_times = Table(
            spark, f"{root}/answer_times", ANSWER_TIMES, sort_by=["answered_at"]
        )
        self.scoring_delays = Table(
            spark,
            f"{root}/scoring_delays",
            SCORING_DELAYS,
            key=["path"],
            sort_by=["updated_at"],
        )
        self.file_slots = Table(
            spark, f"{root}/file_slots", FILE_SLOTS, sort_by=["batch"]
        )
        self.batch_slots = Table(
            spark, f"{root}/batch_slots", BATCH_SLOTS, sort_by=["batch"]
        )
        self.scoring_sessions = Table(
            spark, f"{root}/scoring_sessions", SCORING_SESSIONS, key=["batch"]
        )
        self.latest_metadata = Table(
            spark, f"{root}/latest_metadata", LATEST_METADATA, key=["video_id"]
        )
        self.record_quarantine = Table(
            spark, f"{root}/record_quarantine", FEED_QUARANTINE
        )
        self.benchmarks = Table(
            spark, f"{root}/benchmarks", BENCHMARKS, key=["video_id"]
        )
        self.setting_accuracy = Table(
            spark, f"{root}/setting_accuracy", SETTING_ACCURACY, key=["config_id"]
        )

    def outcomes(self, load_id: str) -> Table:
        """Return the table of raw model call outcomes for one micro-batch."""
        return Table(self.spark, f"{self.root}/scoring_outcomes/{load_id}")
