"""Tests for streaming jobs with late data, duplicate delivery, and crashes between writes within a micro-batch."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.schemas import INPUT_TABLES
from reelgauge.scoring.calls import Scoring
from reelgauge.sources.tables import Table
from reelgauge.streaming.agreement import live_agreement
from reelgauge.streaming.monitoring import call_health, scoring_delay
from reelgauge.streaming.runner import StreamOptions, read_landed
from reelgauge.streaming.scoring import clean_responses, score_new_media
from reelgauge.streaming.sessions import scoring_sessions
from reelgauge.streaming.tables import LiveTables
from reelgauge.streaming.warehouse import fact_append, latest_metadata
from tests.building import (
    START,
    make_arrow_table,
    at_minute,
    make_feed_record,
    make_dataframe,
)
from tests.comparing import collect_sorted_tuples
from tests.scorers import NO_WAIT_POLICY

DAY = 24 * 60


@dataclass
class LandingZone:
    """A landing zone with one directory of incoming files per input table."""

    spark: SparkSession
    root: Path

    def land(self, table_name: str, rows: Iterable[Mapping]) -> None:
        (self.root / table_name).mkdir(exist_ok=True)
        staging_path = self.root / "unfinished"
        pq.write_table(make_arrow_table(table_name, rows), staging_path)
        staging_path.rename(self.root / table_name / f"{uuid.uuid4().hex}.parquet")

    def stream(self, table_name: str) -> DataFrame:
        return read_landed(
            self.spark, str(self.root / table_name), INPUT_TABLES[table_name]
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def live(spark, tmp_path) -> LiveTables:
    return LiveTables(spark, str(tmp_path / "live"))


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "progress"), state_partitions=2)


def crash_and_restart(
    start_query: Callable[[], StreamingQuery], after_writes: int = 1
) -> None:
    """Fail the query after ``after_writes`` writes, before it commits its checkpoint, then rerun it to completion."""
    original_write = Table._write
    completed_writes = []

    def write_then_fail(*args) -> None:
        completed_writes.append(original_write(*args))
        if len(completed_writes) == after_writes:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        start_query().awaitTermination()
    start_query().awaitTermination()


def call(
    path: str, attempt: int, minute: float, status: str = "ok", **extra_fields
) -> dict:
    return {
        "path": path,
        "attempt": attempt,
        "called_at": at_minute(minute),
        "status": status,
        **extra_fields,
    }


def minute_of(column: str) -> str:
    return f"(unix_seconds({column}) - {START.timestamp():.0f}) / 60"


def test_each_landed_video_is_scored_once(landing, live, options, scorer):
    def start_query() -> StreamingQuery:
        scoring_spec = Scoring(scorer, policy=NO_WAIT_POLICY)
        return score_new_media(
            landing.stream("media_files"),
            "in/",
            "store://",
            scoring_spec,
            live,
            options,
        )

    landing.land(
        "media_files",
        [{"path": path} for path in ("in/b/1.mp4", "in/broken/2.mp4", "out/b/3.mp4")],
    )
    crash_and_restart(start_query, after_writes=3)
    landing.land(
        "media_files",
        [{"path": path} for path in ("in/b/1.mp4", "in/a/4.mp4", "in/a/x.mp4")],
    )
    start_query().awaitTermination()
    assert scorer.asked() == ["1.mp4", "2.mp4", "4.mp4"]
    assert collect_sorted_tuples(
        live.scored_media.read(), "video_id", "batch", UNEXPECTEDNESS
    ) == [(1, "b", 4), (4, "a", 4)]
    assert collect_sorted_tuples(live.media_rejects.read(), "path", "stage") == [
        ("in/a/x.mp4", "name"),
        ("in/broken/2.mp4", "call"),
    ]


def test_each_reply_is_routed_once(landing, live, options):
    def start_query() -> StreamingQuery:
        return clean_responses(landing.stream("model_responses"), live, options)

    # Synthetic replies: one valid, one that is not JSON, and one for a non-video file.
    valid_reply = call("1.mp4", 1, 0, response=f'{{"{UNEXPECTEDNESS}": "5"}}')
    non_json_reply = call("2.mp4", 1, 0, response="Sure!")
    landing.land(
        "model_responses",
        [
            valid_reply,
            valid_reply,
            non_json_reply,
            call("3.mp4", 1, 400 * DAY, "quota"),
        ],
    )
    crash_and_restart(start_query)
    landing.land(
        "model_responses",
        [valid_reply, non_json_reply, call("4.jpg", 1, 0, response="{}")],
    )
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        live.cleaned_replies.read(), "video_id", UNEXPECTEDNESS
    ) == [(1, 5)]
    assert collect_sorted_tuples(
        live.reply_quarantine.read(), "outcome", "response"
    ) == [("bad_id", "{}"), ("bad_reply", "Sure!")]


def test_late_call_updates_its_window_and_duplicates_are_dropped_before_state_store(
    landing, live, options
):
    def start_query() -> StreamingQuery:
        return call_health(landing.stream("model_responses"), live, options)

    throttled_call = call("1.mp4", 1, 0, "quota", latency_ms=1)
    landing.land(
        "model_responses", [throttled_call] * 5000 + [call("2.mp4", 1, 30 * DAY, "OK")]
    )
    first_run = start_query()
    first_run.awaitTermination()
    dedupe_operator = next(
        operator
        for operator in first_run.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0

    landing.land(
        "model_responses",
        [throttled_call, call("1.mp4", 2, 9.99, latency_ms=40), call("3.mp4", 1, 10)],
    )
    crash_and_restart(start_query)
    assert collect_sorted_tuples(
        live.call_health.read(), minute_of("window_start"), "* EXCEPT (window_start)"
    ) == [
        (0, 2, 1, 1, 0, 1, 0.5, 40),
        (10, 1, 1, 0, 0, 0, 0, None),
        (30 * DAY, 1, 0, 0, 1, 0, 0, None),
    ]


def test_stream_with_trigger_interval_keeps_running(landing, live, options):
    landing.land("model_responses", [])
    query = call_health(
        landing.stream("model_responses"),
        live,
        replace(options, interval="100 milliseconds"),
    )
    try:
        for attempt in (1, 2):
            landing.land("model_responses", [call("1.mp4", attempt, 0)])
            # The first call may return based on a file listing that started just before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_tuples(live.call_health.read(), "n_calls") == [
                (attempt,)
            ]
    finally:
        query.stop()


def test_late_call_merges_two_sessions(landing, live, options):
    def start_query() -> StreamingQuery:
        return scoring_sessions(landing.stream("model_responses"), "", live, options)

    def collect_sessions() -> list[tuple]:
        boundary_exprs = map(minute_of, ("started_at", "ended_at"))
        return collect_sorted_tuples(
            live.scoring_sessions.read(), *boundary_exprs, "n_calls", "n_files", "n_ok"
        )

    first_call = call("a/1.mp4", 1, 0, "quota")
    landing.land(
        "model_responses",
        [
            first_call,
            call("a/1.mp4", 3, 60),
            call("a/2.mp4", 1, 90.5),
            call("3.mp4", 1, 30),
        ],
    )
    start_query().awaitTermination()
    assert collect_sessions() == [
        (0, 0, 1, 1, 0),
        (60, 60, 1, 1, 1),
        (90.5, 90.5, 1, 1, 1),
    ]
    landing.land(
        "model_responses",
        [first_call, call("a/1.mp4", 2, 30, "quota"), call("a/4.mp4", 1, 1)],
    )
    crash_and_restart(start_query, after_writes=2)
    assert collect_sessions() == [(0, 60, 4, 2, 2), (90.5, 90.5, 1, 1, 1)]


def test_videos_join_responses_regardless_of_arrival_order(landing, live, options):
    def start_query() -> StreamingQuery:
        return scoring_delay(
            landing.stream("media_files"),
            landing.stream("model_responses"),
            "",
            live,
            options,
        )

    landing.land(
        "media_files", [{"path": f"{name}.mp4", "updated_at": START} for name in "abcd"]
    )
    landing.land(
        "model_responses",
        [
            call("a.mp4", 2, 50),
            call("b.mp4", 1, 5),
            call("c.mp4", 1, -1),
            call("e.mp4", 1, 39),
            call("e.mp4", 2, 41),
        ],
    )
    start_query().awaitTermination()
    landing.land("media_files", [{"path": "e.mp4", "updated_at": at_minute(40)}])
    landing.land(
        "model_responses",
        [call("a.mp4", 1, 20), call("b.mp4", 2, 30), call("c.mp4", 2, 30, "error")],
    )
    crash_and_restart(start_query)
    landing.land(
        "model_responses", [call("c.mp4", 3, DAY + 0.001), call("d.mp4", 1, DAY)]
    )
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        live.scoring_delays.read(), "path", "delay_ms / 60000", "overdue"
    ) == [
        ("a.mp4", 20, False),
        ("b.mp4", 5, False),
        ("c.mp4", None, True),
        ("d.mp4", DAY, False),
        ("e.mp4", 1, False),
    ]


def test_fact_rows_are_appended_once_and_language_keys_are_stable_across_restarts(
    spark, landing, warehouse, options
):
    metadata_rows = [{"id": "1", "lang": "he"}, {"id": "one", "lang": "he"}]

    def start_query() -> StreamingQuery:
        return fact_append(
            landing.stream("ai_results"),
            make_dataframe(spark, "video_metadata", metadata_rows),
            warehouse,
            options,
        )

    landing.land("ai_results", [{"video_id": 1}, {"video_id": 1}])
    crash_and_restart(start_query, after_writes=3)
    metadata_rows.append({"id": "2", "lang": "ar"})
    landing.land("ai_results", [{"video_id": 1}, {"video_id": 2}])
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        warehouse.fact_with_lang(), "video_id", "lang", "lang_id"
    ) == [(1, "he", 1)] * 3 + [(2, "ar", 2)]


def test_stale_record_is_counted_but_does_not_overwrite_latest(landing, live, options):
    def start_query() -> StreamingQuery:
        return latest_metadata(landing.stream("metadata_feed"), live, options)

    latest_record = make_feed_record(5, 60, id="1")
    null_timestamp_record = make_feed_record(6, 0, id="1") | {"fetched_at": None}
    landing.land("metadata_feed", [latest_record, null_timestamp_record])
    crash_and_restart(start_query)
    stale_records = [
        make_feed_record(4, 60, id=1, lang="en"),
        make_feed_record(9, 0, id=1, lang="en"),
    ]
    landing.land(
        "metadata_feed",
        [
            latest_record,
            null_timestamp_record,
            *stale_records,
            make_feed_record(7, 0),
            make_feed_record(8, 0),
        ],
    )
    start_query().awaitTermination()
    actual = collect_sorted_tuples(
        live.latest_metadata.read(),
        "record_id",
        "lang",
        "n_records",
        minute_of("first_fetched_at"),
    )
    assert actual == [(5, None, 3, 0)]
    assert collect_sorted_tuples(live.record_quarantine.read(), "record_id") == [
        (6,),
        (7,),
        (8,),
    ]


def test_new_label_updates_existing_agreement_metrics(spark, landing, live, options):
    ratings = [
        {"config_id": "c", "video_id": 1, UNEXPECTEDNESS: rating}
        for rating in (5, None)
    ]

    def start_query() -> StreamingQuery:
        labels_df = landing.stream("human_labels")
        return live_agreement(
            labels_df,
            make_dataframe(spark, "validation_ratings", ratings),
            live,
            options,
        )

    landing.land("human_labels", [{"video_id": 1, "unexpectedness": 4}])
    start_query().awaitTermination()
    assert collect_sorted_tuples(
        live.setting_accuracy.read(), "n_cases", "n_pairs", "mae"
    ) == [(2, 1, 1)]
    landing.land(
        "human_labels",
        [{"video_id": 1, "unexpectedness": value} for value in (4, 2, 10)],
    )
    crash_and_restart(start_query)
    assert collect_sorted_tuples(
        live.setting_accuracy.read(), "n_cases", "n_pairs", "mae"
    ) == [(2, 1, 3)]
    assert collect_sorted_tuples(live.benchmarks.read()) == [(1, 3, 2, None)]
