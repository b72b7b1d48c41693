"""Tests for loading and merging the metadata feed, including duplicate and out-of-order records."""

from datetime import date

import pytest

from reelgauge.operators.feed import filter_valid_records, parse_feed
from reelgauge.operators.history import profile_history
from reelgauge.plans.metadata import (
    MetadataStore,
    apply_feed,
    import_metadata,
    load_feed,
    merge_fact_changes,
    upsert_metadata,
)
from reelgauge.plans.star import refresh_star
from reelgauge.session import session_settings
from tests.building import START, at_minute, make_feed_record, make_dataframe
from tests.comparing import collect_sorted_tuples

DAY = 24 * 60


@pytest.fixture
def store(spark, tmp_path) -> MetadataStore:
    return MetadataStore(spark, str(tmp_path / "metadata"))


@pytest.fixture
def feed_of(spark):
    return lambda *records: make_dataframe(spark, "metadata_feed", records)


@pytest.fixture
def records_of(feed_of):
    return lambda *records: filter_valid_records(parse_feed(feed_of(*records)))


@pytest.fixture
def export(spark):
    return make_dataframe(
        spark,
        "video_metadata",
        [
            {"id": video_id, "lang": "en", "video_plays": 5}
            for video_id in (*"1123", None)
        ],
    )


@pytest.fixture
def built(spark, warehouse, export):
    refresh_star(
        warehouse,
        export,
        make_dataframe(spark, "ai_results", [{"video_id": n} for n in (1, 2, 3, 4, 4)]),
        START,
    )
    return warehouse


def test_each_record_is_stored_or_quarantined_once(store, feed_of):
    valid_record = make_feed_record(1, 0, id="1")
    invalid_id_record = make_feed_record(2, 0, id="x")
    null_timestamp_record = make_feed_record(3, 0, id="3") | {"fetched_at": None}
    load_feed(store, feed_of(valid_record, valid_record, invalid_id_record))
    load_feed(
        store,
        feed_of(
            valid_record,
            invalid_id_record,
            null_timestamp_record,
            make_feed_record(4, 0, id=1),
        ),
    )
    loads = store.records.loads()
    load_feed(store, feed_of(valid_record, null_timestamp_record))
    assert store.records.loads() == loads
    assert collect_sorted_tuples(store.records.read(), "record_id", "video_id") == [
        (1, 1),
        (4, 1),
    ]
    assert collect_sorted_tuples(
        store.quarantine.read(), "record_id", "payload", "reason"
    ) == [
        (2, '{"id": "x"}', "bad_id"),
        (3, '{"id": "3"}', "no_fetch_time"),
    ]


def test_upsert_ignores_duplicate_and_stale_records(store, export, records_of):
    import_metadata(store, export)
    new_records = [
        make_feed_record(8, 10, id="1"),
        make_feed_record(7, 10, id="1", video_plays=7),
        make_feed_record(6, 0, id="4"),
    ]
    for batch in (
        new_records,
        [*new_records[1:], make_feed_record(9, 5, id="1", video_plays=9)],
    ):
        upsert_metadata(store, records_of(*batch))
        assert collect_sorted_tuples(
            store.current.read(), "video_id", "video_plays", "record_id", "outcome"
        ) == [
            (None, 5, None, "kept"),
            (1, None, 8, "updated"),
            (2, 5, None, "kept"),
            (3, 5, None, "kept"),
            (4, None, 6, "inserted"),
        ]


def test_fact_merge_updates_only_changed_videos_and_preserves_language_keys(
    built, records_of
):
    changes_df = records_of(
        make_feed_record(1, 0, id="1", lang="EN"),
        make_feed_record(2, 0, id="2"),
        make_feed_record(3, 0, id="4", lang="en"),
    )
    original_files = set(built.fact.read().inputFiles())
    for day in (1, 2):
        merge_fact_changes(
            built, changes_df, built.results.read(), at_minute(day * DAY)
        )
    assert collect_sorted_tuples(
        built.fact_with_lang(), "video_id", "lang", "lang_id", "analysis_date"
    ) == [
        (1, "EN", 2, date(2024, 1, 30)),
        (3, "en", 1, date(2024, 1, 29)),
        (4, "en", 1, date(2024, 1, 30)),
        (4, "en", 1, date(2024, 1, 30)),
    ]
    assert original_files <= set(built.fact.read().inputFiles())


def test_late_arriving_record_does_not_overwrite_newer_fact(built, records_of):
    for record_id, minute, plays in [(1, 60, 900), (2, 0, 5), (0, 60, 6)]:
        changes_df = records_of(
            make_feed_record(record_id, minute, id="2", lang="en", video_plays=plays)
        )
        merge_fact_changes(built, changes_df, built.results.read(), at_minute(DAY))
    assert collect_sorted_tuples(
        built.fact.read().filter("video_id = 2"), "video_plays"
    ) == [(900,)]


def test_late_arriving_batch_backfills_history_without_overwriting_newer_fact(
    store, built, export, feed_of
):
    import_metadata(store, export)
    for record_id, minute, name in [(1, 60, "new"), (2, 0, "old")]:
        record = make_feed_record(
            record_id,
            minute,
            id="2",
            lang="en",
            video_plays=minute,
            user_id=7,
            user_name=name,
        )
        apply_feed(store, built, feed_of(record), at_minute(record_id * DAY))
    assert collect_sorted_tuples(
        built.fact.read().filter("video_id = 2"), "video_plays"
    ) == [(60,)]
    assert collect_sorted_tuples(store.as_metadata().filter("id = 2"), "user_name") == [
        ("new",)
    ]
    assert collect_sorted_tuples(
        store.profile_history.read(), "version_no", "user_name"
    ) == [(1, "old"), (2, "new")]


@pytest.mark.parametrize("n_slices", ["1", "3", "8"])
def test_profile_versions_span_partition_boundaries(spark, records_of, n_slices):
    fetches = [
        (0, "a"),
        (1, "a"),
        (25, "a"),
        (26, None),
        (27, "b"),
        (27, "a"),
        (90, "a"),
        (200, "b"),
    ]
    records = [
        make_feed_record(n, minute, id="1", user_id=7, user_name=name)
        for n, (minute, name) in enumerate(fetches)
    ]
    minute_exprs = [
        f"(unix_seconds({column}) - {START.timestamp():.0f}) div 60"
        for column in ("valid_from", "valid_to")
    ]
    partition_config = {
        "spark.sql.shuffle.partitions": n_slices,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_config):
        history_df = profile_history(records_of(*reversed(records)))
    assert collect_sorted_tuples(
        history_df, "version_no", "user_name", *minute_exprs
    ) == [
        (1, "a", 0, 26),
        (2, None, 26, 27),
        (3, "a", 27, 200),
        (4, "b", 200, None),
    ]
