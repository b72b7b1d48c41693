"""Tests for column expressions, focusing on edge-case inputs."""

from collections.abc import Callable
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.functions.instants import (
    timestamp_literal,
    parse_iso_timestamp,
    local_date,
    monday_of,
)
from reelgauge.functions.integers import plain_integer, unsigned_integer
from reelgauge.functions.paths import extract_batch, is_video, video_id_of
from reelgauge.functions.stats import log_bucket
from reelgauge.functions.text import hashtags, lower_case
from reelgauge.sources.inputs import create_small_dataframe
from tests.building import BIG_ID
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def check(spark) -> Callable[[Callable[[Column], Column], dict], None]:
    def assert_outputs(function: Callable[[Column], Column], expected: dict) -> None:
        input_df = create_small_dataframe(
            spark, [(text,) for text in expected], "text string"
        )
        assert (
            dict(input_df.select("text", function(F.col("text"))).collect()) == expected
        )

    return assert_outputs


def test_extracts_video_id_from_file_name(check):
    invalid_paths = [
        "copy of 1.mp4",
        "Copy of Copy of 1.mp4",
        "1 (1).mp4",
        "1.2.mp4",
        ".mp4",
        "1__2.mp4",
        "_1.mp4",
        "1_.mp4",
        "- 5.mp4",
        "1e3.mp4",
        "٣.mp4",
        f"{2**63}.mp4",
        "12/x.mp4",
        " Copy of 1.mp4",
    ]
    check(
        video_id_of,
        dict.fromkeys(invalid_paths)
        | {
            f"a.b/{BIG_ID}.mp4": BIG_ID,
            "Copy of  7 .MP4": 7,
            "007.mp4": 7,
            "12_34.mp4": 1234,
            "\t+5\n.mp4": 5,
            "0.mp4": 0,
            f"{-(2**63)}.mp4": -(2**63),
        },
    )


def test_detects_videos_by_extension(check):
    check(
        is_video,
        {
            "a.mp4": True,
            "a.Mp4": True,
            ".mp4": True,
            "a.mp4\n": False,
            "a.mp4/": False,
            "amp4": False,
        },
    )


def test_extracts_batch_from_first_folder_under_prefix(check):
    unmatched_paths = dict.fromkeys(
        ["a.b/1.mp4", "a.b//1.mp4", "A.B/x/1.mp4", "aXb/x/1.mp4", "old/a.b/x/1.mp4"]
    )
    check(
        lambda path: extract_batch(path, "a.b/"),
        unmatched_paths | {"a.b/x/": "x", "a.b/é y/z/1.mp4": "é y"},
    )
    check(lambda path: extract_batch(path, ""), {"x/1.mp4": "x", "1.mp4": None})


def test_metadata_ids_are_parsed_strictly(check):
    invalid_ids = dict.fromkeys(
        ["", "1.0", "1_0", "\t1", "1\n", "0x1", str(2**63), None]
    )
    check(plain_integer, invalid_ids | {f" +00{BIG_ID} ": BIG_ID, "-4": -4})
    check(unsigned_integer, invalid_ids | {"007": 7, "+7": None, " 7": None})


def test_parses_only_complete_and_valid_iso_timestamps(check):
    invalid_timestamps = [
        "2024-01-30",
        "2024-01-30T22:30:00",
        "2024-01-30 22:30:00Z",
        "2023-02-29T00:00:00Z",
        "2024-01-30T24:00:00Z",
        "2024-01-30T22:30:60Z",
        "2024-01-30T22:30:00.1234567Z",
        "2024-01-30T22:30:00Z\n",
        "1970-01-01T00:30:00+01:00",
    ]
    check(
        lambda text: F.unix_micros(parse_iso_timestamp(text)),
        dict.fromkeys(invalid_timestamps)
        | {
            "1970-01-01T00:00:01.5Z": 1_500_000,
            "1969-12-31T23:00:00-01:00": 0,
        },
    )


def test_local_dates_respect_dst_and_weeks_start_on_monday(check):
    check(
        lambda text: local_date(parse_iso_timestamp(text)),
        {
            "2024-01-30T21:59:59.999999Z": date(2024, 1, 30),
            "2024-01-30T22:00:00Z": date(2024, 1, 31),
            "2024-07-30T21:00:00Z": date(2024, 7, 31),
        },
    )
    check(
        lambda text: monday_of(text.cast("date")),
        {"2024-01-28": date(2024, 1, 22), "2024-01-29": date(2024, 1, 29)},
    )


def test_timestamp_literal_requires_time_zone(spark):
    timestamp = datetime(2024, 1, 30, 22, 30, tzinfo=UTC)
    assert (
        spark.range(1).select(F.unix_seconds(timestamp_literal(timestamp))).first()[0]
        == timestamp.timestamp()
    )
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(timestamp.replace(tzinfo=None))


def test_hashtags_and_lower_case_support_unicode(check):
    check(
        hashtags,
        {
            "#Cat#dog!": ["Cat", "dog"],
            "a#b_2 ## #😂": ["b_2"],
            "#हिन्दी.": ["हिन्दी"],
            "": [],
            None: None,
        },
    )
    check(lower_case, {"IЁ": "iё"})


def test_log_buckets_preserve_order(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 1000, 1001, 2**63 - 1]
    values_df = create_small_dataframe(
        spark, [(value,) for value in values], "value long"
    )
    buckets = [
        bucket
        for _, bucket in collect_sorted_tuples(
            values_df.withColumn("band", log_bucket("value"))
        )
    ]
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 9000
