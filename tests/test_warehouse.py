"""Tests for the nightly run and the star schema: persisted output and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from reelgauge.errors import InvalidInputError, ReelgaugeError
from reelgauge.operators.star import validate_metadata
from reelgauge.plans.star import (
    append_with_timestamp,
    extend_languages,
    recover_star,
    refresh_star,
)
from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.scoring.calls import Scoring
from reelgauge.sources.media import ListedStore
from reelgauge.sources.tables import read_table
from reelgauge.sources.warehouse import Warehouse
from tests.building import BIG_ID, at_minute, make_dataframe, listing
from tests.comparing import collect_sorted_tuples
from tests.scorers import NO_WAIT_POLICY

MONDAY = at_minute(90)
TUESDAY = at_minute(90 + 24 * 60)


@pytest.fixture
def metadata(spark) -> DataFrame:
    return make_dataframe(
        spark,
        "video_metadata",
        [
            {"id": "1", "lang": "en", "user_id": 7, "user_followers": 10},
            {"id": " 01", "lang": "en", "user_id": 7, "user_followers": 11},
            {"id": "2", "lang": None, "user_id": 8},
            {"id": "3", "lang": "", "user_id": 8},
            {"id": None, "lang": "he"},
        ],
    )


@pytest.fixture
def results_of(spark):
    return lambda *video_ids: make_dataframe(
        spark,
        "ai_results",
        [{"video_id": video_id, UNEXPECTEDNESS: 9} for video_id in video_ids],
    )


@pytest.fixture
def store_of(spark):
    return lambda *paths: ListedStore(listing(spark, *paths), "store://")


@pytest.fixture
def scoring(scorer) -> Scoring:
    return Scoring(scorer, policy=NO_WAIT_POLICY)


def get_created_timestamps(warehouse: Warehouse) -> set[float]:
    return {
        timestamp
        for df in warehouse.star()
        for (timestamp,) in collect_sorted_tuples(df, "unix_seconds(created_at)")
    }


def list_stored_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


def disk_full(*_) -> None:
    raise OSError("disk full")


def test_interrupted_rebuild_is_not_visible_and_recovers_without_duplicate_append(
    warehouse, metadata, results_of, monkeypatch
):
    refresh_star(warehouse, metadata.filter("lang = 'en'"), results_of(1), MONDAY)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(warehouse.dim_video, "replace", disk_full)
        refresh_star(warehouse, metadata, results_of(3), TUESDAY)
    assert get_created_timestamps(warehouse) == {MONDAY.timestamp()}
    assert (
        collect_sorted_tuples(warehouse.fact_with_lang(), "video_id", "lang")
        == [(1, "en")] * 2
    )
    assert not warehouse.dim_lang.superseded()
    with pytest.raises(ReelgaugeError, match="interrupted"):
        extend_languages(warehouse, metadata, TUESDAY)

    assert recover_star(warehouse, metadata) == TUESDAY
    assert recover_star(warehouse, metadata) is None
    assert len(warehouse.dim_lang.superseded()) == 2
    assert get_created_timestamps(warehouse) == {TUESDAY.timestamp()}
    assert collect_sorted_tuples(warehouse.results.read(), "video_id") == [(1,), (3,)]
    assert collect_sorted_tuples(warehouse.fact_with_lang(), "video_id", "lang") == [
        (1, "en"),
        (1, "en"),
        (3, ""),
    ]


def test_missing_dimension_version_raises_instead_of_mixing_builds(warehouse):
    warehouse.dim_lang.replace(warehouse.dim_lang.read(), "tuesday")
    warehouse.fact.replace(warehouse.fact.read(), "monday")
    with pytest.raises(InvalidInputError, match="no version monday"):
        warehouse.star()


def test_invalid_results_abort_rebuild(warehouse, metadata, results_of):
    wrong_type_df = results_of(1).selectExpr(
        "string(video_id) AS video_id", "* EXCEPT (video_id)"
    )
    for invalid_df in (results_of(1, None), wrong_type_df):
        with pytest.raises(InvalidInputError, match="video_id"):
            refresh_star(warehouse, metadata, invalid_df, MONDAY)
    assert not list_stored_files(warehouse)


def test_validate_metadata_accepts_integer_ids(metadata):
    integer_id_df = metadata.limit(1).selectExpr(f"{BIG_ID} AS id", "* EXCEPT (id)")
    assert collect_sorted_tuples(validate_metadata(integer_id_df), "video_id") == [
        (BIG_ID,)
    ]


def test_append_with_timestamp_sets_created_at_per_load(tmp_path, results_of):
    append_with_timestamp(results_of(1, 1), str(tmp_path), MONDAY)
    with pytest.raises(InvalidInputError):
        append_with_timestamp(results_of(2, None), str(tmp_path), TUESDAY)
    stored_df = append_with_timestamp(results_of(1), str(tmp_path), TUESDAY).read()
    assert collect_sorted_tuples(stored_df, "video_id", "unix_seconds(created_at)") == [
        (1, created_at.timestamp()) for created_at in (MONDAY, MONDAY, TUESDAY)
    ]
