"""Tests for physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from reelgauge.queries import catalog
from reelgauge.session import session_settings
from tests.comparing import physical_plan

QUERIES = catalog()
ACTIONS = ("collect", "count", "isEmpty", "toArrow")

# Queries whose joins and windows are evaluated lazily, so they appear in the returned plan.
LAZY_QUERIES = (
    "answer_field_quality",
    "approx_distinct_creators",
    "approx_engagement_quantiles",
    "build_requests",
    "creator_scorecard",
    "desirability_gap_engagement",
    "engagement_by_duration",
    "engagement_by_rating",
    "engagement_cube",
    "hashtag_engagement",
    "human_agreement",
    "join_scores",
    "media_manifest",
    "normalize_responses",
    "peak_duration",
    "play_growth",
    "rater_reliability",
    "rating_confusion",
    "rating_drift",
    "rating_spearman",
    "rating_trend",
    "rescoring_consistency",
    "rubric_correlations",
    "validation_set",
    "video_averages",
    "weekly_trend",
    "weighted_kappa",
    "within_creator_effect",
)


@pytest.fixture
def plan_of(spark, as_in_production, tiny):
    """Yield a function that returns a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: physical_plan(QUERIES[name](spark, tiny))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["normalize_responses", "answer_field_quality", "rating_drift", "coerce_ratings"],
)
def test_status_filter_is_pushed_down_and_responses_are_normalized_once(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(status,ok)" in plan
    assert plan.count("from_json(StructField(items,") == plan.count("zip_with") == 1
    # The other two from_json calls are fallbacks, used only for malformed responses or unusual values.
    assert plan.count("from_json") == 3


def test_reports_prune_unused_columns(plan_of):
    assert set(re.findall("ReadSchema: struct<(.*)>", plan_of("weekly_trend"))) == {
        "id:string,lang:string,create_time_iso:string,video_plays:bigint",
        "video_id:bigint,ai_unexpectedness_rating:bigint",
    }


def test_latest_batch_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(path,samples/[^/]+/\)",
        plan_of("latest_batch_files"),
    )
