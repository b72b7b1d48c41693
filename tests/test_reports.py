"""Tests for the calculations used in reports."""

import pytest
from pyspark.sql import DataFrame

from reelgauge.analysis import correlation
from reelgauge.plans.report import engagement_report
from reelgauge.queries.correlation import (
    ENGAGEMENT_REPORT_SQL,
    RATING_SPEARMAN_SQL,
    RATING_TREND_SQL,
)
from reelgauge.queries.engagement import (
    CREATOR_SCORECARD_SQL,
    ENGAGEMENT_BY_DURATION_SQL,
    ENGAGEMENT_CUBE_SQL,
    VIDEO_AVERAGES_SQL,
    WEEKLY_TREND_SQL,
)
from reelgauge.sources.tables import Table
from tests.comparing import collect_sorted_tuples


def test_approximate_spearman_falls_back_to_exact_when_all_values_share_one_bucket(
    spark,
):
    points_df = spark.range(50).selectExpr(
        "double(id) AS rating", "1e9 - id AS crowded", "exp(id) AS spread"
    )
    correlations_df = correlation.approx_spearman(
        points_df, ["rating"], ["crowded", "spread"]
    )
    assert collect_sorted_tuples(correlations_df, "metric", "round(rho, 9)") == [
        ("crowded", -1),
        ("spread", 1),
    ]
