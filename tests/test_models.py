"""Tests for trend, clustering and prediction models, with helpers for in-memory reference calculations."""

import numpy as np
import pandas as pd
import pytest

from reelgauge.models import clusters, prediction, trends
from reelgauge.queries import sql
from reelgauge.queries.dataset import Dataset
from reelgauge.rubric import RATING_COLUMNS, UNEXPECTEDNESS
from reelgauge.schemas import METRICS
from reelgauge.sources.inputs import create_small_dataframe
from tests.building import make_dataframe, make_tables_with_trend, write_tables
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples

RATINGS = list(RATING_COLUMNS)


@pytest.fixture(params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", params=["given", "built"])
def many_videos(request, small, tmp_path_factory) -> str:
    """Return the path to a dataset with enough videos to measure estimation accuracy."""
    return (
        small
        if request.param == "given"
        else write_tables(tmp_path_factory.mktemp("trend"), make_tables_with_trend())
    )


def compute_video_means(data_dir: str) -> pd.DataFrame:
    avg_exprs = ", ".join(
        f"avg({column}) AS {column}"
        for column in (*RATINGS, *METRICS, "user_followers", "duration")
    )
    statement = f"""
        WITH {sql.FACT_CTE}
        SELECT video_id, {avg_exprs}, max(video_plays) AS most_plays, max(video_shares) AS most_shares,
               coalesce(bool_or(create_time_iso LIKE '2024%'), false) AS held_out
        FROM fact GROUP BY video_id ORDER BY video_id"""
    return run_sql(statement, data_dir).to_pandas()


def compute_rating_profiles(data_dir: str) -> pd.DataFrame:
    results_df = (
        run_sql("FROM ai_results", data_dir).to_pandas().set_index("video_id")[RATINGS]
    )
    return (
        results_df.where((results_df >= 1) & (results_df <= 5))
        .groupby("video_id")
        .mean()
        .dropna()
    )


def get_log_metric_points(
    videos_df: pd.DataFrame, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    valid_df = videos_df[videos_df[UNEXPECTEDNESS].notna() & (videos_df[metric] >= 0)]
    return valid_df[UNEXPECTEDNESS].to_numpy(), np.log1p(valid_df[metric].to_numpy())


def with_intercept(*columns) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positive_scores = scores[labels].to_numpy()[:, None]
    negative_scores = scores[~labels].to_numpy()
    return np.mean(
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    )


def test_bootstrap_samples_are_independent_of_partitioning(spark):
    points_df = spark.range(300).selectExpr(
        "id AS video_id", "double(id % 5) AS rating", "double(id * id % 97) AS plays"
    )
    single_partition_df, multi_partition_df = (
        trends.bootstrap_trend_interval(points_df.repartition(n), "rating", ["plays"])
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


@pytest.mark.parametrize("fit", [trends.bootstrap_trend_interval, trends.robust_trend])
def test_trend_is_null_when_rating_is_constant(spark, fit):
    schema = "video_id long, rating double, plays double, likes double"
    points_df = create_small_dataframe(
        spark, [(1, 0.1, 5.0, None), (2, 0.1, 9.0, -1.0), (3, 0.1, 2.0, None)], schema
    )
    trends_df = fit(points_df, "rating", ["plays", "likes"])
    assert collect_sorted_tuples(trends_df) == [
        ("likes", 0, None, None, None),
        ("plays", 3, None, None, None),
    ]


def test_clusters_are_independent_of_partitioning(spark, tiny):
    profiles_df = clusters.rating_profiles(Dataset(spark, tiny)["ai_results"])
    single_partition, multi_partition = (
        clusters.content_clusters(profiles_df.repartition(n)) for n in (1, 4)
    )
    assert_same_rows(single_partition.members, multi_partition.members)
    assert_same_rows(single_partition.centres, multi_partition.centres)


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    results = [
        {"video_id": n, **dict.fromkeys(RATINGS, 1 + n % 2), UNEXPECTEDNESS: 3}
        for n in range(9)
    ]
    members_df, centroids_df = clusters.content_clusters(
        clusters.rating_profiles(make_dataframe(spark, "ai_results", results))
    )
    assert set(collect_sorted_tuples(members_df, "cluster_id", "distance")) == {
        (1, 0),
        (2, 0),
    }
    assert collect_sorted_tuples(centroids_df, "ai_positivity", "n_videos") == [
        (1, 5),
        (2, 4),
    ]


def test_latest_saved_model_scores_videos_without_engagement_counts(
    spark, tiny, tmp_path
):
    videos_df = prediction.video_features(Dataset(spark, tiny).facts, "2024")
    model_path = str(tmp_path / "model")
    prediction.predict_plays(videos_df.limit(20), model_path)
    evaluated_df = prediction.predict_plays(videos_df, model_path)
    holdout_df = videos_df.where("held_out").drop(
        "video_plays", "max_video_plays", "max_video_shares"
    )
    rescored_df = prediction.predict(holdout_df, model_path).selectExpr(
        "video_id", "prediction AS predicted"
    )
    assert_same_rows(rescored_df, evaluated_df.drop("actual"))


@pytest.mark.parametrize("n_training", [0, 1, 5])
def test_prediction_handles_empty_or_tiny_training_sets(spark, tmp_path, n_training):
    videos_df = spark.range(8).selectExpr(
        "id AS video_id",
        *(
            f"double(id % {index + 2}) AS {rating}"
            for index, rating in enumerate(RATINGS)
        ),
        *(
            f"id + 1 AS {column}"
            for column in (
                "user_followers",
                "video_plays",
                "max_video_plays",
                "max_video_shares",
            )
        ),
        "double(NULL) AS duration",
        "'en' AS lang",
        f"id >= {n_training} AS held_out",
    )
    predicted_plays = collect_sorted_tuples(
        prediction.predict_plays(videos_df, str(tmp_path / "plays")), "predicted"
    )
    probabilities = collect_sorted_tuples(
        prediction.predict_high_share_rate(videos_df, str(tmp_path / "shares")),
        "probability",
    )
    assert len(predicted_plays) == len(probabilities) == 8 - n_training
    assert all(
        np.isfinite(value) if n_training else value is None
        for (value,) in predicted_plays
    )
    assert all(0 <= value <= 1 for (value,) in probabilities)


def test_model_fits_separate_effect_per_language(spark, tmp_path):
    videos_df = spark.range(1200).selectExpr(
        "id AS video_id",
        *(
            f"double(id % {index + 7} % 5 + 1) AS {rating}"
            for index, rating in enumerate(RATINGS)
        ),
        "double(id) AS user_followers",
        "double(id % 53) AS duration",
        "IF(id = 1199, 'unheard of', string(id % 59)) AS lang",
        "expm1(id % 59 / 5) AS video_plays",
        "id >= 1100 AS held_out",
    )
    errors = collect_sorted_tuples(
        prediction.predict_plays(videos_df, str(tmp_path / "plays")),
        "video_id",
        "abs(predicted - actual)",
    )
    assert max(error for _, error in errors[:-1]) < 0.05
    assert np.isfinite(errors[-1][1])
