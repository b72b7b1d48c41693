"""Tests for parameter sweeps, prompt refinement, calibration and the rater bias model."""

import json
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reelgauge.errors import InvalidInputError
from reelgauge.operators import joins
from reelgauge.plans.refinement import refine_prompts
from reelgauge.queries import sql, validation
from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.scoring.context import find_nearest_notes
from reelgauge.scoring.requests import Request
from tests.building import make_dataframe, listing, write_tables
from tests.comparing import physical_plan, run_sql, collect_sorted_tuples


def reply_with_offset(offset: int, request: Request) -> str:
    return json.dumps(
        {UNEXPECTEDNESS: int(request.uri.removesuffix(".mp4")[-1]) + offset}
    )


def reply_biased_by_notes(request: Request) -> str:
    return reply_with_offset(
        2 if "near" in request.template.instructions else 0, request
    )


def reply_high_until_corrected(request: Request) -> str:
    follows_hints = request.template.temperature < 1
    return reply_with_offset(
        (
            0
            if follows_hints and "lower than you" in request.template.instructions[0]
            else 2
        ),
        request,
    )


def reply_improving_per_hint(request: Request) -> str:
    n_hints = request.template.instructions[0].count("lower than you")
    return reply_with_offset(
        int(int(request.uri.removesuffix("1.mp4")[-1]) >= n_hints), request
    )


def direction(x: float, y: float) -> list[float]:
    return [x, y] + [0.0] * 382


def test_find_nearest_notes_raises_when_all_embeddings_have_wrong_dimension(spark):
    prompts_df = make_dataframe(
        spark,
        "rubric_prompts",
        [{"prompt_version": "v1", "prompt_no": 1, "embedding": direction(1, 0)}],
    )
    notes_df = make_dataframe(
        spark,
        "knowledge_docs",
        [{"doc_id": 1, "text": "short", "embedding": [1.0, 0.0]}],
    )
    with pytest.raises(InvalidInputError, match="no embedding has 384 numbers"):
        find_nearest_notes(prompts_df, notes_df)


def brute_force_isotonic_fit(means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a weighted isotonic regression by trying every pooling of adjacent levels."""
    fits = []
    for boundaries in product([0, 1], repeat=len(means) - 1):
        pool_ids = np.cumsum([0, *boundaries])
        fits.append(
            (np.bincount(pool_ids, means * counts) / np.bincount(pool_ids, counts))[
                pool_ids
            ]
        )
    return min(
        (fit for fit in fits if all(np.diff(fit) >= 0)),
        key=lambda fit: counts @ (fit - means) ** 2,
    )


def reference_calibration(data_dir: str) -> pd.DataFrame:
    query = f"""
        WITH {sql.CASES_CTE}
        SELECT config_id, field, model_rating, count(*) AS n_cases, avg(human_rating) AS human_mean
        FROM cases WHERE model_rating BETWEEN 1 AND 5 GROUP BY ALL ORDER BY ALL"""
    return pd.concat(
        levels.assign(
            calibrated=brute_force_isotonic_fit(
                levels.human_mean.to_numpy(), levels.n_cases.to_numpy()
            )
        )
        for _, levels in run_sql(query, data_dir)
        .to_pandas()
        .groupby(["config_id", "field"])
    )


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_calibration_matches_isotonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        pytest.approx(tuple(row))
        for row in reference_calibration(data_dir).itertuples(index=False)
    ]
    assert (
        collect_sorted_tuples(validation.calibrate_ratings(spark, data_dir)) == expected
    )


def test_stored_results_are_calibrated_with_nightly_config_mapping(spark, tiny):
    configs = run_sql("FROM scoring_configs", tiny).to_pandas()
    nightly_configs = configs.query(
        "temperature == 0.5 and top_p == 0.95 and prompt_version == 'v2' and not use_context"
    )
    levels = reference_calibration(tiny).query(
        f"config_id == '{nightly_configs.config_id.min()}' and field == 'unexpectedness'"
    )
    mapping = dict(zip(levels.model_rating, levels.calibrated))
    results = collect_sorted_tuples(
        validation.calibrated_results(spark, tiny),
        UNEXPECTEDNESS,
        "calibrated_unexpectedness",
    )
    assert mapping
    assert len(results) == run_sql("FROM ai_results", tiny).num_rows
    assert [value for _, value in results] == pytest.approx(
        [mapping.get(rating) for rating, _ in results]
    )


def reference_rater_model(data_dir: str) -> pd.DataFrame:
    """Return each label with its video's ``score`` and its rater's ``bias``, fitted jointly by dense least squares."""
    query = """
        FROM (SELECT DISTINCT * FROM human_labels) UNPIVOT (value FOR field IN (unexpectedness, emotional_intensity))
        WHERE rater_id IS NOT NULL AND value BETWEEN 1 AND 5"""
    labels = run_sql(query, data_dir).to_pandas()
    video_dummies, rater_dummies = (
        pd.get_dummies(labels.groupby(["field", key]).ngroup()).to_numpy(float)
        for key in ("video_id", "rater_id")
    )
    design_matrix = np.block(
        [[video_dummies, rater_dummies], [0 * video_dummies, 0.1**0.5 * rater_dummies]]
    )
    solution = np.linalg.lstsq(
        design_matrix, np.concatenate([labels.value, np.zeros(len(labels))])
    )[0]
    scores, biases = np.split(solution, [video_dummies.shape[1]])
    return labels.assign(score=video_dummies @ scores, bias=rater_dummies @ biases)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_consensus_scores_match_least_squares_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_tuples(validation.rater_bias_consensus(spark, data_dir)) == [
        pytest.approx(
            (*key, len(labels), labels.value.mean(), labels.score.mean()), abs=1e-4
        )
        for key, labels in reference_rater_model(data_dir).groupby(
            ["field", "video_id"]
        )
    ]


def test_rater_scorecard_matches_reference_biases_and_residuals(spark, awkward):
    model = reference_rater_model(awkward).eval(
        "squared_residual = (value - score - bias) ** 2"
    )
    assert collect_sorted_tuples(validation.rater_scorecard(spark, awkward)) == [
        pytest.approx(
            (
                *key,
                len(labels),
                labels.value.mean(),
                labels.bias.mean(),
                labels.squared_residual.mean() ** 0.5,
            ),
            abs=2e-4,
        )
        for key, labels in model.groupby(["field", "rater_id"])
    ]


@pytest.fixture(params=[joins.ROWS_PER_TASK, 5], ids=["plain", "salted"])
def lopsided(request, tmp_path, monkeypatch) -> str:
    """Write skewed labels: rater 0 labels every video and every rater labels video 0. Both are hot keys at five rows per task."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", request.param)
    return write_tables(
        tmp_path,
        {
            "human_labels": [
                {
                    "video_id": video_id,
                    "rater_id": rater_id,
                    "unexpectedness": 1 + (video_id + 2 * rater_id) % 5,
                }
                for video_id, rater_id in product(range(12), repeat=2)
                if video_id == 0 or rater_id in (0, video_id)
            ]
        },
    )


def get_inner_join_strategies(df: DataFrame) -> set[str]:
    """Execute the DataFrame and return the inner join strategies in its final adaptive plan."""
    df.collect()
    return set(re.findall(r"(\w+Join)\b.*\bInner\b", physical_plan(df)))


@pytest.fixture
def stored_joins(as_in_production, monkeypatch) -> set[str]:
    """Record the result of ``get_inner_join_strategies`` for every DataFrame written to Parquet."""
    strategies = set()
    original_write = DataFrameWriter.parquet

    def record_joins_and_write(writer, *args, **kwargs):
        strategies.update(get_inner_join_strategies(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_joins_and_write)
    return strategies


def test_rater_scorecard_does_not_broadcast_labels_videos_or_raters(
    spark, lopsided, stored_joins
):
    scorecard_df = validation.rater_scorecard(spark, lopsided)
    assert stored_joins == get_inner_join_strategies(scorecard_df) == {"SortMergeJoin"}
    expected_biases = (
        reference_rater_model(lopsided).groupby("rater_id").bias.mean().to_dict()
    )
    assert dict(
        collect_sorted_tuples(scorecard_df, "rater_id", "bias")
    ) == pytest.approx(expected_biases, abs=1e-4)


def test_consensus_does_not_broadcast_labels_videos_or_raters(
    spark, lopsided, stored_joins
):
    consensus_df = validation.rater_bias_consensus(spark, lopsided)
    assert stored_joins == get_inner_join_strategies(consensus_df) == {"SortMergeJoin"}
    expected_scores = (
        reference_rater_model(lopsided).groupby("video_id").score.mean().to_dict()
    )
    assert dict(
        collect_sorted_tuples(consensus_df, "video_id", "score")
    ) == pytest.approx(expected_scores, abs=1e-4)


@pytest.mark.parametrize(
    "query",
    [
        validation.rater_bias_consensus,
        validation.calibrated_results,
        validation.refine_prompts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
