"""Queries that validate the model against human raters: config sweeps, logged sweep metrics and rater quality."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.plans import refinement
from reelgauge.plans.nightly import score_latest_batch
from reelgauge.plans.validation import (
    ValidationLog,
    promote_best_setting,
    run_sweep,
    validate_settings,
)
from reelgauge.queries import sql
from reelgauge.queries.dataset import NIGHTLY_PROMPT_VERSION, RUN_AT, Dataset
from reelgauge.queries.scoring import ATTACH_CONTEXT_SQL
from reelgauge.queries.warehouse import warehouse_with_results
from reelgauge.rubric import ANSWER_COLUMNS, HUMAN_FIELDS, MAIN_RATINGS
from reelgauge.scoring.requests import RequestTemplate
from reelgauge.scoring.runs import read_file_results, split_failures
from reelgauge.scoring.settings import load_setting
from reelgauge.sources.tables import Table
from reelgauge.sources.warehouse import format_run_id
from reelgauge.validation import agreement, benchmarks, calibration, raters

_CONFIG_COLUMN_LIST = "config_id, temperature, top_p, prompt_version, use_context"
_ON_SCALE_CASES_CTE = (
    f"{sql.CASES_CTE}, kept AS (FROM cases WHERE model_rating BETWEEN 1 AND 5)"
)

_VALIDATION_SET_CTE = f"""{sql.MANIFEST_CTE}, {sql.BENCHMARKS_CTE},
videos AS (SELECT video_id, min(path) AS path FROM manifest SEMI JOIN benchmarks USING (video_id) GROUP BY ALL)"""

_SWEEP_CTE = f"""{_VALIDATION_SET_CTE},
asked AS (SELECT unnest(ARRAY(SELECT config_id FROM scoring_configs)) AS config_id, video_id FROM videos),
sweep AS (
    SELECT config_id, video_id,
           CASE WHEN response IS NULL THEN 'error' WHEN kind = 'OBJECT' THEN 'ok' ELSE 'invalid' END AS status,
           {sql.CLEANED_ANSWERS}
    FROM (SELECT *, {sql.json_members('response')}
          FROM asked LEFT JOIN (SELECT DISTINCT * FROM sweep_responses) USING (config_id, video_id)))"""


def _load_validation_videos(data: Dataset) -> DataFrame:
    return benchmarks.validation_set(
        data.store.manifest().drop("batch"), data["human_labels"]
    )


def _load_rating_cases(data: Dataset) -> DataFrame:
    return benchmarks.rating_cases(
        data["validation_ratings"], benchmarks.human_benchmarks(data["human_labels"])
    )


def validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored videos that have human labels, each with one file path and its benchmark ratings."""
    data = Dataset(spark, data_dir)
    videos = benchmarks.validation_set(
        data.store.manifest().select("video_id", "path"), data["human_labels"]
    )
    return videos.select("video_id", "path", "n_labels", *HUMAN_FIELDS)


VALIDATION_SET_SQL = f"""
WITH {_VALIDATION_SET_CTE}
SELECT video_id, path, (SELECT count(*) FROM labels WHERE labels.video_id = videos.video_id) AS n_labels,
       max(human_rating) FILTER (field = 'unexpectedness') AS unexpectedness,
       max(human_rating) FILTER (field = 'emotional_intensity') AS emotional_intensity
FROM videos JOIN benchmarks USING (video_id) GROUP BY video_id, path"""


def sweep_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation set under every config and return the logged outcomes."""
    data = Dataset(spark, data_dir)
    return run_sweep(
        _load_validation_videos(data),
        ValidationLog(spark, data.output),
        data.sweep_scoring(),
        RUN_AT,
    )


SWEEP_CONFIGS_SQL = f"WITH {_SWEEP_CTE} SELECT * FROM sweep"


def validate_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full validation: sweep configs, compare with human ratings, log the results and flag the best config."""
    data = Dataset(spark, data_dir)
    log = ValidationLog(spark, data.output)
    return validate_settings(
        _load_validation_videos(data),
        data["scoring_configs"],
        log,
        data.sweep_scoring(),
        RUN_AT,
    )


VALIDATE_MODEL_SETTINGS_SQL = f"""
WITH {_SWEEP_CTE}, {sql.build_cases_cte('sweep')},
accuracy AS (
    SELECT {_CONFIG_COLUMN_LIST}, count(field) AS n_cases, count(model_rating) AS n_pairs,
           n_pairs / nullif(n_cases, 0) AS coverage, avg(abs(model_rating - human_rating)) AS mae,
           count(*) FILTER (abs(model_rating - human_rating) >= 2) AS n_discrepancies
    FROM scoring_configs LEFT JOIN cases USING (config_id) GROUP BY {_CONFIG_COLUMN_LIST})
SELECT *, config_id IN (SELECT config_id FROM accuracy WHERE coverage >= 0.8 ORDER BY mae, config_id LIMIT 1) AS is_best
FROM accuracy"""


def refine_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively sweep and revise the prompts, returning the results of each iteration.

    Recorded responses do not change with the prompt, so here the first revision shows no improvement
    and the job stops. With a live scorer it continues while the error decreases.
    """
    data = Dataset(spark, data_dir)
    return refinement.refine_prompts(
        _load_validation_videos(data),
        ValidationLog(spark, data.output),
        data.sweep_scoring(),
        RUN_AT,
    )


def human_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement between the logged model ratings and the human benchmark, per config and field."""
    return agreement.human_agreement(_load_rating_cases(Dataset(spark, data_dir)))


HUMAN_AGREEMENT_SQL = f"""
WITH {sql.CASES_CTE}
SELECT config_id, field, count(*) AS n_cases, count(d) AS n_pairs, n_pairs / n_cases AS coverage,
       avg(abs(d)) AS mae, sqrt(avg(d * d)) AS rmse, avg(d) AS bias,
       avg((d = 0)::INT) AS exact_rate, avg((abs(d) <= 1)::INT) AS within_one_rate
FROM (SELECT *, model_rating - human_rating AS d FROM cases) GROUP BY config_id, field"""


def rating_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged cases where the model and human ratings differ by at least two levels."""
    return agreement.rating_discrepancies(_load_rating_cases(Dataset(spark, data_dir)))


RATING_DISCREPANCIES_SQL = f"""
WITH {sql.CASES_CTE} SELECT *, model_rating - human_rating AS gap FROM cases WHERE abs(gap) >= 2"""


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the config with the lowest MAE against the human benchmark, among those with enough coverage."""
    data = Dataset(spark, data_dir)
    best = agreement.best_config(
        agreement.pooled_accuracy(_load_rating_cases(data)), data["scoring_configs"]
    )
    return best.drop("n_cases", "n_discrepancies")


BEST_CONFIG_SQL = f"""
WITH {sql.CASES_CTE}
SELECT {_CONFIG_COLUMN_LIST}, count(model_rating) AS n_pairs, n_pairs / count(*) AS coverage,
       avg(abs(model_rating - human_rating)) AS mae
FROM scoring_configs JOIN cases USING (config_id)
GROUP BY {_CONFIG_COLUMN_LIST} HAVING coverage >= 0.8 ORDER BY mae, config_id LIMIT 1"""


def promote_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly scoring with the best logged config and return the records with the config that the run logged."""
    data = Dataset(spark, data_dir)
    log = ValidationLog(spark, data.output)
    warehouse = warehouse_with_results(data)
    scoring = data.nightly_scoring()
    prompts = data["rubric_prompts"]
    knowledge_docs = data["knowledge_docs"]
    if promote_best_setting(
        _load_rating_cases(data), data["scoring_configs"], prompts, knowledge_docs, log
    ):
        scoring = replace(scoring, template=load_setting(log.best_setting))
    score_latest_batch(data.store, data["video_metadata"], warehouse, scoring, RUN_AT)

    run_config = load_setting(warehouse.setting_used(format_run_id(RUN_AT)))
    return split_failures(
        read_file_results(warehouse.outcomes(format_run_id(RUN_AT)))
    ).records.select(
        "path",
        "video_id",
        F.lit(run_config.config_id).cast("string").alias("config_id"),
        F.lit(run_config.prompt_version).alias("prompt_version"),
        F.lit(run_config.temperature).alias("temperature"),
        F.lit(run_config.top_p).alias("top_p"),
        F.lit([prompt.text for prompt in run_config.prompts])
        .cast("array<string>")
        .alias("instructions"),
        F.lit(sum(len(prompt.notes) for prompt in run_config.prompts))
        .cast("long")
        .alias("n_notes"),
        *ANSWER_COLUMNS,
    )


PROMOTE_BEST_CONFIG_SQL = f"""
WITH {sql.SCORED_CTE},
chosen AS (
    SELECT max(config_id) AS config_id, coalesce(max(prompt_version), 'v2') AS version, max(use_context) AS with_notes,
           coalesce(max(temperature), 0.5) AS temperature, coalesce(max(top_p), 0.95) AS top_p
    FROM ({BEST_CONFIG_SQL}))
SELECT path, video_id, config_id, version AS prompt_version, temperature, top_p,
       ARRAY(SELECT prompt_text FROM rubric_prompts WHERE prompt_version = version ORDER BY prompt_no) AS instructions,
       (SELECT count(*) FROM ({ATTACH_CONTEXT_SQL}) JOIN chosen ON prompt_version = version AND with_notes) AS n_notes,
       {sql.ANSWER_LIST}
FROM scored, chosen WHERE batch = {sql.LATEST_BATCH}"""


def rating_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of human and model ratings, per config and field."""
    return agreement.rating_confusion(_load_rating_cases(Dataset(spark, data_dir)))


RATING_CONFUSION_SQL = f"""
WITH {_ON_SCALE_CASES_CTE},
cells AS (
    SELECT config_id, field, cell // 5 + 1 AS human_rating, cell % 5 + 1 AS model_rating
    FROM (SELECT *, unnest(range(25)) AS cell FROM (SELECT DISTINCT config_id, field FROM kept)))
SELECT config_id, field, human_rating, model_rating, count(video_id) AS n_cases,
       n_cases / nullif(sum(n_cases) OVER (PARTITION BY config_id, field, human_rating), 0) AS row_share
FROM cells LEFT JOIN kept USING (config_id, field, human_rating, model_rating) GROUP BY 1, 2, 3, 4"""


def weighted_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quadratic weighted kappa, the chance-corrected agreement between model and human ratings."""
    return agreement.weighted_kappa(_load_rating_cases(Dataset(spark, data_dir)))


WEIGHTED_KAPPA_SQL = f"""
WITH {_ON_SCALE_CASES_CTE},
chance AS (
    SELECT config_id, field, sum(m.n * h.n * pow(model_rating - human_rating, 2)) / sum(m.n * h.n) AS expected
    FROM (SELECT config_id, field, model_rating, count(*) AS n FROM kept GROUP BY ALL) m
    JOIN (SELECT config_id, field, human_rating, count(*) AS n FROM kept GROUP BY ALL) h USING (config_id, field)
    GROUP BY ALL)
SELECT config_id, field, count(*) AS n_pairs, avg(pow(model_rating - human_rating, 2)) AS observed, expected,
       1 - observed / nullif(expected, 0) AS kappa
FROM kept JOIN chance USING (config_id, field) GROUP BY config_id, field, expected"""


def context_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of context documents on error, comparing configs that differ only in ``use_context``."""
    data = Dataset(spark, data_dir)
    return agreement.context_effect(_load_rating_cases(data), data["scoring_configs"])


CONTEXT_EFFECT_SQL = f"""
WITH {sql.CASES_CTE},
errors AS (
    SELECT {_CONFIG_COLUMN_LIST}, field, video_id, avg(abs(model_rating - human_rating)) AS error
    FROM cases JOIN scoring_configs USING (config_id) WHERE model_rating IS NOT NULL GROUP BY ALL)
SELECT a.config_id AS config_with, b.config_id AS config_without, field, count(*) AS n_videos,
       avg(a.error) AS mae_with, avg(b.error) AS mae_without, avg(a.error - b.error) AS mean_diff,
       stddev_samp(a.error - b.error) / sqrt(count(*)) AS std_error
FROM errors a JOIN errors b USING (temperature, top_p, prompt_version, field, video_id)
WHERE a.use_context AND NOT b.use_context GROUP BY ALL"""


def calibrate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and return a monotonic mapping from each config's rating levels to the human scale."""
    data = Dataset(spark, data_dir)
    calibration_table = Table(spark, f"{data.output}/calibration")
    calibration_table.replace(calibration.fit_calibration(_load_rating_cases(data)))
    return calibration_table.read()


def calibrated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the two validated ratings in the stored results to the human scale.

    Uses the mapping fitted for the logged config that matches the nightly config.
    """
    data = Dataset(spark, data_dir)
    nightly_configs = data["scoring_configs"].filter(
        f"""temperature = {RequestTemplate.temperature}D AND top_p = {RequestTemplate.top_p}D
            AND prompt_version = '{NIGHTLY_PROMPT_VERSION}' AND NOT use_context"""
    )
    config_id = nightly_configs.selectExpr("min(config_id)").first()[0]
    mapping = calibration.fit_calibration(_load_rating_cases(data))
    return calibration.apply_calibration(
        data["ai_results"].select("video_id", *MAIN_RATINGS), mapping, config_id
    )


def rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-rater reliability (Krippendorff's alpha), which limits how well any model can match the raters."""
    return raters.rater_reliability(Dataset(spark, data_dir)["human_labels"])


_LATEST_LABELS_CTE = """latest AS (
    FROM human_labels UNPIVOT (value FOR field IN (unexpectedness, emotional_intensity))
    WHERE rater_id IS NOT NULL AND value BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY field, video_id, rater_id ORDER BY rated_at DESC NULLS LAST, value DESC) = 1)"""

RATER_RELIABILITY_SQL = f"""
WITH {_LATEST_LABELS_CTE},
kept AS (SELECT *, count(*) OVER (PARTITION BY field, video_id) AS m FROM latest QUALIFY m >= 2),
within_videos AS (
    SELECT field, sum(pow(a.value - b.value, 2) / (a.m - 1)) AS disagreement
    FROM kept a JOIN kept b USING (field, video_id) GROUP BY field)
SELECT field, count(DISTINCT video_id) AS n_videos, count(value) AS n_values, disagreement / n_values AS observed,
       2 * var_samp(value) AS expected, 1 - observed / nullif(expected, 0) AS alpha
FROM (SELECT unnest(['unexpectedness', 'emotional_intensity']) AS field)
LEFT JOIN kept USING (field) LEFT JOIN within_videos USING (field) GROUP BY field, disagreement"""


def model_vs_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-out comparison to assess whether the model could replace a rater.

    The model and each held-out rater are both scored against the median of the remaining raters.
    """
    data = Dataset(spark, data_dir)
    return raters.model_vs_raters(data["validation_ratings"], data["human_labels"])


MODEL_VS_RATERS_SQL = f"""
WITH {_LATEST_LABELS_CTE},
left_out AS (
    SELECT field, video_id, one.value, list_sort(list(other.value))[(count(*) + 1) // 2] AS target
    FROM latest one JOIN latest other USING (field, video_id) WHERE one.rater_id <> other.rater_id
    GROUP BY field, video_id, one.rater_id, one.value),
trials AS (
    SELECT *, abs(value - target) AS human,
           abs(if(field = 'unexpectedness', ai_unexpectedness_rating, ai_emotional_intensity) - target) AS model
    FROM left_out JOIN validation_ratings USING (video_id) WHERE model IS NOT NULL)
SELECT config_id, field, count(*) AS n_trials, count(DISTINCT video_id) AS n_videos,
       avg(human) AS human_mae, avg(model) AS model_mae,
       count(*) FILTER (model < human) AS n_model_closer, count(*) FILTER (human < model) AS n_human_closer
FROM trials GROUP BY config_id, field"""


def rater_bias_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's consensus human rating, corrected for rater bias."""
    return raters.rater_bias_consensus(Dataset(spark, data_dir)["human_labels"])


def rater_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each human rater's bias and noise, to identify raters to retrain or exclude."""
    return raters.rater_scorecard(Dataset(spark, data_dir)["human_labels"])
