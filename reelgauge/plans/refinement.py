"""Iteratively revise prompts and notes from model errors until agreement with human ratings stops improving."""

import math
from collections.abc import Container, Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from reelgauge.plans.validation import ValidationLog, log_rows
from reelgauge.scoring.calls import Scoring
from reelgauge.scoring.requests import RequestTemplate
from reelgauge.scoring.settings import save_setting
from reelgauge.scratch import cached, materialize
from reelgauge.sources.inputs import create_small_dataframe
from reelgauge.sources.tables import Table
from reelgauge.sources.warehouse import format_run_id
from reelgauge.validation.agreement import MIN_COVERAGE, pooled_accuracy
from reelgauge.validation.benchmarks import rating_cases
from reelgauge.validation.revision import Revision, diagnose, revise
from reelgauge.validation.sweep import sweep_configs

_PASSES_SCHEMA = """config_id string, pass_no long, n_pairs long, coverage double, mae double, n_discrepancies long,
             added_guidance string, kept boolean, is_best boolean, cut_short boolean"""
_PROMPTS_SCHEMA = """config_id string, prompt_version string, prompt_no long, field_name string, prompt_text string,
              notes array<string>"""


class Trial(NamedTuple):
    """The evaluation of one prompt revision for one config: its ``pooled_accuracy`` row and ``diagnose`` rows."""

    config_id: str
    pass_no: int
    revision: Revision
    accuracy: Row
    findings: list[Row]
    kept: bool = False

    def standing(self, penalty: float = 0.0) -> tuple[bool, float]:
        """Return a sort key that ranks by sufficient coverage, then by MAE plus ``penalty``. Lower is better."""
        error = math.inf if self.accuracy.mae is None else self.accuracy.mae
        return self.accuracy.coverage < MIN_COVERAGE, error + penalty


def _evaluate_revisions(
    videos: DataFrame,
    revisions: Mapping[str, Revision],
    pass_no: int,
    outcomes: Table,
    scoring: Scoring,
) -> list[Trial]:
    """Evaluate each revision on the videos. Only three summary rows per config are collected to the driver."""
    templates = {
        config_id: revision.template for config_id, revision in revisions.items()
    }
    ratings = sweep_configs(videos, outcomes, replace(scoring, template=templates))
    with cached(rating_cases(ratings, videos)) as cases:
        accuracies = pooled_accuracy(cases).collect()
        findings = diagnose(cases).collect()
    trials = {
        row.config_id: Trial(row.config_id, pass_no, revisions[row.config_id], row, [])
        for row in accuracies
    }
    for finding in findings:
        trials[finding.config_id].findings.append(finding)
    return list(trials.values())


def _build_refined_template(trial: Trial, run_at: datetime) -> RequestTemplate:
    """Return the trial's template with a prompt version built from the config id and run id."""
    version = f"{trial.config_id}-{format_run_id(run_at)}"
    return replace(
        trial.revision.template, config_id=trial.config_id, prompt_version=version
    )


def _build_prompt_rows(templates: Iterable[RequestTemplate]) -> list[tuple]:
    return [
        (
            template.config_id,
            template.prompt_version,
            prompt_no,
            prompt.field,
            prompt.text,
            list(prompt.notes),
        )
        for template in templates
        for prompt_no, prompt in enumerate(template.prompts)
    ]


def _build_pass_rows(
    trials: list[Trial], best_trial: Trial | None, unfinished_configs: Container[str]
) -> list[tuple]:
    return [
        (
            trial.config_id,
            trial.pass_no,
            *(
                trial.accuracy[name]
                for name in ("n_pairs", "coverage", "mae", "n_discrepancies")
            ),
            trial.revision.added_guidance,
            trial.kept,
            trial is best_trial,
            trial.config_id in unfinished_configs,
        )
        for trial in trials
    ]


def refine_prompts(
    videos: DataFrame,
    log: ValidationLog,
    scoring: Scoring,
    run_at: datetime,
    max_passes: int | None = None,
    min_gain: float = 0.005,
) -> DataFrame:
    """Evaluate and revise each config's prompts until a revision no longer reduces its error by ``min_gain``.

    Returns one logged row per config and pass; ``kept`` marks the revisions that improved the result
    and ``is_best`` the best overall. If the caller sets ``max_passes``, ``cut_short`` marks the configs
    that still had a revision to try. Each config's best prompts are written to ``log.refined_prompts``
    as a prompt version, and the best overall is saved to ``log.best_setting``.
    """
    videos = materialize(videos)
    revisions = {
        config_id: Revision(template)
        for config_id, template in scoring.template.items()
    }
    best_by_config: dict[str, Trial] = {}
    history: list[Trial] = []
    for pass_no in islice(count(1), max_passes):
        if not revisions:
            break
        outcomes = log.outcomes(f"{format_run_id(run_at)}-pass{pass_no}")
        trials = _evaluate_revisions(videos, revisions, pass_no, outcomes, scoring)
        revisions = {}
        for trial in trials:
            previous_best = best_by_config.get(trial.config_id)
            improved = (
                previous_best is None
                or trial.standing(min_gain) < previous_best.standing()
            )
            history.append(trial._replace(kept=improved))
            if improved:
                best_by_config[trial.config_id] = trial
                revision = revise(trial.revision.template, trial.findings)
                if revision.added_guidance:
                    revisions[trial.config_id] = revision

    eligible_trials = (
        trial
        for trial in history
        if trial.kept and trial.accuracy.coverage >= MIN_COVERAGE
    )
    best_trial = min(
        eligible_trials,
        key=lambda trial: (trial.standing(), trial.config_id),
        default=None,
    )
    if best_trial:
        save_setting(log.best_setting, _build_refined_template(best_trial, run_at))
    prompt_rows = _build_prompt_rows(
        _build_refined_template(trial, run_at) for trial in best_by_config.values()
    )
    log_rows(
        log.refined_prompts,
        create_small_dataframe(log.spark, prompt_rows, _PROMPTS_SCHEMA),
        run_at,
    )
    return log_rows(
        log.refinements,
        create_small_dataframe(
            log.spark, _build_pass_rows(history, best_trial, revisions), _PASSES_SCHEMA
        ),
        run_at,
    )
