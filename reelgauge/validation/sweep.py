"""Run a parameter sweep that scores the same videos under multiple scoring configs."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.operators.replies import with_answers
from reelgauge.rubric import ANSWER_COLUMNS
from reelgauge.schemas import SCORING_CONFIGS
from reelgauge.scoring.calls import Scoring
from reelgauge.scoring.context import find_nearest_notes
from reelgauge.scoring.requests import RequestTemplate, load_prompts
from reelgauge.scoring.runs import score_pending
from reelgauge.sources.inputs import collect_config_table
from reelgauge.sources.tables import Table


def build_config_templates(
    configs: DataFrame, rubric_prompts: DataFrame, notes: DataFrame
) -> dict[str, RequestTemplate]:
    """Build a request template for each config. Notes are retrieved only if at least one config uses them."""
    config_rows = collect_config_table(
        configs.select(*SCORING_CONFIGS.names), "scoring configs"
    )
    retrieved_notes = (
        find_nearest_notes(rubric_prompts, notes)
        if any(config.use_context for config in config_rows)
        else None
    )
    prompts_by_version = load_prompts(rubric_prompts, retrieved_notes)

    def build_template(config: Row) -> RequestTemplate:
        prompts = prompts_by_version.get(config.prompt_version, ())
        return RequestTemplate(
            (
                prompts
                if config.use_context
                else tuple(replace(prompt, notes=()) for prompt in prompts)
            ),
            config.temperature,
            config.top_p,
            config_id=config.config_id,
            prompt_version=config.prompt_version,
        )

    return {config.config_id: build_template(config) for config in config_rows}


def sweep_configs(videos: DataFrame, outcomes: Table, scoring: Scoring) -> DataFrame:
    """Score each video once per template in ``scoring`` and return a ``status`` and the typed answers.

    The status is ``error`` for a failed call and ``invalid`` for a malformed response.
    """
    config_id = F.explode(F.lit(sorted(scoring.template)).cast("array<string>")).alias(
        "config_id"
    )
    requests = videos.select(config_id, "video_id", "path", "uri", "mime_type")
    status_expr = """CASE WHEN response IS NULL THEN 'error' WHEN json_problem IS NOT NULL THEN 'invalid' ELSE 'ok' END"""
    parsed_responses = with_answers(score_pending(requests, outcomes, scoring))
    return parsed_responses.selectExpr(
        "config_id", "video_id", f"{status_expr} AS status", *ANSWER_COLUMNS
    )
