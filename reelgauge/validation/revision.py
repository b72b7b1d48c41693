"""Revise prompts and notes based on a scoring config's errors.

Only aggregates per config and field are used, so individual video labels cannot leak into a prompt.
"""

from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.rubric import HUMAN_FIELDS, LEVELS, NOT_AVAILABLE
from reelgauge.scoring.requests import Prompt, RequestTemplate
from reelgauge.validation.agreement import MIN_GAP

# Guidance is added to a prompt when the absolute bias or the share of invalid answers exceeds its threshold.
BIAS_THRESHOLD = 0.15
SHARE_THRESHOLD = 0.05


class Revision(NamedTuple):
    """A request template and the guidance added to it, one sentence per line (None if nothing was added)."""

    template: RequestTemplate
    added_guidance: str | None = None


def diagnose(cases: DataFrame) -> DataFrame:
    """Compute missing and out-of-range rates, bias and the most frequent large error per config and field."""
    in_range = f"model_rating IN {LEVELS}"
    error = "(model_rating - human_rating)"
    confusion_counts = cases.groupBy(
        "config_id", "field", "model_rating", "human_rating"
    ).agg(F.count("*").alias("n"))
    return confusion_counts.groupBy("config_id", "field").agg(
        F.expr("sum(IF(model_rating IS NULL, n, 0)) / sum(n) AS missing_share"),
        F.expr(f"sum(IF(NOT {in_range}, n, 0)) / sum(n) AS off_scale_share"),
        F.expr(
            f"try_divide(sum(IF({in_range}, {error} * n, 0)), sum(IF({in_range}, n, 0))) AS bias"
        ),
        F.expr(
            f"max(IF({in_range} AND abs({error}) >= {MIN_GAP}, (n, model_rating, human_rating), NULL)) AS mistake"
        ),
    )


def _build_guidance(finding: Row) -> list[str]:
    """Build prompt instructions that address a config's systematic errors."""
    guidance = []
    if finding.missing_share > SHARE_THRESHOLD:
        guidance.append(f"Give your best estimate rather than {NOT_AVAILABLE}.")
    if finding.off_scale_share > SHARE_THRESHOLD:
        guidance.append(f"Answer with one digit from {LEVELS[0]} to {LEVELS[-1]}.")
    if abs(finding.bias or 0) > BIAS_THRESHOLD:
        direction = "lower" if finding.bias > 0 else "higher"
        guidance.append(
            f"People rate this about {abs(finding.bias):.1f} {direction} than you tend to."
        )
    return guidance


def _build_error_notes(finding: Row) -> list[str]:
    """Build a context note describing a config's most frequent large error, if any."""
    if finding.mistake is None:
        return []
    model_rating = finding.mistake.model_rating
    human_rating = finding.mistake.human_rating
    return [
        f"Some clips that look like a {model_rating} are a {human_rating} to people; look again before giving {model_rating}."
    ]


def _revise_prompt(prompt: Prompt, finding: Row) -> tuple[Prompt, list[str]]:
    """Return the revised prompt and the sentences added to it.

    Error notes are prepended to the prompt's notes, or appended to its text if it has no notes.
    """
    existing_text = " ".join((prompt.text, *prompt.notes))
    guidance = [
        sentence
        for sentence in _build_guidance(finding)
        if sentence not in existing_text
    ]
    error_notes = [
        sentence
        for sentence in _build_error_notes(finding)
        if sentence not in existing_text
    ]
    notes = (*error_notes, *prompt.notes) if prompt.notes else ()
    text = " ".join(
        [prompt.text, *guidance, *(note for note in error_notes if note not in notes)]
    )
    return replace(prompt, text=text, notes=notes), guidance + error_notes


def revise(template: RequestTemplate, findings: Iterable[Row]) -> Revision:
    """Revise a template using one config's ``diagnose`` rows."""
    findings_by_field = {HUMAN_FIELDS[finding.field]: finding for finding in findings}
    prompts, guidance = list(template.prompts), []
    for i, prompt in enumerate(template.prompts):
        if prompt.field in findings_by_field:
            prompts[i], added_sentences = _revise_prompt(
                prompt, findings_by_field[prompt.field]
            )
            guidance += [f"{prompt.field}: {sentence}" for sentence in added_sentences]
    return Revision(
        replace(template, prompts=tuple(prompts)), "\n".join(guidance) or None
    )
