"""Build model requests from a video URI, rubric prompts and generation settings."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.manifest import drop_invalid_ids
from reelgauge.rubric import PREAMBLE, QUESTIONS
from reelgauge.sources.inputs import collect_config_table


@dataclass(frozen=True)
class Prompt:
    """A single instruction, with an optional response ``field`` and background notes to append."""

    text: str
    field: str | None = None
    notes: tuple[str, ...] = ()


DEFAULT_PROMPTS = (
    Prompt(PREAMBLE),
    *(Prompt(f"{q.column}: {q.wording}", q.column) for q in QUESTIONS),
)


@dataclass(frozen=True)
class RequestTemplate:
    """Request parameters shared by all videos. The defaults match the nightly run.

    ``config_id`` and ``prompt_version`` are not sent. They identify the configuration in the run metadata.
    """

    prompts: tuple[Prompt, ...] = DEFAULT_PROMPTS
    temperature: float = 0.5
    top_p: float = 0.95
    seed: int = 42
    max_output_tokens: int = 8000
    response_mime_type: str = "application/json"
    config_id: str | None = None
    prompt_version: str | None = None

    @cached_property
    def instructions(self) -> list[str]:
        """The prompts in order, each followed by its notes."""
        return [
            part for prompt in self.prompts for part in (prompt.text, *prompt.notes)
        ]

    @cached_property
    def response_fields(self) -> list[str]:
        """The string fields required in a response."""
        return [prompt.field for prompt in self.prompts if prompt.field is not None]

    @cached_property
    def response_schema(self) -> dict[str, Any]:
        """The JSON Schema of a response."""
        properties = {field: {"type": "string"} for field in self.response_fields}
        return {
            "type": "object",
            "properties": properties,
            "required": list(properties),
        }


class Request(NamedTuple):
    """Input to a single scorer call. ``attempt`` is 1-based; ``scorer_input`` comes from ``Scorer.prepare``."""

    uri: str
    mime_type: str
    template: RequestTemplate
    attempt: int = 1
    scorer_input: Any = None


def load_prompts(
    rubric_prompts: DataFrame, notes: DataFrame | None = None
) -> dict[str, tuple[Prompt, ...]]:
    """Load the ordered prompts for each prompt version.

    Existing ``notes``, such as those on refined prompts, are preserved. Any retrieved notes are appended by rank.
    """
    notes_by_prompt = defaultdict(list)
    if notes is not None:
        ranked_df = notes.select("doc_rank", "prompt_version", "prompt_no", "text")
        for _, version, prompt_no, text in sorted(
            collect_config_table(ranked_df, "retrieved notes")
        ):
            notes_by_prompt[version, prompt_no].append(text)
    notes_expr = (
        "coalesce(notes, array())" if "notes" in rubric_prompts.columns else "array()"
    )
    prompts_df = rubric_prompts.selectExpr(
        "prompt_no", "prompt_version", "prompt_text", "field_name", notes_expr
    )
    distinct_rows = {
        (*row, tuple(prompt_notes))
        for *row, prompt_notes in collect_config_table(prompts_df, "rubric prompts")
    }
    prompts_by_version = defaultdict(list)
    for prompt_no, version, text, field, prompt_notes in sorted(distinct_rows):
        prompts_by_version[version].append(
            Prompt(text, field, (*prompt_notes, *notes_by_prompt[version, prompt_no]))
        )
    return {version: tuple(prompts) for version, prompts in prompts_by_version.items()}


def build_requests(manifest: DataFrame, template: RequestTemplate) -> DataFrame:
    """Build one request row per video with a valid ID, for inspection or offline batch inference."""
    return drop_invalid_ids(manifest).select(
        "path",
        "uri",
        "mime_type",
        F.lit(template.instructions).cast("array<string>").alias("instructions"),
        F.lit(template.response_fields).cast("array<string>").alias("response_fields"),
        F.lit(float(template.temperature)).alias("temperature"),
        F.lit(float(template.top_p)).alias("top_p"),
        F.lit(template.seed).cast("long").alias("seed"),
        F.lit(template.max_output_tokens).cast("long").alias("max_output_tokens"),
        F.lit(template.response_mime_type).alias("response_mime_type"),
    )
