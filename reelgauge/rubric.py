"""The twelve questions asked about every video. All answer schemas derive from this list."""

from dataclasses import dataclass
from typing import Literal

UNEXPECTEDNESS = "ai_unexpectedness_rating"
SECONDS_TO_SURPRISE = "ai_unexpectedness_duration"
DESCRIPTION = "ai_expectation_violation_description"
INTENSITY = "ai_emotional_intensity"
EXPECTED_DESIRABILITY = "ai_expected_desirability"
UNEXPECTED_DESIRABILITY = "ai_unexpected_desirability"

LEVELS = (1, 2, 3, 4, 5)

# Placeholder the model is instructed to return when it cannot answer.
NOT_AVAILABLE = "N/A"


@dataclass(frozen=True)
class Question:
    """A rubric question with its output column, answer type and default prompt text."""

    column: str
    kind: Literal["rating", "seconds", "text"]
    wording: str


def _build_rating_question(
    column: str, prompt: str, low_label: str, mid_label: str, high_label: str
) -> Question:
    scale = f"Give a whole number from 1 ({low_label}) through 3 ({mid_label}) to 5 ({high_label})."
    return Question(column, "rating", f"{prompt} {scale}")


PREAMBLE = (
    "Watch the whole clip, then answer with a single JSON object that has one string per "
    f"question and no text around it. Write {NOT_AVAILABLE} where the clip gives no answer."
)

QUESTIONS = (
    _build_rating_question(
        UNEXPECTEDNESS,
        "Find the clip's biggest twist: a turn of events, a broken custom, someone acting out of "
        "role or a swing of mood. How far is it from what a viewer was sure would come?",
        "there is no twist",
        "a clear twist",
        "astonishing",
    ),
    Question(
        SECONDS_TO_SURPRISE,
        "seconds",
        "At which second does that twist come? Give digits only.",
    ),
    Question(
        DESCRIPTION,
        "text",
        "In two brief sentences, say what a viewer was led to expect and what took place instead.",
    ),
    _build_rating_question(
        INTENSITY,
        "How strongly does the clip stir feeling?",
        "flat",
        "noticeable",
        "overwhelming",
    ),
    _build_rating_question(
        "ai_positivity",
        "How cheerful or warm is the clip?",
        "not in the least",
        "fairly",
        "utterly",
    ),
    _build_rating_question(
        "ai_negativity",
        "How sad or hostile is the clip?",
        "not in the least",
        "fairly",
        "utterly",
    ),
    _build_rating_question(
        EXPECTED_DESIRABILITY,
        "How welcome would the ending that viewers foresaw have been?",
        "dreaded",
        "indifferent",
        "longed for",
    ),
    _build_rating_question(
        UNEXPECTED_DESIRABILITY,
        "How welcome is the ending that came instead?",
        "dreaded",
        "indifferent",
        "longed for",
    ),
    _build_rating_question(
        "ai_emotional_spatial_closeness",
        "How easily could the twist happen in an ordinary viewer's own life, place and time?",
        "a world away",
        "conceivable",
        "an everyday matter",
    ),
    _build_rating_question(
        "ai_cognitive_interruption",
        "How hard does the twist jolt a viewer's train of thought?",
        "it goes unnoticed",
        "it gives pause",
        "it stops everything",
    ),
    _build_rating_question(
        "ai_perceived_realism",
        "Judging by reactions, cuts and effects, how unscripted is the twist?",
        "plainly acted",
        "hard to tell",
        "plainly candid",
    ),
    _build_rating_question(
        "ai_sexual_content_rating",
        "How revealing or suggestive is the clip, whoever is shown?",
        "not in the least",
        "suggestive",
        "explicit",
    ),
)

ANSWER_COLUMNS = tuple(q.column for q in QUESTIONS)
INTEGER_COLUMNS = tuple(q.column for q in QUESTIONS if q.kind != "text")
RATING_COLUMNS = tuple(q.column for q in QUESTIONS if q.kind == "rating")

# Maps each human-rated field to the corresponding model output column.
HUMAN_FIELDS = {"unexpectedness": UNEXPECTEDNESS, "emotional_intensity": INTENSITY}
MAIN_RATINGS = (UNEXPECTEDNESS, INTENSITY)
