"""Retrieve the most similar background notes for each rubric prompt."""

from collections.abc import Iterator
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.errors import InvalidInputError
from reelgauge.session import ship_package
from reelgauge.sources.inputs import collect_config_table


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    return df.filter(f"{is_finite} AND exists(embedding, x -> x <> 0)")


def _collect_prompt_embeddings(
    rubric_prompts: DataFrame, dimensions: int | None
) -> dict[tuple[str, int], list[float]]:
    """Collect embeddings of the given dimension (default: the most common), keyed by prompt version and number."""
    valid_df = _filter_valid_embeddings(rubric_prompts).select(
        "prompt_version", "prompt_no", "embedding"
    )
    vectors = {
        (version, prompt_no): vector
        for version, prompt_no, vector in collect_config_table(
            valid_df, "rubric prompts"
        )
    }
    lengths = sorted(map(len, vectors.values()), reverse=True)
    if lengths and dimensions not in (None, *lengths):
        raise InvalidInputError(
            f"rubric prompts: no embedding has {dimensions} numbers"
        )
    expected_length = dimensions or mode(lengths or [0])
    return {
        prompt_key: vector
        for prompt_key, vector in vectors.items()
        if len(vector) == expected_length
    }


def _filter_comparable_notes(notes: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_embeddings(notes.filter("text IS NOT NULL"))
    comparable_df = valid_df.filter(F.size("embedding") == dimensions)
    if dimensions and comparable_df.isEmpty() and not valid_df.isEmpty():
        raise InvalidInputError(
            f"background notes: no embedding has {dimensions} numbers, as those of the prompts do"
        )
    return comparable_df


def _cosine_similarities(prompts: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """Compute the pairwise cosine similarity between prompt and note embeddings.

    Terms are summed in a fixed order so that duplicate notes tie exactly. With matrix multiplication,
    floating-point rounding could depend on a note's position in its batch.
    """
    dot_products = sum(
        np.outer(prompt_terms, note_terms)
        for prompt_terms, note_terms in zip(prompts.T, notes.T)
    )
    return dot_products / np.outer(np.sqrt(sum(prompts.T**2)), np.sqrt(sum(notes.T**2)))


def find_nearest_notes(
    rubric_prompts: DataFrame,
    notes: DataFrame,
    k: int = 3,
    dimensions: int | None = None,
) -> DataFrame:
    """Return the exact top ``k`` notes per prompt by cosine similarity, breaking ties by lowest ``doc_id``.

    The embeddings are scanned once and each batch emits only its local top ``k``. Note text is joined
    only to the final results. ``dimensions`` defaults to the most common prompt embedding length.
    Embeddings that have a different length, are non-finite or are all zero are dropped. Raises
    ``InvalidInputError`` if a dimension mismatch alone excludes every prompt or every note.
    """
    ship_package(notes.sparkSession)
    prompt_embeddings = _collect_prompt_embeddings(rubric_prompts, dimensions)
    dimensions = max(map(len, prompt_embeddings.values()), default=0)

    def select_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prompt_vectors = np.array(list(prompt_embeddings.values()))
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            vectors = (
                batch["embedding"]
                .flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(-1, dimensions)
            )
            top_matches = []
            for (version, prompt_no), scores in zip(
                prompt_embeddings, _cosine_similarities(prompt_vectors, vectors)
            ):
                candidates = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
                for index in candidates[
                    np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]
                ]:
                    top_matches.append(
                        (version, prompt_no, doc_ids[index], scores[index])
                    )
            yield pa.record_batch(
                list(zip(*top_matches)),
                names=["prompt_version", "prompt_no", "doc_id", "similarity"],
            )

    candidates_df = (
        _filter_comparable_notes(notes, dimensions)
        .select("doc_id", "embedding")
        .mapInArrow(
            select_top_k_per_batch,
            "prompt_version string, prompt_no long, doc_id long, similarity double",
        )
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY prompt_version, prompt_no ORDER BY similarity DESC, doc_id))"
    top_k_df = candidates_df.withColumn("doc_rank", F.expr(rank_expr)).filter(
        f"doc_rank <= {k}"
    )
    # Safe to broadcast: there are at most k rows per prompt, and the prompt count was checked above.
    return notes.join(F.broadcast(top_k_df), "doc_id").select(
        "prompt_version", "prompt_no", "doc_rank", "doc_id", "similarity", "text"
    )
