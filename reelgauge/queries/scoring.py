"""Queries that build requests, call the model and normalize responses.

Model calls are replayed from the call log unless a ``scoring`` spec is provided.
"""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.manifest import drop_invalid_ids
from reelgauge.operators.replies import normalize_replies
from reelgauge.queries import sql
from reelgauge.queries.dataset import Dataset
from reelgauge.rubric import ANSWER_COLUMNS
from reelgauge.schemas import REJECTS
from reelgauge.scoring import requests
from reelgauge.scoring.calls import Scoring
from reelgauge.scoring.context import find_nearest_notes
from reelgauge.scoring.runs import Scored, score_media, score_pending
from reelgauge.sources.tables import Table


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly scoring request for each video."""
    dataset = Dataset(spark, data_dir)
    return requests.build_requests(dataset.store.manifest(), dataset.nightly_template())


BUILD_REQUESTS_SQL = f"""
WITH {sql.MANIFEST_CTE}, rubric AS (SELECT * FROM rubric_prompts WHERE prompt_version = 'v2')
SELECT path, uri, mime_type,
       ARRAY(SELECT prompt_text FROM rubric ORDER BY prompt_no) AS instructions,
       ARRAY(SELECT field_name FROM rubric WHERE field_name IS NOT NULL ORDER BY prompt_no) AS response_fields,
       0.5::DOUBLE AS temperature, 0.95::DOUBLE AS top_p, 42::BIGINT AS seed, 8000::BIGINT AS max_output_tokens,
       'application/json' AS response_mime_type
FROM manifest WHERE video_id IS NOT NULL"""


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three knowledge documents per rubric question by similarity of 32-dimensional embeddings."""
    dataset = Dataset(spark, data_dir)
    return find_nearest_notes(
        dataset["rubric_prompts"], dataset["knowledge_docs"], dimensions=32
    )


_VALID_EMBEDDING_CONDITION = """len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""

ATTACH_CONTEXT_SQL = f"""
WITH notes AS MATERIALIZED (SELECT * FROM knowledge_docs WHERE text IS NOT NULL AND {_VALID_EMBEDDING_CONDITION}),
questions AS MATERIALIZED (SELECT * FROM rubric_prompts WHERE {_VALID_EMBEDDING_CONDITION})
SELECT prompt_version, prompt_no,
       row_number() OVER (PARTITION BY prompt_version, prompt_no ORDER BY similarity DESC, doc_id) AS doc_rank,
       doc_id, similarity, text
FROM questions q, LATERAL (
    SELECT doc_id, text, list_cosine_similarity(q.embedding::DOUBLE[], notes.embedding::DOUBLE[]) AS similarity
    FROM notes ORDER BY similarity DESC, doc_id LIMIT 3)"""


def score_with_retry(
    spark: SparkSession, data_dir: str, scoring: Scoring | None = None
) -> DataFrame:
    """Score every video with a valid ID, retrying on quota errors, and return the stored raw outcomes."""
    dataset = Dataset(spark, data_dir)
    valid_videos_df = drop_invalid_ids(dataset.store.manifest())
    outcomes_df = score_pending(
        valid_videos_df,
        Table(spark, f"{dataset.output}/outcomes"),
        scoring or dataset.nightly_scoring(),
    )
    return outcomes_df.select("path", "video_id", "status", "attempts", "response")


SCORE_WITH_RETRY_SQL = f"WITH {sql.OUTCOMES_CTE} SELECT path, video_id, status, attempts, response FROM outcomes"


def _score_store(dataset: Dataset, scoring: Scoring | None) -> Scored:
    outcomes_table = Table(dataset.spark, f"{dataset.output}/outcomes")
    rejects_table = Table(dataset.spark, f"{dataset.output}/rejects", REJECTS)
    result = score_media(
        dataset.store.manifest(), outcomes_table, scoring or dataset.nightly_scoring()
    )
    rejects_table.append(result.rejects)
    return Scored(result.records, rejects_table.read())


def score_videos(
    spark: SparkSession, data_dir: str, scoring: Scoring | None = None
) -> DataFrame:
    """Score the videos in the store and return typed answers for those with a valid response."""
    return _score_store(Dataset(spark, data_dir), scoring).records.drop("batch")


SCORE_VIDEOS_SQL = (
    f"WITH {sql.SCORED_CTE} SELECT path, video_id, {sql.ANSWER_LIST} FROM scored"
)


def scoring_rejects(
    spark: SparkSession, data_dir: str, scoring: Scoring | None = None
) -> DataFrame:
    """Return the videos rejected during scoring, with the failure stage and reason."""
    return _score_store(Dataset(spark, data_dir), scoring).rejects.select(
        "path", "stage", "reason", "attempts"
    )


SCORING_REJECTS_SQL = f"""
WITH {sql.OUTCOMES_CTE}
SELECT path, 'name' AS stage, 'bad_id' AS reason, 0::BIGINT AS attempts FROM manifest WHERE video_id IS NULL
UNION ALL
SELECT path, 'call', status, attempts FROM outcomes WHERE status <> 'ok'
UNION ALL
SELECT path, 'parse', if(kind IS NULL, 'bad_json', 'not_object'), attempts
FROM (SELECT *, {sql.json_kind('response')} AS kind FROM outcomes)
WHERE status = 'ok' AND kind IS DISTINCT FROM 'OBJECT'"""


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid response in the call log into twelve typed answer columns."""
    responses_df = normalize_replies(Dataset(spark, data_dir)["model_responses"])
    return responses_df.selectExpr("path", "attempt", *ANSWER_COLUMNS)


NORMALIZE_RESPONSES_SQL = f"""
WITH {sql.REPLIES_CTE} SELECT path, attempt, {sql.CLEANED_ANSWERS} FROM replies WHERE kind = 'OBJECT'"""
