"""Quality and consistency metrics for the model's rubric answers."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analysis import answers
from reelgauge.queries import sql
from reelgauge.queries.dataset import Dataset
from reelgauge.rubric import INTEGER_COLUMNS, RATING_COLUMNS

_RATINGS_CTE = f"""ratings AS MATERIALIZED (
    SELECT result_no, video_id, rating, value FROM (SELECT *, row_number() OVER () AS result_no FROM ai_results)
    UNPIVOT (value FOR rating IN ({sql.RATING_LIST})))"""


def rubric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between ratings to identify redundant rubric questions."""
    return answers.rubric_correlations(Dataset(spark, data_dir)["ai_results"])


RUBRIC_CORRELATIONS_SQL = f"""
WITH {_RATINGS_CTE},
wanted AS (SELECT *, {sql.names(RATING_COLUMNS)} AS rating_b FROM (SELECT {sql.names(RATING_COLUMNS)} AS rating_a)),
pairs AS (
    SELECT a.rating AS rating_a, b.rating AS rating_b, a.value AS x, b.value AS y
    FROM ratings a JOIN ratings b USING (result_no) WHERE x BETWEEN 1 AND 5 AND y BETWEEN 1 AND 5)
SELECT rating_a, rating_b, count(x) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted LEFT JOIN pairs USING (rating_a, rating_b) WHERE rating_a < rating_b GROUP BY rating_a, rating_b"""


def rescoring_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consistency of each rating when the same video is rescored."""
    return answers.rescoring_consistency(Dataset(spark, data_dir)["ai_results"])


RESCORING_CONSISTENCY_SQL = f"""
WITH {_RATINGS_CTE},
videos AS (
    SELECT rating, video_id, count(*) AS n, avg((a.value = b.value)::INT) AS equal, avg(abs(a.value - b.value)) AS diff
    FROM ratings a JOIN ratings b USING (rating, video_id) WHERE a.result_no < b.result_no GROUP BY ALL)
SELECT rating, count(video_id) AS n_videos, coalesce(sum(n), 0)::BIGINT AS n_pairs,
       avg(equal) AS exact_rate, avg(diff) AS mean_abs_diff
FROM (SELECT {sql.names(RATING_COLUMNS)} AS rating) LEFT JOIN videos USING (rating) GROUP BY rating"""


def answer_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, declined, unparseable, out-of-range and valid raw answers per question."""
    return answers.answer_field_quality(Dataset(spark, data_dir)["model_responses"])


ANSWER_FIELD_QUALITY_SQL = f"""
WITH {sql.REPLIES_CTE},
answers AS (
    SELECT field, {sql.member('field')} AS raw, raw ->> '$' AS text, {sql.coerce_integer('raw')} AS number,
           if(field = 'ai_unexpectedness_duration', number >= 0, number BETWEEN 1 AND 5) AS in_range
    FROM (SELECT *, {sql.names(INTEGER_COLUMNS)} AS field FROM replies WHERE kind = 'OBJECT'))
SELECT field, count(answers.field) AS n_replies, count(answers.field) FILTER (text IS NULL) AS n_absent,
       count(*) FILTER (text = 'N/A') AS n_declined, count(*) FILTER (text <> 'N/A' AND number IS NULL) AS n_unusable,
       count(*) FILTER (NOT in_range) AS n_off_scale, count(*) FILTER (in_range) AS n_valid
FROM (SELECT {sql.names(INTEGER_COLUMNS)} AS field) LEFT JOIN answers USING (field) GROUP BY field"""


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each rating's daily distribution from its distribution over all prior days."""
    return answers.rating_drift(Dataset(spark, data_dir)["model_responses"])


RATING_DRIFT_SQL = f"""
WITH {sql.REPLIES_CTE},
given AS MATERIALIZED (
    SELECT call_date, rating, level, count(*) AS n
    FROM (SELECT timezone('Asia/Jerusalem', called_at)::DATE AS call_date, {sql.CLEANED_ANSWERS} FROM replies)
    UNPIVOT (level FOR rating IN ({sql.RATING_LIST})) WHERE level BETWEEN 1 AND 5 GROUP BY ALL),
levels AS (
    SELECT call_date, rating, level, coalesce(n, 0) AS today,
           (SELECT coalesce(sum(n), 0) FROM given e
            WHERE e.rating = d.rating AND e.level = d.level AND e.call_date < d.call_date) AS earlier
    FROM (SELECT *, unnest(range(1, 6)) AS level FROM (SELECT DISTINCT call_date, rating FROM given)) d
    LEFT JOIN given USING (call_date, rating, level))
SELECT call_date, rating, sum(today)::BIGINT AS n_values, sum(today * level) / sum(today) AS mean_value,
       sum(earlier)::BIGINT AS n_earlier, sum(gap) / 2 AS distance
FROM (SELECT *, abs(today / sum(today) OVER w - earlier / nullif(sum(earlier) OVER w, 0)) AS gap
      FROM levels WINDOW w AS (PARTITION BY call_date, rating))
GROUP BY ALL"""
