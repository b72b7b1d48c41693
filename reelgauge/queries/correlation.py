"""Queries relating unexpectedness to engagement: correlations, trend lines and the summary report."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analysis import correlation, creators
from reelgauge.analysis.engagement import aggregate_by_video
from reelgauge.plans import report
from reelgauge.queries import sql
from reelgauge.queries.dataset import Dataset
from reelgauge.queries.engagement import PEAK_DURATION_SQL
from reelgauge.rubric import MAIN_RATINGS, RATING_COLUMNS
from reelgauge.schemas import COUNTS, METRICS


def _pairs_cte(ratings: tuple[str, ...], metrics: tuple[str, ...]) -> str:
    return f"""{sql.POINTS_CTE},
wanted AS (SELECT rating, {sql.names(metrics)} AS metric FROM (SELECT {sql.names(ratings)} AS rating)),
pairs AS (
    FROM points UNPIVOT (x FOR rating IN ({', '.join(ratings)})) UNPIVOT (y FOR metric IN ({', '.join(metrics)})))"""


def _spearman_sql(group_by: str) -> str:
    return f"""
SELECT {group_by}, count(rx) AS n_videos, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rho
FROM wanted LEFT JOIN (
    SELECT *, (rank() OVER wx + count(*) OVER wx) / 2 AS rx, (rank() OVER wy + count(*) OVER wy) / 2 AS ry
    FROM pairs WINDOW wx AS (PARTITION BY {group_by} ORDER BY x), wy AS (PARTITION BY {group_by} ORDER BY y)
) USING ({group_by}) GROUP BY {group_by}"""


def rating_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations between per-video mean ratings and mean engagement."""
    return correlation.rating_spearman(
        aggregate_by_video(Dataset(spark, data_dir).facts)
    )


RATING_SPEARMAN_SQL = (
    f"WITH {_pairs_cte(MAIN_RATINGS, METRICS)} {_spearman_sql('rating, metric')}"
)


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations, to within 0.01, between all ten ratings and all five engagement counts."""
    return correlation.approx_spearman(
        aggregate_by_video(Dataset(spark, data_dir).facts, [*RATING_COLUMNS, *COUNTS])
    )


EXACT_SPEARMAN_MATRIX_SQL = (
    f"WITH {_pairs_cte(RATING_COLUMNS, COUNTS)} {_spearman_sql('rating, metric')}"
)


def spearman_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations between unexpectedness and engagement for each language."""
    return correlation.spearman_by_language(Dataset(spark, data_dir).facts)


SPEARMAN_BY_LANGUAGE_SQL = f"""
WITH {sql.FACT_CTE},
wanted AS (SELECT lang, {sql.names(METRICS)} AS metric FROM (SELECT DISTINCT lang FROM fact)),
pairs AS (
    FROM (SELECT lang, video_id, avg(ai_unexpectedness_rating) AS x, {', '.join(f'avg({m}) AS {m}' for m in METRICS)}
          FROM fact GROUP BY ALL)
    UNPIVOT (y FOR metric IN ({sql.METRIC_LIST})) WHERE x IS NOT NULL)
{_spearman_sql('lang, metric')}"""


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each engagement metric on each mean rating."""
    return correlation.rating_trend(aggregate_by_video(Dataset(spark, data_dir).facts))


RATING_TREND_SQL = f"""
WITH {_pairs_cte(MAIN_RATINGS, METRICS)}
SELECT rating, metric, count(x) AS n_videos,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM wanted LEFT JOIN pairs USING (rating, metric) GROUP BY rating, metric"""


def within_creator_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled and within-creator regression slopes of log engagement on unexpectedness."""
    return creators.within_creator_effect(Dataset(spark, data_dir).facts)


WITHIN_CREATOR_EFFECT_SQL = f"""
WITH {sql.POINTS_CTE},
pairs AS (
    SELECT metric, creator, ai_unexpectedness_rating AS x, ln(1 + m) AS y
    FROM points UNPIVOT (m FOR metric IN ({sql.METRIC_LIST})) WHERE creator IS NOT NULL AND x IS NOT NULL AND m >= 0),
centred AS (
    SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, x > min(x) OVER w AS differs
    FROM pairs WINDOW w AS (PARTITION BY metric, creator))
SELECT metric, count(x) AS n_videos, count(DISTINCT creator) AS n_creators,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS pooled_slope,
       CASE WHEN bool_or(differs) THEN regr_slope(dy, dx) END AS within_slope
FROM (SELECT {sql.names(METRICS)} AS metric) LEFT JOIN centred USING (metric) GROUP BY metric"""


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the duration and unexpectedness chart tables and return one summary row per metric."""
    dataset = Dataset(spark, data_dir)
    return report.engagement_report(dataset.facts, dataset.output)


ENGAGEMENT_REPORT_SQL = f"""
SELECT metric, p.duration AS peak_duration, p.mean_value AS peak_mean, s.n_videos, rho, slope, intercept
FROM ({RATING_SPEARMAN_SQL}) s JOIN ({RATING_TREND_SQL}) USING (rating, metric)
LEFT JOIN ({PEAK_DURATION_SQL}) p USING (metric) WHERE rating = 'ai_unexpectedness_rating'"""
