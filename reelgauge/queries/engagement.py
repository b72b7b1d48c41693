"""Engagement queries by duration, rating, surprise timing, week, creator and hashtag."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.analysis import content, creators, engagement
from reelgauge.queries import sql
from reelgauge.queries.dataset import Dataset

_METRIC_MEANS = """avg(video_plays) AS avg_plays, avg(video_likes) AS avg_likes,
       avg(video_shares) AS avg_shares, avg(video_comments) AS avg_comments"""


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean plays, likes, shares and comments by video duration."""
    return engagement.engagement_by_duration(Dataset(spark, data_dir).facts)


ENGAGEMENT_BY_DURATION_SQL = f"""
WITH {sql.FACT_CTE} SELECT duration, count(*) AS n_rows, {_METRIC_MEANS} FROM fact GROUP BY duration"""


def peak_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video duration with the highest mean for each metric."""
    return engagement.peak_duration(Dataset(spark, data_dir).facts)


PEAK_DURATION_SQL = f"""
WITH {sql.FACT_CTE}
SELECT metric, duration, avg(value) AS mean_value, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos
FROM fact UNPIVOT (value FOR metric IN ({sql.METRIC_LIST})) WHERE duration IS NOT NULL
GROUP BY metric, duration QUALIFY row_number() OVER (PARTITION BY metric ORDER BY mean_value DESC, duration) = 1"""


def video_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video with its mean ratings and mean engagement."""
    return engagement.video_averages(
        engagement.aggregate_by_video(Dataset(spark, data_dir).facts)
    )


VIDEO_AVERAGES_SQL = f"""
WITH {sql.FACT_CTE}
SELECT video_id, count(*) AS n_rows, avg(ai_unexpectedness_rating) AS avg_unexpectedness,
       avg(ai_emotional_intensity) AS avg_intensity, {_METRIC_MEANS}
FROM fact GROUP BY video_id"""


def engagement_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean engagement for each level of unexpectedness and of emotional intensity."""
    return engagement.engagement_by_rating(Dataset(spark, data_dir).facts)


ENGAGEMENT_BY_RATING_SQL = f"""
WITH {sql.FACT_CTE}
SELECT rating, level, count(*) AS n_rows, {_METRIC_MEANS}
FROM fact UNPIVOT (level FOR rating IN ({sql.MAIN_RATING_LIST})) GROUP BY ALL"""


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 engagement for each unexpectedness level."""
    return engagement.engagement_quantiles(Dataset(spark, data_dir).facts)


APPROX_ENGAGEMENT_QUANTILES_SQL = f"""
WITH {sql.FACT_CTE}
SELECT level, metric, n_values, sorted[(50 * n_values + 99) // 100] AS p50,
       sorted[(90 * n_values + 99) // 100] AS p90, sorted[(99 * n_values + 99) // 100] AS p99
FROM (SELECT ai_unexpectedness_rating AS level, metric, count(*) AS n_values, list_sort(list(value)) AS sorted
      FROM fact UNPIVOT (value FOR metric IN ({sql.METRIC_LIST})) WHERE level BETWEEN 1 AND 5 GROUP BY ALL)"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by language, duration bucket and unexpectedness level, including all subtotals."""
    return engagement.engagement_cube(Dataset(spark, data_dir).facts)


ENGAGEMENT_CUBE_SQL = f"""
WITH {sql.FACT_CTE}
SELECT grouping(lang, duration_band, level)::BIGINT AS rolled_up, lang, duration_band, level, count(*) AS n_rows,
       count(DISTINCT video_id) AS n_videos, count(DISTINCT user_id) AS n_creators,
       sum(video_plays)::BIGINT AS total_plays, sum(video_likes)::BIGINT AS total_likes
FROM (SELECT *, 15 * floor(duration / 15)::BIGINT AS duration_band, ai_unexpectedness_rating AS level FROM fact)
GROUP BY CUBE (lang, duration_band, level) HAVING count(*) > 0"""


def surprise_timing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by the relative position of the surprise within the video."""
    return engagement.surprise_timing_engagement(Dataset(spark, data_dir).facts)


SURPRISE_TIMING_ENGAGEMENT_SQL = f"""
WITH {sql.FACT_CTE}
SELECT least(10 * ai_unexpectedness_duration // duration, 9) AS tenth, count(*) AS n_rows,
       avg(video_plays) AS avg_plays, median(video_plays) AS median_plays, avg(video_shares) AS avg_shares
FROM fact WHERE duration > 0 AND ai_unexpectedness_duration BETWEEN 0 AND duration AND video_plays IS NOT NULL
GROUP BY tenth"""


def desirability_gap_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement rates by desirability gap (unexpected minus expected) and unexpectedness level."""
    return engagement.desirability_gap_engagement(Dataset(spark, data_dir).facts)


def _rate_sql(metric: str) -> str:
    filter_clause = f"FILTER (video_plays > 0 AND {metric} >= 0)"
    return f"sum({metric}) {filter_clause} / sum(video_plays) {filter_clause}"


DESIRABILITY_GAP_ENGAGEMENT_SQL = f"""
WITH {sql.FACT_CTE}
SELECT ai_unexpected_desirability - ai_expected_desirability AS gap, ai_unexpectedness_rating AS level,
       count(*) AS n_rows, {_rate_sql('video_likes')} AS like_rate, {_rate_sql('video_shares')} AS share_rate,
       {_rate_sql('video_comments')} AS comment_rate
FROM fact
WHERE ai_expected_desirability BETWEEN 1 AND 5 AND ai_unexpected_desirability BETWEEN 1 AND 5 AND level BETWEEN 1 AND 5
GROUP BY ALL"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average unexpectedness and plays by posting week (local time), with a four-week moving average of plays."""
    return engagement.weekly_trend(Dataset(spark, data_dir).facts)


WEEKLY_TREND_SQL = rf"""
WITH {sql.FACT_CTE},
posted AS (
    SELECT *, CASE WHEN regexp_full_match(
        create_time_iso, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:[0-5]\d)')
        THEN TRY_CAST(create_time_iso AS TIMESTAMPTZ) END AS posted_at
    FROM fact),
weekly AS (
    SELECT *, CASE WHEN epoch_us(posted_at) >= 0
        THEN date_trunc('week', timezone('Asia/Jerusalem', posted_at))::DATE END AS week_start
    FROM posted)
SELECT week_start, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos,
       avg(ai_unexpectedness_rating) AS avg_unexpectedness, avg(video_plays) AS avg_plays,
       (SELECT avg(video_plays) FROM weekly e
        WHERE e.week_start BETWEEN w.week_start - 21 AND w.week_start) AS avg_plays_4w
FROM weekly w GROUP BY week_start"""


def creator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reach and mean unexpectedness for each creator."""
    dataset = Dataset(spark, data_dir)
    return creators.creator_scorecard(dataset.facts, dataset["video_metadata"])


CREATOR_SCORECARD_SQL = f"""
WITH {sql.FACT_CTE},
videos AS (
    SELECT user_id, video_id, max(video_plays) AS plays, avg(ai_unexpectedness_rating) AS surprise
    FROM fact GROUP BY ALL),
audience AS (
    SELECT user_id, max(user_followers) AS max_followers, count(*) AS n_profiles
    FROM (SELECT DISTINCT user_id, {sql.PROFILE_LIST} FROM video_metadata) GROUP BY ALL)
SELECT user_id, count(*) AS n_videos, sum(plays)::BIGINT AS total_plays, avg(surprise) AS avg_unexpectedness,
       first(video_id ORDER BY plays DESC, video_id) FILTER (plays IS NOT NULL) AS top_video_id,
       max_followers, n_profiles
FROM videos JOIN audience USING (user_id) GROUP BY ALL"""


def approx_distinct_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creator and video counts at or above each unexpectedness level, per language."""
    return creators.approx_distinct_creators(Dataset(spark, data_dir).facts)


EXACT_DISTINCT_CREATORS_SQL = f"""
WITH {sql.FACT_CTE}
SELECT lang, min_level, count(*) AS n_rows,
       count(DISTINCT user_id) AS approx_creators, count(DISTINCT video_id) AS approx_videos
FROM (SELECT *, unnest(range(1, 6)) AS min_level FROM fact)
WHERE ai_unexpectedness_rating BETWEEN min_level AND 5 GROUP BY ALL"""


def top_surprising_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played videos with high unexpectedness for each language."""
    dataset = Dataset(spark, data_dir)
    return content.top_surprising_videos(dataset.facts, dataset["ai_results"])


TOP_SURPRISING_VIDEOS_SQL = f"""
WITH {sql.FACT_CTE}
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY plays DESC, video_id) AS video_rank,
       video_id, plays, avg_unexpectedness, description
FROM (SELECT lang, video_id, max(video_plays) AS plays, avg(ai_unexpectedness_rating) AS avg_unexpectedness,
             first(account ORDER BY account IN ('', 'N/A') NULLS LAST, account) AS description
      FROM (SELECT *, ai_expectation_violation_description AS account FROM fact) GROUP BY ALL)
WHERE plays IS NOT NULL AND avg_unexpectedness >= 4 QUALIFY video_rank <= 10"""


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean unexpectedness and mean plays by caption hashtag."""
    facts = Dataset(spark, data_dir).facts
    return content.hashtag_engagement(engagement.aggregate_by_video(facts), facts.posts)


HASHTAG_ENGAGEMENT_SQL = rf"""
WITH {sql.POINTS_CTE},
written AS (SELECT video_id, unnest(regexp_extract_all(text, '#([\pL\pM\p{{Nd}}_]+)', 1)) AS tag FROM fact)
SELECT tag, count(*) AS n_videos, avg(ai_unexpectedness_rating) AS avg_unexpectedness, avg(video_plays) AS avg_plays
FROM (SELECT DISTINCT video_id, lower(tag) AS tag FROM written) JOIN points USING (video_id)
GROUP BY tag HAVING count(*) >= 5"""
