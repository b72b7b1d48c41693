"""Reports on surprise ratings and play counts by video and by hashtag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgauge.functions.text import hashtags, lower_case
from reelgauge.operators.facts import Facts
from reelgauge.operators.joins import estimate_hot_keys, join_dimension, salted_join
from reelgauge.rubric import DESCRIPTION, NOT_AVAILABLE, UNEXPECTEDNESS
from reelgauge.scratch import materialize


def top_surprising_videos(
    facts: Facts, results: DataFrame, k: int = 10, min_surprise: float = 4
) -> DataFrame:
    """Return the top ``k`` highly surprising videos by plays per language, with a description of the surprise.

    Spark keeps the top ``k`` in each task before it shuffles by language, and descriptions are
    looked up in ``results`` only for the selected videos.
    """
    rank_window = Window.partitionBy("lang").orderBy(F.desc("plays"), "video_id")
    top_videos = materialize(
        facts.per_video(by=["lang"], mean=[UNEXPECTEDNESS], greatest=["video_plays"])
        .selectExpr(
            "lang",
            "video_id",
            "max_video_plays AS plays",
            f"{UNEXPECTEDNESS} AS avg_unexpectedness",
        )
        .filter(f"plays IS NOT NULL AND avg_unexpectedness >= {min_surprise}")
        .withColumn("video_rank", F.row_number().over(rank_window))
        .filter(f"video_rank <= {k}")
        .selectExpr(
            "lang",
            "bigint(video_rank) AS video_rank",
            "video_id",
            "plays",
            "avg_unexpectedness",
        )
    )
    valid_description_sql = f"min({DESCRIPTION}) FILTER (WHERE {DESCRIPTION} NOT IN ('', '{NOT_AVAILABLE}'))"
    with_descriptions = join_dimension(
        results.select("video_id", DESCRIPTION), top_videos, ["video_id"]
    )
    return with_descriptions.groupBy(*top_videos.columns).agg(
        F.expr(f"coalesce({valid_description_sql}, min({DESCRIPTION})) AS description")
    )


def hashtag_engagement(
    video_means: DataFrame, captions: DataFrame, min_videos: int = 5
) -> DataFrame:
    """Compute mean surprise and plays per lowercased hashtag in ``captions`` (``video_id``, ``text``).

    Each video is counted once per tag, even if the tag appears in several of its captions.
    """
    tags = (
        captions.select("video_id", F.explode(hashtags(F.col("text"))).alias("tag"))
        .select("video_id", lower_case(F.col("tag")).alias("tag"))
        .distinct()
    )
    videos = video_means.select("video_id", UNEXPECTEDNESS, "video_plays")
    tagged_videos = salted_join(
        tags, videos, ["video_id"], estimate_hot_keys(captions, ["video_id"])
    )
    summary = tagged_videos.groupBy("tag").agg(
        F.count("*").alias("n_videos"),
        F.avg(UNEXPECTEDNESS).alias("avg_unexpectedness"),
        F.avg("video_plays").alias("avg_plays"),
    )
    return summary.filter(f"n_videos >= {min_videos}")
