"""Derive batches and the video manifest from an object listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.paths import (
    VIDEO_MIME_TYPE,
    extract_batch,
    is_video,
    video_id_of,
)
from reelgauge.operators.ordering import with_position


def with_batch(listing: DataFrame, prefix: str) -> DataFrame:
    """Filter to objects under ``prefix`` and add ``batch``, which is null for files outside a batch folder."""
    path = F.col("path")
    return listing.filter(path.startswith(prefix)).withColumn(
        "batch", extract_batch(path, prefix)
    )


def filter_media(listing: DataFrame) -> DataFrame:
    """Filter the listing to video files."""
    return listing.filter(is_video(F.col("path")))


def with_media_uri(videos: DataFrame, uri_root: str) -> DataFrame:
    """Add the ``uri`` and ``mime_type`` used to reference each video in a model request."""
    return videos.withColumns(
        {"uri": F.concat(F.lit(uri_root), "path"), "mime_type": F.lit(VIDEO_MIME_TYPE)}
    )


def with_video_id(videos: DataFrame) -> DataFrame:
    """Add ``video_id`` parsed from the file name, or null if the name is not a valid id."""
    return videos.withColumn("video_id", video_id_of(F.col("path")))


def drop_invalid_ids(videos: DataFrame) -> DataFrame:
    """Drop videos with a null id. Zero is a valid id."""
    return videos.filter("video_id IS NOT NULL")


def build_manifest(listing: DataFrame, prefix: str, uri_root: str) -> DataFrame:
    """Return the videos under ``prefix`` with batch, URI, MIME type and id. Supports streaming DataFrames."""
    return with_video_id(
        with_media_uri(filter_media(with_batch(listing, prefix)), uri_root)
    )


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Deduplicate the manifest by video id, keeping the row whose path sorts first."""
    other_cols = [name for name in manifest.columns if name not in ("video_id", "path")]
    deduplicated = (
        drop_invalid_ids(manifest)
        .groupBy("video_id")
        .agg(F.min(F.struct("path", *other_cols)).alias("file"))
    )
    return deduplicated.select("video_id", "file.*")


def list_batches(listing: DataFrame, prefix: str) -> DataFrame:
    """Return object and video counts per batch, ranked by batch name in descending order."""
    batches = (
        with_batch(listing, prefix)
        .filter("batch IS NOT NULL")
        .groupBy("batch")
        .agg(
            F.count("*").alias("n_objects"),
            F.count_if(is_video(F.col("path"))).alias("n_videos"),
        )
    )
    ranked = with_position(batches, [F.desc("batch")], "batch_rank")
    return ranked.select("batch", "batch_rank", "n_objects", "n_videos")


def latest_batch(listing: DataFrame, prefix: str) -> DataFrame:
    """Return the last batch name in byte order (the latest for ISO dates), or no rows if there are no batches."""
    return with_batch(listing, prefix).agg(F.max("batch").alias("batch")).dropna()
