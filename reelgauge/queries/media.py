"""Queries that discover batches and videos in the object store listing."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators import manifest
from reelgauge.queries import sql
from reelgauge.queries.dataset import MEDIA_PREFIX, Dataset


def list_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch directories with their object and video counts, ranked latest first."""
    return manifest.list_batches(Dataset(spark, data_dir)["media_files"], MEDIA_PREFIX)


LIST_BATCHES_SQL = f"""
SELECT batch, row_number() OVER (ORDER BY batch DESC) AS batch_rank,
       count(*) AS n_objects, count(*) FILTER ({sql.IS_VIDEO}) AS n_videos
FROM (SELECT path, {sql.BATCH} AS batch FROM media_files) WHERE batch IS NOT NULL GROUP BY batch"""


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the latest batch, which the next nightly run would process."""
    return manifest.latest_batch(Dataset(spark, data_dir)["media_files"], MEDIA_PREFIX)


LATEST_BATCH_SQL = f"SELECT {sql.LATEST_BATCH} AS batch WHERE batch IS NOT NULL"


def latest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos in the latest batch. ``MediaStore.work_list`` also reports the reason if there are none."""
    store = Dataset(spark, data_dir).store
    batch = store.latest_batch()
    return store.manifest(batch).filter("batch IS NOT NULL").select("path", "batch")


LATEST_BATCH_FILES_SQL = f"WITH {sql.MANIFEST_CTE} SELECT path, batch FROM manifest WHERE batch = {sql.LATEST_BATCH}"


def media_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every video with its batch, URI, MIME type and the ID parsed from its file name."""
    return Dataset(spark, data_dir).store.manifest()


MEDIA_MANIFEST_SQL = f"WITH {sql.MANIFEST_CTE} SELECT path, batch, uri, mime_type, video_id FROM manifest"
