"""Media stores with videos in batch folders under a prefix. Files are listed, but their contents are never read."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.errors import EmptyBatchError, NoBatchError
from reelgauge.operators.manifest import build_manifest, latest_batch
from reelgauge.sources.filesystem import qualify_path, list_subfolders
from reelgauge.sources.inventory import build_inventory


class MediaStore(ABC):
    """A store of ``<prefix><batch>/...`` objects. ``uri_root`` is prepended to form URIs that a model can fetch."""

    def __init__(self, uri_root: str, prefix: str):
        if prefix and not prefix.endswith("/"):
            raise ValueError(f"prefix {prefix!r} must be empty or end in '/'")
        self.uri_root = uri_root
        self.prefix = prefix

    @abstractmethod
    def objects(self, prefix: str) -> DataFrame:
        """Return the objects whose ``path`` starts with a folder prefix."""

    @abstractmethod
    def latest_batch(self) -> str | None:
        """Return the batch name that sorts last in byte order, even if the batch contains no videos."""

    def manifest(self, batch: str | None = None) -> DataFrame:
        """Build the video manifest for the whole store or a single batch."""
        objects_df = self.objects(
            self.prefix if batch is None else f"{self.prefix}{batch}/"
        )
        return build_manifest(objects_df.select("path"), self.prefix, self.uri_root)

    def work_list(self, batch: str | None = None) -> DataFrame:
        """Return the manifest for a batch (default: the latest). Never falls back to an older batch."""
        batch = batch or self.latest_batch()
        if batch is None:
            raise NoBatchError(f"no batch folder under {self.uri_root}{self.prefix}")
        manifest_df = self.manifest(batch)
        if manifest_df.isEmpty():
            raise EmptyBatchError(f"no video in batch {batch}")
        return manifest_df


class ListedStore(MediaStore):
    """A store backed by a table of object paths, such as an object store inventory."""

    def __init__(self, listing: DataFrame, uri_root: str, prefix: str = ""):
        super().__init__(uri_root, prefix)
        self.listing = listing

    def objects(self, prefix: str) -> DataFrame:
        return self.listing.filter(F.col("path").startswith(prefix))

    def latest_batch(self) -> str | None:
        latest = latest_batch(self.listing, self.prefix).first()
        return latest.batch if latest else None


class FolderStore(MediaStore):
    """A store listed by the executors, including empty and hidden files. Only the requested batch is traversed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        uri_root: str | None = None,
    ):
        super().__init__(
            uri_root or qualify_path(spark, root).rstrip("/") + "/", prefix
        )
        self.spark = spark
        self.root = root.rstrip("/")

    def objects(self, prefix: str) -> DataFrame:
        return build_inventory(self.spark, self.root, prefix)

    def latest_batch(self) -> str | None:
        return max(
            list_subfolders(self.spark, f"{self.root}/{self.prefix}"), default=None
        )
