"""Checkpoint and cache intermediate data in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelgauge.errors import ReelgaugeError
from reelgauge.session import session_settings
from reelgauge.sources.filesystem import escape_glob, hadoop_path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ReelgaugeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode, all executors run on this machine.
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    folder = f"{_get_scratch_root(spark).rstrip('/')}/reelgauge-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(f"{folder}/rows")
    )


def _remove_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    filesystem, path = hadoop_path(spark, scratch_folder)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, computing it once and truncating the lineage."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table on context exit so long-running jobs do not leak storage."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder, partition_by)
    finally:
        _remove_scratch_folder(rows.sparkSession, folder)


class IterationCheckpointer:
    """Checkpoint the state of an iterative job, deleting each checkpoint once the next is written."""

    def __init__(self) -> None:
        self._current: tuple[SparkSession, str] | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may derive from the previous checkpoint, then delete that checkpoint."""
        folder = create_scratch_folder(rows.sparkSession)
        checkpoint_df = _write_and_read_back(rows, folder)
        self.close()
        self._current = (rows.sparkSession, folder)
        return checkpoint_df

    def close(self) -> None:
        """Delete the latest checkpoint, which otherwise remains until the application exits."""
        if self._current:
            _remove_scratch_folder(*self._current)
            self._current = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    # Without this, AQE cannot coalesce the cached plan's shuffle partitions, however small the data is.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
