"""Distributed listing of arbitrarily large folder trees, producing a table like an object store inventory."""

import os
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelgauge.schemas import MEDIA_FILES
from reelgauge.scratch import materialize
from reelgauge.session import ship_package
from reelgauge.sources.filesystem import arrow_uri
from reelgauge.sources.inputs import create_small_dataframe

ENTRIES_PER_PAGE = 10_000


def _list_entries(filesystem: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries. Locally mounted folders are paginated; for others, Arrow only returns a full list."""
    if not isinstance(filesystem, LocalFileSystem):
        yield from filesystem.get_file_info(FileSelector(folder, allow_not_found=True))
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for page in batched(entries, ENTRIES_PER_PAGE):
                yield from filesystem.get_file_info([entry.path for entry in page])


def _to_inventory_row(folder: str, entry: FileInfo) -> dict:
    name = (
        f"{entry.base_name}/" if entry.type == FileType.Directory else entry.base_name
    )
    return {
        "path": folder + name,
        "size_bytes": entry.size or 0,
        "updated_at": entry.mtime,
    }


def list_folders(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder in the ``path`` column, relative to ``uri``, yielding one record batch per page."""
    filesystem, base_path = FileSystem.from_uri(uri)
    arrow_schema = to_arrow_schema(MEDIA_FILES)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        for page in batched(
            _list_entries(filesystem, f"{base_path}/{folder}"), ENTRIES_PER_PAGE
        ):
            yield pa.RecordBatch.from_pylist(
                [_to_inventory_row(folder, entry) for entry in page], arrow_schema
            )


def build_inventory(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively list ``root``/``prefix``. Paths are relative to ``root``, and folder paths end in ``/``.

    Each level of the tree is one job that distributes the folders across executors, so no single
    process holds the full listing. Files are never opened, and empty and hidden files are included.
    Executors access the store through Arrow, which reads credentials from their environment.
    """
    ship_package(spark)
    list_level = partial(list_folders, arrow_uri(spark, root))
    level_dfs = []
    folders_df = create_small_dataframe(spark, [(prefix,)], "path string")
    while n_folders := folders_df.count():
        partitioned_df = folders_df.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism), "path"
        )
        level_dfs.append(
            materialize(partitioned_df.mapInArrow(list_level, MEDIA_FILES))
        )
        folders_df = level_dfs[-1].where(F.col("path").endswith("/")).select("path")
    return reduce(DataFrame.unionByName, level_dfs)
