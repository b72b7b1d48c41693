"""Shared utilities for the streaming jobs.

No job sets a watermark, because rows and their duplicates may arrive days late and no data may be lost.
State therefore grows with the number of keys, and is kept in RocksDB rather than on the heap.
Each micro-batch is written under its own load id, so replaying it after a failure is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelgauge.scratch import cached
from reelgauge.session import session_settings

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger interval and state partition count for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    ``state_partitions`` cannot change after the first start, so size it for the expected state growth.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def read_landed(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int = 8 * 1024**3
) -> DataFrame:
    """Stream Parquet files of any age from a landing directory, at most ``max_bytes`` per micro-batch."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late the duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to its key's partition. Each Arrow batch is
    therefore deduplicated before the shuffle, so a row redelivered millions of times does not cause skew.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


def start_stream(
    df: DataFrame,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that caches each non-empty micro-batch and passes it to ``write_batch(batch_df, load_id)``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df):
            # count() runs the stateful operators to completion even if ``write_batch`` skips the batch.
            if batch_df.count():
                # Spark disables adaptive query execution for streams, but the writes are ordinary batch jobs.
                with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                    write_batch(batch_df, f"stream-{query_id}-{batch_id}")

    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", options.checkpoint
    )
    with session_settings(df.sparkSession, settings):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
