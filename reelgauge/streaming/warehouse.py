"""Incrementally update warehouse tables between rebuilds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgauge.operators.feed import latest_record, parse_feed
from reelgauge.operators.joins import prefilter_with_pruning, sort_for_pruning
from reelgauge.operators.star import build_fact_rows, with_metadata_key
from reelgauge.plans.star import extend_languages
from reelgauge.schemas import FEED_QUARANTINE, MEASURES
from reelgauge.scratch import materialize, staged
from reelgauge.sources.warehouse import Warehouse
from reelgauge.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from reelgauge.streaming.tables import LiveTables


def fact_append(
    results: DataFrame,
    metadata: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Append fact rows for each incoming result, stamped with the processing time.

    Language keys are stable across restarts. Identical results are separate scorings and are not deduplicated.
    Rows are appended only to the fact table: the next rebuild keeps them if they are also in the results table.

    On each start, the metadata is materialized sorted by video id. Each micro-batch then looks up its
    rows in a single scan, skipping files outside its id range.
    """
    languages = extend_languages(warehouse, metadata, datetime.now(UTC))
    keyed_metadata = with_metadata_key(metadata).select(
        "video_id", "user_id", "lang", *MEASURES
    )
    posts = materialize(
        sort_for_pruning(
            keyed_metadata.dropna(subset=["video_id", "lang"]), ["video_id"]
        )
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with staged(
            prefilter_with_pruning(posts, batch_df, "video_id")
        ) as matching_posts:
            fact_rows = build_fact_rows(
                matching_posts, batch_df, languages, datetime.now(UTC), warehouse.zone
            )
            warehouse.fact.append(fact_rows, load_id)
        warehouse.publish()

    return start_stream(results, options, write_batch)


def latest_metadata(
    feed: DataFrame, tables: LiveTables, options: StreamOptions
) -> StreamingQuery:
    """Upsert each video's latest record to ``tables.latest_metadata``; invalid ones go to ``tables.record_quarantine``.

    An out-of-order record is counted but does not overwrite a newer one. The latest records are
    held in streaming state, so the cost of a micro-batch depends only on the videos it contains.
    """
    parsed = parse_feed(deduplicate_stream(feed, ["record_id"]))
    # Each invalid record forms its own group, so that a single query can write to both tables.
    quarantine_key = F.when(
        F.isnotnull("reason"), F.struct(*FEED_QUARANTINE.names)
    ).alias("refusal")
    aggregated = parsed.groupBy("video_id", quarantine_key).agg(
        latest_record(),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count("*").alias("n_records"),
    )

    def write_batch(updates: DataFrame, load_id: str) -> None:
        tables.record_quarantine.append(
            updates.filter("refusal IS NOT NULL").select("refusal.*"), load_id
        )
        tables.latest_metadata.upsert(
            updates.filter("refusal IS NULL").select("*", "newest.*"), load_id
        )

    return start_stream(aggregated, options, write_batch, "update")
