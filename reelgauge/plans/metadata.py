"""Load the metadata feed, and merge its changes into the stored metadata and the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge import schemas
from reelgauge.errors import InvalidInputError
from reelgauge.operators.feed import (
    filter_valid_records,
    get_latest_per_video,
    parse_feed,
    refused,
)
from reelgauge.operators.history import profile_history
from reelgauge.operators.joins import (
    join_dimension,
    prefilter_with_pruning,
    prefilter,
    sort_for_pruning,
)
from reelgauge.operators.star import build_fact_rows, with_metadata_key
from reelgauge.plans.star import extend_languages
from reelgauge.scratch import cached, staged
from reelgauge.session import run_concurrently
from reelgauge.sources.tables import Table
from reelgauge.sources.warehouse import Warehouse


class MetadataStore:
    """The metadata tables under one root directory, which may be shared with the warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.records = Table(
            spark, f"{root}/feed_records", schemas.FEED_RECORDS, sort_by=["record_id"]
        )
        self.quarantine = Table(
            spark,
            f"{root}/feed_quarantine",
            schemas.FEED_QUARANTINE,
            sort_by=["record_id"],
        )
        self.current = Table(
            spark, f"{root}/video_metadata", schemas.MERGED_METADATA, key=["video_id"]
        )
        self.profile_history = Table(
            spark,
            f"{root}/creator_profile_history",
            schemas.PROFILE_HISTORY,
            key=["user_id"],
        )

    def as_metadata(self) -> DataFrame:
        """Return the current table with the schema that the star jobs and reports expect."""
        return self.current.read().selectExpr("video_id AS id", *schemas.DETAILS)


def read_landed_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records landed as JSON Lines. A malformed line fails the read, since it has no id to quarantine."""
    return (
        spark.read.schema(schemas.METADATA_FEED).option("mode", "FAILFAST").json(path)
    )


def load_feed(store: MetadataStore, feed: DataFrame) -> None:
    """Parse the feed, append valid records and quarantine the rest. Previously loaded records are skipped."""
    new_records = feed.select(*schemas.METADATA_FEED.names).dropDuplicates(
        ["record_id"]
    )
    if store.records.exists():
        loaded_ids = (
            store.records.read()
            .select("record_id")
            .union(store.quarantine.read().select("record_id"))
        )
        new_records = new_records.join(
            prefilter_with_pruning(loaded_ids, feed, "record_id"),
            "record_id",
            "left_anti",
        )
    with cached(parse_feed(new_records)) as parsed:
        if parsed.count():
            store.records.append(filter_valid_records(parsed))
            store.quarantine.append(refused(parsed))


def import_metadata(store: MetadataStore, metadata: DataFrame) -> None:
    """Initialize the current table from an export. Rows without a valid id are kept with a null ``video_id``."""
    initial_rows = with_metadata_key(metadata).selectExpr(
        "video_id",
        *schemas.DETAILS,
        "bigint(NULL) AS record_id",
        "timestamp(NULL) AS fetched_at",
        "'kept' AS outcome",
    )
    store.current.replace(sort_for_pruning(initial_rows, ["video_id"]))


def upsert_metadata(store: MetadataStore, records: DataFrame) -> None:
    """Upsert the latest record for each video into the current table.

    Records that are no newer than the stored ones are ignored, so duplicates and out-of-order
    arrivals are safe. Only stored rows for the incoming videos are compared.
    """
    with staged(get_latest_per_video(records)) as latest:
        existing = (
            prefilter_with_pruning(store.current.read(), latest, "video_id")
            .groupBy("video_id")
            .agg(
                F.expr("true AS is_known"),
                F.expr("max(fetched_at) AS stored_at"),
                F.expr("max(record_id) AS stored_id"),
            )
        )
        store.current.upsert(
            latest.join(existing, "video_id", "left")
            .filter(
                "stored_at IS NULL OR fetched_at > stored_at OR (fetched_at = stored_at AND record_id > stored_id)"
            )
            .withColumn("outcome", F.expr("IF(is_known, 'updated', 'inserted')"))
        )


def _filter_unapplied_records(latest: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep records newer than their video's last applied record, or equal to it if the fact table was rebuilt."""
    if not warehouse.applied_changes.exists():
        return latest
    applied = prefilter_with_pruning(
        warehouse.applied_changes.read(), latest, "video_id"
    ).selectExpr(
        "video_id", "struct(fetched_at, record_id) AS applied", "build AS applied_to"
    )
    incoming_version = "struct(fetched_at, record_id)"
    return latest.join(applied, "video_id", "left").filter(
        f"applied IS NULL OR {incoming_version} > applied OR ({incoming_version} = applied AND build <> applied_to)"
    )


def merge_fact_changes(
    warehouse: Warehouse, records: DataFrame, results: DataFrame, run_at: datetime
) -> None:
    """Rebuild fact rows for only the videos in ``records``, using the latest record for each.

    Existing languages keep their surrogate keys. The warehouse tracks the last record applied to
    each video, so duplicate or stale records have no effect regardless of arrival order.
    """
    fact_version = warehouse.fact.version()
    if fact_version is None:
        raise InvalidInputError(f"{warehouse.root}: there is no fact table to amend")
    with (
        staged(
            get_latest_per_video(records).withColumn("build", F.lit(fact_version))
        ) as latest,
        cached(_filter_unapplied_records(latest, warehouse)) as changes,
    ):
        n_changes, fingerprint = changes.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(record_id)))"
        ).first()
        if n_changes:
            load_id = f"changes-{fingerprint}-to-{fact_version}"
            languages = extend_languages(warehouse, changes, run_at)
            fact_rows = build_fact_rows(
                changes,
                prefilter(results, changes, ["video_id"]),
                languages,
                run_at,
                warehouse.zone,
            )
            warehouse.fact.replace_keys(changes, fact_rows, load_id)
            warehouse.applied_changes.upsert(changes, load_id)
    warehouse.publish()


def apply_feed(
    store: MetadataStore, warehouse: Warehouse, feed: DataFrame, run_at: datetime
) -> None:
    """Load a feed batch, then update the metadata, profile history and fact table.

    Only the videos and creators in the batch are processed. The fact table is updated from the merged
    metadata, so stale records cannot overwrite newer data; the other dimensions are refreshed at the
    next rebuild. Every step is idempotent, so the same batch can be reapplied after a failure.
    """
    load_feed(store, feed)
    ids = feed.select("record_id").distinct()
    with staged(
        prefilter_with_pruning(store.records.read(), ids, "record_id").join(
            ids, "record_id", "left_semi"
        )
    ) as incoming:

        def read_affected_rows(table: Table, key: str) -> DataFrame:
            return join_dimension(table.read(), incoming.select(key).distinct(), [key])

        def update_videos() -> None:
            upsert_metadata(store, incoming)
            if warehouse.fact.exists():
                merge_fact_changes(
                    warehouse,
                    read_affected_rows(store.current, "video_id"),
                    warehouse.results.read(),
                    run_at,
                )

        def update_creators() -> None:
            creators = incoming.select("user_id").distinct()
            store.profile_history.replace_keys(
                creators, profile_history(read_affected_rows(store.records, "user_id"))
            )

        run_concurrently(warehouse.spark, update_videos, update_creators)
