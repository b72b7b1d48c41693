"""Parse the metadata feed's raw JSON records into typed columns. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.integers import unsigned_integer
from reelgauge.operators.json_text import (
    with_json_integers,
    with_json_object,
    with_json_strings,
)
from reelgauge.schemas import DETAILS, FEED_QUARANTINE, FEED_RECORDS, STRING

_TEXT_DETAILS = [name for name, data_type in DETAILS.items() if data_type == STRING]
_INTEGER_DETAILS = [name for name, data_type in DETAILS.items() if data_type != STRING]


def _video_id() -> Column:
    """Parse the payload's id, returning null unless it consists only of digits."""
    # The JSON parser normalises -0 to 0. To detect this, re-parse a zero id with every -0 replaced by -1.
    raw_id_sql = "if(json.id = '0', from_json(replace(payload, '-0', '-1'), 'id string').id, json.id)"
    return unsigned_integer(F.expr(raw_id_sql))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``video_id``, the typed detail columns and a rejection ``reason``, which is null for valid records.

    A valid record has a fetch time, a JSON object payload and a numeric id. A detail field of the wrong
    type becomes null without invalidating the record.
    """
    parsed = (
        with_json_object(feed, "payload", ["id", *DETAILS])
        .transform(with_json_strings, "payload", _TEXT_DETAILS)
        .transform(with_json_integers, "payload", _INTEGER_DETAILS)
        .withColumn("video_id", _video_id())
    )
    reason_sql = """
        CASE WHEN fetched_at IS NULL THEN 'no_fetch_time'
             WHEN json_problem IS NOT NULL THEN json_problem
             WHEN video_id IS NULL THEN 'bad_id' END"""
    return parsed.selectExpr(*FEED_RECORDS.names, "payload", f"{reason_sql} AS reason")


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records. Redelivered records are not deduplicated."""
    return parsed.filter("reason IS NULL").drop("payload", "reason")


def refused(parsed: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine, with their raw payload and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*FEED_QUARANTINE.names)


def latest_record() -> Column:
    """Return an aggregate expression, aliased ``newest``, for the latest record by fetch time, then record id."""
    return F.expr(f"max(struct(fetched_at, record_id, {', '.join(DETAILS)})) AS newest")


def get_latest_per_video(records: DataFrame) -> DataFrame:
    """Return the latest record for each video. Map-side partial aggregation prevents skew from hot keys."""
    return (
        records.groupBy("video_id").agg(latest_record()).select("video_id", "newest.*")
    )
