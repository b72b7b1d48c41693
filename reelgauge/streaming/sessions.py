"""Reconstruct each batch's scoring sessions from the call log.

Spark's session windows would send a whole batch to one task, and cannot count distinct files.
Instead, time is bucketed into slots as long as the session gap, so a slot never spans two sessions.
Calls are aggregated by slot and by the same file's previous slot. A file is new to a session exactly
when it has no previous slot within that session, which still holds when a late call merges two
sessions. Sessions are then derived from an aggregate table with a few rows per slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgauge.operators.joins import value_range
from reelgauge.operators.manifest import with_batch
from reelgauge.operators.replies import CALL_KEY
from reelgauge.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from reelgauge.streaming.tables import LiveTables


def _compute_slot_deltas(calls: DataFrame, file_slots: DataFrame) -> DataFrame:
    """Compute the changes to the slot counts caused by new calls.

    A late call can fall between two existing calls for the same file and change their previous-slot
    links. Each file with a new call is therefore recounted (``sign`` 1), and its previous
    contribution is retracted (``sign`` -1).
    """
    existing_slots = file_slots.join(
        calls.select("path").distinct(), "path", "left_semi"
    )
    file_slot_stats = (
        calls.withColumn("sign", F.lit(1))
        .unionByName(
            existing_slots.selectExpr("*", "explode(array(1, -1)) AS sign"),
            allowMissingColumns=True,
        )
        .groupBy("batch", "path", "sign", "slot")
        .agg(
            F.expr("min(called_at) AS started_at"),
            F.expr("max(called_at) AS ended_at"),
            F.expr("count(called_at) AS n_calls"),
            F.expr("count_if(status = 'ok') AS n_ok"),
        )
        .withColumn(
            "previous_slot",
            F.expr("lag(slot) OVER (PARTITION BY path, sign ORDER BY slot)"),
        )
    )
    return file_slot_stats.groupBy("batch", "slot", "previous_slot").agg(
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(n_calls) AS n_calls"),
        F.expr("sum(sign) AS n_files"),
        F.expr("sum(n_ok) AS n_ok"),
    )


def _sessionize(batch_slots: DataFrame, gap_micros: int) -> DataFrame:
    """Group each batch's slots into sessions. Range frames are needed because a slot may have several rows."""
    window_prefix = (
        "PARTITION BY batch ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    slot_start = (
        "min(started_at) OVER (PARTITION BY batch ORDER BY slot RANGE CURRENT ROW)"
    )
    idle_micros = f"unix_micros({slot_start}) - unix_micros(max(ended_at) OVER ({window_prefix} 1 PRECEDING))"
    return (
        batch_slots.withColumn("continues", F.expr(f"{idle_micros} <= {gap_micros}"))
        .withColumn(
            "first_slot",
            F.expr(
                f"max(IF(continues, NULL, slot)) OVER ({window_prefix} CURRENT ROW)"
            ),
        )
        .groupBy("batch", "first_slot")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_calls) AS n_calls"),
            F.expr("sum(IF(previous_slot >= first_slot, 0, n_files)) AS n_files"),
            F.expr("sum(n_ok) AS n_ok"),
        )
    )


def scoring_sessions(
    calls: DataFrame,
    prefix: str,
    tables: LiveTables,
    options: StreamOptions,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain ``tables.scoring_sessions``: within a batch, inactivity longer than ``gap`` starts a new session.

    Each micro-batch recomputes sessions only for the batches that have new calls.
    """
    gap_micros = gap // timedelta(microseconds=1)

    def write_batch(new_calls: DataFrame, load_id: str) -> None:
        in_range = F.col("batch").between(*value_range(new_calls, "batch"))
        # Write the deltas before updating the table they are computed from, to keep replays idempotent.
        tables.batch_slots.append(
            _compute_slot_deltas(new_calls, tables.file_slots.read().filter(in_range)),
            load_id,
        )
        tables.file_slots.append(
            new_calls.select("batch", "path", "slot").distinct(), load_id
        )
        affected_batches = new_calls.select("batch").distinct()
        slots = (
            tables.batch_slots.read()
            .filter(in_range)
            .join(affected_batches, "batch", "left_semi")
        )
        tables.scoring_sessions.replace_keys(
            affected_batches, _sessionize(slots, gap_micros), load_id
        )

    batched = with_batch(calls.select(*CALL_KEY, "called_at", "status"), prefix).filter(
        "batch IS NOT NULL"
    )
    slot = F.expr(f"floor(unix_micros(called_at) / {gap_micros})")
    return start_stream(
        deduplicate_stream(batched, CALL_KEY).withColumn("slot", slot),
        options,
        write_batch,
    )
