"""Monitor model calls: windowed health metrics and per-video scoring delay."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgauge.operators.joins import join_lookup, value_range
from reelgauge.operators.manifest import filter_media
from reelgauge.operators.replies import CALL_KEY
from reelgauge.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from reelgauge.streaming.tables import LiveTables


def call_health(
    calls: DataFrame,
    tables: LiveTables,
    options: StreamOptions,
    window: str = "10 minutes",
) -> StreamingQuery:
    """Maintain ``tables.call_health``: outcomes, retries and latency per window. Late calls update their window."""
    deduplicated = deduplicate_stream(
        calls.select(*CALL_KEY, "called_at", "status", "latency_ms"), CALL_KEY
    )
    window_metrics = deduplicated.groupBy(F.window("called_at", window)).agg(
        F.expr("count(*) AS n_calls"),
        F.expr("count_if(status = 'ok') AS n_ok"),
        F.expr("count_if(status = 'quota') AS n_quota"),
        F.expr("count_if(status NOT IN ('ok', 'quota')) AS n_error"),
        F.expr("count_if(attempt > 1) AS n_retries"),
        F.expr("count_if(status = 'quota') / count(*) AS quota_rate"),
        F.expr("avg(IF(status = 'ok', latency_ms, NULL)) AS avg_latency_ms"),
    )
    updates = window_metrics.withColumn("window_start", F.col("window.start"))
    return start_stream(updates, options, tables.call_health.upsert, "update")


def scoring_delay(
    landed: DataFrame,
    calls: DataFrame,
    prefix: str,
    tables: LiveTables,
    options: StreamOptions,
    deadline: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain ``tables.scoring_delays``: each video's first successful call within ``deadline`` of landing.

    A video is marked overdue from the time it lands until such a call is seen, regardless of which
    stream delivers first. A stream-stream join could never evict state, since a match may arrive
    arbitrarily late. Both sides are therefore persisted in tables, and each micro-batch reads only
    the rows within ``deadline`` of its own event-time range.
    """
    videos = filter_media(landed.filter(F.col("path").startswith(prefix))).select(
        "path", "updated_at"
    )
    answers = calls.filter("status = 'ok'").selectExpr(
        "path", "called_at AS answered_at"
    )
    delay_expr = "unix_micros(answered_at) - unix_micros(updated_at)"
    within_deadline = (
        f"{delay_expr} BETWEEN 0 AND {deadline // timedelta(microseconds=1)}"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        tables.answer_times.append(
            batch_df.select("path", "answered_at").dropna().distinct(), load_id
        )
        min_ts, max_ts = value_range(batch_df, F.coalesce("updated_at", "answered_at"))
        affected = (
            tables.scoring_delays.read()
            .filter(F.col("updated_at").between(min_ts - deadline, max_ts))
            .join(batch_df.select("path").distinct(), "path", "left_semi")
            .select("path", "updated_at", "answered_at")
            .unionByName(batch_df.filter("updated_at IS NOT NULL"))
        )
        candidate_answers = tables.answer_times.read().filter(
            F.col("answered_at").between(min_ts, max_ts + deadline)
        )
        matches = join_lookup(
            candidate_answers, affected.drop("answered_at"), ["path"]
        ).filter(within_deadline)
        earliest = (
            affected.unionByName(matches)
            .groupBy("path")
            .agg(
                F.min("updated_at").alias("updated_at"),
                F.min("answered_at").alias("answered_at"),
            )
        )
        delays = earliest.selectExpr(
            "*",
            f"({delay_expr}) div 1000 AS delay_ms",
            "answered_at IS NULL AS overdue",
        )
        tables.scoring_delays.upsert(delays, load_id)

    return start_stream(
        videos.unionByName(answers, allowMissingColumns=True), options, write_batch
    )
