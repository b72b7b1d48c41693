"""Score videos as they land, and clean model responses as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgauge.functions.paths import is_video, video_id_of
from reelgauge.operators.manifest import build_manifest
from reelgauge.operators.replies import CALL_KEY, with_answers
from reelgauge.scoring.calls import Scoring
from reelgauge.scoring.runs import score_media
from reelgauge.session import ship_package
from reelgauge.streaming.runner import StreamOptions, deduplicate_stream, start_stream
from reelgauge.streaming.tables import LiveTables


def score_new_media(
    landed: DataFrame,
    prefix: str,
    uri_root: str,
    spec: Scoring,
    tables: LiveTables,
    options: StreamOptions,
) -> StreamingQuery:
    """Score each newly landed video once, writing to ``tables.scored_media`` or ``tables.media_rejects``."""

    def write_batch(manifest: DataFrame, load_id: str) -> None:
        records, rejects = score_media(manifest, tables.outcomes(load_id), spec)
        tables.scored_media.append(records, load_id)
        tables.media_rejects.append(rejects, load_id)

    ship_package(landed.sparkSession)
    deduplicated = landed.select("path", "updated_at").dropDuplicates(["path"])
    return start_stream(
        build_manifest(deduplicated, prefix, uri_root), options, write_batch
    )


def clean_responses(
    calls: DataFrame, tables: LiveTables, options: StreamOptions
) -> StreamingQuery:
    """Route each successful call once: parsed to ``tables.cleaned_replies``, or raw to ``tables.reply_quarantine``."""

    def write_batch(responses: DataFrame, load_id: str) -> None:
        tables.cleaned_replies.append(responses.filter("outcome = 'result'"), load_id)
        tables.reply_quarantine.append(responses.filter("outcome <> 'result'"), load_id)

    path = F.col("path")
    ok_calls = deduplicate_stream(
        calls.filter("status = 'ok'").select(*CALL_KEY, "called_at", "response"),
        CALL_KEY,
    )
    outcome = "CASE WHEN video_id IS NULL THEN 'bad_id' WHEN json_problem IS NULL THEN 'result' ELSE 'bad_reply' END"
    responses = with_answers(ok_calls).withColumn(
        "video_id", F.when(is_video(path), video_id_of(path))
    )
    return start_stream(
        responses.withColumn("outcome", F.expr(outcome)), options, write_batch
    )
