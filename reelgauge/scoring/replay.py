"""Scorers that replay recorded calls, for dry runs or reprocessing without a model.

Recorded calls are joined to the work list, so they can scale to the same size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.errors import QuotaExceeded
from reelgauge.operators.joins import value_range
from reelgauge.scoring.calls import SCORER_INPUT, CallPolicy, Client, Scorer
from reelgauge.scoring.requests import Request

# Replayed calls are free, so backoff, throttling and intermediate checkpoints are unnecessary.
REPLAY_POLICY = CallPolicy(quota_wait=0, pause=0, save_every=None)


def _replay_logged_call(request: Request) -> str | None:
    call = next(
        (
            call
            for call in request.scorer_input or ()
            if call["attempt"] == request.attempt
        ),
        None,
    )
    if call is None:
        raise LookupError("no such call was recorded")
    if call["status"] == "quota":
        raise QuotaExceeded("the recorded call was refused")
    if call["status"] != "ok":
        raise RuntimeError("the recorded call failed")
    return call["response"]


def _replay_recorded_reply(request: Request) -> str:
    if request.scorer_input is None:
        raise LookupError("no reply was recorded")
    return request.scorer_input


@dataclass(frozen=True)
class CallLogReplay(Scorer):
    """Replay the logged call matching each request's ``path`` and ``attempt``, including quota errors."""

    call_log: DataFrame

    def prepare(self, work_df: DataFrame, policy: CallPolicy) -> DataFrame:
        # A batch is a contiguous range of paths, so a range filter reads only that batch's part of the log.
        batch_log_df = self.call_log.filter(
            F.col("path").between(*value_range(work_df, "path"))
        )
        # Redelivered rows are exact duplicates, so each set has at most ``max_attempts`` elements.
        calls_df = (
            batch_log_df.filter(F.col("attempt").between(1, policy.max_attempts))
            .groupBy("path")
            .agg(
                F.collect_set(F.struct("attempt", "status", "response")).alias(
                    SCORER_INPUT
                )
            )
        )
        return work_df.join(calls_df, "path", "left")

    @staticmethod
    def connect() -> Client:
        return _replay_logged_call


@dataclass(frozen=True)
class SweepReplay(Scorer):
    """Replay the ``response`` recorded for each ``config_id`` and ``video_id`` pair."""

    replies: DataFrame

    def prepare(self, work_df: DataFrame, policy: CallPolicy) -> DataFrame:
        responses_df = self.replies.selectExpr(
            "config_id", "video_id", f"response AS {SCORER_INPUT}"
        )
        return work_df.join(
            responses_df.dropDuplicates(["config_id", "video_id"]),
            ["config_id", "video_id"],
            "left",
        )

    @staticmethod
    def connect() -> Client:
        return _replay_recorded_reply
