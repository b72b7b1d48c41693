"""Tests for model calls on workers: retries, rate limiting, failures and restarts."""

import json
import os
import threading
from dataclasses import dataclass, replace
from itertools import islice, pairwise
from pathlib import Path

import pytest

from reelgauge.errors import QuotaExceeded, ScorerSetupError
from reelgauge.operators.manifest import build_manifest
from reelgauge.rubric import ANSWER_COLUMNS, UNEXPECTEDNESS
from reelgauge.scoring import calls
from reelgauge.scoring.calls import (
    RateLimitedCaller,
    CallPolicy,
    Client,
    CallOutcome,
    Scorer,
    Scoring,
)
from reelgauge.scoring.replay import CallLogReplay
from reelgauge.scoring.requests import Request, RequestTemplate
from reelgauge.scoring.runs import score_media, score_pending
from reelgauge.sources.tables import Table
from tests.building import BIG_ID, make_dataframe, listing
from tests.comparing import collect_sorted_tuples
from tests.scorers import (
    NO_WAIT_POLICY,
    RecordingScorer,
    UnreachableScorer,
    answer_by_folder,
)


@pytest.fixture
def manifest_of(spark):
    return lambda *paths: build_manifest(
        listing(spark, *paths).select("path"), "", "store://"
    )


@pytest.fixture
def outcomes(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "outcomes"))


def make_request(folder: str) -> Request:
    return Request(f"store://{folder}/1.mp4", "video/mp4", RequestTemplate())


@pytest.mark.parametrize("workers, threads", [(1, 1), (5, 3)])
def test_each_file_produces_one_record_or_one_reject(
    manifest_of, outcomes, scorer, workers, threads
):
    manifest_df = manifest_of(
        f"fine/{BIG_ID}.mp4",
        "fine/x.mp4",
        "busy/2.mp4",
        "refused/3.mp4",
        "broken/4.mp4",
        "silent/5.mp4",
        "chatty/6.mp4",
        "listy/7.mp4",
    )
    policy = replace(NO_WAIT_POLICY, workers=workers, threads=threads)
    records_df, rejects_df = score_media(
        manifest_df, outcomes, Scoring(scorer, policy=policy)
    )
    assert collect_sorted_tuples(records_df, "video_id", UNEXPECTEDNESS) == [
        (2, 4),
        (BIG_ID, 4),
    ]
    assert collect_sorted_tuples(rejects_df) == [
        ("broken/4.mp4", "call", "error", 1, None, "OSError: cannot decode"),
        ("chatty/6.mp4", "parse", "bad_json", 1, "Sure! Here you go.", None),
        ("fine/x.mp4", "name", "bad_id", 0, None, None),
        ("listy/7.mp4", "parse", "not_object", 1, "[3]", None),
        ("refused/3.mp4", "call", "quota", 5, None, "slow down"),
        ("silent/5.mp4", "parse", "bad_json", 1, None, None),
    ]
    single_attempt_files = [f"{video_id}.mp4" for video_id in (4, 5, 6, 7, BIG_ID)]
    assert scorer.asked() == ["2.mp4"] * 3 + ["3.mp4"] * 5 + single_attempt_files


def test_scorer_receives_video_prompts_and_sampling_settings(
    manifest_of, outcomes, scorer
):
    template = RequestTemplate(temperature=0.01, top_p=0.99)
    score_pending(
        manifest_of("a b/1.mp4"), outcomes, Scoring(scorer, template, NO_WAIT_POLICY)
    )
    [call] = scorer.calls()
    assert (call["uri"], call["mime_type"]) == ("store://a b/1.mp4", "video/mp4")
    assert (call["temperature"], call["top_p"]) == (0.01, 0.99)
    assert (
        tuple(text.partition(":")[0] for text in call["instructions"][1:])
        == ANSWER_COLUMNS
    )


def test_scorer_setup_error_fails_run(manifest_of, outcomes):
    with pytest.raises(ScorerSetupError, match="no route to the model"):
        score_pending(
            manifest_of("a/1.mp4"),
            outcomes,
            Scoring(UnreachableScorer(), policy=NO_WAIT_POLICY),
        )
    assert not outcomes.exists()


def test_workers_respect_global_rate_limit(manifest_of, outcomes, scorer):
    rate_limit, workers = 20, 3
    policy = replace(
        NO_WAIT_POLICY, calls_per_second=rate_limit, workers=workers, threads=4
    )
    score_pending(
        manifest_of(*(f"busy/{n}.mp4" for n in range(12))),
        outcomes,
        Scoring(scorer, policy=policy),
    )
    call_times = [call["time"] for call in scorer.calls()]
    assert len(call_times) == 36
    assert (
        len(call_times) <= rate_limit * (call_times[-1] - call_times[0]) + workers + 1
    )


def test_sleeps_before_retries_and_after_each_video(monkeypatch):
    delays = []
    monkeypatch.setattr(calls, "_sleep", delays.append)
    caller = RateLimitedCaller(answer_by_folder, CallPolicy(), worker=0, workers=1)
    assert caller.ask(make_request("busy"))[:2] == ("ok", 3)
    assert caller.ask(make_request("broken"))[:2] == ("error", 1)
    assert caller.ask(make_request("refused"))[:2] == ("quota", 5)
    assert delays == [15, 15, 1, 1, 15, 15, 15, 15, 1]


def test_workers_split_rate_limit_and_stagger_start_times(monkeypatch):
    delays = []
    monkeypatch.setattr(calls, "_sleep", delays.append)
    caller = RateLimitedCaller(
        answer_by_folder,
        replace(NO_WAIT_POLICY, calls_per_second=0.01),
        worker=1,
        workers=4,
    )
    caller.ask(make_request("busy"))
    throttle_delays = [delay for delay in delays if delay]
    assert throttle_delays[0] == pytest.approx(200, abs=1)
    assert [
        later - earlier for earlier, later in pairwise(throttle_delays)
    ] == pytest.approx([400, 400], abs=1)


def test_invalid_client_response_does_not_fail_batch():
    def get_outcome(client: Client) -> CallOutcome:
        return RateLimitedCaller(client, NO_WAIT_POLICY, worker=0, workers=1).ask(
            make_request("a")
        )

    assert get_outcome(lambda _: {"a": 1}) == (
        "error",
        1,
        None,
        "TypeError: the scorer returned dict, not text",
    )
    assert get_outcome(lambda _: "é \ud83d") == ("ok", 1, "é ?", None)


class BarrierScorer(Scorer):
    """Blocks each call until three calls are in flight concurrently."""

    def connect(self) -> Client:
        barrier = threading.Barrier(3, timeout=20)
        return lambda _: json.dumps({"place": barrier.wait()})


def test_worker_makes_concurrent_calls(manifest_of, outcomes):
    spec = Scoring(
        BarrierScorer(), policy=replace(NO_WAIT_POLICY, workers=1, threads=3)
    )
    saved_df = score_pending(
        manifest_of("a/1.mp4", "a/2.mp4", "a/3.mp4"), outcomes, spec
    )
    assert collect_sorted_tuples(saved_df, "status") == [("ok",)] * 3


def test_restart_skips_videos_with_saved_outcomes(spark, manifest_of, outcomes, scorer):
    manifest_df = manifest_of(
        *(f"{folder}/{n}.mp4" for n, folder in enumerate(["fine", "broken"] * 3))
    )
    spec = Scoring(scorer, policy=replace(NO_WAIT_POLICY, save_every=2))
    assert (
        score_pending(manifest_df, outcomes, spec, should_stop=lambda: True).count()
        == len(scorer.calls())
        == 2
    )
    for _ in range(2):
        saved_df = score_pending(manifest_df, Table(spark, outcomes.path), spec)
        assert collect_sorted_tuples(saved_df, "run_no") == [(1,)] * 2 + [(2,)] * 4
        assert scorer.asked() == [f"{n}.mp4" for n in range(6)]
        assert len(outcomes.loads()) == 3


def test_outcomes_saved_before_crash_are_preserved(manifest_of, outcomes, scorer):
    def fail_after_two_calls(request: Request) -> str | None:
        if len(scorer.calls()) > 2:
            raise ScorerSetupError("access was revoked")
        return answer_by_folder(request)

    manifest_df = manifest_of("a/1.mp4", "a/2.mp4", "a/3.mp4")
    policy = replace(NO_WAIT_POLICY, save_every=2, workers=1)
    with pytest.raises(ScorerSetupError, match="revoked"):
        score_pending(
            manifest_df,
            outcomes,
            Scoring(replace(scorer, answer=fail_after_two_calls), policy=policy),
        )
    healthy_scorer = RecordingScorer(scorer.folder.with_name("later calls"))
    assert collect_sorted_tuples(
        score_pending(manifest_df, outcomes, Scoring(healthy_scorer, policy=policy)),
        "video_id",
    ) == [(1,), (2,), (3,)]
    assert len(healthy_scorer.calls()) == 1


@dataclass(frozen=True)
class CrashOnceScorer(Scorer):
    """Kills its worker process once, while a video is being retried."""

    marker: Path

    def connect(self) -> Client:
        return self._call

    def _call(self, request: Request) -> str:
        if request.attempt == 1:
            raise QuotaExceeded("slow down")
        if request.uri.endswith("/2.mp4") and not self.marker.exists():
            self.marker.touch()
            os._exit(1)
        return "{}"


def test_worker_crash_does_not_drop_or_duplicate_rows(manifest_of, outcomes, tmp_path):
    spec = Scoring(CrashOnceScorer(tmp_path / "died"), policy=NO_WAIT_POLICY)
    saved_df = score_pending(
        manifest_of("a/1.mp4", "a/2.mp4", "a/3.mp4"), outcomes, spec
    )
    assert spec.scorer.marker.exists()
    assert collect_sorted_tuples(saved_df, "video_id", "status", "attempts") == [
        (1, "ok", 2),
        (2, "ok", 2),
        (3, "ok", 2),
    ]


@pytest.mark.parametrize(
    "setting",
    ["max_attempts", "calls_per_second", "workers", "threads", "save_every", "pause"],
)
def test_call_policy_rejects_negative_values(setting):
    with pytest.raises(ValueError, match="must"):
        CallPolicy(**{setting: -1})


def test_retries_use_capped_exponential_backoff_with_jitter(monkeypatch):
    delays = []
    monkeypatch.setattr(calls, "_sleep", delays.append)
    policy = CallPolicy(
        max_attempts=6, quota_wait=2, wait_growth=3, max_wait=30, pause=1
    )
    RateLimitedCaller(answer_by_folder, policy, 0, 1).ask(make_request("refused"))
    assert delays == [2, 6, 18, 30, 30, 1]
    jittered_delays = list(islice(replace(policy, jitter=0.5).waits(), 3, 100))
    assert 15 <= min(jittered_delays) < 20 < 25 < max(jittered_delays) <= 30


def test_replay_retries_up_to_policy_max_attempts(spark, manifest_of, outcomes):
    call_log = [
        {"path": "1.mp4", "attempt": n, "status": "ok" if n == 8 else "quota"}
        for n in range(1, 9)
    ]
    spec = Scoring(
        CallLogReplay(make_dataframe(spark, "model_responses", call_log)),
        policy=replace(NO_WAIT_POLICY, max_attempts=10),
    )
    assert collect_sorted_tuples(
        score_pending(manifest_of("1.mp4"), outcomes, spec), "status", "attempts"
    ) == [("ok", 8)]
