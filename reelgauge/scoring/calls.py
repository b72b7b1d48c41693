"""Call a model from concurrent Spark tasks under a shared rate limit."""

import math
import random
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelgauge.errors import QuotaExceeded, ScorerSetupError
from reelgauge.schemas import LONG, STRING, schema
from reelgauge.scoring.requests import Request, RequestTemplate
from reelgauge.session import ship_package

Client = Callable[[Request], str | None]
Templates = RequestTemplate | Mapping[str, RequestTemplate]

SCORER_INPUT = "scorer_input"

# Optional input column with the number of previous attempts; attempt numbering continues from it.
EARLIER_ATTEMPTS = "earlier_attempts"

_OUTCOME = schema(status=STRING, attempts=LONG, response=STRING, error=STRING)
_OUTCOME_TYPES = (pa.string(), pa.int64(), pa.string(), pa.string())


@dataclass(frozen=True)
class CallPolicy:
    """Retry, rate limit and concurrency settings for model calls.

    Attributes:
        max_attempts: Maximum total calls per video; only quota errors are retried.
        quota_wait: Initial backoff in seconds, after a video's first quota error.
        wait_growth: Backoff multiplier applied after each further quota error.
        max_wait: Maximum backoff in seconds.
        jitter: Maximum fraction randomly subtracted from each backoff, to avoid synchronized retries.
        pause: Delay in seconds between consecutive videos on the same thread.
        calls_per_second: Rate limit across all workers; None means unlimited.
        workers: Number of Spark tasks that call the model; one per core by default.
        threads: Concurrent calls per worker. Calls are I/O-bound, so more threads give the same
            throughput with fewer cores. Threads share the worker's client.
        save_every: Number of videos between outcome checkpoints; None saves only at the end.
    """

    max_attempts: int = 5
    quota_wait: float = 15.0
    pause: float = 1.0
    calls_per_second: float | None = None
    workers: int | None = None
    threads: int = 1
    save_every: int | None = 50_000
    wait_growth: float = 1.0
    max_wait: float = math.inf
    jitter: float = 0.0

    def __post_init__(self):
        for name in (
            "max_attempts",
            "calls_per_second",
            "workers",
            "threads",
            "save_every",
        ):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive")
        if min(self.quota_wait, self.max_wait, self.pause) < 0:
            raise ValueError("waits must not be negative")
        if self.wait_growth < 1 or not 0 <= self.jitter <= 1:
            raise ValueError("wait_growth must be at least 1, and jitter from 0 to 1")

    def waits(self) -> Iterator[float]:
        """Yield successive backoff delays, in seconds, for one video's retries."""
        delay = min(self.quota_wait, self.max_wait)
        while True:
            yield delay * (1 - self.jitter * random.random())
            delay = min(delay * self.wait_growth, self.max_wait)


class Scorer(ABC):
    """Interface for a user-supplied model."""

    @abstractmethod
    def connect(self) -> Client:
        """Create a client, once per task. An error here fails the run.

        The client takes a ``Request`` and returns the response text. It raises ``QuotaExceeded`` to
        request a retry, ``ScorerSetupError`` to abort the run, and any other exception to fail only
        that video.
        """

    def prepare(self, work_items: DataFrame, policy: CallPolicy) -> DataFrame:
        """Optionally add a ``scorer_input`` column, which is passed to the client with each request."""
        return work_items


@dataclass(frozen=True)
class Scoring:
    """The scorer, request template and call policy for a run.

    If ``template`` is a mapping, each row's ``config_id`` selects its template.
    """

    scorer: Scorer
    template: Templates = RequestTemplate()
    policy: CallPolicy = CallPolicy()


class CallOutcome(NamedTuple):
    """The result of a video's last attempt: ``ok`` with a response, or ``quota`` or ``error``."""

    status: str
    attempts: int
    response: str | None = None
    error: str | None = None


class RateLimitedCaller:
    """Per-worker client wrapper. Each worker gets an equal share of the rate limit, so no coordination is needed."""

    def __init__(self, client: Client, policy: CallPolicy, worker: int, workers: int):
        self.client = client
        self.policy = policy
        self.interval = (
            workers / policy.calls_per_second if policy.calls_per_second else 0.0
        )
        # Stagger worker start times to avoid request bursts.
        self.next_turn = time.monotonic() + self.interval * (worker + 1) / workers
        self.lock = threading.Lock()

    def ask(self, request: Request) -> CallOutcome:
        """Call the model for one video, retrying only on quota errors."""
        outcome = self._call(request)
        delays = self.policy.waits()
        while outcome.status == "quota" and outcome.attempts < self.policy.max_attempts:
            _sleep(next(delays))
            outcome = self._call(request._replace(attempt=outcome.attempts + 1))
        _sleep(self.policy.pause)
        return outcome

    def _await_turn(self) -> None:
        with self.lock:
            scheduled_at = max(self.next_turn, time.monotonic())
            self.next_turn = scheduled_at + self.interval
        _sleep(scheduled_at - time.monotonic())

    def _call(self, request: Request) -> CallOutcome:
        if self.interval:
            self._await_turn()
        try:
            return CallOutcome(
                "ok", request.attempt, _replace_lone_surrogates(self.client(request))
            )
        except ScorerSetupError:
            raise
        except QuotaExceeded as exc:
            return CallOutcome(
                "quota", request.attempt, error=_replace_lone_surrogates(str(exc))
            )
        except Exception as exc:
            return CallOutcome(
                "error",
                request.attempt,
                error=_replace_lone_surrogates(f"{type(exc).__name__}: {exc}"),
            )


def _sleep(seconds: float) -> None:
    if seconds > 0:
        time.sleep(seconds)


def _replace_lone_surrogates(text: str | None) -> str | None:
    """Replace lone surrogates, which would fail the whole batch when it is serialized for Spark."""
    if not isinstance(text, str | None):
        raise TypeError(f"the scorer returned {type(text).__name__}, not text")
    return (
        text
        if text is None or text.isascii()
        else text.encode(errors="replace").decode()
    )


def _build_requests(batch: pa.RecordBatch, template: Templates) -> Iterator[Request]:
    is_per_config = isinstance(template, Mapping)
    templates = (
        (template[config_id] for config_id in batch["config_id"].to_pylist())
        if is_per_config
        else repeat(template)
    )
    inputs = (
        batch[SCORER_INPUT].to_pylist()
        if SCORER_INPUT in batch.schema.names
        else repeat(None)
    )
    prior_attempts = (
        batch[EARLIER_ATTEMPTS].to_pylist()
        if EARLIER_ATTEMPTS in batch.schema.names
        else repeat(0)
    )
    attempts = (count + 1 for count in prior_attempts)
    return map(
        Request,
        batch["uri"].to_pylist(),
        batch["mime_type"].to_pylist(),
        templates,
        attempts,
        inputs,
    )


def get_work_key_columns(work_items: DataFrame) -> list[str]:
    """Return the key columns of a work item: ``path`` and, in a sweep, ``config_id``."""
    return ["path", "config_id"] if "config_id" in work_items.columns else ["path"]


def call_model(work_items: DataFrame, scoring: Scoring) -> DataFrame:
    """Call the model for each row of the prepared ``work_items`` and append the ``CallOutcome`` columns.

    Request-only columns are dropped; all others pass through. Prompts are serialized once per task,
    not once per row. Every action on the result calls the model again, so write it to storage first,
    as ``score_pending`` does.
    """
    spark = work_items.sparkSession
    ship_package(spark)
    connect = scoring.scorer.connect
    template = scoring.template
    policy = scoring.policy
    workers = policy.workers or spark.sparkContext.defaultParallelism
    passthrough_schema = work_items.drop(
        "uri", "mime_type", SCORER_INPUT, EARLIER_ATTEMPTS
    ).schema

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            client = connect()
        except Exception as exc:
            raise ScorerSetupError(f"the scorer could not be set up: {exc}") from exc
        caller = RateLimitedCaller(
            client, policy, TaskContext.get().partitionId(), workers
        )
        with ThreadPoolExecutor(policy.threads) as pool:
            map_fn = pool.map if policy.threads > 1 else map
            for batch in batches:
                outcomes = map_fn(caller.ask, _build_requests(batch, template))
                outcome_arrays = map(pa.array, zip(*outcomes), _OUTCOME_TYPES)
                yield pa.record_batch(
                    [*batch.select(passthrough_schema.names).columns, *outcome_arrays],
                    [*passthrough_schema.names, *_OUTCOME.names],
                )

    # The input is small in bytes, so Spark would otherwise create too few tasks.
    # The partition count also determines each worker's share of the rate limit.
    return work_items.repartition(
        workers, *get_work_key_columns(work_items)
    ).mapInArrow(score_partition, StructType([*passthrough_schema, *_OUTCOME]))
