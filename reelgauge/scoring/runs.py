"""Resumable scoring runs that checkpoint their outcomes to avoid paying for saved model calls again."""

import logging
import math
import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.errors import ScorerSetupError
from reelgauge.operators.manifest import drop_invalid_ids
from reelgauge.operators.ordering import with_surrogate_key
from reelgauge.operators.replies import with_answers
from reelgauge.schemas import REJECTS
from reelgauge.scoring.calls import Scoring, call_model, get_work_key_columns
from reelgauge.scratch import staged
from reelgauge.sources.tables import Table

log = logging.getLogger(__name__)


class Scored(NamedTuple):
    """Scored records and rejects. Each manifest file appears in exactly one of the two."""

    records: DataFrame
    rejects: DataFrame


@contextmanager
def _unwrap_setup_errors() -> Iterator[None]:
    """Re-raise a task's ``ScorerSetupError`` on the driver. Spark exposes it only in another exception's message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        messages = re.findall(rf"\.{ScorerSetupError.__name__}: (.*)", str(exc))
        if not messages:
            raise
        raise ScorerSetupError(messages[-1]) from exc


@contextmanager
def _stage_chunks(
    pending: DataFrame, scoring: Scoring
) -> Iterator[Iterable[DataFrame]]:
    """Split prepared work into chunks of ``save_every`` rows, staged once so each reads only its own partition."""
    chunk_size = scoring.policy.save_every
    prepared_df = scoring.scorer.prepare(pending, scoring.policy)
    if chunk_size is None:
        yield [prepared_df]
        return
    numbered_df = with_surrogate_key(
        prepared_df, get_work_key_columns(pending), "chunk"
    )
    with staged(
        numbered_df.withColumn("chunk", F.expr(f"(chunk - 1) div {chunk_size}")),
        partition_by="chunk",
    ) as staged_df:
        n_chunks = max(math.ceil(staged_df.count() / chunk_size), 1)
        yield (
            staged_df.filter(f"chunk = {chunk_no}").drop("chunk")
            for chunk_no in range(n_chunks)
        )


def score_pending(
    work_df: DataFrame,
    outcomes: Table,
    scoring: Scoring,
    should_stop: Callable[[], bool] = lambda: False,
) -> DataFrame:
    """Score the rows of ``work_df`` that have no saved outcome yet, and return all saved outcomes.

    Saved failures count as outcomes. ``run_no`` identifies the run that saved a row. ``should_stop`` is
    checked after each checkpoint, for example to enforce a deadline. Call again to resume after a stop
    or crash; only the model calls from an unsaved chunk or a lost task are repeated.
    """
    prior_runs = {
        load.load_id.partition("-")[0]
        for load in outcomes.loads()
        if load.load_id.startswith("start")
    }
    if prior_runs:
        work_df = work_df.join(
            outcomes.read(), get_work_key_columns(work_df), "left_anti"
        )
        if work_df.isEmpty():
            return outcomes.read()
    run_no = len(prior_runs) + 1
    start_time = time.monotonic()
    with _stage_chunks(work_df, scoring) as chunks, _unwrap_setup_errors():
        for chunk_no, chunk in enumerate(chunks, 1):
            outcomes_df = call_model(chunk, scoring).withColumn(
                "run_no", F.lit(run_no).cast("long")
            )
            outcomes.append(outcomes_df, f"start{run_no}-chunk{chunk_no}")
            log.info(
                "saved chunk %d in %s after %.0f s of scoring",
                chunk_no,
                outcomes.path,
                time.monotonic() - start_time,
            )
            if should_stop():
                break
    return outcomes.read()


def build_file_results(manifest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each manifest file with its cleaned answers, or the ``stage`` and ``reason`` of its failure."""
    parsed_df = with_answers(outcomes).withColumns(
        {
            "stage": F.expr(
                "CASE WHEN status <> 'ok' THEN 'call' WHEN json_problem IS NOT NULL THEN 'parse' END"
            ),
            "reason": F.expr("IF(status = 'ok', json_problem, status)"),
            "response": F.expr("IF(json_problem IS NULL, NULL, response)"),
        }
    )
    invalid_id_df = manifest.filter("video_id IS NULL").selectExpr(
        "path", "'name' AS stage", "'bad_id' AS reason", "0L AS attempts"
    )
    return parsed_df.drop("status", "run_no", "json_problem").unionByName(
        invalid_id_df, allowMissingColumns=True
    )


def split_failures(results_df: DataFrame) -> Scored:
    """Split the output of ``build_file_results`` into records and rejects."""
    records_df = results_df.filter("stage IS NULL").drop(
        *(name for name in REJECTS.names if name != "path")
    )
    return Scored(
        records_df, results_df.filter("stage IS NOT NULL").select(*REJECTS.names)
    )


def _get_file_results_table(outcomes: Table) -> Table:
    return Table(outcomes.spark, f"{outcomes.path}/_fates")


def score_media(manifest: DataFrame, outcomes: Table, scoring: Scoring) -> Scored:
    """Score a manifest. Files without a video ID are rejected without calling the model.

    Each response is parsed once, and the per-file results are stored alongside the raw outcomes.
    """
    results_table = _get_file_results_table(outcomes)
    results_table.replace(
        build_file_results(
            manifest, score_pending(drop_invalid_ids(manifest), outcomes, scoring)
        )
    )
    return split_failures(results_table.read())


def read_file_results(outcomes: Table) -> DataFrame:
    """Read the per-file results that ``score_media`` last stored for an outcomes table."""
    return _get_file_results_table(outcomes).read()
