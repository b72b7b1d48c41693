"""Load results into the warehouse and rebuild the star schema from them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from reelgauge.errors import ReelgaugeError
from reelgauge.operators import star
from reelgauge.operators.star import StarInputs
from reelgauge.schemas import RESULTS, STAMPED_RESULTS
from reelgauge.scratch import cached
from reelgauge.session import run_concurrently
from reelgauge.sources.inputs import enforce_schema
from reelgauge.sources.tables import Table
from reelgauge.sources.warehouse import Warehouse, format_run_id

log = logging.getLogger(__name__)


def append_with_timestamp(
    results_df: DataFrame, path: str, loaded_at: datetime
) -> Table:
    """Append results with a shared ``created_at`` timestamp to the table at ``path``, creating it if missing."""
    table = Table(results_df.sparkSession, path, STAMPED_RESULTS, not_null=["video_id"])
    table.append(star.with_run_stamp(results_df, loaded_at), format_run_id(loaded_at))
    return table


def rebuild_dim_lang(
    warehouse: Warehouse, metadata_df: DataFrame, run_at: datetime
) -> None:
    """Overwrite the language dimension. The existing fact table stays pinned to the version its keys reference."""
    warehouse.dim_lang.replace(
        star.build_language_dimension(metadata_df, run_at), format_run_id(run_at)
    )


def rebuild_dim_user(
    warehouse: Warehouse, metadata_df: DataFrame, run_at: datetime
) -> None:
    """Overwrite the creator dimension."""
    warehouse.dim_user.replace(
        star.build_user_dimension(metadata_df, run_at), format_run_id(run_at)
    )


def rebuild_dim_video(
    warehouse: Warehouse, inputs: StarInputs, results_df: DataFrame, run_at: datetime
) -> None:
    """Overwrite the video dimension."""
    dim_video_df = star.build_video_dimension(
        inputs.posts, results_df, run_at, inputs.hot_videos
    )
    warehouse.dim_video.replace(dim_video_df, format_run_id(run_at))


def rebuild_fact(
    warehouse: Warehouse, inputs: StarInputs, results_df: DataFrame, run_at: datetime
) -> None:
    """Overwrite the fact table, using surrogate keys from the language dimension written by the same run."""
    run_id = format_run_id(run_at)
    if warehouse.dim_lang.version() != run_id:
        rebuild_dim_lang(warehouse, inputs.languages, run_at)
    fact_df = star.build_fact_rows(
        inputs.posts,
        results_df,
        warehouse.dim_lang.read(),
        run_at,
        warehouse.zone,
        inputs.hot_videos,
    )
    warehouse.fact.replace(fact_df, run_id)


def rebuild_star(warehouse: Warehouse, inputs: StarInputs, run_at: datetime) -> None:
    """Rebuild the four star schema tables from the stored results with a shared timestamp, then publish them.

    The fact table is written last and acts as the completion marker, so a completed build is skipped on rerun.
    """
    run_id = format_run_id(run_at)
    if not warehouse.fact.has(run_id):
        results_df = warehouse.results.read()
        run_concurrently(
            warehouse.spark,
            lambda: rebuild_dim_video(warehouse, inputs, results_df, run_at),
            lambda: rebuild_dim_lang(warehouse, inputs.languages, run_at),
            lambda: rebuild_dim_user(warehouse, inputs.posts, run_at),
        )
        rebuild_fact(warehouse, inputs, results_df, run_at)
        log.info(
            "%s rebuilt the star in %s, splitting %d hot videos",
            run_id,
            warehouse.root,
            len(inputs.hot_videos),
        )
    warehouse.publish()


def refresh_star(
    warehouse: Warehouse,
    metadata_df: DataFrame,
    new_results_df: DataFrame,
    run_at: datetime,
) -> None:
    """Append new results, then rebuild the star schema from all stored results.

    Invalid metadata or results raise an error before any table is modified. The call is idempotent
    for a given ``run_at``: a retry runs only the incomplete steps.
    """
    inputs = star.prepare_star_inputs(
        metadata_df,
        warehouse.results.read().union(
            enforce_schema(new_results_df, RESULTS, "new results")
        ),
    )
    warehouse.results.append(new_results_df, format_run_id(run_at))
    rebuild_star(warehouse, inputs, run_at)


def recover_star(warehouse: Warehouse, metadata_df: DataFrame) -> datetime | None:
    """Recover a run that wrote its results but did not finish rebuilding the star schema.

    Return the run's timestamp, or None if there is nothing to recover. No model is called and nothing
    is appended. All four tables are rebuilt in case the metadata has changed since the interruption.
    """
    run_at = warehouse.unfinished_run()
    if run_at:
        rebuild_star(
            warehouse,
            star.prepare_star_inputs(metadata_df, warehouse.results.read()),
            run_at,
        )
    return run_at


def extend_languages(
    warehouse: Warehouse, metadata_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Add new languages from the metadata to ``dim_lang``, preserving keys in use, and return the dimension.

    If the warehouse is empty, initialize the star schema with an empty fact table.
    """
    if not warehouse.fact.exists():
        warehouse.dim_lang.replace(star.build_language_dimension(metadata_df, run_at))
        warehouse.fact.replace(warehouse.fact.read(), warehouse.dim_lang.version())
    elif warehouse.dim_lang.version() != warehouse.fact.version():
        raise ReelgaugeError(
            f"{warehouse.root}: a rebuild of the star was interrupted; finish it first"
        )
    else:
        with cached(
            star.build_new_language_rows(metadata_df, warehouse.dim_lang.read(), run_at)
        ) as new_languages_df:
            if new_languages_df.count():
                warehouse.dim_lang.append(new_languages_df)
    return warehouse.dim_lang.read()
