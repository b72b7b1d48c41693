"""CLI commands, one function each. The function name is the command name and its docstring is the help text."""

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelgauge import queries, schemas
from reelgauge.cli import options
from reelgauge.cli.options import Arguments, option
from reelgauge.errors import InvalidInputError
from reelgauge.models import prediction
from reelgauge.operators.star import prepare_star_inputs
from reelgauge.plans.metadata import (
    MetadataStore,
    apply_feed,
    import_metadata,
    read_landed_feed,
)
from reelgauge.plans.nightly import (
    backfill_unscored,
    recover_refused,
    score_latest_batch,
)
from reelgauge.plans.refinement import refine_prompts
from reelgauge.plans.report import engagement_report
from reelgauge.plans.star import rebuild_star, recover_star, refresh_star
from reelgauge.plans.validation import (
    ValidationLog,
    promote_best_setting,
    validate_settings,
)
from reelgauge.sources.inventory import build_inventory
from reelgauge.streaming.agreement import live_agreement
from reelgauge.streaming.monitoring import call_health, scoring_delay
from reelgauge.streaming.scoring import clean_responses, score_new_media
from reelgauge.streaming.sessions import scoring_sessions
from reelgauge.streaming.warehouse import fact_append, latest_metadata
from reelgauge.validation.benchmarks import human_benchmarks, rating_cases

log = logging.getLogger(__name__)

Command = Callable[[Arguments], None]

COMMANDS: dict[Command, list[argparse.ArgumentParser]] = {}

_MODELS_OPTION = option("--models", "FOLDER", "where the fitted models are kept")
_RESULT_FOLDER_OPTION = option(
    "--out",
    "FOLDER",
    "a new folder for all rows; by default the first are shown",
    default=None,
)


def command(*parent_parsers: argparse.ArgumentParser) -> Callable[[Command], Command]:
    """Register a function as a command with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = list(parent_parsers)
        return handler

    return register


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show()


@command(
    *options.MEDIA,
    *options.SCORING,
    *options.WAREHOUSE,
    options.METADATA,
    options.RUN_AT,
)
def nightly(args: Arguments) -> None:
    """Score the latest batch, append the results and rebuild the star schema."""
    store = args.open_store()
    metadata = args.read_metadata()
    score_latest_batch(
        store, metadata, args.open_warehouse(), args.scoring(), args.run_instant()
    )


@command(*options.MEDIA, *options.SCORING, *options.WAREHOUSE, options.RUN_AT)
def backfill(args: Arguments) -> None:
    """Score the videos that have no stored result."""
    backfill_unscored(
        args.open_store(), args.open_warehouse(), args.scoring(), args.run_instant()
    )


@command(options.URI_ROOT, *options.SCORING, *options.WAREHOUSE, options.RUN_AT)
def retry_refused(args: Arguments) -> None:
    """Retry videos that ran out of attempts on quota errors, up to a higher --max-attempts."""
    outcomes = recover_refused(
        args.open_warehouse(), args.uri_root, args.scoring(), args.run_instant()
    )
    outcomes.fillna("recovered", ["reason"]).groupBy("reason").count().show()


@command(options.MEDIA_ROOT, options.PREFIX, _RESULT_FOLDER_OPTION)
def inventory(args: Arguments) -> None:
    """List a media store from the executors, for use as a --listing."""
    _write_or_show(build_inventory(args.spark, args.media, args.prefix), args)


@command(
    option("--results", "TABLE", "the results to append"),
    *options.WAREHOUSE,
    options.METADATA,
    options.RUN_AT,
)
def load_results(args: Arguments) -> None:
    """Append existing results and rebuild the star schema."""
    results = args.table(args.results, schemas.RESULTS)
    refresh_star(
        args.open_warehouse(), args.read_metadata(), results, args.run_instant()
    )


@command(*options.WAREHOUSE, options.METADATA, options.RUN_AT)
def rebuild(args: Arguments) -> None:
    """Rebuild the star schema from the stored results, for example after a backfill."""
    warehouse = args.open_warehouse()
    rebuild_star(
        warehouse,
        prepare_star_inputs(args.read_metadata(), warehouse.results.read()),
        args.run_instant(),
    )


@command(*options.WAREHOUSE, options.METADATA)
def recover(args: Arguments) -> None:
    """Finish building the star schema for a run that was interrupted after storing its results."""
    run_at = recover_star(args.open_warehouse(), args.read_metadata())
    log.info(
        f"finished the run of {run_at.isoformat()}"
        if run_at
        else "no run is unfinished"
    )


@command(
    option("--feed", "FOLDER", "feed records as JSON lines"),
    *options.WAREHOUSE,
    options.METADATA,
    options.RUN_AT,
)
def load_feed(args: Arguments) -> None:
    """Load landed JSON metadata and merge it into the stored metadata and the fact table."""
    store = MetadataStore(args.spark, args.warehouse)
    if args.metadata and not store.current.exists():
        import_metadata(store, args.read_metadata())
    apply_feed(
        store,
        args.open_warehouse(),
        read_landed_feed(args.spark, args.feed),
        args.run_instant(),
    )


@command(*options.WAREHOUSE, options.OUT)
def report(args: Arguments) -> None:
    """Write the chart tables from the stored fact table, and show the summary."""
    engagement_report(args.open_warehouse().fact.read(), args.out).show()


@command(
    option("--statement", "TEXT", "a Spark SQL query"),
    *options.WAREHOUSE,
    _RESULT_FOLDER_OPTION,
)
def sql(args: Arguments) -> None:
    """Run a SQL query that references the results and star schema tables by name."""
    args.open_warehouse().register_views()
    _write_or_show(args.spark.sql(args.statement), args)


@command(
    option("--name", "NAME", "the query", choices=sorted(queries.catalog())),
    option("--data", "FOLDER", "holds the tables as <name>.parquet"),
    _RESULT_FOLDER_OPTION,
)
def query(args: Arguments) -> None:
    """Run a predefined query over a folder of tables."""
    _write_or_show(queries.catalog()[args.name](args.spark, args.data), args)


@command(*options.SWEEP, options.OUT, options.RUN_AT)
def validate(args: Arguments) -> None:
    """Score the human-rated videos with every config, and show each config's accuracy."""
    configs = args.table(args.configs, schemas.SCORING_CONFIGS)
    validation_log = ValidationLog(args.spark, args.out)
    accuracy = validate_settings(
        args.read_validation_set(),
        configs,
        validation_log,
        args.sweep_scoring(),
        args.run_instant(),
    )
    accuracy.orderBy("mae").show()


@command(
    *options.SWEEP,
    options.OUT,
    options.RUN_AT,
    option(
        "--max-passes",
        "N",
        "stop after this many sweeps even if the error still falls",
        type=int,
        default=None,
    ),
)
def refine(args: Arguments) -> None:
    """Revise every config's prompts until agreement with the human labels stops improving."""
    validation_log = ValidationLog(args.spark, args.out)
    passes = refine_prompts(
        args.read_validation_set(),
        validation_log,
        args.sweep_scoring(),
        args.run_instant(),
        args.max_passes,
    )
    passes.orderBy("mae").show()


@command(options.RATINGS, *options.VALIDATION_INPUTS, options.OUT)
def promote(args: Arguments) -> None:
    """Save the best-performing config from the logged ratings for --best-of, without calling the model."""
    benchmarks = human_benchmarks(args.table(args.labels, schemas.HUMAN_LABELS))
    if not promote_best_setting(
        rating_cases(args.table(args.ratings, schemas.VALIDATION_RATINGS), benchmarks),
        args.table(args.configs, schemas.SCORING_CONFIGS),
        args.table(args.prompts, schemas.RUBRIC_PROMPTS),
        args.table(args.notes, schemas.KNOWLEDGE_DOCS),
        ValidationLog(args.spark, args.out),
    ):
        raise InvalidInputError("no setting rated enough of the labelled videos")


@command(
    *options.WAREHOUSE,
    options.METADATA,
    _MODELS_OPTION,
    option(
        "--held-out",
        "PERIOD",
        "how the posting times of the test videos begin, such as 2024 or 2024-01",
    ),
)
def train(args: Arguments) -> None:
    """Fit and save the play count and share rate models, and show their errors on held-out videos."""
    videos = prediction.video_features(args.read_facts(), args.held_out)
    play_predictions = prediction.predict_plays(videos, f"{args.models}/plays")
    play_predictions.selectExpr(
        "count(*) AS n_videos",
        "sqrt(avg(pow(predicted - actual, 2))) AS log_plays_rmse",
    ).show()
    share_predictions = prediction.predict_high_share_rate(
        videos, f"{args.models}/share_rate"
    )
    share_predictions.selectExpr(
        "count(*) AS n_videos",
        "avg(pow(probability - int(actual), 2)) AS share_rate_brier",
    ).show()


@command(*options.WAREHOUSE, options.METADATA, _MODELS_OPTION, _RESULT_FOLDER_OPTION)
def predict(args: Arguments) -> None:
    """Generate predictions for every scored video with the saved models."""
    videos = prediction.video_features(args.read_facts())
    for model_name, column in {
        "plays": "log_plays",
        "share_rate": "high_share_rate_probability",
    }.items():
        videos = prediction.predict(
            videos, f"{args.models}/{model_name}"
        ).withColumnRenamed("prediction", column)
    _write_or_show(
        videos.select("video_id", "log_plays", "high_share_rate_probability"), args
    )


@command(
    options.LANDED_OBJECTS,
    options.URI_ROOT,
    options.PREFIX,
    *options.SCORING,
    options.OUT,
    *options.STREAM,
)
def stream_media(args: Arguments) -> None:
    """Score videos as they land."""
    media = args.landed(args.objects, schemas.MEDIA_FILES)
    tables = args.live_tables()
    score_new_media(
        media, args.prefix, args.uri_root, args.scoring(), tables, args.stream_options()
    ).awaitTermination()


@command(options.LANDED_CALLS, options.OUT, *options.STREAM)
def stream_replies(args: Arguments) -> None:
    """Clean model responses as they arrive."""
    calls = args.landed(args.calls, schemas.CALL_LOG)
    clean_responses(calls, args.live_tables(), args.stream_options()).awaitTermination()


@command(options.LANDED_CALLS, options.OUT, *options.STREAM)
def stream_health(args: Arguments) -> None:
    """Maintain a table of call outcomes per ten-minute window."""
    calls = args.landed(args.calls, schemas.CALL_LOG)
    call_health(calls, args.live_tables(), args.stream_options()).awaitTermination()


@command(options.LANDED_CALLS, options.PREFIX, options.OUT, *options.STREAM)
def stream_sessions(args: Arguments) -> None:
    """Maintain a table of each batch's scoring sessions."""
    calls = args.landed(args.calls, schemas.CALL_LOG)
    scoring_sessions(
        calls, args.prefix, args.live_tables(), args.stream_options()
    ).awaitTermination()


@command(
    options.LANDED_OBJECTS,
    options.LANDED_CALLS,
    options.PREFIX,
    options.OUT,
    *options.STREAM,
)
def stream_delays(args: Arguments) -> None:
    """Maintain a table of scoring latency per video."""
    media = args.landed(args.objects, schemas.MEDIA_FILES)
    calls = args.landed(args.calls, schemas.CALL_LOG)
    scoring_delay(
        media, calls, args.prefix, args.live_tables(), args.stream_options()
    ).awaitTermination()


@command(
    option("--results", "FOLDER", "where results land"),
    *options.WAREHOUSE,
    options.METADATA,
    *options.STREAM,
)
def stream_facts(args: Arguments) -> None:
    """Append to the fact table as results arrive."""
    results = args.landed(args.results, schemas.RESULTS)
    fact_append(
        results, args.read_metadata(), args.open_warehouse(), args.stream_options()
    ).awaitTermination()


@command(
    option("--feed", "FOLDER", "where feed records land"), options.OUT, *options.STREAM
)
def stream_metadata(args: Arguments) -> None:
    """Maintain a table of each video's most recently fetched metadata."""
    feed = args.landed(args.feed, schemas.METADATA_FEED)
    latest_metadata(feed, args.live_tables(), args.stream_options()).awaitTermination()


@command(
    option("--labels", "FOLDER", "where labels land"),
    options.RATINGS,
    options.OUT,
    *options.STREAM,
)
def stream_agreement(args: Arguments) -> None:
    """Update each config's accuracy as human labels arrive."""
    labels = args.landed(args.labels, schemas.HUMAN_LABELS)
    ratings = args.table(args.ratings, schemas.VALIDATION_RATINGS)
    live_agreement(
        labels, ratings, args.live_tables(), args.stream_options()
    ).awaitTermination()
