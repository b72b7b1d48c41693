"""Shared CLI options and helpers that build library objects from them."""

import argparse
import logging
import pkgutil
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgauge import schemas
from reelgauge.errors import InvalidInputError
from reelgauge.functions.instants import REPORTING_ZONE, to_utc
from reelgauge.operators.facts import SourceFacts
from reelgauge.plans.metadata import MetadataStore
from reelgauge.plans.validation import ValidationLog
from reelgauge.scoring.calls import CallPolicy, Scorer, Scoring, Templates
from reelgauge.scoring.context import find_nearest_notes
from reelgauge.scoring.hosted import ChatCompletionsModel, GenerateContentModel
from reelgauge.scoring.replay import REPLAY_POLICY, CallLogReplay, SweepReplay
from reelgauge.scoring.requests import (
    DEFAULT_PROMPTS,
    Prompt,
    RequestTemplate,
    load_prompts,
)
from reelgauge.scoring.settings import load_setting
from reelgauge.sources.media import FolderStore, ListedStore, MediaStore
from reelgauge.sources.tables import read_table
from reelgauge.sources.warehouse import Warehouse
from reelgauge.streaming.runner import StreamOptions, read_landed
from reelgauge.streaming.tables import LiveTables
from reelgauge.validation.benchmarks import validation_set
from reelgauge.validation.sweep import build_config_templates

log = logging.getLogger(__name__)

_POLICY_OPTIONS = {
    "calls_per_second": (float, "the most calls that all workers together may make"),
    "workers": (int, "Spark tasks that call the model"),
    "threads": (int, "calls in flight per worker"),
    "max_attempts": (int, "calls per video in all"),
    "quota_wait": (float, "seconds before a refused call is first retried"),
    "wait_growth": (
        float,
        "the factor by which each further refusal lengthens the wait",
    ),
    "max_wait": (float, "the longest wait, in seconds"),
    "jitter": (float, "the share of each wait that may be left out at random"),
    "pause": (float, "seconds between videos"),
    "save_every": (int, "videos between saves"),
}


def option(
    name: str, metavar: str, help_text: str, **kwargs: Any
) -> argparse.ArgumentParser:
    """Create a parent parser for one shared option. The option is required unless it has a default."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        name,
        metavar=metavar,
        help=help_text,
        required="default" not in kwargs,
        **kwargs,
    )
    return parser


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp with an offset and convert it to UTC."""
    return to_utc(datetime.fromisoformat(text))


def folder_prefix(text: str) -> str:
    """Normalize a folder name to end in one slash. An empty string (the root) stays empty."""
    return f"{text.rstrip('/')}/" if text else ""


def _model_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--generate-content", metavar="URL", help="a generateContent endpoint"
    )
    source.add_argument(
        "--chat-completions",
        nargs=2,
        metavar=("URL", "MODEL"),
        help="a chat-completions endpoint",
    )
    source.add_argument(
        "--scorer",
        metavar="MODULE:NAME",
        help="a callable that returns your own Scorer",
    )
    source.add_argument("--replay", metavar="TABLE", help="answer from recorded calls")
    parser.add_argument(
        "--key-variable",
        metavar="NAME",
        help="the executors' variable that holds the bearer token",
    )
    for name, (arg_type, help_text) in _POLICY_OPTIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, metavar="N", help=help_text
        )
    return parser


PREFIX = option(
    "--prefix",
    "TEXT",
    "the folder that holds the batches",
    type=folder_prefix,
    default="",
)
MEDIA_ROOT = option("--media", "URI", "the root of the media store")
MEDIA = (
    MEDIA_ROOT,
    option(
        "--listing",
        "TABLE",
        "the store's object names, to use instead of listing it",
        default=None,
    ),
    PREFIX,
)
WAREHOUSE = (
    option("--warehouse", "FOLDER", "the root of the warehouse"),
    option("--zone", "ZONE", "the time zone of analysis dates", default=REPORTING_ZONE),
    option(
        "--database",
        "NAME",
        "publish the results and the star in this database of the catalog",
        default=None,
    ),
)
METADATA = option(
    "--metadata",
    "TABLE",
    "video metadata; by default the warehouse's own",
    default=None,
)
RUN_AT = option(
    "--run-at",
    "INSTANT",
    "the run's instant, with an offset; now by default",
    type=instant,
    default=None,
)
URI_ROOT = option("--uri-root", "URI", "what goes before object names")
RATINGS = option("--ratings", "TABLE", "the model's logged ratings")
OUT = option("--out", "FOLDER", "where the output goes")
SCORING = (
    _model_options(),
    option(
        "--best-of",
        "FOLDER",
        "a validation log, whose best setting replaces the next five options",
        default=None,
    ),
    option(
        "--prompts",
        "TABLE",
        "prompts to use instead of the built-in ones",
        default=None,
    ),
    option("--prompt-version", "TEXT", "which version of those prompts", default=None),
    option(
        "--notes",
        "TABLE",
        "background notes to add to those prompts; none by default",
        default=None,
    ),
    option(
        "--temperature",
        "N",
        "sampling temperature",
        type=float,
        default=RequestTemplate.temperature,
    ),
    option(
        "--top-p",
        "N",
        "nucleus sampling share",
        type=float,
        default=RequestTemplate.top_p,
    ),
)
VALIDATION_INPUTS = (
    option("--labels", "TABLE", "human labels"),
    option("--configs", "TABLE", "the model settings to try"),
    option("--prompts", "TABLE", "the versions of the prompts"),
    option("--notes", "TABLE", "background notes with embeddings"),
)
SWEEP = (*MEDIA, _model_options(), *VALIDATION_INPUTS)
STREAM = (
    option("--checkpoint", "FOLDER", "where the stream saves its progress"),
    option(
        "--interval",
        "TEXT",
        "keep running, such as '1 minute'; by default catch up and stop",
        default=None,
    ),
    option(
        "--state-partitions", "N", "fixed by the first start", type=int, default=None
    ),
)
LANDED_OBJECTS = option("--objects", "FOLDER", "where listings of new objects land")
LANDED_CALLS = option("--calls", "FOLDER", "where the call log lands")


class Arguments(argparse.Namespace):
    """Parsed command-line arguments and the command's Spark session."""

    spark: SparkSession

    def table(self, source: str, schema: StructType) -> DataFrame:
        """Read a table that must contain the columns in ``schema``."""
        return read_table(self.spark, source, schema.names)

    def landed(self, folder: str, schema: StructType) -> DataFrame:
        """Read a landing folder as a streaming DataFrame."""
        return read_landed(self.spark, folder, schema)

    def run_instant(self) -> datetime:
        """Return the timestamp that identifies this run, and log how to resume it."""
        run_at = self.run_at or datetime.now(UTC)
        log.info(
            "if this run stops, repeat the command with --run-at %s to finish it",
            run_at.isoformat(),
        )
        return run_at

    def open_warehouse(self) -> Warehouse:
        """Open the warehouse at ``--warehouse``."""
        return Warehouse(self.spark, self.warehouse, self.zone, self.database)

    def open_store(self) -> MediaStore:
        """Open the media store, using ``--listing`` if provided."""
        if self.listing:
            uri_root = f"{self.media.rstrip('/')}/"
            return ListedStore(
                read_table(self.spark, self.listing, ["path"]), uri_root, self.prefix
            )
        return FolderStore(self.spark, self.media, self.prefix)

    def read_metadata(self) -> DataFrame:
        """Read the ``--metadata`` table, defaulting to the warehouse table maintained by ``load-feed``."""
        if self.metadata:
            return self.table(self.metadata, schemas.VIDEO_METADATA)
        store = MetadataStore(self.spark, self.warehouse)
        if not store.current.exists():
            raise InvalidInputError(
                "the warehouse holds no metadata yet; pass --metadata"
            )
        return store.as_metadata()

    def read_facts(self) -> SourceFacts:
        """Build ``SourceFacts`` from the metadata and the warehouse's results."""
        return SourceFacts(self.read_metadata(), self.open_warehouse().results.read())

    def read_validation_set(self) -> DataFrame:
        """Return the stored videos that have human labels."""
        return validation_set(
            self.open_store().manifest(), self.table(self.labels, schemas.HUMAN_LABELS)
        )

    def scoring(self) -> Scoring:
        """Build the scoring spec for a single config."""
        if self.best_of:
            template = load_setting(
                ValidationLog(self.spark, self.best_of).best_setting
            )
        else:
            prompts = self._chosen_prompts()
            template = RequestTemplate(
                prompts,
                self.temperature,
                self.top_p,
                prompt_version=self.prompt_version,
            )
        return self._scoring(template, CallLogReplay)

    def sweep_scoring(self) -> Scoring:
        """Build the scoring spec for a sweep over every config in ``--configs``."""
        templates = build_config_templates(
            self.table(self.configs, schemas.SCORING_CONFIGS),
            self.table(self.prompts, schemas.RUBRIC_PROMPTS),
            self.table(self.notes, schemas.KNOWLEDGE_DOCS),
        )
        return self._scoring(templates, SweepReplay)

    def stream_options(self) -> StreamOptions:
        """Return the stream's checkpoint location, trigger interval and state partition count."""
        return StreamOptions(self.checkpoint, self.interval, self.state_partitions)

    def live_tables(self) -> LiveTables:
        """Return the streaming output tables under ``--out``."""
        return LiveTables(self.spark, self.out)

    def _chosen_prompts(self) -> tuple[Prompt, ...]:
        if not self.prompts:
            if self.prompt_version or self.notes:
                raise InvalidInputError("--prompt-version and --notes need --prompts")
            return DEFAULT_PROMPTS
        prompts_df = read_table(self.spark, self.prompts)
        notes = (
            find_nearest_notes(
                prompts_df, self.table(self.notes, schemas.KNOWLEDGE_DOCS)
            )
            if self.notes
            else None
        )
        prompts = load_prompts(prompts_df, notes).get(self.prompt_version)
        if not prompts:
            raise InvalidInputError(
                f"{self.prompts}: no prompts of version {self.prompt_version}"
            )
        return prompts

    def _scoring(
        self, template: Templates, replay_factory: Callable[[DataFrame], Scorer]
    ) -> Scoring:
        policy = CallPolicy()
        if self.replay:
            scorer = replay_factory(read_table(self.spark, self.replay))
            policy = REPLAY_POLICY
        elif self.scorer:
            scorer = pkgutil.resolve_name(self.scorer)()
        elif self.generate_content:
            scorer = GenerateContentModel(
                self.generate_content, key_variable=self.key_variable
            )
        else:
            scorer = ChatCompletionsModel(
                *self.chat_completions, key_variable=self.key_variable
            )
        overrides = {
            name: getattr(self, name)
            for name in _POLICY_OPTIONS
            if getattr(self, name) is not None
        }
        return Scoring(scorer, template, replace(policy, **overrides))
