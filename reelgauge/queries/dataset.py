"""Access to a directory of ``<name>.parquet`` input tables, plus shared query configuration."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelgauge.operators.facts import SourceFacts
from reelgauge.operators.feed import filter_valid_records, parse_feed
from reelgauge.schemas import INPUT_TABLES
from reelgauge.scoring.calls import Scoring
from reelgauge.scoring.replay import REPLAY_POLICY, CallLogReplay, SweepReplay
from reelgauge.scoring.requests import RequestTemplate, load_prompts
from reelgauge.scratch import create_scratch_folder
from reelgauge.sources.media import ListedStore
from reelgauge.sources.tables import read_table
from reelgauge.validation.sweep import build_config_templates

MEDIA_URI_ROOT = "store://videos/"
MEDIA_PREFIX = "samples/"
NIGHTLY_PROMPT_VERSION = "v2"

# Videos posted in this year form the prediction test set; all others form the training set.
HELD_OUT_PERIOD = "2024"

# Fixed timestamps for the nightly run and the subsequent merge keep results comparable across runs.
RUN_AT = datetime(2024, 1, 30, 22, 30, tzinfo=UTC)
MERGE_AT = datetime(2024, 2, 14, 22, 30, tzinfo=UTC)


class Dataset:
    """Lazy loader for a directory of input tables that validates required columns on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, f"{self.folder}/{name}.parquet", INPUT_TABLES[name].names
            )
        return self._tables[name]

    @cached_property
    def output(self) -> str:
        """Scratch directory for query output, created on first access."""
        return create_scratch_folder(self.spark)

    @property
    def store(self) -> ListedStore:
        return ListedStore(self["media_files"], MEDIA_URI_ROOT, MEDIA_PREFIX)

    @property
    def facts(self) -> SourceFacts:
        return SourceFacts(self["video_metadata"], self["ai_results"])

    @property
    def feed_records(self) -> DataFrame:
        return filter_valid_records(parse_feed(self["metadata_feed"]))

    def nightly_template(self) -> RequestTemplate:
        prompts = load_prompts(self["rubric_prompts"]).get(NIGHTLY_PROMPT_VERSION, ())
        return RequestTemplate(prompts, prompt_version=NIGHTLY_PROMPT_VERSION)

    def nightly_scoring(self) -> Scoring:
        """Return a scoring spec for the nightly prompts that replays responses from the call log."""
        return Scoring(
            CallLogReplay(self["model_responses"]),
            self.nightly_template(),
            REPLAY_POLICY,
        )

    def sweep_scoring(self) -> Scoring:
        """Return a scoring spec for all logged configs that replays the recorded sweep responses."""
        templates = build_config_templates(
            self["scoring_configs"], self["rubric_prompts"], self["knowledge_docs"]
        )
        return Scoring(SweepReplay(self["sweep_responses"]), templates, REPLAY_POLICY)
