"""The warehouse: the permanent results table, the star schema and the scoring run logs."""

import re
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelgauge import schemas
from reelgauge.functions.instants import REPORTING_ZONE, to_utc
from reelgauge.operators.joins import join_dimension
from reelgauge.sources.tables import Table

_RUN_ID_FORMAT = "run-%Y%m%dT%H%M%S%fZ"


def format_run_id(run_at: datetime) -> str:
    """Format a run timestamp as a load id. A restart with the same timestamp counts as the same run."""
    return to_utc(run_at).strftime(_RUN_ID_FORMAT)


def _get_latest_run_time(table: Table) -> datetime | None:
    run_ids = (
        load.load_id
        for load in table.loads()
        if re.fullmatch(r"run-\d{8}T\d{12}Z", load.load_id)
    )
    return max(
        (
            datetime.strptime(run_id, _RUN_ID_FORMAT).replace(tzinfo=UTC)
            for run_id in run_ids
        ),
        default=None,
    )


class Star(NamedTuple):
    """The four star schema tables from a single build."""

    dim_lang: DataFrame
    dim_user: DataFrame
    dim_video: DataFrame
    fact_video_analytics: DataFrame


class _VersionedDimension(Table):
    """A dimension that is overwritten before the fact table and retains the version the fact still references."""

    def __init__(self, path: str, schema: StructType, fact: Table):
        super().__init__(fact.spark, path, schema)
        self.fact = fact

    def superseded(self) -> list[str]:
        build_id = self.fact.version()
        in_use = (
            {load.folder for load in self.live_loads(build_id)}
            if self.has(build_id)
            else set()
        )
        return [folder for folder in super().superseded() if folder not in in_use]


class Warehouse:
    """The tables under one root directory. ``zone`` is the time zone of the fact table's analysis dates.

    If ``database`` is set, every job that changes the results or the star schema publishes them there on completion.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = REPORTING_ZONE,
        database: str | None = None,
    ):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"database name {database!r} may hold only letters, digits and '_'"
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.zone = zone
        self.database = database
        self.results = Table(
            spark, f"{self.root}/ai_results", schemas.RESULTS, not_null=["video_id"]
        )
        self.rejects = Table(
            spark, f"{self.root}/scoring_rejects", schemas.STAMPED_REJECTS, key=["path"]
        )
        self.fact = Table(
            spark, f"{self.root}/fact_video_analytics", schemas.FACT, key=["video_id"]
        )
        self.dim_lang = _VersionedDimension(
            f"{self.root}/dim_lang", schemas.DIM_LANG, self.fact
        )
        self.dim_user = _VersionedDimension(
            f"{self.root}/dim_user", schemas.DIM_USER, self.fact
        )
        self.dim_video = _VersionedDimension(
            f"{self.root}/dim_video", schemas.DIM_VIDEO, self.fact
        )
        self.applied_changes = Table(
            spark,
            f"{self.root}/applied_changes",
            schemas.APPLIED_CHANGES,
            key=["video_id"],
        )

    def outcomes(self, run_id: str) -> Table:
        """Return a run's raw model call outcomes. Like all run logs, they are stored outside the main tables."""
        return Table(self.spark, f"{self.root}/_runs/{run_id}/outcomes")

    def setting_used(self, run_id: str) -> Table:
        """Return the table that records the model configuration used by a run."""
        return Table(self.spark, f"{self.root}/_runs/{run_id}/setting")

    def unfinished_run(self) -> datetime | None:
        """Return the time of the latest run that wrote results, unless it or a later run built the star schema."""
        appended_at = _get_latest_run_time(self.results)
        built_at = _get_latest_run_time(self.fact)
        return (
            appended_at
            if appended_at and (built_at is None or built_at < appended_at)
            else None
        )

    def star(self) -> Star:
        """Read the latest completed build of the star schema.

        The fact table is written last, so its version selects the matching dimensions, even if
        a newer build is in progress or has failed. A missing dimension version raises an error.
        """
        build_id = self.fact.version()
        return Star(
            *(
                table.read(build_id if table.loads() else None)
                for table in self._star_tables()
            )
        )

    def fact_with_lang(self, build_id: str | None = None) -> DataFrame:
        """Read the fact table at ``build_id`` (default: latest), with ``lang`` from the same build's ``dim_lang``."""
        build_id = build_id or self.fact.version()
        languages = self.dim_lang.read(build_id).select("lang_id", "lang")
        return join_dimension(
            self.fact.read(build_id), languages, ["lang_id"]
        ).selectExpr(*schemas.FACT.names, "lang")

    def register_views(self) -> None:
        """Register the results and star schema tables as temporary views under their table names."""
        for name, df in {
            "ai_results": self.results.read(),
            **self.star()._asdict(),
        }.items():
            df.createOrReplaceTempView(name)

    def publish(self) -> None:
        """Publish the current snapshots as views in ``database``, visible to all sessions sharing the catalog."""
        if self.database is None:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.results.create()
        self.results.publish(f"`{self.database}`.ai_results")
        build_id = self.fact.version()
        for name, table in zip(Star._fields, self._star_tables()):
            if table.has(build_id):
                table.publish(f"`{self.database}`.{name}", build_id)

    def _star_tables(self) -> tuple[Table, ...]:
        return self.dim_lang, self.dim_user, self.dim_video, self.fact
