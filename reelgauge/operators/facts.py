"""Aggregated views of the fact rows for reporting.

A video has one fact row per (metadata row, result) pair, so one that was fetched and scored ten
thousand times fans out to a hundred million rows. Reports only need sums over those rows, so each
side can be pre-aggregated and then weighted by the other side's row count. ``SourceFacts`` does this
without materialising the pairs. ``StoredFacts`` computes the same results from a fact table.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgauge.operators.joins import join_lookup
from reelgauge.operators.star import with_metadata_key
from reelgauge.rubric import ANSWER_COLUMNS


class _Aggregate(NamedTuple):
    column: str
    sql: str
    name: str
    grows_with_repeats: bool = False


def pooled_mean(column: str) -> Column:
    """Return an aggregate expression over ``per_video(pool=[column])`` for the mean of all fact rows in a group."""
    return F.expr(f"try_divide(sum(sum_{column}), sum(count_{column}))")


class Facts(ABC):
    """Interface for aggregating the fact rows."""

    @abstractmethod
    def derive(self, **columns: Column) -> "Facts":
        """Return a copy with derived columns added. The expressions may only reference metadata columns."""

    @abstractmethod
    def weighted(self, *columns: str) -> DataFrame:
        """Return ``video_id``, the given columns and ``weight``, the number of fact rows each row represents."""

    @abstractmethod
    def _aggregate(self, by: Sequence[str], aggregates: list[_Aggregate]) -> DataFrame:
        """Group by ``video_id`` and ``by``, and compute ``n_rows`` and the aggregates."""

    def per_video(
        self,
        *,
        by: Sequence[str] = (),
        mean: Sequence[str] = (),
        least: Sequence[str] = (),
        greatest: Sequence[str] = (),
        pool: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate to one row per video and ``by`` value, with the fact row count in ``n_rows``.

        ``by`` lists low-cardinality columns, such as language, duration or a rating. ``mean`` columns keep
        their names; ``least`` produces ``min_<column>`` and ``greatest`` produces ``max_<column>``.
        ``pool`` produces ``sum_<column>`` and ``count_<column>`` for ``pooled_mean``. All ignore nulls.
        """
        return self._aggregate(
            by,
            [
                *(_Aggregate(c, f"avg({c})", c) for c in mean),
                *(_Aggregate(c, f"min({c})", f"min_{c}") for c in least),
                *(_Aggregate(c, f"max({c})", f"max_{c}") for c in greatest),
                *(
                    _Aggregate(
                        c, f"sum(double({c}))", f"sum_{c}", grows_with_repeats=True
                    )
                    for c in pool
                ),
                *(
                    _Aggregate(c, f"count({c})", f"count_{c}", grows_with_repeats=True)
                    for c in pool
                ),
            ],
        )


def _split_columns_by_source(columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``columns`` into metadata columns and result columns."""
    return [c for c in columns if c not in ANSWER_COLUMNS], [
        c for c in columns if c in ANSWER_COLUMNS
    ]


def _group_by_video(
    df: DataFrame, by: Sequence[str], count_alias: str, aggregates: list[_Aggregate]
) -> DataFrame:
    agg_exprs = (
        F.expr(f"{aggregate.sql} AS {aggregate.name}") for aggregate in aggregates
    )
    return df.groupBy("video_id", *by).agg(
        F.expr(f"count(*) AS {count_alias}"), *agg_exprs
    )


@dataclass(frozen=True)
class StoredFacts(Facts):
    """Facts backed by a fact table. ``lang`` must be joined in first for reports by language."""

    fact: DataFrame

    def derive(self, **columns: Column) -> Facts:
        return replace(self, fact=self.fact.withColumns(columns))

    def weighted(self, *columns: str) -> DataFrame:
        return self.fact.selectExpr("video_id", *columns, "1L AS weight")

    def _aggregate(self, by: Sequence[str], aggregates: list[_Aggregate]) -> DataFrame:
        return _group_by_video(self.fact, by, "n_rows", aggregates)


@dataclass(frozen=True)
class SourceFacts(Facts):
    """Facts computed directly from metadata and results. Rows with an unparseable id never match."""

    metadata: DataFrame
    results: DataFrame

    @property
    def posts(self) -> DataFrame:
        """The metadata rows that are eligible for the fact table."""
        return with_metadata_key(self.metadata).filter(
            "lang IS NOT NULL AND video_id IS NOT NULL"
        )

    def derive(self, **columns: Column) -> Facts:
        return replace(self, metadata=self.metadata.withColumns(columns))

    def weighted(self, *columns: str) -> DataFrame:
        post_columns, result_columns = _split_columns_by_source(columns)
        result_counts = _group_by_video(self.results, result_columns, "weight", [])
        joined = join_lookup(
            self.posts.select("video_id", *post_columns), result_counts, ["video_id"]
        )
        return joined.selectExpr("video_id", *columns, "weight")

    def _aggregate(self, by: Sequence[str], aggregates: list[_Aggregate]) -> DataFrame:
        post_keys, result_keys = _split_columns_by_source(by)
        post_stats = _group_by_video(
            self.posts,
            post_keys,
            "n_posts",
            [a for a in aggregates if a.column not in ANSWER_COLUMNS],
        )
        result_stats = _group_by_video(
            self.results,
            result_keys,
            "n_results",
            [a for a in aggregates if a.column in ANSWER_COLUMNS],
        )

        def build_weighted_expr(aggregate: _Aggregate) -> str:
            weight_column = (
                "n_posts" if aggregate.column in ANSWER_COLUMNS else "n_results"
            )
            name = aggregate.name
            return (
                f"{name} * {weight_column} AS {name}"
                if aggregate.grows_with_repeats
                else name
            )

        return post_stats.join(result_stats, "video_id").selectExpr(
            "video_id",
            *by,
            "n_posts * n_results AS n_rows",
            *map(build_weighted_expr, aggregates),
        )
