"""Build the engagement report tables that back the duration and unexpectedness charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelgauge.analysis.correlation import rating_spearman, rating_trend
from reelgauge.analysis.engagement import (
    engagement_by_duration,
    peak_duration,
    aggregate_by_video,
)
from reelgauge.operators.facts import Facts, StoredFacts
from reelgauge.rubric import MAIN_RATINGS, UNEXPECTEDNESS
from reelgauge.schemas import METRICS
from reelgauge.session import run_concurrently
from reelgauge.sources.inputs import require_columns
from reelgauge.sources.tables import Table


def engagement_report(
    fact: DataFrame | Facts, output_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Write the chart tables to ``output_dir`` and return one summary row per metric.

    ``fact`` is either a materialized fact table or the equivalent ``SourceFacts``. The output tables
    are ``engagement_by_duration``, ``scatter_points`` and ``correlations``. The summary contains the
    duration with the highest mean, plus the metric's correlation and trend line against unexpectedness.
    """
    required_columns = ["video_id", "duration", *MAIN_RATINGS, *metrics]
    facts = (
        fact
        if isinstance(fact, Facts)
        else StoredFacts(require_columns(fact, required_columns, "fact table"))
    )
    by_duration_df = engagement_by_duration(facts, metrics)
    spark = by_duration_df.sparkSession

    def materialize_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{output_dir}/{name}", df.schema)
        table.replace(df)
        return table.read()

    def write_correlation_tables() -> DataFrame:
        points_df = materialize_table(
            "scatter_points", aggregate_by_video(facts, [*MAIN_RATINGS, *metrics])
        )
        trends_df = rating_trend(points_df, MAIN_RATINGS, metrics).drop("n_videos")
        return materialize_table(
            "correlations",
            rating_spearman(points_df, MAIN_RATINGS, metrics).join(
                trends_df, ["rating", "metric"]
            ),
        )

    correlations_df, _ = run_concurrently(
        spark,
        write_correlation_tables,
        lambda: materialize_table("engagement_by_duration", by_duration_df),
    )
    peaks_df = peak_duration(facts, metrics).selectExpr(
        "metric", "duration AS peak_duration", "mean_value AS peak_mean"
    )
    summary_df = correlations_df.filter(f"rating = '{UNEXPECTEDNESS}'").join(
        peaks_df, "metric", "left"
    )
    return summary_df.select(
        "metric", "peak_duration", "peak_mean", "n_videos", "rho", "slope", "intercept"
    )
