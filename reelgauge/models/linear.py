"""Ridge regression and PCA, solved on the driver from a small covariance matrix computed in one Spark pass."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.functions.stats import log_count
from reelgauge.operators.cases import Cases
from reelgauge.operators.facts import Facts
from reelgauge.rubric import RATING_COLUMNS
from reelgauge.schemas import METRICS
from reelgauge.session import ship_package
from reelgauge.sources.inputs import create_small_dataframe


class Moments(NamedTuple):
    """Row count, column means, scatter matrix (centred sums of products), and whether any two rows differ."""

    n: int
    means: np.ndarray
    scatter: np.ndarray
    varies: bool


def moments_by_case(df: DataFrame, columns: Sequence[str]) -> dict[int, Moments]:
    """Compute the moments of ``columns`` for each ``case_no``. The columns must not contain nulls.

    Each batch contributes one small Gram matrix. The equivalent hundred or so separate sums would be
    too wide for Spark's code generation and several times slower.
    """

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            case_nos = batch["case_no"].to_numpy()
            values = np.column_stack(
                [np.ones(len(batch)), *(batch[column].to_numpy() for column in columns)]
            )
            groups = {
                case_no: values[case_nos == case_no] for case_no in np.unique(case_nos)
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "case_no": case_no,
                        "products": (group.T @ group).ravel(),
                        "low": group.min(0),
                        "high": group.max(0),
                    }
                    for case_no, group in groups.items()
                ]
            )

    ship_package(df.sparkSession)
    gram_entries = (
        df.select("case_no", *columns)
        .mapInArrow(
            compute_gram_matrices,
            "case_no int, products array<double>, low array<double>, high array<double>",
        )
        .selectExpr(
            "case_no", "low", "high", "posexplode(products) AS (place, product)"
        )
        .groupBy("case_no", "place")
        .agg(
            F.expr("sum(product) AS total"),
            F.expr("min(get(low, place)) < max(get(high, place)) AS varies"),
        )
    )
    moments = {}
    for case_no, case_entries in groupby(
        sorted(gram_entries.collect()), lambda entry: entry.case_no
    ):
        _, _, totals, varies = zip(*case_entries)
        gram = np.reshape(totals, (len(columns) + 1, -1))
        n, means = gram[0, 0], gram[0, 1:] / gram[0, 0]
        moments[case_no] = Moments(
            int(n), means, gram[1:, 1:] - n * np.outer(means, means), any(varies)
        )
    return moments


def engagement_regression(
    facts: Facts, metrics: Sequence[str] = METRICS, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of each log metric on the ten ratings, log follower count and log duration.

    Features are not standardised and the intercept is not penalised. Videos with missing values are dropped.
    """
    features = [*RATING_COLUMNS, "log_followers", "log_duration"]
    videos = facts.per_video(
        mean=[*RATING_COLUMNS, "user_followers", "duration", *metrics]
    ).withColumns(
        {
            "log_followers": log_count("user_followers"),
            "log_duration": log_count("duration"),
            **{metric: log_count(metric) for metric in metrics},
        }
    )
    stacked = (
        Cases(["metric"], metrics)
        .stack(videos.dropna(subset=features), ["y"], keep=features)
        .filter("y IS NOT NULL")
    )
    rows = []
    for case_no, (n, means, scatter, _) in sorted(
        moments_by_case(stacked, [*features, "y"]).items()
    ):
        slopes = np.linalg.solve(
            scatter[:-1, :-1] + l2_penalty * np.eye(len(features)), scatter[:-1, -1]
        )
        coefficients = {
            "intercept": means[-1] - means[:-1] @ slopes,
            **dict(zip(features, slopes)),
        }
        rows += [
            (metrics[case_no], term, value, n) for term, value in coefficients.items()
        ]
    return create_small_dataframe(
        stacked.sparkSession,
        rows,
        "metric string, term string, coefficient double, n_videos long",
    )


def rubric_components(profiles: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the top principal components of the rating profiles, or no rows if no two profiles differ.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    moments = moments_by_case(
        profiles.withColumn("case_no", F.lit(0)), RATING_COLUMNS
    ).get(0)
    loadings = []
    if moments and moments.varies:
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / (moments.n - 1))
        eigenvalues = np.maximum(eigenvalues, 0)
        for component in range(1, n_components + 1):
            eigenvector, eigenvalue = (
                eigenvectors[:, -component],
                eigenvalues[-component],
            )
            eigenvector = eigenvector * np.sign(
                eigenvector[np.argmax(np.abs(eigenvector))]
            )
            variance_ratio = eigenvalue / eigenvalues.sum()
            loadings += [
                (component, *entry, eigenvalue, variance_ratio, moments.n)
                for entry in zip(RATING_COLUMNS, eigenvector)
            ]
    schema = "component long, rating string, loading double, eigenvalue double, explained_share double, n_videos long"
    return create_small_dataframe(profiles.sparkSession, loadings, schema)
