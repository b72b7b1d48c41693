"""Regress log engagement on a rating, with bootstrap confidence intervals and outlier-robust fits."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelgauge.errors import ReelgaugeError
from reelgauge.functions.stats import log_count, varies
from reelgauge.operators.cases import Cases
from reelgauge.rubric import UNEXPECTEDNESS
from reelgauge.schemas import METRICS
from reelgauge.scratch import cached
from reelgauge.session import ship_package
from reelgauge.sources.inputs import create_small_dataframe

# Number of videos a task resamples at a time. Bounds the size of the bootstrap weight matrix.
_BLOCK_SIZE = 1024


def _log_points(points: DataFrame, rating: str, metrics: Sequence[str]) -> DataFrame:
    log_metrics = (log_count(metric).alias(metric) for metric in metrics)
    return points.filter(F.isnotnull(rating)).select(
        "video_id", F.col(rating).alias("x"), *log_metrics
    )


def _least_squares(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("case_no").agg(
        F.count("*").alias("n_videos"),
        F.when(varies("x"), F.regr_slope("y", "x")).alias("slope"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)


def _resampled_sums(
    points: DataFrame, metrics: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Compute the weighted regression sums per metric and resample, pre-aggregating within each partition."""
    sum_names = ("n", "sx", "sy", "sxx", "sxy")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        poisson = _poisson_table()
        strides = np.arange(math.ceil(resamples / 4), dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        sums = np.zeros((len(sum_names) * len(metrics), resamples))
        for block in (
            batch.slice(start, _BLOCK_SIZE)
            for batch in batches
            for start in range(0, len(batch), _BLOCK_SIZE)
        ):
            x = block["x"].to_numpy()
            y = np.array(
                [block[metric].to_numpy(zero_copy_only=False) for metric in metrics]
            )
            is_valid, y = ~np.isnan(y), np.nan_to_num(y)
            random_bits = _splitmix64(
                block["stream"].to_numpy().view(np.uint64)[:, None] + strides
            )
            weights = poisson[random_bits.view(np.uint16)[:, :resamples]]
            sums += (
                np.vstack([is_valid, is_valid * x, y, is_valid * x * x, x * y])
                @ weights
            )
        case_no, resample = np.indices(
            (len(metrics), resamples), dtype=np.int32
        ).reshape(2, -1)
        yield pa.record_batch(
            [case_no, resample, *sums.reshape(len(sum_names), -1)],
            ["case_no", "resample", *sum_names],
        )

    ship_package(points.sparkSession)
    seeded_points = points.select(
        F.xxhash64("video_id", F.lit(seed)).alias("stream"), "x", *metrics
    )
    partial_sums = seeded_points.mapInArrow(
        aggregate_partition,
        f"case_no int, resample int, {', '.join(f'{n} double' for n in sum_names)}",
    )
    return partial_sums.groupBy("case_no", "resample").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sum_names)
    )


def bootstrap_trend_interval(
    points: DataFrame,
    rating: str = UNEXPECTEDNESS,
    metrics: Sequence[str] = METRICS,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the least-squares slope of each log metric on a rating, with a 95% bootstrap confidence interval.

    Uses the Poisson bootstrap, deriving a video's weight in each resample from a hash of its id. All
    resamples are computed in one pass, and the weights are unaffected by partitioning or task retries.
    """
    cases = Cases(["metric"], metrics)
    with cached(_log_points(points, rating, metrics)) as log_points:
        slopes = (
            _resampled_sums(log_points, metrics, resamples, seed)
            .filter("n * sxx - sx * sx > 1e-12 * n * sxx")
            .selectExpr("case_no", "(n * sxy - sx * sy) / (n * sxx - sx * sx) AS slope")
        )
        intervals = slopes.groupBy("case_no").agg(
            F.expr("percentile(slope, array(0.025, 0.975)) AS ends")
        )
        ols_fits = _least_squares(cases.stack(log_points, ["y"], keep=["x"]).dropna())
        summary = ols_fits.join(intervals, "case_no", "left").selectExpr(
            "case_no",
            "n_videos",
            "slope",
            "IF(slope IS NULL, NULL, ends[0]) AS ci_low",
            "IF(slope IS NULL, NULL, ends[1]) AS ci_high",
        )
        summary_rows = summary.collect()
    return cases.complete(
        create_small_dataframe(points.sparkSession, summary_rows, summary.schema),
        ["n_videos"],
    )


def _evaluate_candidate_lines(
    pairs: DataFrame, lines: list[tuple[int, float, float, float]]
) -> list[Row]:
    """Compute each candidate line's mean pseudo-Huber loss and the sums for its gradient and Hessian."""
    candidates = create_small_dataframe(
        pairs.sparkSession,
        lines,
        "case_no int, centre double, height double, slope double",
    )
    residuals = (
        pairs.join(F.broadcast(candidates), "case_no")
        .selectExpr(
            *candidates.columns,
            "x - centre AS u",
            "y - height - slope * (x - centre) AS r",
        )
        .selectExpr("*", "1 / sqrt(1 + r * r) AS w")
    )
    return (
        residuals.groupBy(*candidates.columns)
        .agg(
            F.expr("avg(r * r * w / (1 + w)) AS loss"),
            F.expr("array(sum(w * r), sum(w * r * u)) AS pull"),
            F.expr(
                "array(sum(w * w * w), sum(w * w * w * u), sum(w * w * w * u * u)) AS curvature"
            ),
            F.expr("array(sum(w), sum(w * u), sum(w * u * u)) AS safe_curvature"),
        )
        .collect()
    )


def _solve_newton_step(
    hessian: Sequence[float], neg_gradient: Sequence[float]
) -> np.ndarray:
    return np.linalg.lstsq([hessian[:2], hessian[1:]], neg_gradient)[0]


def robust_trend(
    points: DataFrame,
    rating: str = UNEXPECTEDNESS,
    metrics: Sequence[str] = METRICS,
    tolerance: float = 1e-6,
    max_steps: int = 100,
) -> DataFrame:
    """Regress each log metric on a rating by minimising the mean pseudo-Huber loss, ``sqrt(1 + r**2) - 1``.

    Each pass evaluates a full Newton step, a damped Newton step and an iteratively reweighted least-squares
    (IRLS) step for all metrics at once. Newton converges quickly near the minimum; IRLS always reduces the loss.
    """
    cases = Cases(["metric"], metrics)
    with cached(_log_points(points, rating, metrics)) as log_points:
        pairs = cases.stack(log_points, ["y"], keep=["x"]).dropna()
        ols_fits = _least_squares(pairs).collect()
        candidates = [
            (ols.case_no, ols.mean_x, ols.mean_y, ols.slope)
            for ols in ols_fits
            if ols.slope is not None
        ]
        converged_fits = {}
        for _ in range(max_steps):
            if not candidates:
                break
            lines_by_loss_desc = sorted(
                _evaluate_candidate_lines(pairs, candidates),
                key=lambda line: -line.loss,
            )
            candidates = []
            for case_no, best in {
                line.case_no: line for line in lines_by_loss_desc
            }.items():
                line, newton_step = np.array(
                    [best.height, best.slope]
                ), _solve_newton_step(best.curvature, best.pull)
                if np.allclose(line + newton_step, line, rtol=tolerance, atol=1e-9):
                    centred_intercept, slope = line + newton_step
                    converged_fits[case_no] = (
                        slope,
                        centred_intercept - slope * best.centre,
                        best.loss,
                    )
                else:
                    steps = (
                        newton_step,
                        newton_step / 4,
                        _solve_newton_step(best.safe_curvature, best.pull),
                    )
                    candidates += [
                        (case_no, best.centre, *(line + step)) for step in steps
                    ]
    if candidates:
        raise ReelgaugeError(f"robust trend lines did not settle in {max_steps} steps")
    rows = [
        (
            ols.case_no,
            ols.n_videos,
            *converged_fits.get(ols.case_no, (None, None, None)),
        )
        for ols in ols_fits
    ]
    schema = (
        "case_no int, n_videos long, slope double, intercept double, mean_loss double"
    )
    return cases.complete(
        create_small_dataframe(points.sparkSession, rows, schema), ["n_videos"]
    )
