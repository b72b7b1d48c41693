"""Inter-rater reliability metrics and consensus ratings corrected for rater bias."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgauge.errors import ReelgaugeError
from reelgauge.functions.stats import is_valid_rating
from reelgauge.operators.cases import Cases
from reelgauge.operators.joins import estimate_hot_keys, salted_join
from reelgauge.rubric import HUMAN_FIELDS, LEVELS
from reelgauge.scratch import IterationCheckpointer, materialize

log = logging.getLogger(__name__)

_FIELDS = Cases(["field"], HUMAN_FIELDS)
_VIDEO = ["case_no", "video_id"]
_RATER = ["case_no", "rater_id"]
# Sort-merge joins are faster when the highest-cardinality join key comes first.
_BY_VIDEO, _BY_RATER = _VIDEO[::-1], _RATER[::-1]
_SCORE_EXPR = "sum(total - n * bias) / sum(n) AS score"


def _get_valid_ratings(labels: DataFrame) -> DataFrame:
    ratings = _FIELDS.stack(
        labels.filter("rater_id IS NOT NULL"),
        ["value"],
        keep=["video_id", "rater_id", "rated_at"],
    )
    return ratings.filter(is_valid_rating("value"))


def _get_latest_ratings(labels: DataFrame) -> DataFrame:
    """Return each rater's latest valid rating ``v`` per field and video."""
    return (
        _get_valid_ratings(labels)
        .groupBy(*_VIDEO, "rater_id")
        .agg(F.expr("max(struct(rated_at, value)).value AS v"))
    )


def rater_reliability(labels: DataFrame) -> DataFrame:
    """Compute Krippendorff's alpha for interval data per field, using each rater's latest rating of a video.

    The squared differences over all ordered pairs of m values sum to 2(m·Σv² − (Σv)²), so no
    pairwise self-join is needed.
    """
    latest = _get_latest_ratings(labels)
    video_stats = latest.groupBy(*_VIDEO).agg(
        F.expr("count(*) AS m"), F.expr("sum(v) AS s"), F.expr("sum(v * v) AS ss")
    )
    n, s, ss = (f"CAST(sum({name}) AS decimal(19, 0))" for name in ("m", "s", "ss"))
    field_stats = (
        video_stats.filter("m >= 2")
        .groupBy("case_no")
        .agg(
            F.expr("count(*) AS n_videos"),
            F.expr("sum(m) AS n_values"),
            F.expr("sum(2 * (m * ss - s * s) / (m - 1)) / sum(m) AS observed"),
            F.expr(
                f"2 * double({n} * {ss} - {s} * {s}) / sum(m) / (sum(m) - 1) AS expected"
            ),
        )
    )
    with_alpha = field_stats.selectExpr(
        "*", "1 - try_divide(observed, expected) AS alpha"
    )
    return _FIELDS.complete(with_alpha, ["n_videos", "n_values"])


def model_vs_raters(ratings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare the model and each held-out rater against the other raters' lower median, per config and field.

    A trial pairs a logged model rating with one rater of the same video. Raters who gave the same rating
    share a leave-one-out median, so they are counted per level instead of producing one row per trial.
    """

    def build_trial_expr(level: int) -> str:
        cumulative_counts = {
            limit: f"count_if(v <= {limit}) - {int(level <= limit)}" for limit in LEVELS
        }
        when_clauses = " ".join(
            f"WHEN 2 * ({count}) >= count(*) - 1 THEN {limit}"
            for limit, count in cumulative_counts.items()
        )
        return f"struct({level} AS v, count_if(v = {level}) AS n_raters, CASE {when_clauses} END AS target)"

    panels = (
        _get_latest_ratings(labels)
        .groupBy(*_VIDEO)
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({', '.join(map(build_trial_expr, LEVELS))}) AS levels"),
        )
    )
    model_ratings = Cases(["field"], HUMAN_FIELDS.values()).stack(
        ratings, ["rating"], keep=["config_id", "video_id"]
    )
    trials = (
        model_ratings.filter("rating IS NOT NULL")
        .groupBy(*_VIDEO, "config_id", "rating")
        .count()
        .join(panels.filter("size >= 2"), _VIDEO)
        .selectExpr("*", "inline(levels)")
        .selectExpr(
            "*",
            "count * n_raters AS n",
            "abs(v - target) AS human",
            "abs(double(rating) - target) AS model",
        )
    )
    return _FIELDS.label(
        trials.groupBy("config_id", "case_no").agg(
            F.expr("sum(n) AS n_trials"),
            F.expr("count(DISTINCT video_id) AS n_videos"),
            F.expr("sum(n * human) / sum(n) AS human_mae"),
            F.expr("sum(n * model) / sum(n) AS model_mae"),
            F.expr("sum(IF(model < human, n, 0)) AS n_model_closer"),
            F.expr("sum(IF(human < model, n, 0)) AS n_human_closer"),
        )
    )


class _LabelGraph:
    """Materialized rater-video graph, with the label count ``n`` and sum ``total`` per field, video and rater.

    Broadcast joins are disabled. Spark estimates a materialized table from its compressed size, so it would
    treat a million edges as a small table and collect them to the driver on every solver iteration.
    """

    def __init__(self, labels: DataFrame):
        self.edges = materialize(
            _get_valid_ratings(labels.distinct())
            .groupBy(*_VIDEO, "rater_id")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("sum(value) AS total"),
                F.expr("sum(value * value) AS squares"),
            )
        )
        self.hot_raters = estimate_hot_keys(self.edges, _BY_RATER)
        self.hot_videos = estimate_hot_keys(self.edges, _BY_VIDEO)

    def with_raters(self, raters: DataFrame) -> DataFrame:
        return salted_join(
            self.edges, raters, _BY_RATER, self.hot_raters, may_broadcast=False
        )

    def with_videos(self, videos: DataFrame) -> DataFrame:
        return salted_join(
            self.edges, videos, _BY_VIDEO, self.hot_videos, may_broadcast=False
        )


def _solve_biases(
    graph: _LabelGraph, shrinkage: float, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve for rater biases by preconditioned conjugate gradients, with one state row per field and rater.

    With the video scores eliminated, the system is ``(1 + shrinkage)·n·b − echo(b) = rhs``. Over a rater's
    labels, ``echo`` sums the video's mean rater bias and ``rhs`` sums the deviation from its mean rating.
    Uses the variant of Chronopoulos and Gear (1989), which needs only one pass and one reduction per iteration.
    """
    video_means = graph.edges.groupBy(*_VIDEO).agg(
        F.expr("sum(total) / sum(n) AS mean")
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.advance(
        graph.with_videos(video_means)
        .groupBy(*_RATER)
        .agg(
            F.expr(f"sum(n) * {1 + shrinkage}D AS diagonal"),
            F.expr("sum(total - n * mean) AS residual"),
            *(
                F.expr(f"0D AS {name}")
                for name in ("bias", "direction", "direction_image")
            ),
        )
    )
    state_columns = state.drop(*_RATER).columns
    step_size, prev_residual_norm_sq = 1.0, None
    for iteration in range(max_steps):
        preconditioned = graph.with_raters(
            state.selectExpr(*_RATER, "residual / diagonal AS nudge")
        )
        edges_with_means = graph.with_videos(
            preconditioned.groupBy(*_VIDEO).agg(
                F.expr("sum(n * nudge) / sum(n) AS mean")
            )
        )
        state = checkpointer.advance(
            state.unionByName(
                edges_with_means.selectExpr(*_RATER, "n * mean AS echo"),
                allowMissingColumns=True,
            )
            .groupBy(*_RATER)
            .agg(
                *(F.expr(f"sum({name}) AS {name}") for name in state_columns),
                F.expr("sum(residual) - sum(echo) AS image"),
            )
        )
        residual_norm_sq, curvature, max_scaled_residual = state.selectExpr(
            "sum(residual * residual / diagonal)",
            "sum(image * residual / diagonal)",
            "max(abs(residual / diagonal))",
        ).first()
        # The system is diagonally dominant, so this bounds the error of each bias.
        if (max_scaled_residual or 0.0) * (1 + shrinkage) / shrinkage <= tolerance:
            log.info("rater biases settled after %d steps", iteration)
            return state.select(*_RATER, "bias")
        momentum = (
            residual_norm_sq / prev_residual_norm_sq if prev_residual_norm_sq else 0.0
        )
        step_size = residual_norm_sq / (
            curvature - momentum * residual_norm_sq / step_size
        )
        prev_residual_norm_sq = residual_norm_sq
        state = (
            state.withColumns(
                {
                    "direction": F.expr(
                        f"residual / diagonal + {momentum}D * direction"
                    ),
                    "direction_image": F.expr(f"image + {momentum}D * direction_image"),
                }
            )
            .withColumns(
                {
                    "bias": F.expr(f"bias + {step_size}D * direction"),
                    "residual": F.expr(f"residual - {step_size}D * direction_image"),
                }
            )
            .drop("image")
        )
    raise ReelgaugeError(f"rater biases did not settle in {max_steps} steps")


def rater_bias_consensus(
    labels: DataFrame,
    shrinkage: float = 0.1,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Estimate each video's consensus rating, corrected for rater bias, to within ``tolerance``.

    Scores and biases minimise, over all labels, ``(value − score − bias)² + shrinkage·bias²``.
    Neither the raters nor the videos need to fit on one machine.
    """
    graph = _LabelGraph(labels)
    edges_with_biases = graph.with_raters(
        _solve_biases(graph, shrinkage, tolerance, max_steps)
    )
    return _FIELDS.label(
        edges_with_biases.groupBy(*_VIDEO).agg(
            F.expr("sum(n) AS n_labels"),
            F.expr("sum(total) / sum(n) AS raw_mean"),
            F.expr(_SCORE_EXPR),
        )
    )


def rater_scorecard(
    labels: DataFrame,
    shrinkage: float = 0.1,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Return the ``bias`` used by ``rater_bias_consensus`` and the residual ``noise``, per field and rater.

    A negative bias indicates a strict rater. The noise is the root mean square residual after subtracting
    the video score and the rater bias, so a high value indicates an inconsistent rater.
    """
    graph = _LabelGraph(labels)
    biases = _solve_biases(graph, shrinkage, tolerance, max_steps)
    scores = graph.with_raters(biases).groupBy(*_VIDEO).agg(F.expr(_SCORE_EXPR))
    rater_stats = (
        graph.with_videos(scores)
        .groupBy(*_RATER)
        .agg(
            F.expr("sum(n) AS n_labels"),
            F.expr("sum(total) / sum(n) AS raw_mean"),
            F.expr("sum(total - n * score) / sum(n) AS mean_gap"),
            F.expr(
                "sum(squares - 2 * total * score + n * score * score) / sum(n) AS mean_squared_gap"
            ),
        )
    )
    noise_expr = "sqrt(greatest(mean_squared_gap - 2 * bias * mean_gap + bias * bias, 0)) AS noise"
    with_biases = rater_stats.join(biases.hint("merge"), _BY_RATER)
    return _FIELDS.label(
        with_biases.selectExpr(*_RATER, "n_labels", "raw_mean", "bias", noise_expr)
    )
