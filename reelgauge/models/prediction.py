"""Predict the play count and share rate of new videos from features available before publication.

Each saved MLlib pipeline includes the feature expressions and language encoding along with the
coefficients, so nothing else is needed to score new videos.
"""

from collections.abc import Sequence
from functools import partial
from statistics import median
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgauge.errors import InvalidInputError
from reelgauge.functions.stats import log_count
from reelgauge.operators.facts import Facts
from reelgauge.rubric import LEVELS, RATING_COLUMNS, UNEXPECTEDNESS
from reelgauge.scratch import materialize
from reelgauge.session import run_concurrently
from reelgauge.sources.filesystem import (
    list_committed_subfolders,
    list_subfolders,
    write_text,
)

# Spline knots for the duration effect, and the value imputed for a missing duration, in seconds.
_DURATION_KNOTS = (0, 10, 15, 20, 25, 30, 45)
_DEFAULT_DURATION = 20

_CORE_FEATURES = (
    UNEXPECTEDNESS,
    "log1p(greatest(user_followers, 0))",
    "double(user_followers IS NULL)",
)
_RATING_FEATURES = tuple(
    f"IF({r} BETWEEN {LEVELS[0]} AND {LEVELS[-1]}, {r}, {median(LEVELS)})"
    for r in RATING_COLUMNS
)
_DURATION_FEATURES = tuple(
    f"log1p(greatest(coalesce(duration, {_DEFAULT_DURATION}), {knot}))"
    for knot in _DURATION_KNOTS
)

# One fold of the training set is used as a validation set for model selection, if there are enough videos.
_N_FOLDS = 4
_MIN_VIDEOS_FOR_SELECTION = 100


class _FeatureSet(NamedTuple):
    """SQL feature expressions over ``video_features``, and whether to include the one-hot encoded language."""

    expressions: Sequence[str]
    with_language: bool = False


# Ordered by increasing complexity.
_CANDIDATE_FEATURE_SETS = {
    "gaussian": (
        _FeatureSet(_CORE_FEATURES),
        _FeatureSet(
            (*_CORE_FEATURES, *_RATING_FEATURES, *_DURATION_FEATURES),
            with_language=True,
        ),
    ),
    "binomial": (
        _FeatureSet([UNEXPECTEDNESS]),
        _FeatureSet(_CORE_FEATURES),
        _FeatureSet((*_CORE_FEATURES, *_RATING_FEATURES)),
    ),
}


def video_features(facts: Facts, held_out_period: str | None = None) -> DataFrame:
    """Build one feature row per video, marked ``held_out`` if any creation time starts with ``held_out_period``."""
    is_new = F.coalesce(
        F.col("create_time_iso").startswith(F.lit(held_out_period)), F.lit(False)
    )
    videos = facts.derive(is_new=is_new).per_video(
        mean=[*RATING_COLUMNS, "user_followers", "duration", "video_plays"],
        least=["lang"],
        greatest=["video_plays", "video_shares", "is_new"],
    )
    return videos.withColumnsRenamed({"min_lang": "lang", "max_is_new": "held_out"})


def _fit(training: DataFrame, family: str, features: _FeatureSet) -> PipelineModel:
    input_columns = [f"feature_{i}" for i in range(len(features.expressions))]
    features_sql = ", ".join(
        f"{expression} AS {name}"
        for expression, name in zip(features.expressions, input_columns)
    )
    # Prefix the language because MLlib rejects the empty string as a category.
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {features_sql}, concat('lang ', lang) AS lang_name FROM __THIS__"
        )
    ]
    if features.with_language:
        input_columns.append("lang_vector")
        stages += [
            StringIndexer(
                inputCol="lang_name", outputCol="lang_no", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="lang_no", outputCol="lang_vector"),
        ]
    make_estimator = (
        LinearRegression
        if family == "gaussian"
        else partial(GeneralizedLinearRegression, family=family)
    )
    stages += [
        VectorAssembler(inputCols=input_columns, outputCol="features"),
        make_estimator(regParam=1e-3, tol=1e-3),
    ]
    return Pipeline(stages=stages).fit(training)


def fit_model(training: DataFrame, family: str) -> PipelineModel:
    """Select a feature set on a validation split, then fit ``label`` on the full training set.

    A more complex feature set is chosen only if it reduces the mean squared error by over two standard errors.
    """
    candidates = _CANDIDATE_FEATURE_SETS[family]
    best_index = 0
    if training.count() >= _MIN_VIDEOS_FOR_SELECTION:
        is_validation = F.pmod(F.xxhash64("video_id"), F.lit(_N_FOLDS)) == 0
        fit_tasks = (
            partial(_fit, training.filter(~is_validation), family, features)
            for features in candidates
        )
        validation = training.filter(is_validation)
        for i, model in enumerate(run_concurrently(training.sparkSession, *fit_tasks)):
            validation = predict(validation, model).selectExpr(
                *validation.columns, f"pow(prediction - label, 2) AS error_{i}"
            )
        for candidate_index in range(1, len(candidates)):
            gain = f"error_{best_index} - error_{candidate_index}"
            best_index = (
                candidate_index
                if validation.selectExpr(
                    f"avg({gain}) > 2 * stddev({gain}) / sqrt(count(*))"
                ).first()[0]
                else best_index
            )
    return _fit(training, family, candidates[best_index])


def save_model(spark: SparkSession, model: PipelineModel, model_path: str) -> None:
    """Save a model as the next version under ``model_path``. Readers see the previous one until it is committed."""
    version = 1 + max(
        (int(name) for name in list_subfolders(spark, model_path) if name.isdecimal()),
        default=0,
    )
    model.save(f"{model_path}/{version}")
    write_text(spark, f"{model_path}/{version}/_SUCCESS", "")


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the latest committed model version under ``model_path``."""
    versions = list_committed_subfolders(spark, model_path, "[0-9]*")
    if not versions:
        raise InvalidInputError(f"{model_path}: no saved model")
    return PipelineModel.load(f"{model_path}/{max(versions, key=int)}")


def predict(videos: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Return the rated rows of ``video_features`` with a ``prediction``, given a model or a saved model's path."""
    if isinstance(model, str):
        model = load_model(videos.sparkSession, model)
    return model.transform(videos.filter(F.isnotnull(UNEXPECTEDNESS))).selectExpr(
        *videos.columns, "prediction"
    )


def _predict_held_out(
    videos: DataFrame, family: str, model_path: str, untrained: float | None
) -> DataFrame:
    videos = materialize(videos.filter(F.isnotnull(UNEXPECTEDNESS)))
    training = videos.filter("NOT held_out")
    held_out = videos.filter("held_out")
    if training.isEmpty():
        return held_out.withColumn("prediction", F.lit(untrained).cast("double"))
    model = fit_model(
        training.withColumn("label", F.col("actual").cast("double")), family
    )
    save_model(videos.sparkSession, model, model_path)
    return predict(held_out, model)


def predict_plays(videos: DataFrame, model_path: str) -> DataFrame:
    """Fit a log play count model on the training videos, save it, and score the held-out videos."""
    labelled = videos.filter("video_plays >= 0 AND user_followers >= 0").withColumn(
        "actual", log_count("video_plays")
    )
    predictions = _predict_held_out(labelled, "gaussian", model_path, untrained=None)
    return predictions.selectExpr("video_id", "actual", "prediction AS predicted")


def predict_high_share_rate(
    videos: DataFrame, model_path: str, plays_per_share: int = 200
) -> DataFrame:
    """Fit a classifier for at least one share per ``plays_per_share`` plays, save it, and score the held-out videos."""
    labelled = videos.filter(
        "max_video_plays > 0 AND max_video_shares IS NOT NULL"
    ).withColumn(
        "actual",
        F.expr(f"max_video_shares > (max_video_plays - 1) div {plays_per_share}"),
    )
    predictions = _predict_held_out(labelled, "binomial", model_path, untrained=0.5)
    return predictions.selectExpr("video_id", "actual", "prediction AS probability")
