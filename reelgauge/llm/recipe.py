"""Settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm.mixing import (
    Mix,
    measure_documents,
    plan_mix,
    assign_schedules_round_robin,
)
from reelgauge.llm.quality import QualityModel, fit_quality_model
from reelgauge.llm.sampling import in_fold

# (number of folds, index of the fold held out from training)
LANGUAGE_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (5, 0)

MIN_QUALITY = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
PHRASE_WORDS = 10
N_SHARDS = 24

# Assigned to sources round-robin, with mean weights of about 5, 2 and 1. High weights decay; low weights ramp up.
SCHEDULES = ((7, 5, 3), (2,), (0.25, 0.75, 2.25))
MAX_EPOCHS = 3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding labels in the test fold."""
    return fit_quality_model(
        docs, labels.filter(~in_fold("doc_id", *QUALITY_TEST_FOLD))
    )


def plan_curriculum(docs: DataFrame) -> Mix:
    """Plan a source mix whose word budget equals the corpus word count."""
    sizes = measure_documents(docs)
    return plan_mix(
        sizes, assign_schedules_round_robin(sizes, SCHEDULES), max_epochs=MAX_EPOCHS
    )
