"""Turn a table of raw documents into shuffled shards of training data.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` also holds the ``labels`` and ``benchmark``
tables. Each result is checkpointed to Parquet and read back by the next stage, so losing an executor recomputes
at most part of one stage. All stages except the last preserve the input columns.

Null text is treated as empty, and an empty input produces an empty output. Rows with a null id are filtered
only on quality and are excluded from the source mix. Duplicate rows are kept or dropped together by the filters,
and count as one document in the mix.
"""

from pyspark.sql import DataFrame, SparkSession

from reelgauge.llm import recipe
from reelgauge.llm.decontamination import drop_contaminated
from reelgauge.llm.mixing import apply_mix
from reelgauge.llm.quality import drop_low_quality
from reelgauge.llm.recipe import read_corpus_table
from reelgauge.llm.sharding import shuffle_into_shards
from reelgauge.llm.simhash import drop_near_duplicates
from reelgauge.scratch import IterationCheckpointer
from reelgauge.session import session_settings

# Limit memory use: by default, both an executor and its Python workers buffer 10,000 documents per batch.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents based on their neighbours' labels. Keep all documents if no label is usable."""
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        model = recipe.train_quality_model(
            docs, read_corpus_table(spark, data_dir, "labels")
        )
        return drop_low_quality(docs, model, recipe.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    with session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return drop_contaminated(
            docs, read_corpus_table(spark, data_dir, "benchmark"), recipe.PHRASE_WORDS
        )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, in curriculum order."""
    return apply_mix(docs, recipe.plan_curriculum(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``. Shuffling preserves the mix's proportions but not its order."""
    return shuffle_into_shards(docs, recipe.N_SHARDS)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
